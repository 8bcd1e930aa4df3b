"""Fingerprints and near-duplicate classes against direct computation over all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from leaseflow.llm import simhash_dedup
from leaseflow.llm.components import connected_components
from leaseflow.llm.simhash_dedup import drop_near_copies, fingerprint, near_copies, near_links


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def classes(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def close_pairs(prints, bits):
    return [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= bits]


def test_fingerprint_counts_bits():
    text = "One two\tTHREE four\x0bfive two three four"
    words = ["one", "two", "three", "four", "five", "two", "three", "four"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint(text.encode()) == signed(expected)
    assert fingerprint(b"Two Words") == signed(xxhash.xxh64_intdigest(b"two words", 42))
    assert fingerprint(b" \n") == fingerprint(None) == fingerprint(b"") == 0


def test_hash_is_the_one_spark_has(spark):
    texts = ["a b c", "é", "x" * 100]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(F.xxhash64("t")).collect()
    assert [r[0] for r in got] == [signed(xxhash.xxh64_intdigest(t.encode(), 42)) for t in texts]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("paired_bucket", [128, 3])
def test_links_connect_what_all_close_pairs_connect(spark, monkeypatch, max_bits, paired_bucket):
    monkeypatch.setattr(simhash_dedup, "PAIRED_BUCKET", paired_bucket)
    draw = random.Random(max_bits)
    prints = {0, signed(2**63)}
    for _ in range(25):
        value = draw.getrandbits(64)
        for _ in range(12):
            prints.add(signed(value))
            for _ in range(draw.randint(1, 4)):
                value ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    links = [(r.a, r.b) for r in near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), max_bits).collect()]
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in links)
    assert classes(prints, links) == classes(prints, close_pairs(prints, max_bits))


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    nodes = [n for n in range(202) if n < 41 or 100 <= n < 160 or n >= 200]
    assert got == classes(nodes, [(a, b) for a, b in links if a is not None and a != b])
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def documents():
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for _ in range(40):
        words = draw.choices(vocabulary, k=400)
        for _ in range(3):
            rows.append(" ".join(words))
            words = [*words]
            words[draw.randrange(400)] = "changed"
    rows += [None, "", " ", "two words", "Two  Words", "one"]
    return [(i * 3, t, "clash", 1) for i, t in enumerate(rows)]


def test_documents_equal_brute_force(spark):
    docs = spark.createDataFrame(documents(), "doc_id long, text string, fp string, component long")
    prints = {i: fingerprint((t or "").encode()) for i, t, *_ in documents()}
    links = [(a, b) for a in prints for b in prints if a < b and ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 2]
    expected = classes(list(prints), links)
    assert len(set(expected.values())) < len(expected) - 10
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == expected
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "lonely")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in near_copies(docs).collect()) == ["4", "4", "4", "None"]
    assert near_copies(docs.limit(0)).count() == 0
    assert drop_near_copies(docs.limit(0)).count() == 0
