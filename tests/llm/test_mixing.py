"""The mix keeps each source's budget and reads documents in whole passes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from leaseflow.llm.mixing import fit_exponent, mix_sources, mixed_documents

SIZES = {"large": 1500, "middle": 150, "small": 15, None: 30}


def documents(spark):
    rows, number = [], 0
    for source, count in SIZES.items():
        for _ in range(count):
            rows.append((number, "word " * (number % 40), source, "clash"))
            number += 1
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")


def totals(spark, tokens):
    return spark.createDataFrame([(t,) for t in tokens], "tokens long")


def test_exponent_meets_its_limit(spark):
    tokens = [1000, 100, 10]

    def weights(a):
        powers = [t**a for t in tokens]
        return [p / sum(powers) for p in powers]

    a = fit_exponent(totals(spark, tokens), max_repeats=4)
    assert 0 < a < 1 and abs(weights(a)[2] * sum(tokens) / 10 - 4) < 0.01
    a = fit_exponent(totals(spark, tokens), entropy_share=0.8)
    assert abs(-sum(w * math.log(w) for w in weights(a)) / math.log(3) - 0.8) < 0.001
    assert fit_exponent(totals(spark, [5]), max_repeats=2) == fit_exponent(totals(spark, []), max_repeats=2) == 1.0
    assert fit_exponent(totals(spark, tokens), max_repeats=1) == pytest.approx(1)
    with pytest.raises(ValueError):
        fit_exponent(totals(spark, tokens))


def test_schedule_keeps_budgets(spark):
    docs = documents(spark)
    rows = mix_sources(docs, max_repeats=3, block_tokens=2000).collect()
    own, drawn, read, places = Counter(), Counter(), defaultdict(list), defaultdict(list)
    for number, (text, source) in enumerate((r.text, r.source) for r in docs.collect()):
        own[source] += len(text) // 4 + 1
    for r in rows:
        drawn[r.source] += r.tokens
        read[r.doc_id].append(r.copy)
        places[r.block].append(r.place)
    assert abs(sum(drawn.values()) - sum(own.values())) < 60 * len(own)
    assert drawn["small"] / own["small"] == pytest.approx(3, abs=0.15)
    assert drawn["large"] < own["large"]
    assert all(sorted(copies) == list(range(len(copies))) for copies in read.values() if len(copies) > 1 or copies == [0])
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    for block in sorted(places)[1:-1]:
        tokens = Counter()
        for r in rows:
            tokens[r.source] += r.tokens * (r.block == block)
        assert abs(tokens["large"] / 2000 - drawn["large"] / sum(drawn.values())) < 0.1
    mixed = mixed_documents(docs, max_repeats=3)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: len(copies) for i, copies in read.items()})


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string"
    odd = [(None, None, None), (None, "", None), (1, "a", "s"), (1, "a", "s"), (2, "long " * 30_000, "t")]
    assert mix_sources(spark.createDataFrame(odd, schema)).count() > 0
    assert mixed_documents(spark.createDataFrame(odd, schema)).count() > 0
    assert mix_sources(spark.createDataFrame([], schema)).count() == 0
    assert mixed_documents(spark.createDataFrame([], schema)).count() == 0


def test_documents_keep_columns_of_any_name(spark):
    docs = spark.createDataFrame([(n, "ab"[n > 5], "word " * 50, n, "r", "i") for n in range(60)], "doc_id long, source string, text string, col long, row string, id string")
    found = mixed_documents(docs)
    assert found.columns == docs.columns and {r.col for r in found.collect()} <= set(range(60))
    reads = {r.doc_id: r.n for r in mix_sources(docs).groupBy("doc_id").count().withColumnRenamed("count", "n").collect()}
    assert {r.doc_id: r.n for r in found.groupBy("doc_id").count().withColumnRenamed("count", "n").collect()} == reads
