"""Web archives: exact round trips, equal pages, and damaged files."""

from __future__ import annotations

import base64
import hashlib

import zstandard

from leaseflow.llm import queries, warc

PAGES = "page_id long, url string, html string, title string"


def _read(spark, path):
    return {row["record_id"]: row for row in warc.read_archives(spark, path).collect()}


def test_every_page_comes_back_exactly(spark, scratch):
    texts = {n: f"<p>Página {n} \r\n\r\n\0 😀</p>" * n for n in range(1, 200)} | {200: "P*M\x18\0\0\0\0" * 3, 201: "x" * 3_000_000}
    rows = [(n, f"http://host/{n} é\r\n?q=1", text, "t") for n, text in texts.items()]
    warc.write_archives(spark.createDataFrame(rows, PAGES).repartition(3), f"{scratch}/archives")
    found = _read(spark, f"{scratch}/archives")
    assert {key: row["payload"].decode() for key, row in found.items()} == {f"urn:record:{n}": text for n, text in texts.items()}
    assert {row["problem"] for row in found.values()} == {None}
    assert found["urn:record:7"]["url"] == "http://host/7%20%C3%A9%0D%0A?q=1"
    assert len({row["archive"] for row in found.values()}) == 3


def test_equal_pages_revisit_the_one_with_the_greatest_id(spark, scratch):
    rows = [(1, "u", "same", None), (3, "u", "same", None), (2, "v", "same", None), (None, None, "same", None)]
    rows += [(4, "u", None, None), (5, "u", "", None), (6, "u", "other", None), (6, "u", "other", None)]
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/all")
    refers = [(r["record_id"], r["refers_to"], r["payload_bytes"]) for r in warc.read_archives(spark, f"{scratch}/all", False).collect()]
    name = "urn:record:{}".format
    assert sorted(refers, key=str) == sorted([
        (name(1), name(3), 4), (name(2), name(3), 4), (name(3), None, 4), (name(""), name(3), 4),
        (name(4), name(5), 0), (name(5), None, 0), (name(6), None, 5), (name(6), None, 5),
    ], key=str)
    warc.write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/long", min_revisit_bytes=5)
    assert {row["record_type"] for row in _read(spark, f"{scratch}/long").values()} == {"response"}


def test_many_groups_are_joined_by_a_shuffle_with_the_same_result(spark, scratch, monkeypatch):
    pages = spark.createDataFrame([(n, "u", f"text {n % 7 if n % 2 else 0}", None) for n in range(300)], PAGES)
    results = []
    for groups in (warc.MAX_BROADCAST_GROUPS, 0):
        monkeypatch.setattr(warc, "MAX_BROADCAST_GROUPS", groups)
        warc.write_archives(pages, f"{scratch}/{groups}")
        results.append({key: row["refers_to"] for key, row in _read(spark, f"{scratch}/{groups}").items()})
    assert results[0] == results[1] and len(results[0]) == 300


def test_empty_table_and_archives_without_a_dictionary(spark, scratch):
    warc.write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    record = warc.write_record("urn:record:1", "http://a/", "2024-01-01T00:00:00Z", b"page")
    assert [r["payload"] for r in warc.read_archive(zstandard.compress(record) * 2)] == [b"page", b"page"]


def test_dictionary_may_be_compressed():
    samples = [warc.write_record(f"urn:record:{n}", None, "2024", f"<p>page {n * n}</p>".encode() * 3) for n in range(500)]
    known = zstandard.train_dictionary(4096, samples)
    packed = zstandard.compress(known.as_bytes())
    frame = (0x184D2A5D).to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed
    archive = frame + b"".join(zstandard.ZstdCompressor(dict_data=known).compress(s) for s in samples[:3])
    assert [r["record_id"] for r in warc.read_archive(archive)] == [f"urn:record:{n}" for n in range(3)]
    assert all("problem" in r for r in warc.read_archive(archive[len(frame) :]))


def test_damage_is_reported_for_each_record_alone():
    good = warc.write_record("urn:record:1", "http://a/", "2024-01-01T00:00:00Z", b"page")
    short = good.replace(b"page", b"pag")
    wrong = good.replace(b"page", b"sage")
    no_date = good.replace(b"WARC-Date: 2024-01-01T00:00:00Z\r\n", b"")
    frames = [zstandard.compress(r) for r in (short, good, wrong, no_date, b"", good + good)]
    found = list(warc.read_archive(b"".join(frames) + frames[0][:-5]))
    problems = [r.get("problem") for r in found]
    assert "bytes follow the header" in problems[0] and problems[1] is None and "digest" in problems[2]
    assert problems[3] == "missing WARC-Date" and problems[4] == "no WARC header" and "bytes follow" in problems[5]
    assert problems[6].startswith("unreadable from here") and found[6]["position"] == sum(map(len, frames))


def test_query_states_the_whole_payload_of_every_page(spark, scratch):
    html = {1: "<p>é</p>", 2: "", 3: "<p>é</p>", 4: None, 5: "five"}
    spark.createDataFrame([(n, "http://a/", h) for n, h in html.items()], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {row[0]: tuple(row[1:5]) for row in queries.archived_pages(spark, scratch).collect()}
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    refers = {1: 3, 2: 4}
    assert found == {
        n: (len((h or "").encode()), digest(h), "revisit" if n in refers else "response", refers.get(n)) for n, h in html.items()
    }
