"""CSV text with quoted line breaks, from strings and from large files that several tasks read."""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from itertools import count, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CsvError = csv.Error
_ROWS_AT_ONCE = 5_000
_LONE_RETURN = re.compile("\r(?!\n)")


def read_csv_text(text: str) -> Iterator[tuple[int, list[str]]]:
    """The records of CSV text, each with the number of its last line; empty lines are skipped.

    Records end with LF or CRLF. A carriage return anywhere else belongs to its value, so
    it is swapped for a character that the text lacks while the text is parsed. An
    unclosed quote raises ``CsvError``.
    """
    csv.field_size_limit((1 << 31) - 1)
    stand_in = None
    if _LONE_RETURN.search(text):
        stand_in = next(char for char in map(chr, count(0xE000)) if char not in text)
        text = _LONE_RETURN.sub(stand_in, text)
    records = csv.reader(io.StringIO(text, newline=""), strict=True)
    for record in records:
        if record:
            yield records.line_num, [value.replace(stand_in, "\r") for value in record] if stand_in else record


def split_parts(lines: Iterator[str], opened: bool) -> Iterator[tuple[str, str]]:
    """The parts of a file's split: a ``head`` that ends an earlier record, whole ``record`` texts, and an unfinished ``tail``.

    ``opened`` tells whether the split starts inside a quoted field. A split without any
    record's end is one head.
    """
    kind, part, quoted = "head" if opened else "record", [], opened
    for line in lines:
        part.append(line)
        quoted ^= line.count('"') % 2 == 1
        if not quoted:
            yield kind, "\n".join(part)
            kind, part = "record", []
    if part:
        yield ("head" if kind == "head" else "tail"), "\n".join(part)


def _record_values(text: str) -> list[str | None] | None:
    """Values of one record's text, empty ones as null; nothing for an empty line."""
    for _, record in read_csv_text(text.removesuffix("\r")):
        return [value or None for value in record]
    return None


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of CSV files as ``values``, an array of text, with its ``file``.

    Large files are read by several tasks, although quoted fields may hold line breaks. A
    first pass counts the quotes of each split. Added up in file order, they tell which
    splits start inside a quoted field, so every task finds its first whole record.
    Records that lie across a border are put together from their parts afterwards.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file").orderBy("start")
    so_far = F.sum("quotes").over(in_file)
    splits = (
        lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
        .select("file", "start", ((so_far - F.col("quotes")) % 2 == 1).alias("opened"), (so_far % 2 == 1).alias("left_open"))
        .where("opened or left_open").checkpoint()
    )
    # One short row for each split that cuts a record: far fewer than there are splits.
    known = lines.join(F.broadcast(splits), ["file", "start"], "left").select(
        "file", "start", F.coalesce("opened", F.lit(False)), "value", F.coalesce(F.col("opened") | F.col("left_open"), F.lit(False)).alias("cut")
    )

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, str, str]]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (file, start, opened), split in groupby(rows, key=lambda row: row[:3]):
            texts = (row[3] for row in split)
            if start == 0:
                texts = (text.removeprefix("\ufeff") if first == 0 else text for first, text in enumerate(texts))
            for kind, text in split_parts(texts, opened):
                yield file, start, kind, text

    def batches_of(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        found = []
        for row in rows:
            found.append(row)
            if len(found) == _ROWS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    values = pa.schema({"file": pa.string(), "values": pa.list_(pa.string())})
    pieces = pa.schema({"file": pa.string(), "start": pa.int64(), "kind": pa.string(), "text": pa.string()})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((file, _record_values(text)) for file, _, kind, text in parts(batches) if kind == "record")
        return batches_of((row for row in found if row[1]), values)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of((row for row in parts(batches) if row[2] != "record"), pieces)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        return batches_of(((file, _record_values(text)) for file, text in rows), values)

    records = known.drop("cut").mapInArrow(whole, "file string, values array<string>")
    if splits.isEmpty():
        return records
    fragments = known.where("cut").drop("cut").mapInArrow(cut, "file string, start long, kind string, text string")
    # In each file, a tail starts a record that the heads of the next splits go on with.
    number = F.sum((F.col("kind") == "tail").cast("int")).over(in_file.rangeBetween(Window.unboundedPreceding, -1))
    own = F.coalesce(number, F.lit(0)) + (F.col("kind") == "tail").cast("int")
    ordered = F.sort_array(F.collect_list(F.struct("start", "text")))
    texts = fragments.withColumn("record", own).groupBy("file", "record").agg(F.array_join(F.transform(ordered, lambda p: p["text"]), "\n").alias("text"))
    return records.unionByName(texts.select("file", "text").mapInArrow(joined, "file string, values array<string>"))
