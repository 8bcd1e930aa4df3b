"""Web archives in Zstandard-compressed WARC files.

An archive begins with a skippable frame that holds the compression dictionary; every
record after it is a frame of its own, so records can be decoded one by one. Pages with
equal content are stored once, the others refer to that record.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.operators.skew import join_splitting_hot_keys

#: The dictionary is trained on at most so many pages, each of at most so many bytes.
SAMPLE_PAGES, SAMPLE_BYTES = 300, 1 << 15
DICTIONARY_BYTES = 1 << 16
#: Groups of equal pages of so many or fewer are broadcast; more are joined by a shuffle.
MAX_BROADCAST_GROUPS = 200_000

_DICTIONARY_FRAME = 0x184D2A5D
_SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: Spark ends each line of a text file with this: a skippable frame without content.
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
_FRAME_HEADER_MAX = 18
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANDATORY = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
#: Decoded records are handed to Spark once they hold so many bytes.
_BATCH_BYTES = 1 << 24

_FIELDS = {
    "archive": pa.string(), "position": pa.int64(), "record_type": pa.string(), "record_id": pa.string(), "url": pa.string(),
    "refers_to": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "problem": pa.string(), "payload": pa.binary(),
}


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(record_id: str, url: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A record of an HTTP response, or of a revisit to an equal one, which leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or record_id, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _headers(lines: bytes) -> dict[str, str]:
    found = {}
    for line in lines.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header without a colon: {line[:80]!r}")
        found[name.strip().lower()] = value.strip()
    return found


def _length(headers: dict[str, str]) -> int:
    value = headers.get("content-length", "")
    if not (value.isascii() and value.isdigit()):
        raise ValueError(f"Content-Length is not a number: {value[:80]!r}")
    return int(value)


def read_record(data: bytes) -> dict:
    """The fields of one record; ``ValueError`` says what is wrong with a damaged one."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not version.startswith(b"WARC/1.") or not blank:
        raise ValueError("no WARC header")
    headers = _headers(lines)
    missing = [name for name in _MANDATORY if not headers.get(name.lower())]
    if missing:
        raise ValueError(f"missing {', '.join(missing)}")
    length = _length(headers)
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"Content-Length is {length}, but {max(len(rest) - 4, 0)} bytes follow the header")
    block, kind = rest[:length], headers["warc-type"]
    size, digest, payload = length, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, block
    if headers.get("content-type", "").startswith("application/http"):
        http, blank, payload = block.partition(b"\r\n\r\n")
        if not blank:
            raise ValueError("HTTP header without an end")
        fields = _headers(http.partition(b"\r\n")[2]) if b"\r\n" in http else {}
        size = _length(fields) if "content-length" in fields else len(payload)
        if kind == "response" and size != len(payload):
            raise ValueError(f"the page has {len(payload)} bytes instead of {size}")
    if kind != "revisit" and digest and digest != payload_digest(payload):
        raise ValueError("the payload does not match its digest")
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    return {
        "record_type": kind, "record_id": bare("warc-record-id"), "url": headers.get("warc-target-uri"), "refers_to": bare("warc-refers-to"),
        "payload_bytes": size, "payload_digest": digest, "payload": None if kind == "revisit" else payload,
    }


def _frame_end(data: memoryview, start: int) -> int:
    """Where the frame at ``start`` ends, told by the sizes of its blocks."""
    magic = int.from_bytes(data[start : start + 4], "little")
    if magic in _SKIPPABLE_FRAMES:
        end = start + 8 + int.from_bytes(data[start + 4 : start + 8], "little")
    else:
        header = bytes(data[start : start + _FRAME_HEADER_MAX])
        end, last = start + zstandard.frame_header_size(header), False
        while not last:
            if end + 3 > len(data):
                raise ValueError("a frame is cut off")
            block = int.from_bytes(data[end : end + 3], "little")
            last, repeated = bool(block & 1), block >> 1 & 3 == 1
            end += 3 + (1 if repeated else block >> 3)
        end += 4 * zstandard.get_frame_parameters(header).has_checksum
    if end > len(data):
        raise ValueError("a frame is cut off")
    return end


def _dictionary(frame: bytes) -> zstandard.ZstdCompressionDict:
    """The dictionary in a skippable frame, which may be compressed itself."""
    content = frame[8:]
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_archive(content: bytes) -> Iterator[dict]:
    """Every record of an archive with its ``position`` in bytes; damaged ones have a ``problem``.

    Damage inside a record leaves the others readable. Where even the end of a frame
    cannot be told, the last row says so.
    """
    data, start, decoder = memoryview(content), 0, zstandard.ZstdDecompressor()
    while start < len(data):
        try:
            end = _frame_end(data, start)
        except (ValueError, zstandard.ZstdError) as error:
            yield {"position": start, "problem": f"unreadable from here: {error}"}
            return
        magic = int.from_bytes(data[start : start + 4], "little")
        try:
            if magic == _DICTIONARY_FRAME and start == 0:
                decoder = zstandard.ZstdDecompressor(dict_data=_dictionary(bytes(data[:end])))
            elif magic not in _SKIPPABLE_FRAMES:
                yield {"position": start, **read_record(decoder.decompressobj().decompress(data[start:end]))}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"position": start, "problem": str(error)}
        start = end


def train_dictionary(pages: DataFrame, html_col: str = "html") -> bytes:
    """A compression dictionary for ``pages``; empty if they are too few or too short to train one.

    It only makes archives smaller, so the first pages that Spark finds will do.
    """
    short = pages.where(F.octet_length(html_col).between(1, SAMPLE_BYTES)).select(html_col)
    samples = [write_record(f"urn:record:{n}", None, "", row[0].encode()) for n, row in enumerate(short.take(SAMPLE_PAGES))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (ValueError, zstandard.ZstdError):
        return b""


def _with_equal_page(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``id, url, html`` rows with ``keep``, the greatest id among pages of equal html if there are several."""
    digest = F.when(F.octet_length("html") >= min_bytes, F.sha1("html"))
    rows = pages.withColumn("digest", digest)
    groups = rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("keep"), F.count("*").alias("pages"))
    repeated = groups.where("pages > 1").select("digest", "keep", F.lit(True).alias("repeated")).checkpoint()
    if repeated.count() <= MAX_BROADCAST_GROUPS:
        return rows.join(F.broadcast(repeated), "digest", "left")
    return join_splitting_hot_keys(rows, repeated, "digest", "left")


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_revisit_bytes: int = 0
) -> None:
    """Write a record per page to new archives in the folder ``path``, one per task.

    The record of ``id_col`` n is named ``urn:record:n``. Of pages with equal html of at
    least ``min_revisit_bytes`` bytes the one with the greatest id is stored, the others
    revisit it; repeated rows with that id are all stored. Null html counts as empty, a
    missing id is the least and gives an empty name. Spark commits the files, so lost
    tasks leave nothing behind. An empty table gives archives without records.
    """
    dictionary = train_dictionary(pages, html_col)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        as_batch = lambda found: pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["frame"])
        if dictionary:
            yield as_batch([_DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary])
        name = lambda key: f"urn:record:{quote(key or '')}"
        for batch in batches:
            found, size = [], 0
            for key, url, html, revisits, keep in zip(*batch.columns):
                refers_to = name(keep.as_py()) if revisits.as_py() else None
                record = write_record(name(key.as_py()), url.as_py(), date, html.as_py(), refers_to)
                found.append(writer.compress(record))
                size += len(found[-1])
                if size >= _BATCH_BYTES:
                    yield as_batch(found)
                    found, size = [], 0
            if found:
                yield as_batch(found)

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    revisits = F.coalesce("repeated", F.lit(False)) & ~F.col("id").eqNullSafe(F.col("keep"))
    records = _with_equal_page(rows, min_revisit_bytes).select(
        F.col("id").cast("string"), "url", F.col("html").cast("binary"), revisits, F.col("keep").cast("string")
    )
    as_text = records.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    as_text.write.option("lineSep", _EMPTY_FRAME).option("maxRecordsPerFile", 0).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of all archives in ``path``, with the ``payload`` if asked for.

    ``problem`` is null for sound records; damaged ones have no other fields than
    ``archive`` and ``position``. A revisit has the length and digest of the payload it
    refers to, but not the payload itself. An archive is read by one task and may have
    up to 2 GB.
    """
    fields = {name: kind for name, kind in _FIELDS.items() if with_payload or name != "payload"}
    schema = pa.schema(fields.items())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                found, size = [], 0
                for record in read_archive(content.as_py()):
                    found.append({"archive": path.as_py(), **record})
                    size += 200 + (with_payload and len(record.get("payload") or b""))
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    as_spark = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, ", ".join(f"{name} {as_spark[kind]}" for name, kind in fields.items()))
