"""Jobs over the stored tables of documents, pages and embeddings.

Each takes a session and the folder of the tables, applies one operator with its usual
settings to the whole table, and returns ids with small digests of the result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaseflow.llm import secret_scan, toxicity
from leaseflow.llm.exact_dedup import exact_copies, folded
from leaseflow.llm.html_content import extract_main_text
from leaseflow.llm.mixing import mix_sources
from leaseflow.llm.packing import pack_documents
from leaseflow.llm.sharding import assign_shards, even_tree, shard_of, with_new_shard, with_slots
from leaseflow.llm.simhash_dedup import near_copies
from leaseflow.llm.token_alignment import align_tokens
from leaseflow.llm.topk_search import top_inner_products
from leaseflow.llm.url_filter import Rule, judge_urls
from leaseflow.llm.warc import read_archives, write_archives
from leaseflow.storage import output_dir
from leaseflow.tables import read_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SHARDS = 16


def tokenizer_path(file: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def embedding_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others.

    Components are scaled to 64ths and rounded down, so that scores are whole numbers.
    """
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = read_table(spark, sf_dir, "embeddings").where(finite).select(
        F.col("vec_id").alias("id"), scaled.alias("vector"), (F.col("vec_id") % 20 == 0).alias("is_query")
    )
    return top_inner_products(vectors).withColumn("score", F.col("score").cast("long"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of secrets by fixed pattern, a digest of their spans, and all spans of every document."""
    found = secret_scan.scan_secrets(read_table(spark, sf_dir, "documents"))
    fixed = secret_scan.KINDS[:3]
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in fixed]
    known = F.filter("spans", lambda s: s["kind"].isin(*fixed))
    return found.select(
        "doc_id", *counts, F.sha2(_joined_spans(known), 256).alias("base_sha256"), _joined_spans(F.col("spans")).alias("spans")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = near_copies(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard once there is one more.

    Shards follow from the document's id and the number of shards alone.
    """
    text = F.coalesce("text", F.lit(""))
    tree = even_tree(SHARDS)
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = with_slots(assign_shards(docs, tree), "shard", "doc_id")
    return placed.withColumn("slot", F.col("slot").cast("long")).withColumn("grown_shard", shard_of(F.col("doc_id"), with_new_shard(tree)))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_path())


def held_out(doc_id: Column) -> Column:
    """One document in five, told by its id alone, whose label no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> toxicity.SentenceModel:
    """A model learned from the labelled ones of ``docs`` that are not held out."""
    learned = docs.where(~held_out(F.col("doc_id")))
    return toxicity.train(learned, read_table(spark, sf_dir, "labels"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending sentences of every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = toxicity.toxicity(F.col("text"), toxicity_model(spark, docs, sf_dir))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
    return scored.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences"
    )


def mixed_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order in which documents are read when no source may repeat more than twice."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one kept of all with an equal text, and a digest of the text."""
    digest = F.sha2(folded(F.col("text")), 256).alias("text_sha256")
    found = exact_copies(read_table(spark, sf_dir, "documents"), carry=[digest])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: type, size and digest of every record."""
    path = output_dir(spark, sf_dir, "archives", uuid.uuid4().hex)
    write_archives(read_table(spark, sf_dir, "pages"), path)
    page_id = lambda name: F.nullif(F.substring_index(name, ":", -1), F.lit("")).cast("long")
    return read_archives(spark, path, with_payload=False).select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page_id("refers_to").alias("refers_to"), "problem"
    )


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary align in every document."""
    paths = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return align_tokens(read_table(spark, sf_dir, "documents"), *paths).withColumnRenamed("groups", "groups_sha256")
