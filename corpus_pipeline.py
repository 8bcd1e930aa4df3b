"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the stage before it kept, with their columns; the
last one returns the pieces of the packed sequences. Stages are written out in between,
so a lost executor costs at most the tasks of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from leaseflow.llm.exact_dedup import drop_exact_copies
from leaseflow.llm.mixing import mixed_documents
from leaseflow.llm.packing import pack_documents
from leaseflow.llm.queries import tokenizer_path, toxicity_model
from leaseflow.llm.simhash_dedup import drop_near_copies
from leaseflow.llm.toxicity import drop_toxic
from leaseflow.storage import shared_dir
from leaseflow.tables import read_table


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents, judged by a model of the labelled ones."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents whose texts are equal but for A-Z and a-z."""
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of nearly equal fingerprints."""
    return drop_near_copies(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources and thin out large ones."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", keep_civil),
    ("exact dedup", keep_one_of_equals),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each run writes to a folder of its own."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
