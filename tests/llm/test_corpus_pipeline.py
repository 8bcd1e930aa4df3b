"""What each stage of the corpus pipeline leaves, against plain Python over the stage before it."""

from __future__ import annotations

from collections import Counter
from glob import glob

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from leaseflow.llm.queries import tokenizer_path
from leaseflow.llm.simhash_dedup import fingerprint
from leaseflow.storage import shared_dir
from leaseflow.tables import read_table
from tests.conftest import table_folder
from tests.llm.test_simhash_dedup import classes, close_pairs

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def stages(spark):
    """Rows of the documents and of each stage's table, in order."""
    path = table_folder("sf0.01")
    runs = f"{shared_dir(spark).removeprefix('file:')}/corpus-*"
    before = set(glob(runs))
    corpus_pipeline.run(spark, path)
    (folder,) = set(glob(runs)) - before
    tables = [spark.read.parquet(f"{folder}/{number}") for number in range(len(corpus_pipeline.STAGES))]
    return [table.collect() for table in (read_table(spark, path, "documents"), *tables)]


def texts(rows):
    return {row.doc_id: row.text or "" for row in rows}


def test_toxic_documents_go_and_clean_ones_stay(spark):
    path = table_folder("sf0.1")
    documents = read_table(spark, path, "documents")
    civil = texts(corpus_pipeline.keep_civil(spark, documents, path).collect())
    labels = read_table(spark, path, "labels").join(documents, "doc_id", "left_semi").where("toxic is not null").collect()
    right = sum((row.doc_id not in civil) == bool(row.toxic) for row in labels)
    assert right > 0.96 * len(labels)
    assert civil.items() <= texts(documents.collect()).items()


def test_few_examples_cost_no_clean_document(spark, stages):
    documents, civil = map(texts, stages[:2])
    clean = read_table(spark, table_folder("sf0.01"), "labels").where("toxic = 0").collect()
    lost = [row.doc_id for row in clean if row.doc_id in documents and row.doc_id not in civil]
    assert len(lost) <= 0.01 * len(clean) and len(civil) < len(stages[0])


def test_largest_id_of_equal_texts_stays(stages):
    civil, distinct = map(texts, stages[1:3])
    kept = {}
    for doc_id in sorted(civil):
        kept[civil[doc_id].translate(LOWER)] = doc_id
    assert distinct == {doc_id: civil[doc_id] for doc_id in kept.values()}


def test_one_document_of_each_near_duplicate_class_stays(stages):
    distinct, apart = map(texts, stages[2:4])
    prints = {doc_id: fingerprint(text.encode()) for doc_id, text in distinct.items()}
    named = classes(set(prints.values()), close_pairs(sorted(set(prints.values())), 2))
    smallest = {}
    for doc_id in sorted(prints):
        smallest.setdefault(named[prints[doc_id]], doc_id)
    assert set(apart) == set(smallest.values())


def test_every_token_of_the_mix_is_packed_once(stages):
    apart, mixed, pieces = texts(stages[3]), stages[4], stages[5]
    assert texts(mixed).items() <= apart.items()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected, packed = Counter(), Counter()
    for row in mixed:
        expected[row.doc_id] += len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) + 1
    for piece in pieces:
        packed[piece.doc_id] += piece.length
    assert packed == expected
