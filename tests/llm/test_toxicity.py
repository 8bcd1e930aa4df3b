"""Toxicity learned from document labels, checked on held-out documents and sentences.

The "insults" are made-up words.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from leaseflow.llm.queries import toxicity_scores
from leaseflow.llm.toxicity import drop_toxic, fit, toxicity, train
from leaseflow.tables import read_table
from tests.conftest import table_folder


def sentences(draw, toxic):
    words = [f"w{i}" for i in range(300)]
    parts = [" ".join(draw.choices(words, k=8)) for _ in range(draw.randint(2, 9))]
    at = None
    if toxic:
        at = draw.randrange(len(parts))
        parts[at] += " " + draw.choice(["blargh", "zonkface", "Grubnik!"])
    return ". ".join(parts) + ".", at


def test_scores_and_sentences_of_unseen_documents(spark):
    draw = random.Random(3)
    made = [(i, *sentences(draw, i % 4 == 0), int(i % 4 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, y, "clash") for i, t, _, y in made], "doc_id long, text string, toxic int, score string")
    model = train(docs.where("doc_id < 900"), docs.select("doc_id", "toxic"))
    unseen = docs.where("doc_id >= 900")
    found = {r.doc_id: r.found for r in unseen.select("doc_id", toxicity(F.col("text"), model).alias("found")).collect()}
    right = [(f.score >= 0.5) == (i % 4 == 0) for i, f in found.items()]
    assert np.mean(right) > 0.97
    for i, text, at, toxic in made[900:]:
        if toxic and found[i].score >= 0.5:
            start = sum(len(s) + 1 for s in text.split(".")[:at])
            assert any(s.start == start for s in found[i].sentences)
    kept = drop_toxic(unseen, model)
    assert kept.columns == docs.columns and kept.count() == sum(f.score < 0.5 for f in found.values())


def test_harmless_texts_of_any_length_are_kept():
    draw = random.Random(5)
    made = [(*sentences(draw, i % 4 == 0), i % 4 == 0) for i in range(1200)]
    score = fit([text for text, *_ in made], np.array([toxic for *_, toxic in made])).scorer(0.5)
    book = ". ".join(" ".join(f"w{draw.randrange(300)}" for _ in range(8)) for _ in range(50_000))
    assert score(book)[0] < 0.5 and score(book + ". You blargh")[0] >= 0.5


def test_long_texts_are_learned_from(spark):
    """Every toxic text is as long as a book, and has its made-up insult at the end."""
    draw = random.Random(9)
    filler = ". ".join(" ".join(f"w{draw.randrange(300)}" for _ in range(8)) for _ in range(1500))
    made = [(i, f"{filler} {i}. " + ("You blargh." if i % 3 == 0 else "Goodbye."), int(i % 3 == 0)) for i in range(240)]
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int").repartition(4)
    model = train(docs, docs)
    found = docs.select("toxic", toxicity(F.col("text"), model)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in found)


def test_nothing_to_learn_from_and_odd_texts(spark):
    assert fit([], np.array([], dtype=bool)).weights == fit(["a"], np.array([True])).weights == {}
    docs = spark.createDataFrame([(1, None, None), (None, "", 1), (2, "!?.", 0), (3, "fine " * 300_000, 0)], "doc_id long, text string, toxic int")
    model = train(docs, docs)
    rows = docs.select(toxicity(F.col("text"), model).alias("found")).collect()
    assert [r.found.score for r in rows[:3]] == [0, 0, 0] and rows[3].found.score < 0.5
    assert drop_toxic(docs.limit(0), train(docs.limit(0), docs)).count() == 0


def test_held_out_labels(spark):
    folder = table_folder("sf0.1")
    labels = read_table(spark, folder, "labels").where("toxic is not null")
    scored = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.96
    assert scored[scored["toxic"] == 0]["predicted"].mean() < 0.02
