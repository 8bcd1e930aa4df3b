"""Toxic documents and their offending sentences, by multiple-instance learning.

Labels say only whether a whole document is toxic. Each sentence gets a logistic score
from its words and word beginnings; a document is toxic if at least one sentence is, so
its score is the noisy-or of theirs. Training that score on document labels teaches the
sentence scores, which then point out the sentences at fault.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Training takes at most this many labelled documents, of any length.
TRAIN_DOCS = 8_000
#: A feature gets a weight if it is in so many toxic documents, and so many standard deviations above chance.
MIN_TOXIC, MIN_DEVIATIONS = 3, 5.0
_MARKS = b".,;:!?\"()[]{}<>"
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + _MARKS, b"abcdefghijklmnopqrstuvwxyz" + b" " * len(_MARKS))


def _words(text: str) -> set[bytes]:
    return set(text.encode("utf-8", "replace").translate(_PLAIN).split())


def _beginnings(words: set[bytes]) -> set[bytes]:
    longer = {w[:5] for w in words}
    return longer | {w[:4] for w in longer}


def text_features(text: str) -> set[bytes]:
    """The distinct words of a text, and their first four and five bytes marked with ``*``."""
    words = _words(text)
    return words | {b + b"*" for b in _beginnings(words)}


def _finder(features: set[bytes]) -> Callable[[str], set[bytes]]:
    """``text_features``, but only those among ``features``; fast where these are few."""
    begun = {f[:-1] for f in features if f.endswith(b"*")}

    def find(text: str) -> set[bytes]:
        words = _words(text)
        return words & features | {b + b"*" for b in _beginnings(words) & begun}

    return find


def _sentences(text: str) -> list[str]:
    """The parts between full stops, question and exclamation marks and line ends."""
    return text.replace(".", "\n").replace("!", "\n").replace("?", "\n").split("\n")


@dataclass
class SentenceModel:
    """Weights of the features that tell toxic texts, and the bias of a sentence."""

    weights: dict[bytes, float]
    bias: float

    def scorer(self, threshold: float) -> Callable[[str], tuple[float, list[tuple[int, int, float]]]]:
        """A function from a text to its score and its sentences that reach ``threshold``.

        Sentences are given as start, end and score. One without a feature that has a weight
        scores zero, so that harmless texts of any length do.
        """
        find = _finder(self.weights.keys())

        def judge(odds: float) -> tuple[float, float]:
            """Minus the logarithm of the chance that a sentence is harmless, and that it is toxic."""
            odds = min(max(odds, -30.0), 30.0)
            return math.log1p(math.exp(odds)), 1 / (1 + math.exp(-odds))

        def score(text: str) -> tuple[float, list[tuple[int, int, float]]]:
            suspect = bool(find(text))
            clean, start, at_fault = 0.0, 0, []
            for sentence in _sentences(text):
                end = start + len(sentence)
                if sentence and not sentence.isspace():
                    found = find(sentence) if suspect else None
                    harmless, chance = judge(self.bias + sum(self.weights[f] for f in sorted(found))) if found else (0.0, 0.0)
                    clean += harmless
                    if chance >= threshold:
                        at_fault.append((start, end, chance))
                start = end + 1
            return -math.expm1(-clean), at_fault

        return score


def _telling(toxic: dict[bytes, int], seen: dict[bytes, int], share: float) -> list[bytes]:
    """Features found in toxic documents far more often than chance has it, most frequent first.

    ``toxic`` and ``seen`` count the toxic and all documents that have a feature,
    ``share`` is the share of toxic ones.
    """
    spread = math.sqrt(share * (1 - share))
    telling = [f for f, n in toxic.items() if n >= MIN_TOXIC and n - seen[f] * share > MIN_DEVIATIONS * spread * math.sqrt(seen[f])]
    return sorted(telling, key=lambda f: (-toxic[f], f))


def _feature_sets(text: str, find: Callable[[str], set[bytes]], number: dict[bytes, int]) -> Counter[tuple[int, ...]]:
    """The sets of telling features that a text's sentences have, with the number of sentences that have each."""
    found = (find(part) for part in _sentences(text)) if find(text) else ()
    return Counter(tuple(sorted(number[f] for f in features)) for features in found if features)


def _fit_sets(
    names: list[bytes], documents: list[dict[tuple[int, ...], int]], toxic: np.ndarray, epochs: int = 300, rate: float = 0.3, decay: float = 1e-5
) -> SentenceModel:
    """Fit the sentence scores to document labels by gradient ascent with adaptive steps.

    No weight is below zero: harmless words do not excuse a sentence.
    """
    bias, sets = -6.0, [(position, features, times) for position, found in enumerate(documents) for features, times in found.items()]
    if not sets:
        return SentenceModel({}, bias)
    document, times = np.array([s[0] for s in sets]), np.array([s[2] for s in sets], dtype=float)
    feature = np.array([f for _, features, _ in sets for f in features])
    sentence = np.repeat(np.arange(len(sets)), [len(features) for _, features, _ in sets])
    weights, steps, bias_steps = np.zeros(len(names)), np.full(len(names), 1e-8), 1e-8
    for _ in range(epochs):
        odds = np.clip(np.bincount(sentence, weights[feature], len(document)) + bias, -30, 30)
        # Minus the logarithm of the chance that no sentence is toxic.
        clean = np.bincount(document, times * np.logaddexp(0, odds), len(documents))
        # Slope of the log-likelihood in "clean": 1 / (e^clean - 1) for toxic documents, else -1.
        slope = np.where(toxic, 1 / np.expm1(np.clip(clean, 1e-9, 700)), -1.0)
        each = times * slope[document] / (1 + np.exp(-odds))
        gradient = np.bincount(feature, each[sentence], len(names)) - decay * len(documents) * weights
        steps += gradient**2
        weights = np.maximum(0, weights + rate * gradient / np.sqrt(steps))
        bias_gradient = each.sum()
        bias_steps += bias_gradient**2
        bias += rate * bias_gradient / np.sqrt(bias_steps)
    return SentenceModel({f: float(w) for f, w in zip(names, weights) if w > 0}, float(bias))


def fit(texts: list[str], toxic: np.ndarray) -> SentenceModel:
    """A model of a few texts in memory; repeated texts count once."""
    labels = dict(zip(texts, toxic))
    toxic = np.array(list(labels.values()), dtype=bool)
    if not 0 < toxic.sum() < len(toxic):
        return _fit_sets([], [], toxic)
    counts = [Counter(f for text, label in labels.items() if label or not only for f in text_features(text)) for only in (True, False)]
    names = _telling(*counts, toxic.mean())
    number, find = {f: i for i, f in enumerate(names)}, _finder(set(names))
    return _fit_sets(names, [_feature_sets(text, find, number) for text in labels], toxic)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> SentenceModel:
    """Fit a model to a bounded sample of the documents that ``labels`` calls toxic (1) or not (0).

    The sample is the first ``TRAIN_DOCS`` documents in the order of a hash of their ids,
    leaving out rows with a null id, text or label. Repeated texts count once, as toxic if
    one of them is. Executors read the texts, whatever their length; the Spark driver gets
    only the telling features and the sets of them that sentences have. Without examples
    of both labels the model scores every sentence zero.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("label"))
    # Only ids and labels are shuffled and ranked; texts are read for the chosen ones.
    ids = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"))
    chosen = ids.join(known, "id").withColumn("draw", F.xxhash64("id")).orderBy("draw", "id").limit(TRAIN_DOCS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")
    sample = texts.groupBy(F.xxhash64("text").alias("draw")).agg(F.any_value("text").alias("text"), F.max("label").alias("label")).checkpoint()
    total, bad = sample.agg(F.count("*"), F.count_if("label")).first()
    if not 0 < bad < total:
        return _fit_sets([], [], np.array([]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, seen = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                features = text_features(text)
                seen.update(features)
                toxic.update(features if label else ())
        yield pd.DataFrame({"feature": list(seen), "toxic": [toxic[f] for f in seen], "seen": list(seen.values())})

    share = bad / total
    counts = sample.select("text", "label").mapInPandas(count, "feature binary, toxic long, seen long")
    totals = counts.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    above = F.col("toxic") - F.col("seen") * share > MIN_DEVIATIONS * math.sqrt(share * (1 - share)) * F.sqrt("seen")
    rows = totals.where((F.col("toxic") >= MIN_TOXIC) & above).collect()
    names = _telling({bytes(r.feature): r.toxic for r in rows}, {bytes(r.feature): r.seen for r in rows}, share)
    number = {f: i for i, f in enumerate(names)}

    @F.pandas_udf("array<struct<features: array<int>, times: int>>")
    def sets(texts: pd.Series) -> pd.Series:
        find = _finder(set(number))
        return pd.Series([[{"features": f, "times": n} for f, n in _feature_sets(text, find, number).items()] for text in texts], dtype="object")

    found = sample.select("draw", "label", sets("text").alias("sets")).collect()
    found.sort(key=lambda row: row.draw)
    return _fit_sets(names, [{tuple(s.features): s.times for s in row.sets} for row in found], np.array([row.label for row in found]))


def toxicity(text: Column, model: SentenceModel, sentence_threshold: float = 0.5) -> Column:
    """Score of a whole text and its offending sentences.

    A struct of ``score`` (0 to 1; a text without words, or null, gets 0) and
    ``sentences``, an array of ``start``, ``end`` (code points, end exclusive) and
    ``score`` of each sentence that reaches ``sentence_threshold``, in text order.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)  # one weight per telling feature

    @F.pandas_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = shared.value.scorer(sentence_threshold)
        for texts in batches:
            found = [score(text or "") for text in texts]
            sentences = [[dict(zip(("start", "end", "score"), s)) for s in at_fault] for _, at_fault in found]
            yield pd.DataFrame({"score": [total for total, _ in found], "sentences": sentences})

    return of(text)


def drop_toxic(docs: DataFrame, model: SentenceModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents whose score reaches ``threshold``; columns unchanged."""
    return docs.where(toxicity(F.col(text_col), model)["score"] < threshold)
