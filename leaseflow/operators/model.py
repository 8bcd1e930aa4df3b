"""A late-payment model: predict ``is_late`` of a payment from its agreement and borrower.

Features are built once per agreement (codes normalised, term length,
payment size, borrower segment and country). Every payment of an agreement
shares its features, so the training set is one weighted row per agreement
and label: the log-likelihood over all training payments equals the weighted
one over these rows, without sampling a single payment. Training is Spark ML
logistic regression, tree-aggregated across the cluster. Payments are held
out for evaluation by a hash of ``payment_id``, so the split does not depend on
partitioning. Scores are computed per agreement and joined to every payment,
splitting off hot agreements so no task receives a hot agreement's payments alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaseflow.functions.text import trim_whitespace
from leaseflow.operators.skew import join_splitting_hot_keys

CATEGORICAL = ("asset_type", "currency", "status", "segment", "country")
NUMERIC = ("log_payment", "term_years")
HOLD_OUT_BUCKETS = 5


def agreement_features(agreements: DataFrame, borrowers: DataFrame) -> DataFrame:
    """One row of model features per agreement."""
    customers = borrowers.select(
        "customer_id",
        F.upper(trim_whitespace("segment")).alias("segment"),
        F.upper(trim_whitespace("country")).alias("country"),
    )
    payment = F.col("monthly_payment").cast(T.DoubleType())
    base = agreements.select(
        "agreement_id",
        "customer_id",
        F.upper(trim_whitespace("asset_type")).alias("asset_type"),
        F.upper(trim_whitespace("currency")).alias("currency"),
        F.lower(trim_whitespace("status")).alias("status"),
        F.when(payment > 0, F.log1p(payment)).otherwise(F.lit(0.0)).alias("log_payment"),
        F.coalesce(F.datediff("end_date", "start_date") / F.lit(365.25), F.lit(0.0)).alias("term_years"),
    )
    joined = join_splitting_hot_keys(base, customers, "customer_id", "left")
    return joined.select("agreement_id", *CATEGORICAL, *NUMERIC)


def hold_out(payments: DataFrame) -> DataFrame:
    """Payments with a deterministic ``held_out`` flag (about one in ``HOLD_OUT_BUCKETS``)."""
    bucket = F.pmod(F.xxhash64(F.col("payment_id")), F.lit(HOLD_OUT_BUCKETS))
    return payments.withColumn("held_out", bucket == 0)


def training_rows(payments: DataFrame, features: DataFrame) -> DataFrame:
    """One row per agreement and label over payments not held out, weighted by payment count.

    The grouping combines per task before its shuffle, so a hot agreement costs
    one row per task; the join then sees one or two rows per agreement.
    """
    counts = (
        hold_out(payments)
        .where(~F.col("held_out") & F.col("is_late").isNotNull())
        .groupBy("agreement_id", "is_late")
        .agg(F.count(F.lit(1)).cast(T.DoubleType()).alias("weight"))
    )
    return counts.join(features, "agreement_id").withColumn(
        "label", F.col("is_late").cast(T.DoubleType())
    )


def late_payment_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL),
        outputCols=[f"{c}_index" for c in CATEGORICAL],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_index" for c in CATEGORICAL],
        outputCols=[f"{c}_vector" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_vector" for c in CATEGORICAL] + list(NUMERIC), outputCol="features"
    )
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.001
    )
    return Pipeline(stages=[indexer, encoder, assembler, model])


def fit_late_payment_model(training: DataFrame) -> PipelineModel:
    """Train on weighted per-agreement rows."""
    return late_payment_pipeline().fit(training)


def agreement_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``(agreement_id, late_probability)`` for every agreement."""
    return model.transform(features).select(
        "agreement_id", vector_to_array("probability")[1].alias("late_probability")
    )


def score_payments(payments: DataFrame, scores: DataFrame) -> DataFrame:
    """``(payment_id, agreement_id, is_late, held_out, late_probability)`` for every payment
    of a known agreement."""
    flagged = hold_out(payments.select("payment_id", "agreement_id", "is_late"))
    return join_splitting_hot_keys(flagged, scores, "agreement_id").select(
        "payment_id", "agreement_id", "is_late", "held_out", "late_probability"
    )


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on held-out labelled payments."""
    test = scored.where(F.col("held_out") & F.col("is_late").isNotNull()).select(
        F.col("late_probability").alias("rawPrediction"), F.col("is_late").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(test)
