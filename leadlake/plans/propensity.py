"""Conversion propensity: how likely a lead is to become a current member.

A logistic regression (Spark ML, trained on the executors) learns from leads created
before a cut-off and scores every lead. Features are what is known about a lead without
its membership: the source, whether it took a trial class and how soon after creation,
its relevance flag, its (imputed) age, whether a coach is recorded and its creation month.
The label is the conversion report's definition of a current member.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from leadlake.config import FLAG_SET, YES
from leadlake.operators.checkpoint import stored
from leadlake.plans.leads import lead_table
from leadlake.plans.reports import is_current_member
from leadlake.sources.tables import read_report_tables

#: Sources are hashed to a vector of this length, however many there are.
SOURCE_FEATURES = 1 << 12
TRAIN_BEFORE = dt.date(2025, 7, 1)
#: The lead columns that the features and the label are made from.
FEATURE_COLUMNS = ("phone_key", "created_at", "source", "age", "trial_date", "coaches", "membership", "relevant", "did_trial",
                   "has_membership")
NUMERIC_FEATURES = ("took_trial", "is_relevant", "age_value", "age_missing", "has_coach", "days_to_trial",
                    "no_trial_gap", "created_month")


def lead_features(leads: DataFrame) -> DataFrame:
    """One row per lead: the model features and the label."""
    gap = F.datediff("trial_date", "created_at")
    return leads.select(
        "phone_key", "created_at", "source",
        (F.col("did_trial") == FLAG_SET).cast("double").alias("took_trial"),
        (F.col("relevant") == YES).cast("double").alias("is_relevant"),
        F.coalesce(F.col("age"), F.lit(0.0)).alias("age_value"),
        F.col("age").isNull().cast("double").alias("age_missing"),
        F.col("coaches").isNotNull().cast("double").alias("has_coach"),
        F.coalesce(gap, F.lit(0)).cast("double").alias("days_to_trial"),
        gap.isNull().cast("double").alias("no_trial_gap"),
        F.coalesce(F.month("created_at"), F.lit(0)).cast("double").alias("created_month"),
        F.coalesce(is_current_member(), F.lit(False)).cast("double").alias("label"),
    )


def propensity_pipeline() -> Pipeline:
    return Pipeline(stages=[
        FeatureHasher(inputCols=["source"], outputCol="source_vector", numFeatures=SOURCE_FEATURES),
        VectorAssembler(inputCols=["source_vector", *NUMERIC_FEATURES], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def score_leads(leads: DataFrame, train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Fit on leads created before ``train_before`` and score every lead.

    Without such leads there is nothing to learn from, and every score is null. The features are
    stored, as training and scoring both read them.
    """
    features = stored(lead_features(leads))
    past = features.where(F.col("created_at") < F.lit(train_before))
    if past.isEmpty():
        scored, score = features, F.lit(None).cast("double")
    else:
        scored, score = propensity_pipeline().fit(past).transform(features), vector_to_array("probability")[1]
    return scored.select(
        "phone_key", score.alias("score"), F.col("label").cast("boolean").alias("member"),
        F.coalesce(F.col("created_at") < F.lit(train_before), F.lit(False)).alias("in_training"),
    )


def conversion_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_leads(lead_table(read_report_tables(spark, tables_dir), columns=FEATURE_COLUMNS))
