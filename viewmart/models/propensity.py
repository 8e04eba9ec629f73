"""Predict add-to-cart propensity from features available in a session's first second."""

import datetime
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    struct,
    to_date,
    trim,
    when,
)

from viewmart.analytics.visits import summarize_sessions
from viewmart.functions.times import from_wall_clock_seconds
from viewmart.functions.urls import real_host
from viewmart.storage.scratch import materialize

# Feature hashing keeps the model size independent of store and referrer cardinality.
NUM_HASHED_FEATURES = 2**14
# Precision of the prior on each weight (L2 penalty). Shrinks rare categories towards the mean.
PRIOR_PRECISION = 4.0

_MAX_ITERATIONS = 1_000


def entry_features() -> dict[str, Column]:
    """Return the categorical features available at session start."""
    user_agent = lower("user_agent")

    def user_agent_contains_any(*keywords: str) -> Column:
        return reduce(or_, (user_agent.contains(keyword) for keyword in keywords))

    device_kind = (
        when(user_agent_contains_any("bot", "crawl", "spider", "headless"), "robot")
        .when(user_agent_contains_any("mobile", "android"), "handheld")
        .otherwise("desktop")
    )
    return {
        "signed_in": coalesce(trim("email_address") != "", lit(False)).cast("string"),
        "device_kind": device_kind,
        "recommendations": lower("show_recommendation"),
        "store": col("store_id").cast("string"),
        "source": coalesce(real_host("referrer_url"), lit("")),
    }


def score_sessions(views: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on sessions that start before ``cutoff`` and predict a ``probability`` for the rest."""
    features = entry_features()
    feature_struct = struct(*(value.alias(name) for name, value in features.items()))
    sessions = materialize(
        summarize_sessions(views, feature_struct).select(
            "device_id",
            from_wall_clock_seconds(col("first")).alias("session_start"),
            "carted",
            "entry.*",
        )
    )
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=[*features], outputCol="features"
    )
    labeled_df = hasher.transform(sessions).withColumn(
        "label", col("carted").cast("double")
    )
    is_training = to_date("session_start") < cutoff
    return _with_probability(
        labeled_df.where(is_training), labeled_df.where(~is_training)
    ).select("device_id", "session_start", "carted", "probability")


def _with_probability(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    num_sessions, num_positives = training_df.agg(
        count("*"), count_if("carted")
    ).first()
    if num_positives in (0, num_sessions):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "probability", lit((num_positives + 1) / (num_sessions + 2))
        )
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / num_sessions,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(training_df)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError("the cart model did not converge")
    return model.transform(scoring_df).withColumn(
        "probability", vector_to_array("probability")[1]
    )
