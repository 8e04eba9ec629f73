"""Jobs that train a model on the archived events and generate predictions."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmart.enrichment.views import filter_valid_views
from viewmart.models import forecast, propensity, recommendations, segments
from viewmart.sources import tables

# Models train on data before this date; the remaining days are held out for evaluation.
CUTOFF = datetime.date(2024, 3, 11)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products for each device."""
    return recommendations.generate_recommendations(
        filter_valid_views(tables.events(spark, data_dir)), cutoff
    )


def cart_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Predict each holdout session's add-to-cart probability as of the session start."""
    events = tables.events(spark, data_dir)
    return propensity.score_sessions(filter_valid_views(events), cutoff)


def forecast_hourly_views(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Forecast each store's hourly views for the next week."""
    return forecast.build_hourly_forecast(
        filter_valid_views(tables.events(spark, data_dir)), cutoff
    )


def segment_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to one of five segments by browsing volume and frequency."""
    return segments.segment(
        segments.device_activity(filter_valid_views(tables.events(spark, data_dir)))
    )
