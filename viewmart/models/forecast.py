"""Forecast hourly views for each store.

The forecast is the product of the store's daily level, a global weekday factor and the store's
hourly share. Each store's hourly profile is shrunk towards the global profile, so small stores
rely mostly on the prior and large stores on their own data. The model uses only counts per store
and hour, so its input size is independent of traffic volume.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, sequence

from viewmart.analytics.traffic import count_hourly_store_views
from viewmart.storage.scratch import materialize

# View count at which a store's hourly profile has the same weight as the global profile.
PATTERN_PRIOR_VIEWS = 3_000
# Pseudo-count added to each weekday's views to shrink its factor towards one.
WEEKDAY_PRIOR_VIEWS = 200
# Age at which a training day's recency weight falls to one half. Weights never reach zero.
HALF_WEIGHT_DAYS = 56


def build_hourly_forecast(
    views: DataFrame, cutoff: datetime.date, days: int = 7
) -> DataFrame:
    """Return the hourly ``forecast`` and actual ``views`` for ``days`` days from ``cutoff``.

    Covers every store with a view before ``cutoff``. The model is fitted on all views before
    ``cutoff``; later views are used only as actuals.
    """
    hourly_counts = materialize(count_hourly_store_views(views))
    age_days = datediff(lit(cutoff), "event_date")
    history = (
        hourly_counts.where(age_days > 0)
        .withColumn("weight", 1 / (1 + (age_days / HALF_WEIGHT_DAYS) ** 2))
        .withColumn("views", col("views") * col("weight"))
    )
    weekday_factor, effective_days = _fit_weekday_seasonality(history)

    store_hourly_views = history.groupBy("store_id", "hour").agg(
        F.sum("views").alias("own")
    )
    store_total = F.sum("own").over(Window.partitionBy("store_id"))
    smoothed_views = col("own") + PATTERN_PRIOR_VIEWS * _fit_hourly_shares(history)
    hour_share = smoothed_views / (store_total + PATTERN_PRIOR_VIEWS)
    forecast_dates = [cutoff + datetime.timedelta(day) for day in range(days)]
    return (
        history.select("store_id")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .join(store_hourly_views, ["store_id", "hour"], "left")
        .fillna(0, "own")
        .withColumn("usual", store_total / effective_days * hour_share)
        .withColumn("event_date", explode(lit(forecast_dates)))
        .join(hourly_counts, ["store_id", "event_date", "hour"], "left")
        .fillna(0, "views")
        .withColumn("forecast", col("usual") * weekday_factor)
        .select("store_id", "event_date", "hour", "views", "forecast")
    )


def _fit_weekday_seasonality(history: DataFrame) -> tuple[Column, float]:
    """Return the weekday factor for ``event_date`` and the effective number of training days."""
    daily_views = history.groupBy("event_date", "weight").agg(
        F.sum("views").alias("views")
    )
    views, days = [0.0] * 7, [0.0] * 7
    for weekday, *sums in (
        daily_views.groupBy(F.weekday("event_date")).sum("views", "weight").collect()
    ):
        views[weekday], days[weekday] = sums
    daily_mean = sum(views) / (sum(days) or 1.0)
    factors = [
        (observed + WEEKDAY_PRIOR_VIEWS) / (daily_mean * weight + WEEKDAY_PRIOR_VIEWS)
        for observed, weight in zip(views, days, strict=True)
    ]
    effective_days = (
        sum(factor * weight for factor, weight in zip(factors, days, strict=True))
        or 1.0
    )
    return lit(factors)[F.weekday("event_date")], effective_days


def _fit_hourly_shares(history: DataFrame) -> Column:
    """Return the share of views across all stores that falls in each row's ``hour``."""
    views_by_hour = dict(history.groupBy("hour").sum("views").collect())
    total = sum(views_by_hour.values()) or 1.0
    return lit([views_by_hour.get(hour, 0.0) / total for hour in range(24)])[
        col("hour")
    ]
