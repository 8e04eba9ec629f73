"""Select views (events with a valid local time) and enrich them with reporting dimensions.

All event types count as views, and duplicates are not removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    hour,
    lit,
    nullif,
    sort_array,
    struct,
    to_date,
    to_json,
)

from viewmart.enrichment.agents import AgentLabeller
from viewmart.functions.times import to_wall_clock_seconds, parse_local_time
from viewmart.functions.urls import url_domain, url_host
from viewmart.operators.execution import with_column_evaluated_once
from viewmart.operators.joins import lookup_join
from viewmart.schema import EVENT_FIELDS


def with_event_time(events: DataFrame) -> DataFrame:
    """Add ``event_time``, ``event_date`` and ``hour``, all null if ``local_time`` is invalid."""
    parsed = with_column_evaluated_once(
        events, "event_time", parse_local_time(col("local_time"))
    )
    return parsed.withColumns(
        {"event_date": to_date("event_time"), "hour": hour("event_time")}
    )


def filter_valid_views(events: DataFrame) -> DataFrame:
    """Return events with a valid local time, adding the columns from ``with_event_time``."""
    return with_event_time(events).where(col("event_time").isNotNull())


def get_invalid_time_events(events: DataFrame) -> DataFrame:
    """Return the events dropped by ``filter_valid_views`` as JSON for correction and replay."""
    return events.where(parse_local_time(col("local_time")).isNull()).select(
        to_json(struct(*EVENT_FIELDS)).alias("event"),
        lit("bad_local_time").alias("reason"),
    )


def device_id_or_null() -> Column:
    """Return ``device_id`` with empty strings converted to null."""
    return nullif(col("device_id"), lit(""))


def filter_known_devices(events: DataFrame) -> DataFrame:
    """Return events whose ``device_id`` is neither null nor empty."""
    return events.where(col("device_id") != "")


def build_device_timeline(views: DataFrame) -> DataFrame:
    """Return views from known devices, with their wall-clock time as an integer ``second``."""
    return filter_known_devices(views).withColumn(
        "second", to_wall_clock_seconds(col("event_time"))
    )


def with_page_domain(events: DataFrame) -> DataFrame:
    """Add ``page_host`` and the top-level ``domain`` from ``current_url``."""
    return events.withColumns(
        {"page_host": url_host("current_url"), "domain": url_domain("current_url")}
    )


def with_referrer_host(events: DataFrame) -> DataFrame:
    """Add ``referrer_host`` from ``referrer_url``."""
    return events.withColumn("referrer_host", url_host("referrer_url"))


def with_hosts(events: DataFrame) -> DataFrame:
    """Add ``page_host``, ``domain``, ``referrer_host`` and ``same_site`` (true if hosts match)."""
    referrer = col("referrer_host")
    same_site = coalesce((referrer != "") & (referrer == col("page_host")), lit(False))
    return with_referrer_host(with_page_domain(events)).withColumn(
        "same_site", same_site
    )


def with_country(df: DataFrame, countries: DataFrame, how: str = "left") -> DataFrame:
    """Look up ``country_name`` by ``domain``. Shared domains fan out to one row per country."""
    return lookup_join(df, countries, ["domain"], how)


def build_enriched_views(
    events: DataFrame, countries: DataFrame, labeller: AgentLabeller
) -> DataFrame:
    """Return one row per view with all its dimensions, excluding address, email and device.

    Countries that share a domain are concatenated into one column to avoid join fan-out.
    """
    country_lookup = countries.groupBy("domain").agg(
        array_join(sort_array(collect_set("country_name")), "|").alias("country_names")
    )
    labelled = labeller.label(with_hosts(filter_valid_views(events)))
    leading_cols = [
        "id",
        "event_time",
        "event_date",
        "hour",
        "product_id",
        "store_id",
        "domain",
    ]
    trailing_cols = ["referrer_host", "browser", "os"]
    return lookup_join(
        labelled.select(*leading_cols, *trailing_cols), country_lookup, ["domain"]
    ).select(*leading_cols, "country_names", *trailing_cols)
