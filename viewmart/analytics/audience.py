"""Audience analytics: active devices, reach, retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    pmod,
    sequence,
    trim,
    unix_date,
    when,
)

from viewmart.analytics.products import product_rows
from viewmart.enrichment.views import filter_known_devices, device_id_or_null
from viewmart.functions.sketches import estimate_distinct_count, build_sketch
from viewmart.operators.graphs import connected_components
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize


def count_active_devices(views: DataFrame) -> DataFrame:
    """Count daily active, new and returning devices, plus trailing 7-day active devices.

    Each active day counts a device toward the trailing window until its next active day, for at
    most seven days. Aggregating by that span before exploding avoids seven copies per device.
    """
    device_window = Window.partitionBy("device_id").orderBy("event_date")
    days_until_next = datediff(lead("event_date").over(device_window), "event_date")
    spans = (
        filter_known_devices(views)
        .select("device_id", "event_date")
        .distinct()
        .select(
            "event_date",
            lag("event_date").over(device_window).isNull().alias("is_new"),
            least(days_until_next, lit(7)).alias("span"),
        )
        .groupBy("event_date", "is_new", "span")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("span") - 1)))
    )
    active_count = when(col("age") == 0, col("count")).otherwise(0)
    return (
        spans.groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            F.sum(active_count).alias("devices"),
            F.sum(when(col("is_new"), active_count).otherwise(0)).alias("new_devices"),
            F.sum(when(~col("is_new"), active_count).otherwise(0)).alias(
                "returning_devices"
            ),
            F.sum("count").alias("devices_7d"),
        )
        .where(col("devices") > 0)
    )


def retention(views: DataFrame) -> DataFrame:
    """Compute weekly cohort retention, grouping devices by the week they were first seen."""
    # Epoch day 0 (1970-01-01) was a Thursday, so add 3 to align weeks to Monday.
    week_start = date_sub("event_date", pmod(unix_date("event_date") + 3, lit(7)))
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        filter_known_devices(views)
        .select("device_id", week_start.alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("device_id")))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("devices"))
        .withColumn(
            "retention",
            col("devices") / F.max("devices").over(Window.partitionBy("cohort_week")),
        )
    )


def estimate_product_reach(events: DataFrame) -> DataFrame:
    """Return the exact view count and approximate distinct device count for each product."""
    return (
        product_rows(events)
        .groupBy("product_id")
        .agg(
            count("*").alias("views"), build_sketch(device_id_or_null()).alias("sketch")
        )
        .select(
            "product_id", "views", estimate_distinct_count("sketch").alias("devices")
        )
    )


def build_daily_sketches(views: DataFrame) -> DataFrame:
    """Build an HLL ``sketch`` of devices per store and day, mergeable into any period's reach."""
    return (
        filter_known_devices(views)
        .where(col("store_id").isNotNull())
        .groupBy("store_id", "event_date")
        .agg(build_sketch("device_id").alias("sketch"))
    )


def estimate_rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct devices for each store.

    A day may have several sketches, so late-arriving views can be sketched and appended separately.
    """
    exploded = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    return (
        exploded.groupBy("store_id", date_add("event_date", "age").alias("event_date"))
        .agg(
            F.min("age").alias("youngest"),
            hll_union_agg(when(col("age") == 0, col("sketch"))).alias("day"),
            hll_union_agg("sketch").alias("week"),
        )
        .where(col("youngest") == 0)
        .select(
            "store_id",
            "event_date",
            estimate_distinct_count("day").alias("devices_1d"),
            estimate_distinct_count("week").alias("devices_7d"),
        )
    )


def resolve_visitor_identities(events: DataFrame) -> DataFrame:
    """Assign a common visitor ID to devices linked by shared email addresses.

    Each device's minimum address is its canonical one, with an edge to each of its others.
    Connected components therefore runs only on addresses that share a device, and an address
    used on a million devices does not enlarge the graph. The output contains no email addresses.
    """
    normalized_email = nullif(lower(trim("email_address")), lit(""))
    device_emails = materialize(
        filter_known_devices(events)
        .select("device_id", normalized_email.alias("address"))
        .distinct()
    )
    canonical_emails = materialize(
        device_emails.groupBy("device_id").agg(F.min("address").alias("node"))
    )
    identified_devices = canonical_emails.where(col("node").isNotNull())
    non_null_emails = device_emails.where(col("address").isNotNull())
    edges = lookup_join(non_null_emails, identified_devices, ["device_id"], "inner")
    components = connected_components(
        edges.select("node", col("address").alias("peer"))
    )

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, ["node"])
        return joined.withColumn("component", coalesce("component", "node")).drop(
            "node"
        )

    devices = with_component(identified_devices)
    emails = with_component(
        non_null_emails.select(col("address").alias("node")).distinct()
    )
    visitors = materialize(
        devices.unionByName(emails, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("device_id").alias("visitor_id"),
            count("device_id").alias("devices"),
            count_if(col("device_id").isNull()).alias("addresses"),
        )
    )
    anonymous_devices = canonical_emails.where(col("node").isNull()).selectExpr(
        "device_id", "device_id AS visitor_id", "1L AS devices", "0L AS addresses"
    )
    return anonymous_devices.unionByName(
        lookup_join(devices, visitors, ["component"]).drop("component")
    )
