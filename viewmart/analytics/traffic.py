"""Store traffic analytics: volume, sources and spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    sequence,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from viewmart.analytics.reports import counted, total_views
from viewmart.enrichment.views import device_id_or_null, with_page_domain
from viewmart.functions.urls import (
    split_query_params,
    text_after,
    text_before,
    url_host,
)
from viewmart.operators.execution import get_shuffle_partitions
from viewmart.operators.ranking import share_of_small_group
from viewmart.operators.skew import find_frequent_keys
from viewmart.storage.scratch import materialize


def rollup(views: DataFrame) -> DataFrame:
    """Count views and distinct devices and products by day, domain and store, with all subtotals.

    ``rolled_up`` is a bitmask of the aggregated dimensions (day = 4, domain = 2, store = 1). It
    distinguishes a subtotal from a group whose key is actually null.

    A cube with two distinct counts would shuffle each view 24 times. Instead, each device and
    product is pre-aggregated at the finest grain, and all its subtotals are computed in one task.
    """
    dimension_bits = {"event_date": 4, "domain": 2, "store_id": 1}
    entities = with_page_domain(views).select(
        *dimension_bits,
        posexplode(array(device_id_or_null(), "product_id")).alias("kind", "value"),
    )
    masked_dimensions = {
        dim: expr(f"IF(rolled_up & {bit} = 0, {dim}, NULL)")
        for dim, bit in dimension_bits.items()
    }
    subtotals = (
        total_views(counted(entities), "kind", "value", *dimension_bits)
        .repartition(get_shuffle_partitions(views), "kind", "value")
        .withColumn(
            "rolled_up", explode(sequence(lit(0), lit(sum(dimension_bits.values()))))
        )
        .withColumns(masked_dimensions)
    )
    entity_counts = total_views(
        subtotals, "kind", "value", "rolled_up", *dimension_bits
    )
    is_device = col("kind") == 0
    is_known = col("value").isNotNull()
    return entity_counts.groupBy("rolled_up", *dimension_bits).agg(
        F.sum(when(is_device, col("views"))).alias("views"),
        count_if(is_device & is_known).alias("devices"),
        count_if(~is_device & is_known).alias("products"),
    )


def allocate_views_by_country(views: DataFrame, countries: DataFrame) -> DataFrame:
    """Allocate daily views to countries so that ``split_views`` sums to the overall total.

    A view on a shared domain is split evenly between its countries. Views with no matching
    country are grouped under a null ``country_name``.
    """
    country_lookup = countries.withColumn(
        "sharers", count("*").over(Window.partitionBy("domain"))
    )
    domain_counts = total_views(
        counted(with_page_domain(views)), "event_date", "domain"
    )
    return (
        domain_counts.join(country_lookup, "domain", "left")
        .groupBy("event_date", "country_name")
        .agg(
            F.sum(col("views") / coalesce("sharers", lit(1))).alias("split_views"),
            F.sum("views").alias("touching_views"),
        )
    )


def count_views_by_channel(views: DataFrame) -> DataFrame:
    """Count each store's daily views by ``channel``: direct, same site, sister site or external.

    A sister site is any other host that appears in a page URL. Host matching is case-insensitive.
    """
    page_host = lower(url_host("current_url"))
    referrer_host = lower(url_host("referrer_url"))
    host_pairs = views.select(
        "event_date", "store_id", page_host.alias("page"), referrer_host.alias("host")
    )
    pair_counts = materialize(total_views(counted(host_pairs), *host_pairs.columns))
    internal_hosts = pair_counts.select(
        col("page").alias("host"), lit(True).alias("is_ours")
    ).distinct()
    direct_or_same_site = when(coalesce("host", lit("")) == "", "direct").when(
        col("host") == col("page"), "same_site"
    )
    # Pre-aggregate each host to one row per day, store and channel to avoid join skew.
    host_counts = total_views(
        pair_counts,
        "event_date",
        "store_id",
        "host",
        direct_or_same_site.alias("plain"),
    )
    channel = coalesce("plain", when(col("is_ours"), "sister_site"), lit("external"))
    channel_counts = total_views(
        host_counts.join(internal_hosts, "host", "left"),
        "event_date",
        "store_id",
        channel.alias("channel"),
    )
    return channel_counts.withColumn(
        "share", share_of_small_group("views", ["event_date", "store_id"])
    )


def count_views_by_query_param(events: DataFrame) -> DataFrame:
    """Count views and distinct devices per page URL query parameter, such as a campaign tag."""
    query_params = events.where(col("current_url").contains("?")).select(
        explode(split_query_params("current_url")).alias("piece"),
        device_id_or_null().alias("device"),
    )
    return (
        query_params.groupBy("piece")
        .agg(count("*").alias("views"), count_distinct("device").alias("devices"))
        .select(
            text_before("piece", "=").alias("param_name"),
            text_after("piece", "=").alias("param_value"),
            "views",
            "devices",
        )
    )


def find_frequent_referrers(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the full referrer URLs that account for at least ``min_share`` of referred views."""
    referred_events = events.where(col("referrer_url") != "")
    return find_frequent_keys(referred_events, ["referrer_url"], min_share).select(
        "referrer_url", col("count").alias("views"), col("total").alias("total_views")
    )


def count_hourly_store_views(views: DataFrame) -> DataFrame:
    """Count views by store, day and hour, excluding null store IDs."""
    store_views = views.where(col("store_id").isNotNull())
    return total_views(counted(store_views), "store_id", "event_date", "hour")


def detect_traffic_spikes(
    views: DataFrame, min_score: float = 5.0, baseline_days: int = 7, min_days: int = 3
) -> DataFrame:
    """Return the hours in which a store's views far exceed its baseline for that hour.

    ``baseline`` is the mean for the same hour over the store's active days in the preceding
    ``baseline_days``. ``score`` is a Poisson z-score, with one added to the variance to avoid
    false positives in low-traffic hours.
    """

    def trailing_window(*partition_cols: str):
        window = Window.partitionBy(*partition_cols).orderBy(unix_date("event_date"))
        return window.rangeBetween(-baseline_days, -1)

    first_hour = F.min("hour").over(Window.partitionBy("store_id", "event_date"))
    return (
        # All three windows share one shuffle; a store has at most 24 rows per day.
        count_hourly_store_views(views)
        .repartition("store_id")
        .withColumn("opens_day", col("hour") == first_hour)
        .withColumn("days", count_if("opens_day").over(trailing_window("store_id")))
        .withColumn("usual", F.sum("views").over(trailing_window("store_id", "hour")))
        .where(col("days") >= min_days)
        .withColumn("baseline", try_divide(coalesce("usual", lit(0)), "days"))
        .withColumn(
            "score", (col("views") - col("baseline")) / sqrt(col("baseline") + 1)
        )
        .where(col("score") > min_score)
        .select("store_id", "event_date", "hour", "views", "baseline", "score")
    )
