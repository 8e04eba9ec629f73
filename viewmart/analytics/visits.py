"""Device-level analytics: sessions, funnels, attribution, bursts and dwell time.

These functions take views and exclude unknown devices. A monitoring bot or shared device ID can
heavily skew the data, so no step sorts all of a device's views in one task. Views are first
aggregated by time bucket, and only those aggregates are combined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    max_by,
    struct,
    when,
)

from viewmart.analytics.reports import counted, total_views
from viewmart.enrichment.views import (
    build_device_timeline,
    with_hosts,
    with_referrer_host,
)
from viewmart.functions.times import DAY_SECONDS, HOUR_SECONDS, from_wall_clock_seconds
from viewmart.operators.execution import with_column_evaluated_once
from viewmart.operators.sequences import (
    range_bucket,
    with_island_start,
    with_latest_as_of,
    with_next,
    with_forward_rolling_sum,
)
from viewmart.schema import ADD_TO_CART, CHECKOUT, PRODUCT_PAGE
from viewmart.storage.scratch import materialize

# A session ends when its device's next view is more than this many seconds later.
SESSION_GAP_SECONDS = 1_800

_TIME_BUCKET_SECONDS = 4 * HOUR_SECONDS


def aggregate_session_slots(
    timeline: DataFrame, *agg_exprs: Column, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate a timeline to one row per device and ``slot``, a time bucket of ``gap`` seconds.

    Views in a slot are less than ``gap`` seconds apart, so they always belong to the same session.
    """
    return timeline.groupBy(
        "device_id", range_bucket(col("second"), gap).alias("slot")
    ).agg(F.min("second").alias("first"), F.max("second").alias("last"), *agg_exprs)


def with_session_start(slots: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Add ``chain_start``, the session start time in seconds, to each slot."""
    return with_island_start(slots, ["device_id"], "first", "last", gap)


def summarize_sessions(
    views: DataFrame, entry_expr: Column, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session with its ``first`` and ``last`` second, ``views`` and ``carted``.

    ``entry_expr`` is evaluated per view. The session's ``entry`` is its minimum value among the
    views in the session's first second.
    """
    slots = aggregate_session_slots(
        # Compute the entry first to keep long URLs and user agents out of the aggregation's sort.
        with_column_evaluated_once(build_device_timeline(views), "entry", entry_expr),
        count("*").alias("views"),
        count_if(_is_collection(ADD_TO_CART)).alias("cart_adds"),
        F.min(struct("second", "entry")).alias("opening"),
        gap=gap,
    )
    return (
        with_session_start(slots, gap)
        .groupBy("device_id", col("chain_start").alias("first"))
        .agg(
            F.max("last").alias("last"),
            F.sum("views").alias("views"),
            (F.sum("cart_adds") > 0).alias("carted"),
            F.min("opening")["entry"].alias("entry"),
        )
    )


def sessions(views: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize views by device, counting views, distinct products and cart adds per session."""
    slot_products = materialize(
        build_device_timeline(views)
        .groupBy(
            "device_id", range_bucket(col("second"), gap).alias("slot"), "product_id"
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            count("*").alias("views"),
            count_if(_is_collection(ADD_TO_CART)).alias("cart_adds"),
        )
    )
    time_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    slots = with_session_start(
        slot_products.groupBy("device_id", "slot").agg(*time_bounds), gap
    )
    agg_exprs = [
        F.max("last").alias("last"),
        *(F.sum(c).alias(c) for c in ("views", "cart_adds")),
    ]
    return (
        slot_products.drop("first", "last")
        .join(slots, ["device_id", "slot"])
        .groupBy("device_id", "chain_start")
        .agg(*agg_exprs, count_distinct("product_id").alias("products"))
        .select(
            "device_id",
            from_wall_clock_seconds(col("chain_start")).alias("session_start"),
            from_wall_clock_seconds(col("last")).alias("session_end"),
            "views",
            "products",
            "cart_adds",
        )
    )


def summarize_sessions_by_entry_host(
    views: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Compute sessions, bounces, cart sessions and mean duration per entry referrer host."""
    host = col("referrer_host")
    host_nulls_last = struct(host.isNull().alias("missing"), host)
    return (
        summarize_sessions(with_referrer_host(views), host_nulls_last, gap)
        .groupBy(col("entry.referrer_host").alias("entry_host"))
        .agg(
            count("*").alias("sessions"),
            count_if(col("views") == 1).alias("bounces"),
            count_if("carted").alias("cart_sessions"),
            avg(col("last") - col("first")).alias("mean_seconds"),
        )
    )


def compute_conversion_funnel(views: DataFrame) -> DataFrame:
    """Count devices per day and store at each ordered step: product view, add to cart, checkout."""
    event_second = col("second")
    device_funnels = (
        build_device_timeline(views)
        .where(col("collection").isin(PRODUCT_PAGE, ADD_TO_CART, CHECKOUT))
        .groupBy("event_date", "store_id", "device_id")
        .agg(
            F.min(when(_is_collection(PRODUCT_PAGE), event_second)).alias("first_view"),
            # The set size is bounded by the number of seconds in a day, regardless of traffic.
            collect_set(when(_is_collection(ADD_TO_CART), event_second)).alias("carts"),
            F.max(when(_is_collection(CHECKOUT), event_second)).alias("last_checkout"),
        )
        .where(col("first_view").isNotNull())
        .withColumn(
            "cart", array_min(F.filter("carts", lambda ts: ts >= col("first_view")))
        )
    )
    return device_funnels.groupBy("event_date", "store_id").agg(
        count("*").alias("viewed"),
        count("cart").alias("carted"),
        count_if(col("last_checkout") >= col("cart")).alias("checked_out"),
    )


def attribute_last_touch(
    views: DataFrame, lookback: int = 7 * DAY_SECONDS
) -> DataFrame:
    """Attribute each checkout to its device's last off-site referrer within ``lookback`` seconds."""
    is_touchpoint = (col("referrer_host") != "") & ~col("same_site")
    device_seconds = (
        with_hosts(build_device_timeline(views))
        .where(is_touchpoint | _is_collection(CHECKOUT))
        .groupBy("device_id", "second")
        .agg(
            F.min(when(is_touchpoint, col("referrer_host"))).alias("host"),
            bool_or(_is_collection(CHECKOUT)).alias("is_checkout"),
        )
    )
    checkouts = with_latest_as_of(
        device_seconds,
        "device_id",
        "second",
        "host",
        col("is_checkout"),
        _TIME_BUCKET_SECONDS,
    )
    elapsed_seconds = col("second") - col("latest.second")
    return checkouts.select(
        "device_id",
        from_wall_clock_seconds(col("second")).alias("checkout_time"),
        when(elapsed_seconds <= lookback, col("latest.host")).alias("referrer_host"),
        when(elapsed_seconds <= lookback, elapsed_seconds).alias("seconds_before"),
    )


def detect_burst_devices(
    views: DataFrame, min_views: int = 10, within_seconds: int = 60
) -> DataFrame:
    """Find likely scrapers: devices with at least ``min_views`` in any ``within_seconds`` window."""
    timeline = counted(build_device_timeline(views))
    device_views = materialize(
        timeline.select("device_id", "second", "product_id", "views")
    )
    views_per_second = total_views(device_views, "device_id", "second")
    peaks = (
        with_forward_rolling_sum(
            views_per_second,
            "device_id",
            "second",
            "views",
            within_seconds - 1,
            _TIME_BUCKET_SECONDS,
        )
        .where(col("sum_ahead") >= min_views)
        .groupBy("device_id")
        .agg(
            F.max("sum_ahead").alias("peak_views"),
            from_wall_clock_seconds(
                max_by("second", struct("sum_ahead", -col("second")))
            ).alias("peak_start"),
        )
    )
    totals = device_views.groupBy("device_id").agg(
        count("*").alias("views"), count_distinct("product_id").alias("products")
    )
    return peaks.join(totals, "device_id")


def compute_dwell_quantiles(
    views: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    gap: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute dwell time percentiles per store.

    Dwell time is the number of seconds from a view to its device's next strictly later view.
    Values are integers up to ``gap``, so a histogram is exact and smaller than a quantile sketch.
    """
    views_per_second = total_views(
        counted(build_device_timeline(views)), "device_id", "second", "store_id"
    )
    dwell_times = (
        with_next(
            views_per_second, "device_id", ["second"], [_TIME_BUCKET_SECONDS], ties=True
        )
        .withColumn("dwell", col("next.second") - col("second"))
        .where(col("dwell") <= gap)
    )
    store_window = Window.partitionBy("store_id")
    histogram = total_views(dwell_times, "store_id", "dwell").withColumns(
        {
            "so_far": F.sum("views").over(store_window.orderBy("dwell")),
            "all": F.sum("views").over(store_window),
        }
    )
    quantile_exprs = [
        F.min(when(col("so_far") * 100 >= col("all") * p, col("dwell"))).alias(f"p{p}")
        for p in percentiles
    ]
    return histogram.groupBy("store_id").agg(
        F.sum("views").alias("dwells"), *quantile_exprs
    )


def _is_collection(collection: str) -> Column:
    return col("collection") == collection
