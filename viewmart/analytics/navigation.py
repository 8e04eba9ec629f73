"""Graph analytics on visitor transitions between products and pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from viewmart.analytics.products import product_rows
from viewmart.analytics.visits import SESSION_GAP_SECONDS
from viewmart.enrichment.views import build_device_timeline
from viewmart.functions.urls import url_host, strip_query_and_fragment
from viewmart.operators import graphs
from viewmart.operators.execution import get_shuffle_partitions
from viewmart.operators.joins import lookup_join
from viewmart.operators.ranking import with_share
from viewmart.operators.sequences import with_next
from viewmart.operators.skew import HotKeys
from viewmart.storage.scratch import materialize

# A hot device can view many products per second, so its views are sorted in short time buckets.
_TIME_BUCKET_SECONDS = 300
# Minimum number of rows that justifies the overhead of another task.
_MIN_STEPS_PER_TASK = 50_000


def moves(views: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Count devices' direct transitions between different products within ``max_gap_seconds``.

    Ordinary devices are sorted without bucketing, in one shuffle; their duplicates are adjacent
    and yield no transition. Only hot devices need two more, to deduplicate and link time buckets.
    """
    order_by = ["second", "product_id"]
    timeline = build_device_timeline(product_rows(views)).select("device_id", *order_by)
    hot_keys = HotKeys(timeline, ["device_id"])
    is_hot = hot_keys.lanes > 1

    def with_next_view(
        df: DataFrame, num_rows: int, bucket_sizes: list[int]
    ) -> DataFrame:
        # An ordinary device may fill half a shuffle partition, so double the task cap for headroom.
        num_tasks = min(
            2 * get_shuffle_partitions(timeline), num_rows // _MIN_STEPS_PER_TASK + 1
        )
        return with_next(df, "device_id", order_by, bucket_sizes, tasks=num_tasks)

    ordinary_views = with_next_view(timeline.where(~is_hot), hot_keys.ordinary_rows, [])
    hot_views = with_next_view(
        timeline.where(is_hot).distinct(), hot_keys.hot_rows, [_TIME_BUCKET_SECONDS]
    )
    return (
        ordinary_views.unionByName(hot_views)
        .where(col("next.second") - col("second") <= max_gap_seconds)
        .selectExpr("product_id AS from_product", "next.product_id AS to_product")
        .where(col("from_product") != col("to_product"))
        .groupBy("from_product", "to_product")
        .agg(count("*").alias("moves"))
    )


def compute_transition_shares(views: DataFrame) -> DataFrame:
    """Return transition counts with their ``share`` of the source product's outgoing total."""
    return with_share(moves(views), "moves", ["from_product"])


def compute_product_page_rank(views: DataFrame) -> DataFrame:
    """Compute each product's PageRank ``score`` in the transition graph."""
    return graphs.page_rank(_build_transition_graph(views)).toDF("product_id", "score")


def detect_product_communities(views: DataFrame) -> DataFrame:
    """Detect product communities in the transition graph by optimizing modularity.

    Returns one row per viewed product. ``community_id`` is the minimum product ID in the
    community, and a product with no transitions forms a singleton community.
    """
    products = product_rows(views).select(col("product_id").alias("node")).distinct()
    communities = graphs.detect_communities(_build_transition_graph(views))
    return products.join(communities.hint("merge"), "node", "left").select(
        col("node").alias("product_id"),
        coalesce("community", "node").alias("community_id"),
        coalesce("size", lit(1)).alias("community_size"),
    )


def compute_click_depth(events: DataFrame) -> DataFrame:
    """Compute the fewest observed clicks from a landing page to each page; null if unreachable.

    A landing page is one that was opened from an external referrer host.
    """
    clicks = materialize(
        events.groupBy(
            strip_query_and_fragment("current_url").alias("page"),
            url_host("current_url").alias("page_host"),
            strip_query_and_fragment("referrer_url").alias("from_page"),
            url_host("referrer_url").alias("host"),
        ).count()
    )
    internal_hosts = materialize(
        clicks.select(col("page_host").alias("host")).distinct()
    )
    valid_clicks = clicks.where(col("page") != "")
    referrals = valid_clicks.where(col("host") != "").select(
        "host", col("page").alias("node")
    )
    depths = graphs.hop_distances(
        valid_clicks.where(col("from_page") != "")
        .select("from_page", "page")
        .toDF("node", "peer"),
        lookup_join(referrals, internal_hosts, ["host"], "anti").select("node"),
    )
    pages = valid_clicks.groupBy("page").agg(F.sum("count").alias("views"))
    return pages.join(depths.toDF("page", "depth").hint("merge"), "page", "left")


def _build_transition_graph(views: DataFrame) -> DataFrame:
    return moves(views).toDF("node", "peer", "weight")
