"""Recommend products for each device based on its view history.

The item-to-item model counts the devices that view two products close together, in either order.
A candidate's score for a device is its maximum affinity to any product the device has viewed.
All learned pairs are eligible, but each device needs only the top of each related-products list.
Any pair ranked beyond the device's viewed-product count plus ``n`` is outranked by at least ``n``
unseen products and cannot affect the result.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftright,
    stack,
)

from viewmart.analytics.products import product_rows
from viewmart.enrichment.views import build_device_timeline
from viewmart.functions.times import HOUR_SECONDS
from viewmart.operators.execution import get_shuffle_partitions, union_all
from viewmart.operators.joins import lookup_join
from viewmart.operators.ranking import ranked, with_global_rank
from viewmart.operators.sequences import pair_with_next_rows
from viewmart.operators.skew import HotKeys
from viewmart.storage.scratch import materialize

# Added to a product's audience size to shrink the affinity scores from rarely viewed products.
SHRINKAGE = 5


def generate_recommendations(
    views: DataFrame,
    cutoff: datetime.date,
    n: int = 10,
    context_steps: int = 10,
    context_seconds: int = 4 * HOUR_SECONDS,
) -> DataFrame:
    """Return the top ``n`` unseen products for each device, based on views before ``cutoff``.

    Two views from the same device co-occur if they are at most ``context_steps`` views and
    ``context_seconds`` apart. Each product's share of the total audience is added to its score,
    which breaks ties and backfills short lists with popular products.
    """
    history = build_device_timeline(
        product_rows(views).where(col("event_date") < cutoff)
    )
    events = materialize(history.select("device_id", "second", "product_id").distinct())
    interactions = materialize(
        # Scoring fans out these rows, so use all shuffle partitions even if the input is small.
        events.select("device_id", "product_id")
        .repartition(get_shuffle_partitions(views), "device_id", "product_id")
        .distinct()
    )
    devices = materialize(
        interactions.groupBy("device_id").agg((count("*") + n).alias("depth"))
    )
    audience_sizes = interactions.groupBy("product_id").agg(
        count("*").alias("audience")
    )
    popularity = materialize(
        with_global_rank(
            audience_sizes, [desc("audience"), "product_id"], "audience"
        ).selectExpr("rank", "product_id", "audience", "audience / total AS score")
    )
    model = materialize(
        rank_related_products(events, popularity, context_steps, context_seconds)
    )

    candidate_dfs = [
        _get_related_candidates(interactions, devices, model),
        _get_popular_candidates(interactions, devices, popularity, n),
    ]
    scores = (
        union_all([*candidate_dfs, interactions.withColumn("is_seen", lit(True))])
        # Salt only hot devices. Others stay in one partition, which allows local top-n pruning.
        .withColumn("lane", HotKeys(interactions, ["device_id"]).lane_by("product_id"))
        .repartition("device_id", "lane")
        .groupBy("device_id", "lane", "product_id")
        .agg(F.max("score").alias("score"), F.max("is_seen").alias("is_seen"))
        .where("is_seen IS NULL")
    )
    return ranked(scores, ["device_id"], [desc("score"), "product_id"], n).select(
        "device_id", "rank", "product_id", "score"
    )


def rank_related_products(
    events: DataFrame, popularity: DataFrame, context_steps: int, context_seconds: int
) -> DataFrame:
    """Return all ``related`` products for each product, with their ``score`` and ``rank``."""
    symmetric_pairs = stack(
        lit(2), "product_id", "next.product_id", "next.product_id", "product_id"
    )
    cooccurrences = materialize(
        pair_with_next_rows(
            events, "device_id", ["second", "product_id"], context_steps, HOUR_SECONDS
        )
        .where(col("next.second") - col("second") <= context_seconds)
        .where("product_id != next.product_id")
        .select("device_id", symmetric_pairs.alias("product_id", "related"))
        .groupBy("product_id", "related")
        .agg(count_distinct("device_id").alias("devices"))
    )
    pairs_with_audience = lookup_join(
        cooccurrences, popularity.select("product_id", "audience"), ["product_id"]
    )
    audience_shares = popularity.selectExpr("product_id AS related", "score AS share")
    score = col("devices") / (col("audience") + SHRINKAGE) + col("share")
    pairs_with_share = lookup_join(
        pairs_with_audience,
        audience_shares,
        ["related"],
        hot=HotKeys(cooccurrences, ["related"]),
    )
    scored_pairs = pairs_with_share.select(
        "product_id", "related", score.alias("score")
    )
    return ranked(scored_pairs, ["product_id"], [desc("score"), "related"])


def _get_related_candidates(
    interactions: DataFrame, devices: DataFrame, model: DataFrame
) -> DataFrame:
    """Return the top ``depth`` related products for each product that a device has viewed."""

    def get_tier(rank_col: str) -> Column:
        # Join on exponentially sized rank tiers to limit fan-out beyond the device's depth.
        return length(F.bin(shiftright(rank_col, 3)))

    seed_products = lookup_join(interactions, devices, ["device_id"], "inner")
    seed_products = seed_products.withColumn(
        "tier", explode(sequence(lit(1), get_tier("depth")))
    )
    return (
        lookup_join(
            seed_products,
            model.withColumn("tier", get_tier("rank")),
            ["product_id", "tier"],
            "inner",
        )
        .where("rank <= depth")
        .selectExpr("device_id", "related AS product_id", "score")
    )


def _get_popular_candidates(
    interactions: DataFrame, devices: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return candidates guaranteed to include each device's ``n`` most popular unseen products.

    Each such product is in the top ``n`` or at most ``n`` ranks after a product that the device
    has viewed. Its rank never exceeds ``n`` plus the device's viewed-product count.
    """
    seen_ranks = lookup_join(
        interactions, popularity.select("product_id", "rank"), ["product_id"], "inner"
    )
    top_seen_ranks = lookup_join(seen_ranks, devices, ["device_id"], "inner").where(
        "rank < depth"
    )
    sentinel_ranks = devices.withColumn("rank", lit(0))
    start_ranks = materialize(
        sentinel_ranks.unionByName(top_seen_ranks.drop("product_id"))
    )
    candidate_ranks = sequence(col("rank") + 1, least(col("rank") + n, col("depth")))
    candidates = start_ranks.select("device_id", explode(candidate_ranks).alias("rank"))
    return lookup_join(candidates, popularity.drop("audience"), ["rank"], "inner").drop(
        "rank"
    )
