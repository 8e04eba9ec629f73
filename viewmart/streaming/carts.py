"""Join product page views to subsequent add-to-cart events."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from viewmart.enrichment.decoding import decode_views
from viewmart.enrichment.views import build_device_timeline
from viewmart.functions.payloads import might_contain
from viewmart.operators.execution import get_shuffle_partitions
from viewmart.operators.sequences import range_bucket
from viewmart.operators.skew import hash_bucket
from viewmart.schema import ADD_TO_CART, PRODUCT_PAGE
from viewmart.sources.tables import read_parquet
from viewmart.storage.files import Folder
from viewmart.streaming.runner import StreamSettings, with_rocksdb_state_store

MAX_SECONDS_TO_CART = 1_800

_JOIN_PARTITIONS_FILE = "join-width"
_PAIR_COLUMNS = {
    "view_partition": "BIGINT",
    "view_offset": "BIGINT",
    "cart_partition": "BIGINT",
    "cart_offset": "BIGINT",
    "device_id": "STRING",
    "product_id": "STRING",
    "seconds_to_cart": "BIGINT",
}


def join_views_to_cart_adds(
    messages: DataFrame,
    max_seconds: int = MAX_SECONDS_TO_CART,
    width: int | None = None,
    max_wait: str | None = None,
) -> DataFrame:
    """Join page views to cart adds of the same device and product up to ``max_seconds`` later.

    Supports streaming and batch input. The join key includes a time bucket, so a device that keeps
    polling one product is only compared with cart adds close in time. Both sides are also salted
    to handle skew in either: each row gets one salt for its own side and is replicated across the
    other side's salts, so each pair matches exactly once. The number of salts grows with
    ``width``, which defaults to the shuffle partition count.

    By default, join state is retained indefinitely. A ``max_wait`` such as ``"7 days"`` only joins
    messages received within that interval of each other, and sets a watermark to evict old state.
    """
    if max_wait:
        messages = messages.withWatermark("received_at", max_wait)
    second = col("second")
    bucket_size = 4 * max_seconds
    # Views far outnumber cart adds, so they get more salts and are replicated less.
    num_view_salts = max(
        math.ceil(math.sqrt(width or get_shuffle_partitions(messages))), 2
    )
    num_salts = {"view": num_view_salts, "cart": num_view_salts.bit_length()}

    def build_side(collection: str, side: str, other: str) -> DataFrame:
        candidates = messages.where(might_contain(col("payload"), collection))
        events = build_device_timeline(
            decode_views(candidates, ["device_id", "product_id", "collection"])
        )
        return events.where(col("collection") == collection).select(
            "device_id",
            "product_id",
            "second",
            col("partition_no").alias(f"{side}_partition"),
            col("offset_no").alias(f"{side}_offset"),
            col("received_at").alias(f"{side}_received"),
            hash_bucket(["partition_no", "offset_no"], num_salts[side]).alias(
                f"{side}_lane"
            ),
            explode(sequence(lit(0), lit(num_salts[other] - 1))).alias(f"{other}_lane"),
        )

    views = build_side(PRODUCT_PAGE, "view", "cart").withColumn(
        "stretch", range_bucket(second, bucket_size)
    )
    time_buckets = sequence(
        range_bucket(second - max_seconds, bucket_size),
        range_bucket(second, bucket_size),
    )
    cart_adds = (
        build_side(ADD_TO_CART, "cart", "view")
        .withColumn("stretch", explode(time_buckets))
        .withColumnRenamed("second", "cart_second")
    )
    pairs = views.join(
        cart_adds, ["device_id", "product_id", "stretch", "view_lane", "cart_lane"]
    )
    if max_wait:
        received = col("view_received")
        wait = expr(f"INTERVAL {max_wait}")
        pairs = pairs.where(
            col("cart_received").between(received - wait, received + wait)
        )
    return (
        pairs.withColumn("seconds_to_cart", col("cart_second") - second)
        .where(col("seconds_to_cart").between(0, max_seconds))
        .select(*_PAIR_COLUMNS)
    )


def start_cart_matching(
    messages: DataFrame,
    settings: StreamSettings,
    path: str,
    max_wait: str | None = None,
) -> StreamingQuery:
    """Write each view and cart add pair exactly once, regardless of arrival order.

    Messages are buffered on disk in the RocksDB state store.
    """
    # The salt is part of the state key, so a restart on another cluster must reuse the same width.
    checkpoint = Folder(messages.sparkSession, settings.checkpoint)
    checkpoint.create_once(_JOIN_PARTITIONS_FILE, str(get_shuffle_partitions(messages)))
    pairs = join_views_to_cart_adds(
        messages,
        width=int(checkpoint.read_text(_JOIN_PARTITIONS_FILE)),
        max_wait=max_wait,
    )
    return (
        settings.writer(with_rocksdb_state_store(pairs)).format("parquet").start(path)
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the view and cart add pairs written so far."""
    return read_parquet(spark, path, _PAIR_COLUMNS)
