"""Operational metrics based on broker timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, to_date, unix_seconds, when, window

from viewmart.enrichment.decoding import decode, decode_views
from viewmart.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    from_wall_clock_seconds,
    parse_epoch_seconds,
)
from viewmart.schema import ADD_TO_CART
from viewmart.storage.store import Table
from viewmart.streaming.archive import received_utc
from viewmart.streaming.live_table import IncrementalTable, build_incremental_aggregate

STORE_WINDOWS = Table(
    "store_windows",
    {
        "window_date": "DATE",
        "window_start": "BIGINT",
        "store_id": "BIGINT",
        "views": "BIGINT",
        "cart_adds": "BIGINT",
    },
    split_by="window_date",
)
ARRIVAL_DELAYS = Table(
    "arrival_delays",
    {
        "received_date": "DATE",
        "received_hour": "INT",
        "band": "STRING",
        "messages": "BIGINT",
        "max_delay": "BIGINT",
    },
    split_by="received_date",
)


def store_windows(
    window_duration: str = "1 hour", slide_duration: str = "15 minutes"
) -> IncrementalTable:
    """Count views and cart adds per store and sliding window, keyed by start in epoch seconds."""

    def transform(messages: DataFrame) -> DataFrame:
        window_start = unix_seconds("window.start")
        return (
            decode_views(messages, ["store_id", "collection"])
            .withColumn(
                "window", window("received_at", window_duration, slide_duration)
            )
            .select(
                to_date(from_wall_clock_seconds(window_start)).alias("window_date"),
                window_start.alias("window_start"),
                "store_id",
                lit(1).alias("views"),
                when(col("collection") == ADD_TO_CART, 1)
                .otherwise(0)
                .alias("cart_adds"),
            )
        )

    return build_incremental_aggregate(
        STORE_WINDOWS, transform, {"views": F.sum, "cart_adds": F.sum}
    )


def arrival_delays() -> IncrementalTable:
    """Aggregate the delay from client timestamp to broker timestamp by UTC hour and delay band."""

    def transform(messages: DataFrame) -> DataFrame:
        delay = col("max_delay")
        delay_band = (
            when(delay.isNull(), "unknown")
            .when(delay < 0, "early")
            .when(delay <= 60, "minute")
            .when(delay <= HOUR_SECONDS, "hour")
            .when(delay <= DAY_SECONDS, "day")
            .otherwise("older")
        )
        sent_seconds = parse_epoch_seconds(col("time_stamp"))
        delays_df = decode(messages, ["time_stamp"]).select(
            to_date(received_utc()).alias("received_date"),
            hour(received_utc()).alias("received_hour"),
            lit(1).alias("messages"),
            (unix_seconds("received_at") - sent_seconds).alias("max_delay"),
        )
        return delays_df.withColumn("band", delay_band)

    return build_incremental_aggregate(
        ARRIVAL_DELAYS, transform, {"messages": F.sum, "max_delay": F.max}
    )
