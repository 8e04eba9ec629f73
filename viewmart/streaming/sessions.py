"""Streaming sessionization in which late-arriving views can extend or merge sessions.

Sessions are stored as partial sessions split at midnight. A view therefore affects only its own
date partition, where even a continuously active device has just a few rows. Partial sessions are
merged on read.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from viewmart.analytics.visits import SESSION_GAP_SECONDS, aggregate_session_slots
from viewmart.enrichment.decoding import decode_views
from viewmart.enrichment.views import build_device_timeline
from viewmart.functions.times import DAY_SECONDS, from_wall_clock_seconds
from viewmart.operators.sequences import range_bucket, with_island_start
from viewmart.storage.store import Table, TableStore
from viewmart.streaming.live_table import IncrementalTable

PARTIAL_SESSIONS = Table(
    "session_pieces",
    {
        "device_id": "STRING",
        "event_date": "DATE",
        "first": "BIGINT",
        "last": "BIGINT",
        "views": "BIGINT",
    },
    split_by="event_date",
)


def session_pieces() -> IncrementalTable:
    """Return the incremental table of partial sessions used by ``read_sessions``."""

    def aggregate_batch(messages: DataFrame) -> DataFrame:
        # The session gap divides a day evenly, so no time bucket crosses midnight.
        timeline = build_device_timeline(decode_views(messages, ["device_id"]))
        buckets = aggregate_session_slots(timeline, count("*").alias("views"))
        return buckets.withColumn(
            "event_date", to_date(from_wall_clock_seconds(col("first")))
        )

    def merge(partial_sessions: DataFrame) -> DataFrame:
        return _merge_sessions(partial_sessions, "device_id", "event_date")

    return IncrementalTable(PARTIAL_SESSIONS, aggregate_batch, merge)


def read_sessions(store: TableStore) -> DataFrame:
    """Return all sessions, including those still open."""
    partial_sessions = session_pieces().read(store).drop("event_date")
    earliest_day = range_bucket(col("first") - SESSION_GAP_SECONDS, DAY_SECONDS)
    near_midnight = earliest_day != range_bucket(
        col("last") + SESSION_GAP_SECONDS, DAY_SECONDS
    )
    sessions = partial_sessions.where(~near_midnight).unionByName(
        _merge_sessions(partial_sessions.where(near_midnight), "device_id")
    )
    return sessions.select(
        "device_id",
        from_wall_clock_seconds(col("first")).alias("session_start"),
        from_wall_clock_seconds(col("last")).alias("session_end"),
        "views",
    )


def _merge_sessions(partial_sessions: DataFrame, *group_columns: str) -> DataFrame:
    return (
        with_island_start(
            partial_sessions, group_columns, "first", "last", SESSION_GAP_SECONDS
        )
        .groupBy(*group_columns, col("chain_start").alias("first"))
        .agg(F.max("last").alias("last"), F.sum("views").alias("views"))
    )
