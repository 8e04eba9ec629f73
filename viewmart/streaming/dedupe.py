"""Streaming deduplication of events by log id.

``dropDuplicates`` keeps an arbitrary duplicate and shuffles all rows of an id to one task. This
job instead tracks each id's earliest position with a streaming ``min``, which is partially
aggregated before the shuffle and needs only a few bytes of state per id. The state holds only
positions; the events themselves pass through with their micro-batch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, struct
from pyspark.sql.streaming import StreamingQuery

from viewmart.enrichment.decoding import ACCEPTED_EVENTS, decode
from viewmart.operators.execution import union_all, with_session_conf
from viewmart.operators.joins import lookup_join
from viewmart.schema import EVENT_FIELDS, MESSAGE_KEY
from viewmart.storage.scratch import cached
from viewmart.storage.store import LoadId, Table, TableStore
from viewmart.streaming.runner import (
    StreamSettings,
    start_foreach_batch,
    with_rocksdb_state_store,
)

_ARRIVAL_ORDER_COLUMNS = ("received_at", *MESSAGE_KEY)

FIRST_EVENTS = Table("first_events", ACCEPTED_EVENTS.columns)
# A lagging partition can deliver an id's earliest message after a later one was already written.
CORRECTIONS = Table(
    "corrections", {c: FIRST_EVENTS.columns[c] for c in ("id", *_ARRIVAL_ORDER_COLUMNS)}
)

# Write layout of FIRST_EVENTS, which puts each batch's corrections in a separate partition.
_FLAGGED_EVENTS = Table(FIRST_EVENTS.name, FIRST_EVENTS.columns, split_by="seen_before")
# Spark sorts by the partition column unless a task may open more writers than there are partitions.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


def start_dedupe(
    messages: DataFrame, settings: StreamSettings, store: TableStore
) -> StreamingQuery:
    """Write the earliest event for each id, plus all events without an id.

    Duplicates are detected however far apart they arrive. The state therefore grows with the
    number of ids, so it is stored on disk in RocksDB.
    """
    first_positions = (
        decode(messages, ["id"])
        .where(col("id") != "")
        .withColumn("batch_time", current_timestamp())
        .groupBy("id")
        .agg(
            F.min(struct(*_ARRIVAL_ORDER_COLUMNS)).alias("first"),
            (F.min("batch_time") < F.max("batch_time")).alias("seen_before"),
        )
        .select(*(f"first.{column}" for column in MESSAGE_KEY), "seen_before")
        .dropna(subset=MESSAGE_KEY)
    )
    # Pack the event into a struct so the union doesn't pad position rows with a null per field.
    event = struct("received_at", *EVENT_FIELDS).alias("event")
    events = decode(messages).where("is_object").select(*MESSAGE_KEY, event)

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with store.transaction(load_id) as transaction:
            existing_folders = set(transaction.folders(_FLAGGED_EVENTS))
            transaction.append(_FLAGGED_EVENTS, _deduplicate_batch(batch_df))
            late_folders = (
                set(transaction.folders(_FLAGGED_EVENTS, ["true"])) - existing_folders
            )
            with cached(
                CORRECTIONS.conform(store.scan(FIRST_EVENTS, late_folders))
            ) as corrections:
                if not corrections.isEmpty():
                    transaction.append(CORRECTIONS, corrections)

    stream = with_session_conf(
        with_rocksdb_state_store(union_all([first_positions, events])),
        _UNSORTED_WRITE_CONF,
    )
    return start_foreach_batch(stream, store, settings, write_batch, "update")


def read_deduplicated_events(store: TableStore) -> DataFrame:
    """Read the deduplicated events, excluding those superseded by a late-arriving earlier event."""
    position = struct(*_ARRIVAL_ORDER_COLUMNS)
    corrections = (
        store.read(CORRECTIONS).groupBy("id").agg(F.min(position).alias("first"))
    )
    return (
        lookup_join(store.read(FIRST_EVENTS), corrections, ["id"])
        .where(col("first").isNull() | (col("first") == position))
        .select(*FIRST_EVENTS.columns)
    )


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Keep the events that have no id or are at their id's earliest position.

    A window matches event rows to position rows in one pass; a join would read the batch twice.
    """
    seen_before = col("seen_before")
    has_no_id = coalesce("event.id", lit("")) == ""
    return (
        batch_df.withColumn(
            "seen_before", F.max(seen_before).over(Window.partitionBy(*MESSAGE_KEY))
        )
        .where(col("event").isNotNull() & (has_no_id | seen_before.isNotNull()))
        .select(*MESSAGE_KEY, "event.*", "seen_before")
        .fillna({"seen_before": False})
    )
