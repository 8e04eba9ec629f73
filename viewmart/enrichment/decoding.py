"""Decode topic messages into events and quarantine invalid messages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, posexplode, when

from viewmart.enrichment.views import filter_valid_views, with_event_time
from viewmart.functions.payloads import parse_event, parse_integer
from viewmart.operators.execution import run_concurrently, with_column_evaluated_once
from viewmart.schema import EVENT_COLUMNS, EVENT_FIELDS, MESSAGE_COLUMNS, MESSAGE_KEY
from viewmart.storage.store import LoadId, Table, TableStore

ACCEPTED_EVENTS = Table(
    "accepted_events",
    {**{c: MESSAGE_COLUMNS[c] for c in (*MESSAGE_KEY, "received_at")}, **EVENT_COLUMNS},
)
REJECTED_MESSAGES = Table("rejected_messages", {**MESSAGE_COLUMNS, "reason": "STRING"})


def decode(messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Add ``is_object`` and the requested event fields to each message.

    Fields that are missing or have the wrong type are null and don't affect the others. The
    parser skips unrequested fields, so request only those the job needs.
    """
    event = col("_event")
    field_exprs = {name: event[name] for name in fields}
    if "store_id" in field_exprs:
        field_exprs["store_id"] = parse_integer(field_exprs["store_id"])
    return (
        with_column_evaluated_once(
            messages, "_event", parse_event(col("payload"), fields)
        )
        .withColumns({"is_object": event.isNotNull(), **field_exprs})
        .drop("_event")
    )


def decode_views(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Decode messages and return valid views with the requested fields and event time."""
    return filter_valid_views(
        decode(messages, ["local_time", *fields]).drop("payload", "is_object")
    )


def validate_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid messages.

    ``fields`` must include ``local_time``. Only rejected messages keep their payload.
    """
    reason = (
        when(coalesce(octet_length("payload"), lit(0)) == 0, "empty_payload")
        .when(~col("is_object"), "malformed_json")
        .when(col("event_time").isNull(), "bad_local_time")
    )
    return (
        with_event_time(decode(messages, fields))
        .withColumn("reason", reason)
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
    )


def quarantine(messages: DataFrame, store: TableStore, load_id: LoadId) -> None:
    """Write every message to either ``ACCEPTED_EVENTS`` or ``REJECTED_MESSAGES``.

    Rejected messages are rare, so finding them with a second scan that decodes one field is
    cheaper than persisting every decoded event.
    """
    if store.has_applied(load_id):
        return
    outputs = {
        ACCEPTED_EVENTS: validate_messages(messages).where("reason IS NULL"),
        REJECTED_MESSAGES: validate_messages(messages, ["local_time"]).where(
            "reason IS NOT NULL"
        ),
    }
    with store.transaction(load_id) as transaction:
        run_concurrently(
            store.spark,
            [partial(transaction.append, *pair) for pair in outputs.items()],
        )


def explode_options(events: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode each event's ``option`` array into one row per entry, with a 1-based ``position``."""
    exploded = events.select(*keep_cols, posexplode("option").alias("index", "entry"))
    return exploded.select(*keep_cols, (col("index") + 1).alias("position"), "entry.*")
