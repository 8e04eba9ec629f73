"""Jobs that ingest raw messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, octet_length

from viewmart.enrichment import decoding
from viewmart.schema import EVENT_FIELDS, MESSAGE_KEY, OPTION_FIELDS
from viewmart.sources import tables
from viewmart.storage.scratch import new_workspace_path
from viewmart.storage.store import LoadId, TableStore
from viewmart.streaming import archive
from viewmart.streaming.replay import replay
from viewmart.warehouse.loader import LOADED_FIELDS


def source_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an archive and summarize its contents by partition and day."""
    workspace = new_workspace_path(spark, "archive")
    path = f"{workspace}/archive"
    replay(
        tables.messages(spark, data_dir),
        workspace,
        partial(archive.start_archive, path=path),
    )
    return archive.summarize_archive(archive.read_archive(spark, path))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and write every message, then return the events with their option counts."""
    events = decoding.decode(tables.messages(spark, data_dir))
    written_df = tables.write_parquet(
        events.select(*MESSAGE_KEY, "is_object", *EVENT_FIELDS),
        new_workspace_path(spark, "events"),
    )
    return written_df.withColumn("option_count", array_size("option")).drop("option")


def project_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode only the six fields needed by the warehouse load from each JSON object."""
    events = decoding.decode(tables.messages(spark, data_dir), LOADED_FIELDS)
    return events.where("is_object").select(*MESSAGE_KEY, *LOADED_FIELDS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid events and rejected messages to separate tables, and return the rejects."""
    store = TableStore(spark, new_workspace_path(spark, "quarantine"))
    decoding.quarantine(tables.messages(spark, data_dir), store, LoadId("quarantine"))
    return store.read(decoding.REJECTED_MESSAGES).select(
        *MESSAGE_KEY,
        "reason",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )


def flatten_event_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message's selected options into a flat child table."""
    events = decoding.decode(tables.messages(spark, data_dir), ["product_id", "option"])
    return decoding.explode_options(events, [*MESSAGE_KEY, "product_id"]).select(
        *MESSAGE_KEY, "position", "product_id", *OPTION_FIELDS
    )
