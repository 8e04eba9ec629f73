"""Archive the raw topic to files so jobs can be replayed after broker retention expires."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    to_date,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from viewmart.functions.times import from_wall_clock_seconds
from viewmart.schema import MESSAGE_COLUMNS
from viewmart.sources.tables import read_parquet
from viewmart.streaming.runner import StreamSettings


def received_utc() -> Column:
    """Return the broker timestamp as UTC wall-clock time, regardless of the session time zone."""
    return from_wall_clock_seconds(unix_seconds("received_at"))


def start_archive(
    messages: DataFrame, settings: StreamSettings, path: str
) -> StreamingQuery:
    """Write each message exactly once and unmodified, partitioned by ``received_date``."""
    dated_messages = messages.withColumn("received_date", to_date(received_utc()))
    return (
        settings.writer(dated_messages)
        .format("parquet")
        .partitionBy("received_date")
        .start(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived messages, ignoring files from uncommitted batches."""
    return read_parquet(spark, path, {**MESSAGE_COLUMNS, "received_date": "DATE"})


def summarize_archive(archive: DataFrame) -> DataFrame:
    """Summarize the archive by topic partition and date, to reconcile against broker offsets."""
    return archive.groupBy("partition_no", "received_date").agg(
        count("*").alias("messages"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        coalesce(F.sum(octet_length("payload")), lit(0)).alias("payload_bytes"),
        count_if(col("payload").isNull()).alias("null_payloads"),
    )
