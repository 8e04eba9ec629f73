"""Streaming sources for the event topic: Kafka or a directory of Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmart.schema import MESSAGE_COLUMNS, to_ddl


def read_kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Subscribe to a topic, passing ``options`` through to Spark's Kafka source.

    By default, a query with a new checkpoint starts from the earliest offsets, so no message
    still retained by the broker is skipped.
    """
    options = {"startingOffsets": "earliest", **options}
    return from_kafka_records(spark.readStream.load(format="kafka", **options))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


def read_file_stream(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Stream messages from a directory, with reader ``options`` such as ``maxFilesPerTrigger``."""
    reader = spark.readStream.schema(to_ddl(MESSAGE_COLUMNS)).options(**(options or {}))
    return reader.parquet(path).select(*MESSAGE_COLUMNS)
