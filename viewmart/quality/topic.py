"""Data quality checks for raw messages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, floor, unix_micros, when

from viewmart.functions.payloads import json_type, parse_object
from viewmart.operators.execution import with_column_evaluated_once
from viewmart.operators.sequences import with_next
from viewmart.schema import EVENT_FIELDS

# A topic has few partitions, so split each into offset buckets of these sizes for parallelism.
_OFFSET_BUCKET_SIZES = (2**10, 2**24)


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile the keys and JSON types observed per producer API version to detect schema drift."""
    parsed_payload = parse_object(col("payload"), "MAP<STRING, VARIANT>")
    version = col("fields")["api_version"]
    return (
        with_column_evaluated_once(messages, "fields", parsed_payload)
        .withColumn(
            "api_version", when(json_type(version) == "string", version.cast("string"))
        )
        .select("api_version", explode("fields").alias("field_name", "value"))
        .groupBy(
            "api_version", "field_name", json_type(col("value")).alias("json_type")
        )
        .agg(count("*").alias("messages"))
        .withColumn("declared", col("field_name").isin(*EVENT_FIELDS))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each partition."""
    offsets_df = messages.select(
        "partition_no", "offset_no", unix_micros("received_at").alias("micros")
    )
    offset = col("offset_no")
    next_offset = col("next.offset_no")
    gap_micros = col("next.micros") - col("micros")
    return (
        with_next(
            offsets_df,
            "partition_no",
            ["offset_no"],
            _OFFSET_BUCKET_SIZES,
            carry=["micros"],
        )
        .where(next_offset - 1 > offset)
        .select(
            "partition_no",
            (offset + 1).alias("first_missing"),
            (next_offset - 1).alias("last_missing"),
            (next_offset - offset - 1).alias("missing_offsets"),
            floor(gap_micros.cast("decimal(20, 0)") / 1000)
            .cast("bigint")
            .alias("gap_millis"),
        )
    )
