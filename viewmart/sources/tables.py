"""Input tables, stored in a data directory as one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.schema import (
    EVENT_COLUMNS,
    REPAIR_COLUMNS,
    MESSAGE_COLUMNS,
    Columns,
    to_ddl,
)
from viewmart.sources.lookups import read_agent_rules, read_country_lookup


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read Parquet with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(columns)).parquet(path)


def write_parquet(rows: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists.

    With ``split_by``, the output is rebalanced and partitioned by that column, so small partitions
    get one file and large partitions get several.
    """
    if split_by:
        rows.hint("rebalance", split_by).write.partitionBy(split_by).parquet(path)
    else:
        rows.write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived page events, which are decoded but not cleaned."""
    return read_parquet(spark, table_path(data_dir, "product_views"), EVENT_COLUMNS)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw messages of the event topic."""
    return read_parquet(spark, table_path(data_dir, "view_messages"), MESSAGE_COLUMNS)


def mends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the replacement payloads that producers submitted for topic messages."""
    return read_parquet(spark, table_path(data_dir, "mended_messages"), REPAIR_COLUMNS)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup of countries by top-level domain."""
    return read_country_lookup(spark, table_path(data_dir, "country_tlds"))


def agent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rules that classify user agents by browser and operating system."""
    return read_agent_rules(spark, table_path(data_dir, "agent_rules"))
