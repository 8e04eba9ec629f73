"""Manually maintained lookup tables: countries by top-level domain, and user-agent rules.

Paths ending in ``.csv`` are read as CSV with a header row; all others are read as Parquet.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, count, get, lit, split

_COUNTRY_SCHEMA = "country STRING, tld STRING"
_RULE_SCHEMA = (
    "rule_no BIGINT, kind STRING, token STRING, second_token STRING, family STRING"
)


def read_country_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``domain`` and ``country_name`` from every row, normalizing ``" .de"`` to ``de``."""
    return _read_csv(spark, path, _COUNTRY_SCHEMA).select(
        get(split("tld", r"\."), 1).alias("domain"),
        coalesce("country", lit("")).alias("country_name"),
    )


def read_country_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct ``domain`` and ``country_name`` pairs. Countries may share a domain."""
    return read_country_lines(spark, path).distinct()


def profile_country_lookup(lookup_df: DataFrame) -> DataFrame:
    """Profile the lookup for duplicate rows, shared domains and countries with multiple domains."""
    pair_counts = lookup_df.groupBy("domain", "country_name").agg(
        count("*").alias("lines")
    )
    return pair_counts.withColumns(
        {
            "domain_countries": count("*").over(Window.partitionBy("domain")),
            "country_domains": count("*").over(Window.partitionBy("country_name")),
        }
    )


def read_agent_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read the user-agent rule table used by ``AgentRules``."""
    return _read_csv(spark, path, _RULE_SCHEMA)


def _read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if not path.endswith(".csv"):
        return reader.parquet(path)
    # Columns are resolved by position, so extra whitespace in header names is harmless.
    return reader.csv(path, header=True, encoding="UTF-8", escape='"', multiLine=True)
