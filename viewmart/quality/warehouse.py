"""Data quality checks for the star schema."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, lit, when

from viewmart.operators.execution import union_all
from viewmart.operators.joins import lookup_join
from viewmart.operators.skew import HotKeys
from viewmart.warehouse.model import (
    COUNTRY,
    DAILY_VIEWS,
    DATE,
    DAY_COLUMNS,
    DIMENSIONS,
    FACTS,
    HOURLY_VIEWS,
    Fact,
    Tables,
)
from viewmart.warehouse.star import count_table_rows

_TOLERANCE = 0.01


def key_integrity(tables: Tables, facts: Sequence[Fact] = FACTS) -> DataFrame:
    """Count null keys, dangling keys and unused dimension members per fact table and key column."""
    dfs = []
    for fact in facts:
        fact_table = lit(fact.name).alias("fact_table")
        foreign_keys = tables.read(fact).unpivot(
            [], list(fact.columns), "key_column", "key"
        )
        dfs.append(foreign_keys.select(fact_table, "*", lit(1).alias("uses")))
        for dimension in fact.dimensions:
            key_column = lit(dimension.key).alias("key_column")
            member_columns = [col(dimension.key).alias("key"), lit(1).alias("members")]
            dfs.append(
                tables.read(dimension).select(fact_table, key_column, *member_columns)
            )
        # Report every key column, even if its fact and dimension tables are both empty.
        key_columns = explode(lit(list(fact.columns))).alias("key_column")
        dfs.append(
            tables.spark.range(1, numPartitions=1).select(fact_table, key_columns)
        )

    references = col("uses")
    members = col("members")
    is_dangling = col("key").isNotNull() & (members == 0)
    return (
        union_all(dfs)
        .groupBy("fact_table", "key_column", "key")
        .agg(count(references).alias("uses"), count(members).alias("members"))
        .groupBy("fact_table", "key_column")
        .agg(
            F.sum(references).alias("fact_rows"),
            F.sum(when(col("key").isNull(), references).otherwise(0)).alias(
                "null_rows"
            ),
            F.sum(when(is_dangling, references).otherwise(0)).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_ids"),
            count_if((members > 0) & (references == 0)).alias("unused_members"),
        )
    )


def table_health(tables: Tables) -> DataFrame:
    """Return each table's ``row_count`` and ``dangling_rows`` (rows with an unmatched key)."""
    row_counts = count_table_rows({"row_count": tables}, DIMENSIONS)
    dimension_stats = row_counts.withColumn("dangling_rows", lit(0))
    return union_all(
        [dimension_stats, *(_check_fact_integrity(tables, fact) for fact in FACTS)]
    )


def reconcile_facts(tables: Tables) -> DataFrame:
    """Compare view counts per day between the hourly and daily fact tables.

    An interrupted load can leave the two out of sync. Each daily row is weighted by 1/n, where n
    is the number of countries that share its domain.
    """
    countries_per_domain = tables.read(COUNTRY).select(
        COUNTRY.key, count("*").over(Window.partitionBy("domain")).alias("sharers")
    )
    hourly = (
        tables.read(HOURLY_VIEWS).groupBy(DATE.key).agg(count("*").alias("hourly_rows"))
    )
    daily = (
        tables.read(DAILY_VIEWS)
        .groupBy(DATE.key, COUNTRY.key)
        .agg(count("*").alias("daily_rows"))
        .join(countries_per_domain, COUNTRY.key, "left")
        .withColumn("daily_views", col("daily_rows") / coalesce("sharers", lit(1)))
    )
    measures = ("hourly_rows", "daily_rows", "daily_views")
    return (
        union_all([hourly, daily])
        .join(tables.read(DATE), DATE.key, "left")
        .groupBy(*DAY_COLUMNS)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
        .withColumn(
            "agrees", F.abs(col("daily_views") - col("hourly_rows")) < _TOLERANCE
        )
    )


def _check_fact_integrity(tables: Tables, fact: Fact) -> DataFrame:
    fact_df = joined_df = tables.read(fact)
    dangling_conditions = []
    for dimension in fact.dimensions:
        join_keys = [dimension.key]
        dimension_df = tables.read(dimension).select(
            *join_keys, lit(True).alias(dimension.name)
        )
        joined_df = lookup_join(
            joined_df, dimension_df, join_keys, hot=HotKeys(fact_df, join_keys)
        )
        dangling_conditions.append(
            col(dimension.key).isNotNull() & col(dimension.name).isNull()
        )
    return joined_df.select(
        lit(fact.name).alias("table_name"),
        count("*").alias("row_count"),
        count_if(reduce(or_, dangling_conditions)).alias("dangling_rows"),
    )
