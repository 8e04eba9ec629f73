"""Query fact tables and join them to their dimensions."""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    to_date,
    try_make_timestamp_ntz,
)

from viewmart.operators.execution import union_all
from viewmart.operators.joins import fits_broadcast, lookup_join
from viewmart.operators.skew import HotKeys
from viewmart.storage.scratch import materialize
from viewmart.storage.store import Table, TableStore
from viewmart.warehouse.model import (
    DAILY_VIEWS,
    DATE,
    DAY_COLUMNS,
    HOURLY_VIEWS,
    Dimension,
    Fact,
    Tables,
)


def read_fact_views(
    tables: Tables, fact: Fact, day: datetime.date | None = None
) -> DataFrame:
    """Read a fact's keys with ``views``: 1 per detail row, or the rollup count for expired rows.

    Passing ``day`` prunes partitions in a ``TableStore`` and pushes a date key filter down to the
    scan for any source.
    """
    one_view = lit(1).cast("bigint")
    if isinstance(tables, TableStore) and fact.split_by:
        partitions = day and [f"{day.year}-{day.month}-{day.day}"]
        fact_df = tables.read(fact, partitions).withColumn("views", one_view)
        fact_df = fact_df.unionByName(tables.read(fact.expired, partitions))
    else:
        fact_df = tables.read(fact).withColumn("views", one_view)
    return (
        fact_df.where(col(DATE.key).isin(_get_slot_keys(tables, day)))
        if day
        else fact_df
    )


def count_views(
    tables: Tables,
    fact: Fact,
    by: Sequence[Dimension] | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Count a fact's ``views`` grouped by the ``by`` dimensions, which default to all of them.

    The result has each dimension's surrogate and natural keys, plus ``event_date`` when grouping
    by date; these are null for rows with no matching member. Rows are aggregated by surrogate key
    before the dimensions are joined.
    """
    by = by or fact.dimensions
    dimension_dfs = {dimension.key: tables.read(dimension) for dimension in by}
    counts_by_key = (
        read_fact_views(tables, fact, day)
        .groupBy(*dimension_dfs)
        .agg(F.sum("views").alias("views"))
    )
    if not all(map(fits_broadcast, dimension_dfs.values())):
        # Materialize the counts so that hot key detection doesn't rescan the fact table.
        counts_by_key = materialize(counts_by_key)
    counts = counts_by_key
    for key, dimension_df in dimension_dfs.items():
        counts = lookup_join(
            counts, dimension_df, [key], hot=HotKeys(counts_by_key, [key])
        )
    return counts.withColumn("event_date", slot_date()) if DATE in by else counts


def slot_date() -> Column:
    """Build a date from ``year``, ``month`` and ``day``, or null if the date is invalid."""
    midnight = [lit(0)] * 3
    return to_date(try_make_timestamp_ntz(*map(col, DAY_COLUMNS), *midnight))


def count_table_rows(
    warehouses: Mapping[str, Tables], tables_to_count: Sequence[Table]
) -> DataFrame:
    """Return one row per ``table_name``, with a row count column for each named warehouse."""
    spark = next(iter(warehouses.values())).spark
    table_names = explode(lit([table.name for table in tables_to_count])).alias(
        "table_name"
    )
    indicator_dfs = [
        tables.read(table).select(
            lit(table.name).alias("table_name"), lit(1).alias(warehouse_name)
        )
        for warehouse_name, tables in warehouses.items()
        for table in tables_to_count
    ]
    return (
        union_all([spark.range(1, numPartitions=1).select(table_names), *indicator_dfs])
        .groupBy("table_name")
        .agg(
            *(
                count(warehouse_name).alias(warehouse_name)
                for warehouse_name in warehouses
            )
        )
    )


def count_rows_per_day(tables: Tables) -> DataFrame:
    """Return the ``hourly_rows`` and ``daily_rows`` counts for each day in the date dimension."""
    facts_by_column = {"hourly_rows": HOURLY_VIEWS, "daily_rows": DAILY_VIEWS}
    date_df = tables.read(DATE)
    for column, fact in facts_by_column.items():
        counts_by_key = (
            tables.read(fact).groupBy(DATE.key).agg(count("*").alias(column))
        )
        date_df = date_df.join(counts_by_key, DATE.key, "left")
    return date_df.groupBy(*DAY_COLUMNS).agg(
        *(coalesce(F.sum(column), lit(0)).alias(column) for column in facts_by_column)
    )


def _get_slot_keys(tables: Tables, day: datetime.date) -> list[int]:
    """Return the date dimension keys for the day's 25 time slots."""
    date_df = tables.read(DATE).where(
        (col("year") == day.year)
        & (col("month") == day.month)
        & (col("day") == day.day)
    )
    return [row[0] for row in date_df.select(DATE.key).collect()]
