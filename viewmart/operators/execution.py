"""Utilities for controlling Spark query planning and execution."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how often it is referenced.

    Catalyst inlines a projected expression into every filter that references it. Generator output
    can't be inlined, so the expression is wrapped in a single-element array and exploded.
    """
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the underlying files or cached data.

    If Spark has no statistics, as with a database table, this returns the maximum possible size.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def with_session_conf(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Apply config overrides to a batch or streaming DataFrame without affecting other jobs.

    The DataFrame is rebound to an isolated session unless the overrides are already in effect.
    """
    spark = df.sparkSession
    if all(spark.conf.get(key) == value for key, value in overrides.items()):
        return df
    isolated_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if isolated_session.conf.get(key, None) != value:
            isolated_session.conf.set(key, value)
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_max_shuffle_partitions(df: DataFrame, max_partitions: int) -> DataFrame:
    """Return the DataFrame with its shuffle partition count capped at ``max_partitions``."""
    return with_session_conf(
        df,
        {_SHUFFLE_PARTITIONS_KEY: str(min(max_partitions, get_shuffle_partitions(df)))},
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all of them even if one fails.

    The threads inherit the caller's job group, so stopping a stream cancels them too.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(copy_context().run, action) for action in actions]
    return [future.result() for future in futures]
