"""Ranking, top-N and share-of-total operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, spark_partition_id

from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize

SortOrder = Sequence[Column | str]


def ranked(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder, top_n: int | None = None
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, keeping only the first ``top_n`` rows if given.

    With ``top_n``, Spark applies a per-group limit in each task before the shuffle, so groups
    may be of any size. Without it, each group is sorted in a single task.
    """
    df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    if top_n is not None:
        df = df.where(col("rank") <= top_n)
    return df.withColumn("rank", col("rank").cast("bigint"))


def with_global_rank(df: DataFrame, order: SortOrder, value_col: str) -> DataFrame:
    """Add a global ``rank``, plus the ``running_total`` and ``total`` of an integer column.

    An unpartitioned window would sort all rows in one task. Instead, each range partition is
    ranked independently and then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to keep the partition assignment stable.
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = (
        partitioned_df.groupBy("_range").agg(count("*"), F.sum(value_col)).collect()
    )
    num_partitions = 1 + max((partition_id for partition_id, _, _ in totals), default=0)
    row_counts = [0] * num_partitions
    partition_sums = [0] * num_partitions
    for partition_id, row_count, partition_sum in totals:
        row_counts[partition_id], partition_sums[partition_id] = (
            row_count,
            partition_sum,
        )

    def partition_offset(values: list[int]) -> Column:
        return lit(list(accumulate(values, initial=0))).cast("array<bigint>")[
            col("_range")
        ]

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.withColumns(
        {
            "rank": partition_offset(row_counts) + row_number().over(window),
            "running_total": partition_offset(partition_sums)
            + F.sum(value_col).over(window),
            "total": lit(sum(partition_sums)).cast("bigint"),
        }
    ).drop("_range")


def share_of_small_group(value_col: str, group_cols: Sequence[str]) -> Column:
    """Return a row's share of its group total, for bounded groups such as the hours of a day."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))


def with_share(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """Add each row's ``share`` of its group total, for groups of any size with non-null keys."""
    df = materialize(df)
    totals = df.groupBy(*group_cols).agg(F.sum(value_col).alias("_total"))
    return (
        lookup_join(df, totals, group_cols)
        .withColumn("share", col(value_col) / col("_total"))
        .drop("_total")
    )
