"""Skew-resistant window operators over the ordered rows of each key.

A window partitioned by the key alone would sort a hot key in a single task. These operators
split each key's rows into range buckets, do most of the work within each bucket, and combine
only the boundary rows across buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    floor,
    lag,
    last,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from viewmart.operators.execution import union_all
from viewmart.storage.scratch import materialize


def range_bucket(position: Column, bucket_size: int) -> Column:
    """Return the index of the range bucket that contains an integer position."""
    return floor(position / bucket_size)


def with_next(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket_sizes: Sequence[int],
    carry: Sequence[str] = (),
    ties: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``next``: the ``order`` and ``carry`` columns of the key's next row, or null.

    The first ``order`` column must be an integer. ``bucket_sizes`` are increasing bucket widths
    on that column. Only the first and last row of each bucket pass to the next level, and finally
    to a window over the whole key. With ``ties``, tied rows all get the first row after the tie.

    ``tasks`` sets the partition count for each sort. Without it, Spark sizes partitions by
    compressed bytes, so highly compressible data puts more rows in each task.
    """
    resolved_dfs = []
    pending_df = df.withColumn("_waiting", lit(True))
    is_pending = col("_waiting")
    next_row = col("next")
    window = Window.partitionBy(key, "_stretch").orderBy(*order)
    for size in (*bucket_sizes, None):
        bucket = range_bucket(col(order[0]), size) if size else lit(0)
        pending_df = pending_df.withColumn("_stretch", bucket)
        if tasks:
            # The window ignores a constant bucket, so partitioning by it would add a shuffle.
            partition_cols = [key, "_stretch"] if size else [key]
            pending_df = pending_df.repartition(tasks, *partition_cols)
        lead_df = pending_df.withColumns(
            {
                "next": lead(struct(*order, *carry)).over(window),
                "_first": lag(order[0]).over(window).isNull(),
            }
        )
        if ties:
            lead_df = lead_df.withColumn("next", last("next").over(window))
        resolved_dfs.append(
            lead_df.where(is_pending & next_row.isNotNull() if size else is_pending)
        )
        pending_df = (
            lead_df.withColumn("_waiting", is_pending & next_row.isNull())
            .where(col("_first") | is_pending)
            .drop("next", "_first")
        )
    return union_all(resolved_dfs).drop("_waiting", "_stretch", "_first")


def pair_with_next_rows(
    df: DataFrame, key: str, order: Sequence[str], lookahead: int, bucket_size: int
) -> DataFrame:
    """Pair each row with each of the next ``lookahead`` rows for the same key.

    ``next`` holds the ``order`` columns of the paired row. ``order`` must start with an integer
    column and have no ties. Only the first and last ``lookahead`` rows of a bucket can pair
    across buckets, so only those are shuffled to a single task per key.
    """

    def with_leads(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        leads = (
            lead(struct(*order), offset + 1).over(window) for offset in range(lookahead)
        )
        return input_df.withColumn("_following", array_compact(array(*leads)))

    bucket = range_bucket(col(order[0]), bucket_size)
    bucket_window = Window.partitionBy(key, bucket).orderBy(*order)
    local_df = materialize(
        with_leads(df, bucket_window).withColumn(
            "_turn", row_number().over(bucket_window)
        )
    )
    boundary_df = local_df.where(
        (col("_turn") <= lookahead) | (F.size("_following") < lookahead)
    )
    cols = [*df.columns, explode("_following").alias("next")]
    boundary_pairs = with_leads(
        boundary_df, Window.partitionBy(key).orderBy(*order)
    ).select(*cols)
    crosses_bucket = bucket != range_bucket(col("next")[order[0]], bucket_size)
    return local_df.select(*cols).unionByName(boundary_pairs.where(crosses_bucket))


def with_latest_as_of(
    df: DataFrame,
    key: str,
    position_col: str,
    value_col: str,
    condition: Column,
    bucket_size: int,
) -> DataFrame:
    """Return rows matching ``condition``, each with the key's latest non-null value as of that row.

    This is an as-of self-join. The added ``latest`` column is a struct of the position and the
    value, or null. Each key must have at most one row per position.
    """
    df = df.withColumn("_stretch", range_bucket(col(position_col), bucket_size))
    bucket_window = Window.partitionBy(key, "_stretch").orderBy(position_col)
    key_window = Window.partitionBy(key).orderBy("_stretch")
    observation = when(col(value_col).isNotNull(), struct(position_col, value_col))
    local_df = materialize(
        df.withColumn("latest", last(observation, ignorenulls=True).over(bucket_window))
        .withColumn("_closes", lead(position_col).over(bucket_window).isNull())
        .where(condition | col("_closes"))
    )
    carryover_df = local_df.where("_closes").select(
        key,
        "_stretch",
        last("latest", ignorenulls=True)
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_inherited"),
    )
    return (
        local_df.where(condition)
        .join(carryover_df, [key, "_stretch"])
        .withColumn("latest", coalesce("latest", "_inherited"))
        .drop("_stretch", "_closes", "_inherited")
    )


def with_forward_rolling_sum(
    df: DataFrame,
    key: str,
    position_col: str,
    value_col: str,
    lookahead: int,
    bucket_size: int,
) -> DataFrame:
    """Add ``sum_ahead``: the per-key sum over the range ``[position, position + lookahead]``.

    Rows near the start of a bucket are replicated to the previous bucket to complete its sums.
    """
    bucket_size = max(bucket_size, lookahead)
    bucket = range_bucket(col(position_col), bucket_size)
    first_bucket = range_bucket(col(position_col) - lookahead, bucket_size)
    window = (
        Window.partitionBy(key, "_stretch")
        .orderBy(position_col)
        .rangeBetween(0, lookahead)
    )
    return (
        df.withColumn("_stretch", explode(sequence(first_bucket, bucket)))
        .withColumn("sum_ahead", F.sum(value_col).over(window))
        .where(col("_stretch") == bucket)
        .drop("_stretch")
    )


def with_island_start(
    intervals: DataFrame, group_cols: Sequence[str], start: str, end: str, max_gap: int
) -> DataFrame:
    """Add ``chain_start``: the start of the island containing each interval (gaps and islands).

    Intervals run from ``start`` to ``end`` and may overlap. A gap over ``max_gap`` starts a new
    island. Each group is sorted in one task, so pass one interval per bucket, not one per event.
    """
    window = Window.partitionBy(*group_cols).orderBy(start)
    max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = when(max_end.isNull() | (col(start) - max_end > max_gap), col(start))
    return intervals.withColumn("chain_start", island_start).withColumn(
        "chain_start", F.max("chain_start").over(window)
    )
