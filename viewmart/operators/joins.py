"""Join a large, skewed table to a lookup table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from viewmart.operators.execution import get_shuffle_partitions, size_in_bytes
from viewmart.operators.skew import HotKeys

# Kept low because each broadcast is collected on the driver, and iterative jobs create dozens.
_ITERATIVE_BROADCAST_BYTES = 256 * 1024


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows' size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size_in_bytes(rows) <= threshold


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join to a lookup table without sending all rows of a hot key to a single task.

    The lookup is broadcast if its estimated size is within the threshold. Otherwise both sides are
    shuffled: hot keys, including null, are salted and their lookup rows are replicated for each
    salt value. Adaptive query execution (AQE) alone is not enough, because it doesn't split a
    skewed join that directly follows an aggregation, as most lookup joins do.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Pass ``hot`` to reuse hot-key statistics,
    or to compute them from a cheaper table with the same keys.
    """
    return _broadcast_or_salted_join(
        rows, lookup, keys, how, hot, broadcast=fits_broadcast(lookup)
    )


def iterative_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like ``lookup_join``, for jobs that join a similarly sized lookup in every iteration.

    Spark's broadcast threshold is meant for a single join, but an iterative job pays that cost in
    every iteration. Only very small lookups are broadcast; the rest are shuffled.
    """
    if _fits_iterative_broadcast(lookup):
        return _broadcast_or_salted_join(rows, lookup, keys, how, hot, broadcast=True)
    # Force a sort-merge join so that Spark doesn't auto-broadcast either side.
    return _broadcast_or_salted_join(
        rows, lookup.hint("merge"), keys, how, hot, broadcast=False
    )


class RepeatedJoin:
    """Context manager for inner-joining one materialized table to a new lookup in each iteration.

    Works like ``iterative_join``, but the table is salted and shuffled only once, the first time a
    lookup is too large to broadcast. The shuffled copy is cached until the ``with`` block exits.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._hot = HotKeys(rows, [key])
        self._shuffled: DataFrame | None = None

    def __enter__(self) -> "RepeatedJoin":
        return self

    def __exit__(self, *_exc_info) -> None:
        if self._shuffled is not None:
            self._shuffled.unpersist()

    def join(self, lookup: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
        """Join ``lookup``, estimating its size from the materialized ``sized_like`` if given."""
        if _fits_iterative_broadcast(lookup if sized_like is None else sized_like):
            return self._rows.join(F.broadcast(lookup), self._key)
        keys = [self._key, "_lane"]
        if self._shuffled is None:
            salted_df = _add_salt(self._rows, self._hot).repartition(
                get_shuffle_partitions(self._rows), *keys
            )
            self._shuffled = salted_df.sortWithinPartitions(*keys).persist()
        replicated_lookup = _replicate_lookup(
            lookup, self._rows, [self._key], self._hot
        )
        return self._shuffled.join(replicated_lookup.hint("merge"), keys).drop("_lane")


def _fits_iterative_broadcast(lookup: DataFrame) -> bool:
    return size_in_bytes(lookup) <= _ITERATIVE_BROADCAST_BYTES and fits_broadcast(
        lookup
    )


def _broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys | None,
    broadcast: bool,
) -> DataFrame:
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a {how} join would repeat the lookup's copied rows")
    if broadcast:
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot = hot or HotKeys(rows, keys)
    if not hot.any:
        return rows.join(lookup, list(keys), how)
    replicated_lookup = _replicate_lookup(lookup, rows, keys, hot)
    return (
        _add_salt(rows, hot)
        .join(replicated_lookup, [*keys, "_lane"], how)
        .drop("_lane")
    )


def _add_salt(rows: DataFrame, hot: HotKeys) -> DataFrame:
    # Unlike a random salt, one derived from row content and partition ID is stable across task
    # retries. The partition ID spreads exact duplicate rows across salt values.
    return rows.withColumn("_lane", hot.lane_by(spark_partition_id(), *rows.columns))


def _replicate_lookup(
    lookup: DataFrame, rows: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    # Cast the join keys, since equal values only hash identically if their types match.
    aligned_lookup = lookup.withColumns(
        {k: col(k).cast(rows.schema[k].dataType) for k in keys}
    )
    return aligned_lookup.withColumn("_lane", explode(sequence(lit(0), hot.lanes - 1)))
