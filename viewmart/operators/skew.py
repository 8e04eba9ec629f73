"""Skew detection and salting for hot keys."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    xxhash64,
)

from viewmart.operators.execution import get_shuffle_partitions

# Average bucket size, as a fraction of the heavy-bucket threshold.
_BUCKET_FILL_RATIO = 1 / 32
# Hot-key threshold and target rows per salt value, as fractions of an average shuffle partition.
_HOT_KEY_FILL_RATIO = 1 / 2
_SALT_FILL_RATIO = 1 / 8


def hash_bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    """Hash the keys to a deterministic bucket id from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


class HeavyBuckets:
    """The hash buckets of a key that contain at least ``min_share`` of the rows.

    Every key that meets the threshold falls in a heavy bucket. Counting buckets instead of keys
    keeps the shuffle small at any key cardinality, and at most ``1 / min_share`` can be heavy.
    This is the coarse count of Fang et al., "Computing Iceberg Queries Efficiently" (1998).
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], min_share: float):
        self.bucket = hash_bucket(keys, math.ceil(1 / (min_share * _BUCKET_FILL_RATIO)))
        counts = rows.select(self.bucket.alias("bucket")).rollup("bucket").count()
        top_counts = dict(
            counts.orderBy(desc("count")).take(math.ceil(1 / min_share) + 1)
        )
        self.total: int = top_counts.pop(None, 0)
        self.sizes = {
            bucket: n for bucket, n in top_counts.items() if n >= min_share * self.total
        }


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return keys in at least ``min_share`` of rows, with their exact ``count`` and the ``total``.

    Only rows in heavy buckets are counted by key, so the long tail is never shuffled.
    """
    heavy_buckets = HeavyBuckets(rows, keys, min_share)
    return (
        rows.where(heavy_buckets.bucket.isin(list(heavy_buckets.sizes)))
        .groupBy(*keys)
        .count()
        .where(col("count") >= min_share * heavy_buckets.total)
        .withColumn("total", lit(heavy_buckets.total).cast("bigint"))
    )


class HotKeys:
    """Per-key salt counts for spreading hot keys across tasks, computed on first use."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = keys

    @property
    def any(self) -> bool:
        """Whether any key needs salting."""
        return bool(self._heavy.sizes)

    @property
    def hot_rows(self) -> int:
        """The number of rows whose key has multiple salt values."""
        return sum(self._heavy.sizes.values())

    @property
    def ordinary_rows(self) -> int:
        """The number of rows whose key has a single salt value."""
        return self._heavy.total - self.hot_rows

    @cached_property
    def lanes(self) -> Column:
        """The number of salt values for each row's key."""
        if not self.any:
            return lit(1)
        rows_per_salt = (
            self._heavy.total / get_shuffle_partitions(self._rows) * _SALT_FILL_RATIO
        )
        salt_counts = [
            math.ceil(size / rows_per_salt) for size in self._heavy.sizes.values()
        ]
        salt_count_by_bucket = map_from_arrays(
            lit(list(self._heavy.sizes)), lit(salt_counts)
        )
        return coalesce(
            try_element_at(salt_count_by_bucket, self._heavy.bucket), lit(1)
        )

    def lane_by(self, *salt_cols: Column | str) -> Column:
        """Assign each row one of its key's salt values by hashing ``salt_cols``."""
        return pmod(xxhash64(*salt_cols), self.lanes).cast("int")

    @cached_property
    def _heavy(self) -> HeavyBuckets:
        return HeavyBuckets(
            self._rows,
            self._keys,
            _HOT_KEY_FILL_RATIO / get_shuffle_partitions(self._rows),
        )
