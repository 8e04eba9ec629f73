"""Build fact rows by resolving views to dimension surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when

from viewmart.operators.joins import lookup_join
from viewmart.operators.skew import HotKeys
from viewmart.warehouse.model import (
    COUNTRY,
    DATE,
    DAY_COLUMNS,
    DAY_PARTITION_COLUMN,
    WHOLE_DAY_HOUR,
    Dimension,
    Fact,
)


def build_key_lookup(
    dimension: Dimension, members: DataFrame, whole_day: bool = False
) -> DataFrame:
    """Build a lookup table of a dimension's join keys followed by its surrogate key.

    Countries are joined on domain only, so a view matches every country that shares its domain.
    """
    if dimension == DATE and whole_day:
        return members.where(f"hour = {WHOLE_DAY_HOUR}").select(*DATE.seen_as, DATE.key)
    join_keys = dimension.seen_as if dimension == COUNTRY else dimension.natural_key
    return members.select(*join_keys, dimension.key)


def with_dimension_keys(
    views: DataFrame,
    lookups: Sequence[DataFrame],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Add the surrogate key from each ``build_key_lookup`` table.

    Null or unmatched values get a null key. The views are pruned to the join keys and
    ``passthrough_columns`` before joining.
    """
    join_keys_per_lookup = [lookup.columns[:-1] for lookup in lookups]
    df = views.select(
        *passthrough_columns,
        *(column for join_keys in join_keys_per_lookup for column in join_keys),
    )
    for lookup, join_keys in zip(lookups, join_keys_per_lookup, strict=True):
        df = lookup_join(df, lookup, join_keys, hot=HotKeys(views, join_keys))
    return df


def fact_rows(
    fact: Fact, views: DataFrame, members: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Build fact rows from the views and the distinct dimension members they reference."""
    lookups = [build_key_lookup(d, members[d], fact.whole_day) for d in fact.dimensions]
    fact_df = with_dimension_keys(views, lookups)
    if not fact.split_by:
        return fact_df.select(*fact.columns)
    partition_value = when(col(DATE.key).isNotNull(), day_name()).alias(
        DAY_PARTITION_COLUMN
    )
    return fact_df.select(*fact.columns, partition_value).hint(
        "rebalance", DAY_PARTITION_COLUMN
    )


def day_name() -> Column:
    """Return the day partition value for a row's ``year``, ``month`` and ``day``."""
    return concat_ws("-", *DAY_COLUMNS)


def repartition_by_day(fact_df: DataFrame, date_df: DataFrame) -> DataFrame:
    """Rebalance fact rows by day for rewriting: one file per small day, several per large day."""
    partition_lookup = date_df.select(DATE.key, day_name().alias(DAY_PARTITION_COLUMN))
    return lookup_join(fact_df, partition_lookup, [DATE.key]).hint(
        "rebalance", DAY_PARTITION_COLUMN
    )
