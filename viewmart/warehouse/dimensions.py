"""Resolve the dimension members for a batch of views and assign surrogate keys to new ones.

All dimensions are processed together in one *members* DataFrame, so each batch is scanned once.
It holds a ``dimension`` name, a surrogate ``key`` and the natural key columns of every dimension,
with nulls in the columns that belong to other dimensions. Stored dimensions are only filtered
against the batch, so downstream work scales with batch size rather than warehouse size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    lit,
    row_number,
    sequence,
    when,
)

from viewmart.operators.execution import union_all
from viewmart.operators.joins import fits_broadcast, lookup_join
from viewmart.operators.skew import hash_bucket
from viewmart.warehouse.model import COUNTRY, DATE, WHOLE_DAY_HOUR, Dimension

# Number of independent hash buckets for surrogate key generation, which caps its parallelism.
SURROGATE_KEY_BUCKETS = 16_384


def extract_dimension_values(
    views: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Return the distinct values of each dimension's source columns in the views."""
    when_clauses = " ".join(
        f"WHEN grouping({d.seen_as[0]}) = 0 THEN '{d.name}'" for d in dimensions
    )
    grouped = views.groupingSets(
        [d.seen_as for d in dimensions], *_get_source_columns(dimensions)
    )
    return grouped.agg(expr(f"CASE {when_clauses} END AS dimension"))


def derive_candidate_members(
    batch_values: DataFrame,
    dimensions: Sequence[Dimension],
    countries: DataFrame | None,
) -> DataFrame:
    """Expand a batch's dimension values into candidate members.

    Each day expands to 25 time slots (24 hourly and one whole-day), and each domain to the
    countries listed for it in the lookup table.
    """
    if DATE in dimensions:
        hours = when(
            col("dimension") == DATE.name, sequence(lit(0), lit(WHOLE_DAY_HOUR))
        )
        batch_values = batch_values.withColumn("hour", explode_outer(hours))
    if COUNTRY in dimensions:
        country_filter = f"dimension != '{COUNTRY.name}' OR country_name IS NOT NULL"
        batch_values = lookup_join(batch_values, countries, ["domain"]).where(
            country_filter
        )
    return batch_values


def get_stored_members(
    dimension_rows: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Convert the union of the dimension tables to the members schema."""
    when_clauses = " ".join(
        f"WHEN {d.key} IS NOT NULL THEN '{d.name}'" for d in dimensions
    )
    return dimension_rows.selectExpr(
        f"CASE {when_clauses} END AS dimension",
        f"coalesce({', '.join(d.key for d in dimensions)}) AS key",
        *(column for dimension in dimensions for column in dimension.natural_key),
    )


def resolve_members(
    batch_values: DataFrame,
    dimensions: Sequence[Dimension],
    stored_members: DataFrame,
    countries: DataFrame | None,
) -> DataFrame:
    """Return the batch's distinct members, with ``is_new`` set and a null key if not yet stored.

    Pass the materialized output of ``extract_dimension_values`` as ``batch_values``. If it is
    small enough to broadcast, unmatched stored members are not shuffled.

    Matching is null-safe, so null becomes a member only once. Duplicate stored members resolve to
    the lowest key to avoid double-counting views. No time slots are added to a day that already
    has any stored.

    Each member also gets a unique ``serial`` without a global counter: members are hashed into
    buckets (the ``lane`` column), and bucket ``i`` of ``n`` assigns ``i``, ``i + n`` and so on.
    """
    # Struct equality treats nulls in the same fields as equal, which makes the join null-safe.
    join_key = (
        f"struct(dimension, {', '.join(_get_source_columns(dimensions))}) AS value"
    )
    filter_values = (
        broadcast(batch_values) if fits_broadcast(batch_values) else batch_values
    )
    batch_values = batch_values.selectExpr("*", join_key)
    stored_values = stored_members.selectExpr("*", join_key)
    matched_members = stored_values.join(
        filter_values.selectExpr(join_key), "value", "semi"
    )
    bucket_window = Window.partitionBy("lane").orderBy("value")
    peer_window = bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    serial = (row_number().over(bucket_window) - 1).cast(
        "bigint"
    ) * SURROGATE_KEY_BUCKETS + col("lane")
    return (
        union_all(
            [
                matched_members,
                derive_candidate_members(batch_values, dimensions, countries),
            ]
        )
        .withColumn("lane", hash_bucket(["value"], SURROGATE_KEY_BUCKETS))
        # The aggregation and the window functions share this single shuffle.
        .repartition("lane")
        .groupBy("lane", "value", *stored_members.drop("key").columns)
        .agg(F.min("key").alias("key"))
        .withColumns({"stored_peers": count("key").over(peer_window), "serial": serial})
        .where(f"key IS NOT NULL OR stored_peers = 0 OR dimension != '{DATE.name}'")
        .selectExpr(*stored_members.columns, "key IS NULL AS is_new", "serial")
    )


def get_max_surrogate_key(members: DataFrame) -> int:
    """Return the maximum surrogate key, or 0 if there are no members."""
    return members.agg(F.max("key")).first()[0] or 0


def with_surrogate_keys(members: DataFrame, max_key: int) -> DataFrame:
    """Assign keys above ``max_key`` to new members from ``resolve_members``. Keys have gaps."""
    return members.withColumn("key", coalesce("key", col("serial") + 1 + max_key))


def to_dimension_rows(dimension: Dimension, members: DataFrame) -> DataFrame:
    """Select one dimension's members and project them to its table schema."""
    dimension_members = members.where(f"dimension = '{dimension.name}'")
    return dimension_members.selectExpr(
        f"key AS {dimension.key}", *dimension.natural_key
    )


def _get_source_columns(dimensions: Sequence[Dimension]) -> list[str]:
    return [column for dimension in dimensions for column in dimension.seen_as]
