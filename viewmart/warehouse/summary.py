"""A summary table of daily view counts per product, upserted with new and late-arriving views.

It serves product view counts without scanning a fact table with one row per view.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from viewmart.functions.times import calendar_parts
from viewmart.operators.execution import union_all
from viewmart.storage.scratch import cached
from viewmart.storage.store import LoadId, Table, TableStore, partitions_of
from viewmart.warehouse.model import DATE, DAY_COLUMNS, HOURLY_VIEWS, PRODUCT, Tables
from viewmart.warehouse.star import count_views

# The partition column is a string because historical loads contain invalid calendar dates.
DAILY_PRODUCT_VIEWS = Table(
    "daily_product_views",
    {
        "product_id": "STRING",
        "year": "INT",
        "month": "INT",
        "day": "INT",
        "views": "BIGINT",
        "last_load": "STRING",
        "last_added": "BIGINT",
        "day_name": "STRING",
    },
    split_by="day_name",
)
_MERGE_KEYS = ["product_id", *DAY_COLUMNS]


def merge_warehouse(store: TableStore, warehouse: Tables, load_id: LoadId) -> None:
    """Seed the summary table by merging in counts from the warehouse's hourly fact table."""
    counts_df = count_views(warehouse, HOURLY_VIEWS, [PRODUCT, DATE])
    _merge_counts(store, counts_df.where(col("year").isNotNull()), load_id)


def merge_views(store: TableStore, views_df: DataFrame, load_id: LoadId) -> None:
    """Merge views into the daily counts by event date, rewriting only the affected partitions."""
    _merge_counts(
        store,
        views_df.withColumns({**calendar_parts("event_time"), "views": lit(1)}),
        load_id,
    )


def get_latest_changes(store: TableStore, load_id: LoadId) -> DataFrame:
    """Return all rows with ``views_before`` and ``action`` relative to the latest load, ``load_id``."""
    views_added = when(
        col("last_load") == _format_load_id(load_id), col("last_added")
    ).otherwise(0)
    views_before = col("views") - views_added
    action = (
        when(views_added == 0, "kept")
        .when(views_before == 0, "inserted")
        .otherwise("updated")
    )
    return store.read(DAILY_PRODUCT_VIEWS).select(
        *_MERGE_KEYS,
        views_before.alias("views_before"),
        "views",
        action.alias("action"),
    )


def _merge_counts(store: TableStore, counts_df: DataFrame, load_id: LoadId) -> None:
    if store.has_applied(load_id):
        return
    increments_df = (
        counts_df.where(col("product_id").isNotNull())
        .groupBy(*_MERGE_KEYS)
        .agg(F.sum("views").alias("views"))
        .withColumns({"added": col("views"), "day_name": concat_ws("-", *DAY_COLUMNS)})
    )
    with cached(increments_df), store.transaction(load_id) as transaction:
        affected_partitions = partitions_of(increments_df, "day_name")
        merged_df = (
            union_all(
                [
                    transaction.read(DAILY_PRODUCT_VIEWS, affected_partitions),
                    increments_df,
                ]
            )
            .groupBy(*_MERGE_KEYS, "day_name")
            .agg(F.sum("views").alias("views"), F.sum("added").alias("last_added"))
            .withColumn(
                "last_load",
                when(col("last_added").isNotNull(), _format_load_id(load_id)),
            )
        )
        transaction.replace(
            DAILY_PRODUCT_VIEWS,
            merged_df.hint("rebalance", "day_name"),
            affected_partitions,
        )


def _format_load_id(load_id: LoadId) -> str:
    return f"{load_id.writer}/{load_id.number}"
