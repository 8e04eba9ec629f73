"""Retention for fact tables, which otherwise grow indefinitely by one row per view."""

import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from viewmart.storage.store import TableStore, Transaction, partitions_of
from viewmart.warehouse.facts import day_name, repartition_by_day
from viewmart.warehouse.maintenance import ensure_day_partitions
from viewmart.warehouse.model import (
    DATE,
    DATED_FACTS,
    DAY_COLUMNS,
    DAY_PARTITION_COLUMN,
    Fact,
)


def expire_facts(store: TableStore, cutoff: datetime.date) -> None:
    """Roll up hourly and daily fact rows dated before ``cutoff`` into view counts.

    Reports combine the rollups with the remaining rows, so their results are unchanged. Totals
    are verified before the single commit. Late-arriving views are rolled up by the next run, and
    rows without a date never expire. Only the expiring day partitions are read.
    """
    ensure_day_partitions(store)
    with store.transaction(store.next_load("expire")) as transaction:
        is_expired = array(*DAY_COLUMNS) < lit([cutoff.year, cutoff.month, cutoff.day])
        expired_slots = (
            transaction.read(DATE)
            .where(is_expired)
            .withColumn(DAY_PARTITION_COLUMN, day_name())
        )
        expired_days = partitions_of(expired_slots, DAY_PARTITION_COLUMN)
        for fact in DATED_FACTS:
            if folders := transaction.folders(fact, expired_days):
                _aggregate_expired_partitions(store, transaction, fact, folders)


def _aggregate_expired_partitions(
    store: TableStore, transaction: Transaction, fact: Fact, folders: list[str]
) -> None:
    old_rollup_folders = transaction.folders(
        fact.expired, {folder.rpartition("=")[2] for folder in folders}
    )
    combined_df = (
        store.scan(fact, folders)
        .withColumn("views", lit(1))
        .union(store.scan(fact.expired, old_rollup_folders))
    )
    rollup_df = combined_df.groupBy(*fact.columns).agg(F.sum("views").alias("views"))
    new_rollup_folders = transaction.swap(
        fact.expired,
        old_rollup_folders,
        repartition_by_day(rollup_df, transaction.read(DATE)),
    )
    expected_total, written_total = (
        df.agg(F.sum("views")).first()[0]
        for df in (combined_df, store.scan(fact.expired, new_rollup_folders))
    )
    if expected_total != written_total:
        raise RuntimeError(
            f"expiring {fact.name} counted {written_total} views for {expected_total}"
        )
    transaction.discard(fact, folders)
