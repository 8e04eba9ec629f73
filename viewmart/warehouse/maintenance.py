"""Parquet warehouse maintenance: small-file compaction and dimension deduplication."""

import dataclasses
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    nullif,
)

from viewmart.functions.urls import canonical_host
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize
from viewmart.storage.store import (
    LoadId,
    Table,
    TableStore,
    partitions_of,
    split_column,
)
from viewmart.warehouse.facts import repartition_by_day
from viewmart.warehouse.model import (
    DAILY_VIEWS,
    DATE,
    DATED_FACTS,
    DAY_PARTITION_COLUMN,
    REFERRER,
    Tables,
)

# Mean file size at which further compaction is no longer worthwhile.
LARGE_FILE_BYTES = 8 * 2**20


def compact(
    store: TableStore,
    table: Table,
    partition_column: str | None = None,
    large_file_bytes: int = LARGE_FILE_BYTES,
) -> None:
    """Compact a table's small files into fewer large files, preserving every row.

    If ``partition_column`` is given, the output is partitioned by it. Large files and files with
    nothing to merge with are skipped, so the cost scales with the data loaded since the last
    compaction. Row counts are verified before the new files are committed, so an interrupted job
    leaves the table unchanged. A stream can continue loading concurrently.
    """
    target = dataclasses.replace(table, split_by=partition_column or table.split_by)
    with store.transaction() as transaction:
        folders = transaction.folders(target)
        mispartitioned_folders = [
            folder for folder in folders if split_column(folder) != target.split_by
        ]
        destination_folders = []
        if mispartitioned_folders and target.split_by:
            repartitioned_df = _rebalance(
                store, target, store.scan(target, mispartitioned_folders)
            )
            destination_folders = transaction.folders(
                target, partitions_of(repartitioned_df, target.split_by)
            )
        conforming_folders = sorted(set(folders) - set(mispartitioned_folders))
        old_folders = mispartitioned_folders + _find_partitions_to_compact(
            store, conforming_folders, destination_folders, large_file_bytes
        )
        if not old_folders:
            return
        df = store.scan(target, old_folders)
        new_folders = transaction.swap(
            target, old_folders, _rebalance(store, target, df)
        )
        expected_count = df.count()
        written_count = store.scan(target, new_folders).count()
        if written_count != expected_count:
            raise RuntimeError(
                f"compacting {table.name} wrote {written_count} rows for {expected_count}"
            )


def ensure_day_partitions(store: TableStore) -> None:
    """Repartition any dated fact rows that are not yet partitioned by day."""
    for fact in DATED_FACTS:
        if any(
            split_column(f) != DAY_PARTITION_COLUMN
            for f in store.manifest().tables.get(fact.name, [])
        ):
            compact(store, fact)


def count_files_per_value(df: DataFrame, column: str) -> DataFrame:
    """Count the data ``files`` of a stored table that contain each value of a column."""
    return (
        df.select(column, input_file_name().alias("file"))
        .groupBy(column)
        .agg(count_distinct("file").alias("files"))
    )


def merge_referrers(source: Tables, store: TableStore, load_id: LoadId) -> DataFrame:
    """Deduplicate referrers by canonical host and remap fact rows to the surviving key.

    The referrer dimension and the daily fact in ``store`` are overwritten in one commit; ``source``
    may be the same store. Returns the surviving members with the number of ``members`` merged.
    """
    with store.transaction(load_id) as transaction:
        tables = transaction if source is store else source
        # A canonical host is never empty, so the empty string is a safe null sentinel for the join.
        normalized_referrers = tables.read(REFERRER).select(
            REFERRER.key,
            coalesce(canonical_host("referrer_host"), lit("")).alias("host"),
        )
        hosts = materialize(
            normalized_referrers.groupBy("host").agg(
                F.min(REFERRER.key).alias("survivor"), count("*").alias("members")
            )
        )
        key_mapping = materialize(
            lookup_join(
                normalized_referrers, hosts.where(col("members") > 1), ["host"], "inner"
            )
            .where(col(REFERRER.key) != col("survivor"))
            .select(REFERRER.key, "survivor")
        )
        deduplicated_referrers = hosts.select(
            col("survivor").alias(REFERRER.key),
            nullif("host", lit("")).alias("referrer_host"),
            "members",
        )
        transaction.replace(REFERRER, deduplicated_referrers)
        has_expired_rows = source is store and transaction.folders(DAILY_VIEWS.expired)
        for fact in (
            (DAILY_VIEWS, DAILY_VIEWS.expired) if has_expired_rows else (DAILY_VIEWS,)
        ):
            fact_df = lookup_join(tables.read(fact), key_mapping, [REFERRER.key])
            remapped_df = fact_df.withColumn(
                REFERRER.key, coalesce("survivor", REFERRER.key)
            )
            transaction.replace(
                fact, repartition_by_day(remapped_df, tables.read(DATE))
            )
    return deduplicated_referrers


def _rebalance(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    if (
        table.split_by == DAY_PARTITION_COLUMN
        and DAY_PARTITION_COLUMN not in table.columns
    ):
        return repartition_by_day(df, store.read(DATE))
    # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
    return df.hint("rebalance", *filter(None, [table.split_by]))


def _find_partitions_to_compact(
    store: TableStore,
    folders: list[str],
    destination_folders: list[str],
    large_file_bytes: int,
) -> list[str]:
    """Return small-file folders whose partition has multiple small files or will receive rows."""
    file_counts_by_partition: dict[str | None, dict[str, int]] = defaultdict(dict)
    for folder in folders:
        file_count, total_bytes = store.root.data_files(folder)
        if total_bytes < file_count * large_file_bytes:
            file_counts_by_partition[
                split_column(folder) and folder.rpartition("/")[2]
            ][folder] = file_count
    return [
        folder
        for file_counts in file_counts_by_partition.values()
        for folder in file_counts
        if sum(file_counts.values()) > 1 or folder in destination_folders
    ]
