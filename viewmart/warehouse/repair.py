"""Repair a Parquet warehouse by reloading rejected messages and rebuilding inconsistent days."""

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by, struct

from viewmart.enrichment.decoding import REJECTED_MESSAGES, validate_messages
from viewmart.enrichment.views import filter_valid_views
from viewmart.functions.times import calendar_parts
from viewmart.operators.joins import lookup_join
from viewmart.quality.warehouse import reconcile_facts
from viewmart.schema import MESSAGE_KEY
from viewmart.storage.scratch import materialize, scratch_scope
from viewmart.storage.store import partitions_of
from viewmart.warehouse.facts import day_name
from viewmart.warehouse.loader import LOADED_FIELDS, StarLoader
from viewmart.warehouse.maintenance import ensure_day_partitions
from viewmart.warehouse.model import (
    DATED_FACTS,
    DAY_COLUMNS,
    DAY_PARTITION_COLUMN,
    DIMENSIONS,
    STORE,
)


def reload_repaired_events(loader: StarLoader, repairs: DataFrame) -> None:
    """Load the first valid repair of each rejected message and remove it from quarantine.

    ``repairs`` holds candidate ``payload`` values for each message, ordered by ``mend_no`` and
    validated like any other message. Repairs for messages that aren't quarantined are ignored.
    Facts and quarantine are updated in one commit, so the operation is idempotent.
    """
    store = loader.warehouse
    with scratch_scope(), store.transaction(store.next_load("reload")) as transaction:
        rejected_df = transaction.read(REJECTED_MESSAGES)
        candidate_repairs = lookup_join(
            repairs, rejected_df.select(*MESSAGE_KEY), MESSAGE_KEY, "semi"
        )
        first_repair = min_by(struct(*LOADED_FIELDS, "event_time"), "mend_no").alias(
            "view"
        )
        valid_repairs = validate_messages(candidate_repairs, LOADED_FIELDS).where(
            "reason IS NULL"
        )
        repaired_df = materialize(valid_repairs.groupBy(*MESSAGE_KEY).agg(first_repair))
        if not repaired_df.isEmpty():
            loader.add_views(transaction, repaired_df.select("view.*"))
            transaction.replace(
                REJECTED_MESSAGES, rejected_df.join(repaired_df, [*MESSAGE_KEY], "anti")
            )


def rebuild_days(loader: StarLoader, archived_events: DataFrame) -> DataFrame:
    """Rebuild from archived events each day whose hourly and daily facts fail reconciliation.

    Both facts are updated in one commit, and only in the affected day partitions. Returns the
    mismatched days with a ``rebuilt`` flag; days with no archived views are left unchanged.

    A view whose time slot is missing from the date dimension belongs to no day partition. Such
    rows are neither deleted nor reloaded, which keeps the rebuild idempotent.
    """
    store = loader.warehouse
    ensure_day_partitions(store)
    with store.transaction(store.next_load("rebuild")) as transaction:
        mismatches = reconcile_facts(store).where("NOT agrees")
        mismatched_days = materialize(mismatches.select(DAY_COLUMNS).dropna())
        archived_views = filter_valid_views(archived_events).select(
            *LOADED_FIELDS, "event_time"
        )
        archived_views = archived_views.withColumns(calendar_parts("event_time"))
        views = materialize(
            lookup_join(archived_views, mismatched_days, DAY_COLUMNS, "semi")
        )
        days_to_rebuild = partitions_of(
            views.withColumn(DAY_PARTITION_COLUMN, day_name()), DAY_PARTITION_COLUMN
        )
        if days_to_rebuild:
            for table in (
                table for fact in DATED_FACTS for table in (fact, fact.expired)
            ):
                transaction.discard(table, transaction.folders(table, days_to_rebuild))
            required_dimensions = [
                dimension for dimension in DIMENSIONS if dimension != STORE
            ]
            rebuild_loader = dataclasses.replace(
                loader,
                dimensions=required_dimensions,
                facts=DATED_FACTS,
                skips_undated=True,
            )
            rebuild_loader.add_views(transaction, views)
    return mismatched_days.withColumn("rebuilt", day_name().isin(days_to_rebuild))
