"""Tables updated incrementally from a stream, with support for arbitrarily late events.

A streaming aggregation must either drop events behind a watermark or keep state for every past
day. These merge-on-read tables serve as the state instead: each micro-batch appends only its own
changes, readers merge them with the existing rows, and changed date partitions are compacted
periodically.
"""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmart.storage.scratch import scratch_scope
from viewmart.storage.store import ConflictError, LoadId, Table, TableStore, Transaction
from viewmart.streaming.runner import StreamSettings, start_foreach_batch

log = logging.getLogger(__name__)

TransformFn = Callable[[DataFrame], DataFrame]
DeriveFn = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class IncrementalTable:
    """A date-partitioned table and the functions that update it from messages.

    ``summarise`` turns a batch of messages into changes. ``merge`` combines rows within date
    partitions, and its result must not depend on batch boundaries. ``derive`` receives the changes
    and updates derived tables in the same commit.

    The stream compacts the table every ``fold_every`` batches, then vacuums the directories it
    replaced at least ``retention_seconds`` ago.
    """

    table: Table
    summarise: TransformFn
    merge: TransformFn
    derive: DeriveFn | None = None
    fold_every: int = 60
    retention_seconds: float = 3_600

    def start(
        self, messages: DataFrame, settings: StreamSettings, store: TableStore
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch into the store."""
        return start_foreach_batch(
            messages, store, settings, partial(self.upsert, store)
        )

    def read(self, store: TableStore) -> DataFrame:
        """Read the table with all changes merged. Filtering on the date prunes partitions."""
        return self.table.conform(self.merge(store.read(self.table)))

    def upsert(self, store: TableStore, messages: DataFrame, load_id: LoadId) -> None:
        """Append one batch's changes to the table, skipping loads that were already applied."""
        if store.has_applied(load_id):
            return
        with scratch_scope(), store.transaction(load_id) as transaction:
            new_folders = transaction.swap(self.table, [], self.summarise(messages))
            if new_folders and self.derive:
                self.derive(transaction, store.scan(self.table, new_folders))
        if (load_id.number + 1) % self.fold_every == 0:
            try:
                self.fold(store)
            except ConflictError as conflict:
                log.info("%s is folded next time: %s", self.table.name, conflict)
            store.release(self.retention_seconds)

    def fold(self, store: TableStore) -> None:
        """Compact each date partition that has multiple writes. Safe to run alongside a stream."""
        with store.transaction() as transaction:
            partitions = {
                folder: folder.rpartition("/")[2]
                for folder in transaction.folders(self.table)
            }
            write_counts = Counter(partitions.values())
            if to_compact := [
                folder for folder, day in partitions.items() if write_counts[day] > 1
            ]:
                merged = self.merge(store.scan(self.table, to_compact))
                transaction.swap(
                    self.table,
                    to_compact,
                    merged.hint("rebalance", self.table.split_by),
                )


def build_incremental_aggregate(
    table: Table,
    transform: TransformFn,
    measures: Mapping[str, Callable[[str], Column]],
    derive: DeriveFn | None = None,
) -> IncrementalTable:
    """Build an incremental table of measures (e.g. sum or max), grouped by all other columns."""

    def aggregate(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(
            *(column for column in table.columns if column not in measures)
        )
        return grouped.agg(
            *(agg_fn(name).alias(name) for name, agg_fn in measures.items())
        )

    return IncrementalTable(
        table, lambda messages: aggregate(transform(messages)), aggregate, derive
    )
