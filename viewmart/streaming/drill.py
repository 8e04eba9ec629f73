"""Recovery drill that injects a failure into the streaming load and restarts it.

Exactly-once loading depends on the file system backing the warehouse and the checkpoint. Run the
drill to validate new storage before using it in production.
"""

import dataclasses
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmart.storage.store import LoadId, Table
from viewmart.streaming.runner import StreamSettings
from viewmart.streaming.star_load import start_star_load
from viewmart.warehouse.loader import StarLoader
from viewmart.warehouse.model import Fact, Load, Warehouse


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash during a recovery drill."""


class FaultInjectingWarehouse:
    """A warehouse wrapper that fails load ``load_number`` after its first fact table write."""

    def __init__(self, warehouse: Warehouse, load_number: int):
        self._warehouse = warehouse
        self._load_number = load_number
        self.crashed = False

    def __getattr__(self, name: str):
        return getattr(self._warehouse, name)

    @contextmanager
    def transaction(self, load_id: LoadId) -> Iterator[Load]:
        """Open the underlying transaction, injecting a failure if the load number matches."""
        with self._warehouse.transaction(load_id) as load:
            try:
                yield (
                    _FaultInjectingLoad(load)
                    if load_id.number == self._load_number
                    else load
                )
            except InjectedFailure:
                self.crashed = True
                raise


class _FaultInjectingLoad:
    def __init__(self, load: Load):
        self._load = load
        self._facts_allowed = threading.Semaphore(1)
        self.read_together = load.read_together
        self.highest_keys = load.highest_keys

    def append(self, table: Table, df: DataFrame) -> None:
        if isinstance(table, Fact) and not self._facts_allowed.acquire(blocking=False):
            raise InjectedFailure(f"drill: stopped before writing {table.name}")
        self._load.append(table, df)


def start_with_fault_injection(
    messages: DataFrame,
    settings: StreamSettings,
    loader: StarLoader,
    batch_number: int = 1,
) -> StreamingQuery:
    """Drain the stream with a failure injected into batch ``batch_number``.

    Return the restarted query, or the completed one if the failure was never triggered.
    """
    faulty_warehouse = FaultInjectingWarehouse(loader.warehouse, batch_number)
    drain_settings = dataclasses.replace(settings, drain=True)
    query = start_star_load(
        messages,
        drain_settings,
        dataclasses.replace(loader, warehouse=faulty_warehouse),
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not faulty_warehouse.crashed:
            raise
        return start_star_load(messages, settings, loader)
    return query
