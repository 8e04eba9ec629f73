"""Start streaming queries with exactly-once micro-batch writes."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewmart.operators.execution import with_session_conf
from viewmart.storage.store import ConflictError, LoadId

log = logging.getLogger(__name__)

DEFAULT_TRIGGER_SECONDS = 60

_STREAM_WRITER_PREFIX = "stream-"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    With ``drain``, the query processes all available messages and then stops.

    A query with a new checkpoint reads the topic from the earliest offset. It therefore rejects a
    target that another stream has written to. Set ``share_target`` to allow this when the streams
    read disjoint messages.
    """

    checkpoint: str
    trigger_seconds: float = DEFAULT_TRIGGER_SECONDS
    drain: bool = False
    share_target: bool = False

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with these settings."""
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(
            processingTime=f"{int(self.trigger_seconds * 1000)} milliseconds"
        )


class IdempotentSink(Protocol):
    """A sink that tracks its committed load IDs."""

    def has_applied(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""

    def writers(self) -> set[str]:
        """Return the writers that have committed a load."""


def with_rocksdb_state_store(stream_df: DataFrame) -> DataFrame:
    """Use the RocksDB state store so that streaming state can exceed executor memory."""
    return with_session_conf(stream_df, _ROCKSDB_STATE_CONF)


def start_foreach_batch(
    stream_df: DataFrame,
    sink: IdempotentSink,
    settings: StreamSettings,
    write_batch: Callable[[DataFrame, LoadId], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch the sink hasn't committed.

    Batch IDs reset with each new checkpoint, so the load ID combines the batch ID with the query
    ID, which has the same lifetime as the checkpoint. A batch is retried once if its commit
    conflicts with another writer, such as a maintenance job.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_id = LoadId(
            f"{_STREAM_WRITER_PREFIX}{query_id or settings.checkpoint}", batch_id
        )
        if sink.has_applied(load_id):
            # Stateful operators only commit their state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
            log.info("batch %d was committed before, and is skipped", batch_id)
            return
        if batch_id == 0 and not settings.share_target:
            _check_no_other_stream_writers(sink)
        start_time = time.monotonic()
        try:
            write_batch(batch_df, load_id)
        except ConflictError as conflict:
            log.warning("batch %d is applied again: %s", batch_id, conflict)
            write_batch(batch_df, load_id)
        log.info(
            "batch %d committed in %.1f s", batch_id, time.monotonic() - start_time
        )

    return (
        settings.writer(stream_df)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def _check_no_other_stream_writers(sink: IdempotentSink) -> None:
    if any(writer.startswith(_STREAM_WRITER_PREFIX) for writer in sink.writers()):
        raise RuntimeError(
            "another stream has loaded this target, so messages could count twice; restore its"
            " checkpoint, or start after its last offsets and choose to share the target"
        )
