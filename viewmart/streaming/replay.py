"""Replay archived messages through a streaming job for backfills or testing."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from viewmart.operators.execution import with_max_shuffle_partitions
from viewmart.sources.topic import read_file_stream
from viewmart.storage.files import Folder, TemporaryFolder
from viewmart.storage.scratch import scratch_root
from viewmart.streaming.runner import StreamSettings

StartJob = Callable[[DataFrame, StreamSettings], StreamingQuery]

# Messages per task: the minimum justifies the scheduling overhead, the maximum saturates a task.
_MIN_TASK_MESSAGES = 2_500
_MAX_TASK_MESSAGES = 250_000


def replay(
    archive: DataFrame,
    workspace: str,
    start_job: StartJob,
    num_batches: int = 3,
    max_batch_messages: int | None = None,
) -> None:
    """Replay the archive through a job in about ``num_batches`` micro-batches, with one restart.

    A large archive takes more batches, since each is capped at ``max_batch_messages``. The cap
    defaults to what the cluster's cores can process in one wave of tasks.

    The oldest messages are processed first. The job is then stopped to simulate a deployment, and
    restarted from its checkpoint under ``workspace`` to process the rest. The job reads from a
    temporary copy of the messages.
    """
    spark = archive.sparkSession
    received = unix_micros("received_at")
    total, cutoff = archive.agg(
        count("*"), percentile_approx(received, 1 / num_batches, 100)
    ).first()
    is_early = col("received_at") <= timestamp_micros(lit(cutoff or 0))
    is_remaining = ~is_early | col("received_at").isNull()

    num_cores = spark.sparkContext.defaultParallelism
    max_batch_messages = max_batch_messages or num_cores * _MAX_TASK_MESSAGES
    messages_per_batch = min(math.ceil(total / num_batches), max_batch_messages)
    files_per_batch = min(max(messages_per_batch // _MIN_TASK_MESSAGES, 1), num_cores)
    messages_per_file = max(math.ceil(messages_per_batch / files_per_batch), 1)
    # A stateful job writes state files for every shuffle partition in every batch, even if empty.
    state_partitions = max(num_cores, total // _MAX_TASK_MESSAGES)

    topic_dir = TemporaryFolder(spark, scratch_root(spark))
    settings = StreamSettings(f"{workspace}/checkpoint", drain=True)
    for phase_filter, phase_batches in (
        (is_early, 1),
        (is_remaining, max(num_batches - 1, 1)),
    ):
        num_files = _publish_messages(
            archive.where(phase_filter), topic_dir, messages_per_file
        )
        max_files = min(
            math.ceil(num_files / phase_batches),
            max_batch_messages // messages_per_file,
        )
        stream = read_file_stream(
            spark, topic_dir.path, {"maxFilesPerTrigger": str(max(max_files, 1))}
        )
        query = start_job(
            with_max_shuffle_partitions(stream, state_partitions), settings
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    topic_dir.remove()


def _publish_messages(
    messages: DataFrame, topic_dir: Folder, messages_per_file: int
) -> int:
    """Append messages to the topic directory and return the number of files written."""
    initial_file_count = topic_dir.count("part-*")
    messages.write.option("maxRecordsPerFile", messages_per_file).parquet(
        topic_dir.path, "append"
    )
    return topic_dir.count("part-*") - initial_file_count
