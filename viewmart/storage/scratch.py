"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts a job's lineage, survives the loss of any executor, and tells the
optimizer its true size. It is removed when its ``scratch_scope`` or the application ends.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from viewmart.storage.files import TemporaryFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def scratch_root(spark: SparkSession) -> str:
    """Return the session's shared scratch directory.

    A checkpoint directory is required except in local mode, which falls back to a temporary
    directory under ``spark.sql.warehouse.dir`` without changing the session configuration.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_root(sc.applicationId)


def new_workspace_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root, for a job with no configured output path."""
    return f"{scratch_root(spark)}/viewmart-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's intermediate results on exit. Streams need one scope per micro-batch."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


class ScratchTable:
    """A temporary table written in chunks. All chunks must have the same schema."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _create_scratch_folder(spark)
        self._pieces: list[str] = []
        self._schema = None

    def add(self, rows: DataFrame) -> DataFrame:
        """Append a chunk and return a DataFrame that reads it back."""
        chunk_path = self._folder / str(len(self._pieces))
        rows.write.parquet(chunk_path)
        self._pieces.append(chunk_path)
        self._schema = rows.schema
        return self._spark.read.schema(self._schema).parquet(chunk_path)

    def read(self) -> DataFrame:
        """Read all chunks written so far."""
        return self._spark.read.schema(self._schema).parquet(*self._pieces)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    return ScratchTable(rows.sparkSession).add(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, scratch_root(spark))
    if (scope := _SCOPE.get()) is not None:
        scope.callback(folder.remove)
    return folder


@lru_cache(maxsize=1)
def _local_root(_application_id: str) -> str:
    spark = SparkSession.active()
    return TemporaryFolder(spark, spark.conf.get("spark.sql.warehouse.dir")).path
