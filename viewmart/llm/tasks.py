"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import viewmart
from viewmart.storage.files import TemporaryFolder
from viewmart.storage.scratch import scratch_root

Batches = Iterator[pa.RecordBatch]
Schema = pa.Schema | StructType | str

_SHIP_LIBRARY_LOCK = threading.Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: Schema
) -> DataFrame:
    """Run ``mapInArrow``, shipping the library so executors don't need it installed."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(func, _to_spark_schema(schema))


def map_groups(
    df: DataFrame, group_col: str, func: Callable[[pa.Table], pa.Table], schema: Schema
) -> DataFrame:
    """Ship the library and run ``applyInArrow`` per group. The caller must bound group sizes."""
    _ship_library(df.sparkSession)
    return df.groupBy(group_col).applyInArrow(
        lambda table: func(table), _to_spark_schema(schema)
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches on row boundaries into slices with about ``max_bytes`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, length in zip(
            *find_runs(np.cumsum(sizes) // max_bytes), strict=True
        ):
            yield batch.slice(start, length)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - offsets(lengths)[:-1], lengths) + np.arange(lengths.sum())


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and ``offsets`` of non-null string or binary values."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split bytes into a binary array at the given offsets. The inverse of ``concat_bytes``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def _to_spark_schema(schema: Schema) -> StructType | str:
    return from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema


def _ship_library(spark: SparkSession) -> None:
    archive_name = f"viewmart-{viewmart.__version__}.zip"
    with _SHIP_LIBRARY_LOCK:
        if not any(
            path.endswith(archive_name) for path in spark.sparkContext.listFiles
        ):
            folder = TemporaryFolder(spark, scratch_root(spark))
            folder.create_once(archive_name, _build_library_archive())
            spark.sparkContext.addPyFile(f"{folder.full_path()}/{archive_name}")


def _build_library_archive() -> bytes:
    package_dir = Path(viewmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()
