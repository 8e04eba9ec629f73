"""A table of documents with a unique key for every row."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    xxhash64,
)

from viewmart.operators.execution import with_session_conf
from viewmart.operators.joins import lookup_join
from viewmart.operators.ranking import with_global_rank
from viewmart.storage.scratch import ScratchTable, materialize

_TASK_INPUT_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Corpus:
    """Documents as ``rows`` of ``key``, ``doc_id``, ``text`` and the columns named in ``carry``.

    Other columns are dropped to avoid name collisions. Every row is a document, and ``key`` is
    unique and defines their order. It equals ``doc_id``, except that a row whose id is null or
    already used by another row gets a surrogate key greater than all ids. A duplicate row
    therefore sorts after its first occurrence. Operators return one result per key.
    """

    def __init__(self, docs: DataFrame, carry: Sequence[str] = ()):
        base_cols = [col("doc_id").cast("bigint"), col("text").cast("string")]
        self.rows = _with_keys(docs.select(*base_cols, *carry))

    @property
    def texts(self) -> DataFrame:
        """The ``key``, ``doc_id`` and ``text`` columns, with null text as an empty string."""
        return self.rows.select(
            "key", "doc_id", coalesce("text", lit("")).alias("text")
        )

    @cached_property
    def n_bytes(self) -> int:
        """The total size of all texts in UTF-8 bytes."""
        return self.rows.agg(F.sum(octet_length("text"))).first()[0] or 0


def join_by_key(df: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join ``df`` to ``results``, which must have at most one row per ``key``.

    A shuffle hash join avoids sorting the large rows of ``df``. Results grow with the corpus,
    so they are never broadcast.
    """
    return df.join(results.hint("shuffle_hash"), "key", how)


def filter_by_results(
    df: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Return the rows of ``df`` whose result, matched on ``key``, satisfies ``condition``."""
    return join_by_key(df, results.where(condition).select("key"), "semi")


def coalesce_by_input_size(df: DataFrame) -> DataFrame:
    """Coalesce partitions based on the estimated input size to avoid writing small files."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        min(max(2 * parallelism, input_bytes // _TASK_INPUT_BYTES), 2**31 - 1)
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize a table of ids and counts to shared storage, truncating its lineage."""
    return materialize(coalesce_by_input_size(df))


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its shuffle files.

    By default Spark deletes shuffle files only on garbage collection, every 30 minutes, so a
    multi-step job would need disk space for all its shuffles at once. This step's files are deleted
    as soon as it finishes, and a JVM GC is requested to clean up those from earlier queries.
    """
    materialized = ScratchTable(df.sparkSession).add(
        with_session_conf(df, _SHUFFLE_CLEANUP_CONF)
    )
    df.sparkSession._jvm.System.gc()
    return materialized


def _with_keys(docs: DataFrame) -> DataFrame:
    doc_id = col("doc_id")
    id_counts = docs.groupBy("doc_id").agg(count("*").alias("_uses"))
    is_ambiguous = doc_id.isNull() | (col("_uses") > 1)
    max_id, has_ambiguous_ids = id_counts.agg(
        F.max(doc_id), bool_or(is_ambiguous)
    ).first()
    if not has_ambiguous_ids:
        return docs.select(doc_id.alias("key"), *docs.columns)

    ambiguous_ids = materialize(id_counts.where(is_ambiguous).select("doc_id"))
    unique_id_docs = lookup_join(
        docs.where(doc_id.isNotNull()), ambiguous_ids, ["doc_id"], "anti"
    )
    ambiguous_docs = lookup_join(docs, ambiguous_ids, ["doc_id"], "semi").unionByName(
        docs.where(doc_id.isNull())
    )
    ambiguous_docs = materialize(
        ambiguous_docs.select(
            "doc_id",
            struct("*").alias("row"),
            monotonically_increasing_id().alias("turn"),
        )
    )
    sort_keys = [doc_id.asc_nulls_last(), xxhash64("row"), "turn"]
    ranked = materialize(
        with_global_rank(ambiguous_docs.withColumn("one", lit(1)), sort_keys, "one")
    )
    min_ranks = ranked.groupBy("doc_id").agg(F.min("rank").alias("first"))
    key = when(col("rank") == col("first"), doc_id).otherwise(
        col("rank") + (max_id or 0)
    )
    keyed_docs = lookup_join(ranked, min_ranks, ["doc_id"]).select(
        key.alias("key"), "row.*"
    )
    return materialize(
        unique_id_docs.withColumn("key", doc_id)
        .unionByName(keyed_docs)
        .select(*keyed_docs.columns)
    )
