"""Token counting, with a cache to avoid re-tokenizing previously seen texts."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from viewmart.llm.corpus import Corpus, join_by_key
from viewmart.llm.tasks import Batches, map_batches, slice_batches
from viewmart.llm.tokenizer import TokenizerFile
from viewmart.operators.joins import lookup_join
from viewmart.storage.files import Folder
from viewmart.storage.scratch import materialize

_SLICE_BYTES = 4 << 20
_COUNT_SCHEMA = "content_digest BINARY, n_tokens BIGINT"


class TokenCountCache:
    """An append-only Parquet table of ``tokenizer_digest``, ``content_digest`` and ``n_tokens``.

    A count depends only on its two digests, so partially failed or overlapping jobs can at worst
    write duplicate rows, which are deduplicated on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def read(self, tokenizer: TokenizerFile) -> DataFrame:
        """Return the cached counts for a tokenizer, one row per content digest."""
        if not self._folder.exists():
            return self._spark.sql(
                "SELECT X'' AS content_digest, 0L AS n_tokens LIMIT 0"
            )
        cached_df = self._spark.read.schema(
            f"{_COUNT_SCHEMA}, tokenizer_digest STRING"
        ).parquet(self._folder.path)
        return (
            cached_df.where(col("tokenizer_digest") == tokenizer.version)
            .drop("tokenizer_digest")
            .distinct()
        )

    def append(self, tokenizer: TokenizerFile, counts_df: DataFrame) -> None:
        """Append counts to the tokenizer's partition of the cache."""
        versioned_df = counts_df.withColumn("tokenizer_digest", lit(tokenizer.version))
        versioned_df.write.partitionBy("tokenizer_digest").mode("append").parquet(
            self._folder.path
        )


def count_tokens(
    corpus: Corpus, tokenizer: TokenizerFile, cache: TokenCountCache
) -> DataFrame:
    """Return each document's UTF-8 size (``n_bytes``) and token count (``n_tokens``).

    The cache key is the SHA-256 of the normalized text. Cache misses are deduplicated and
    tokenized, and their counts are appended to the cache.

    Null text is treated as empty, with zero bytes and tokens. Long texts are never truncated, and
    identical texts are tokenized only once. An empty corpus returns no rows. See ``Corpus`` for
    the handling of null ids, duplicate rows and extra columns.
    """
    digest = unhex(sha2(tokenizer.normalised(col("text")), 256)).alias("content_digest")
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests_df = materialize(corpus.texts.select("key", "doc_id", n_bytes, digest))

    distinct_digests_df = digests_df.groupBy("content_digest").agg(
        F.min("key").alias("key")
    )
    cache_misses_df = distinct_digests_df.join(
        cache.read(tokenizer), "content_digest", "anti"
    )
    uncached_texts_df = join_by_key(corpus.texts, cache_misses_df.select("key"), "semi")
    cache.append(
        tokenizer,
        map_batches(
            uncached_texts_df.select(digest, "text"),
            partial(_count_batch_tokens, tokenizer),
            _COUNT_SCHEMA,
        ),
    )

    counts_df = lookup_join(digests_df, cache.read(tokenizer), ["content_digest"])
    return counts_df.select("key", "doc_id", "n_bytes", "n_tokens")


def _count_batch_tokens(tokenizer: TokenizerFile, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        counts = tokenizer.encode(batch["text"]).value_lengths().cast(pa.int64())
        yield pa.record_batch(
            {"content_digest": batch["content_digest"], "n_tokens": counts}
        )
