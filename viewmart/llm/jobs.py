"""Job entry points that take ``(spark, data_dir)`` and run an operator with production settings.

The data directory contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Jobs
report counts and digests; call the operators directly for cleaned texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from viewmart.llm import identifiers
from viewmart.llm.corpus import Corpus
from viewmart.llm.decontamination import find_contamination
from viewmart.llm.html_extraction import (
    extract_main_text,
    load_labelled_blocks,
    train_block_classifier,
)
from viewmart.llm.line_dedup import remove_repeated_lines
from viewmart.llm.near_duplicates import find_near_duplicate_components
from viewmart.llm.packing import tokenize_into_pieces, pack_pieces
from viewmart.llm.personal_data import find_personal_data
from viewmart.llm.quality import score_quality
from viewmart.llm.substring_dedup import remove_repeated_substrings
from viewmart.llm.token_counts import TokenCountCache, count_tokens
from viewmart.llm.tokenizer import TokenizerFile
from viewmart.sources.tables import table_path
from viewmart.storage.scratch import new_workspace_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter decision, confidence score and failed rules."""
    scores_df = score_quality(_read_corpus(spark, data_dir)).documents
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scores_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and report the number of lines removed per document."""
    deduped_df = remove_repeated_lines(_read_corpus(spark, data_dir))
    n_removed = size("removed_lines").cast("bigint").alias("n_removed_lines")
    return deduped_df.select("doc_id", "text", "n_lines", n_removed)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, labelled by minimum id."""
    return find_near_duplicate_components(_read_corpus(spark, data_dir)).drop(
        "key", "component_key"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and its counts of validated identifiers by kind."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("base_spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    def serialize_spans(spans_col: str) -> Column:
        span_strings = transform(
            spans_col,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return concat_ws(",", span_strings)

    return find_personal_data(_read_corpus(spark, data_dir)).documents.select(
        "doc_id",
        *map(count_spans, identifiers.KINDS),
        sha2(serialize_spans("base_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Set ``cache_dir`` to persist counts across runs."""
    cache = TokenCountCache(
        spark, cache_dir or new_workspace_path(spark, "token-counts")
    )
    counts_df = count_tokens(
        _read_corpus(spark, data_dir), TokenizerFile.read(COUNTING_TOKENIZER), cache
    )
    return counts_df.drop("key").withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated 100-byte substrings and report removal statistics per document."""
    return remove_repeated_substrings(_read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into training sequences and return the manifest."""
    return build_packing_manifest(_read_corpus(spark, data_dir))


def build_packing_manifest(corpus: Corpus) -> DataFrame:
    """Return each piece's sequence placement, with a checksum instead of its token ids."""
    pieces_df = tokenize_into_pieces(
        corpus,
        TokenizerFile.read(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).drop("key")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count and a digest of its benchmark item ids."""
    contamination_df = find_contamination(
        _read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return contamination_df.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    tree = train_block_classifier(load_labelled_blocks(spark))
    texts_df = extract_main_text(read_table(spark, data_dir, "pages"), tree)
    return texts_df.withColumn("n_chars", length("text").cast("bigint"))


def _read_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    return Corpus(read_table(spark, data_dir, "documents"))
