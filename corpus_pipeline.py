"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All but the last return the documents table's columns.

Extra columns are dropped, and nulls in the remaining columns are preserved. Rows with a null or
duplicate id are treated as separate documents and ordered last. Texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from viewmart.llm.corpus import Corpus, filter_by_results, store
from viewmart.llm.decontamination import find_contamination
from viewmart.llm.jobs import build_packing_manifest, read_table
from viewmart.llm.line_dedup import remove_repeated_lines
from viewmart.llm.near_duplicates import find_near_duplicate_components
from viewmart.llm.quality import score_quality
from viewmart.sources.tables import write_parquet
from viewmart.storage.scratch import new_workspace_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    corpus = _build_corpus(docs)
    return filter_by_results(
        corpus.rows, score_quality(corpus).documents, col("kept")
    ).drop("key")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or blank are kept.
    """
    corpus = _build_corpus(docs)
    is_modified = size("removed_lines") > 0
    cleaned_df = remove_repeated_lines(corpus).where(
        ~is_modified | col("text").rlike(r"\S")
    )
    if "n_chars" in cleaned_df.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.select(*corpus.rows.columns).drop("key")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate component, and all texts with no words."""
    corpus = _build_corpus(docs)
    components_df = store(
        find_near_duplicate_components(corpus).select("key", "component_key")
    )
    return filter_by_results(
        corpus.rows, components_df, col("key") == col("component_key")
    ).drop("key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Texts with no words are always kept."""
    corpus = _build_corpus(docs)
    contamination_df = find_contamination(
        corpus, read_table(spark, sf_dir, "benchmark")
    )
    flags_df = store(
        contamination_df.select("key", (size("hit_words") == 0).alias("clean"))
    )
    return filter_by_results(corpus.rows, flags_df, col("clean")).drop("key")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a sequence and offset. Null texts are treated as empty."""
    return build_packing_manifest(Corpus(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest.

    Each stage writes Parquet to ``output/<stage name>``. ``output`` defaults to a new directory
    under ``spark.checkpoint.dir``. The second-to-last stage's output holds the texts being packed.
    """
    output = output or new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs


def _build_corpus(docs: DataFrame) -> Corpus:
    return Corpus(
        docs, carry=[name for name in DOCUMENT_COLUMNS[2:] if name in docs.columns]
    )
