"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Documents with identical shingle sets are first deduplicated to one representative, so the
similarity join processes each distinct set only once.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from viewmart.llm.corpus import (
    Corpus,
    filter_by_results,
    coalesce_by_input_size,
    materialize_with_shuffle_cleanup,
    store,
)
from viewmart.llm.set_join import (
    JaccardThreshold,
    cluster_similar_sets,
    find_similar_pairs,
)
from viewmart.llm.shared_tokens import SharedTokenIndex, build_shared_token_index
from viewmart.llm.shingles import shingle_sets
from viewmart.operators.joins import lookup_join

_BYTES_PER_WORD = 5


@dataclass(frozen=True)
class NearDuplicateLinks:
    """The full similarity join result, with exact duplicates collapsed to one representative.

    ``members`` holds each document's ``n_shingles`` and ``representative``, the minimum key with
    the same shingle set. ``links`` holds one row per pair of similar representatives, with
    ``key`` < ``other`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_components(
    corpus: Corpus,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns each document's ``n_shingles``, ``component_id``, ``component_key`` and
    ``component_size``. Two documents are linked if their shingle sets have a Jaccard similarity of
    at least ``percent``. A component's id is its minimum ``doc_id``, or null if no member has one,
    and its key is its minimum row key. ``boundary`` overrides the join's cutoff between small and
    large sets, and does not affect the result.

    Null texts and texts without words have no shingles and no links. Texts are never truncated,
    identical texts are linked, and the threshold is inclusive. An empty corpus returns no rows.
    See ``Corpus`` for the handling of null ids, duplicate rows and extra columns.
    """
    threshold = JaccardThreshold(percent)
    documents, representative_map, sets = _deduplicate_shingle_sets(
        corpus, shingle_words, threshold
    )
    groups = cluster_similar_sets(sets, threshold, boundary).toDF(
        "representative", "group"
    )

    document_groups = lookup_join(
        representative_map, groups, ["representative"]
    ).select("key", "group")
    members = documents.join(document_groups, "key", "left")
    members = store(members.withColumn("group", coalesce("group", "key")))
    components = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"),
        F.min("key").alias("component_key"),
        count("*").alias("component_size"),
    )
    return lookup_join(members, components, ["group"]).drop("group")


def find_near_duplicate_links(
    corpus: Corpus,
    shingle_words: int = 5,
    percent: int = 80,
    boundary: int | None = None,
) -> NearDuplicateLinks:
    """Return the similarity links that define the ``find_near_duplicate_components`` clusters.

    Use this to audit clusters or tune the threshold. Exact duplicates add no links, but each link
    between distinct texts is a row, so the output is quadratic in the size of a near-duplicate
    cluster. Edge cases are handled as in ``find_near_duplicate_components``; a document without
    shingles represents only itself.
    """
    threshold = JaccardThreshold(percent)
    documents, representative_map, sets = _deduplicate_shingle_sets(
        corpus, shingle_words, threshold
    )
    members = documents.join(representative_map, "key", "left")
    return NearDuplicateLinks(
        members.withColumn("representative", coalesce("representative", "key")),
        find_similar_pairs(sets, threshold, boundary),
    )


def _deduplicate_shingle_sets(
    corpus: Corpus, shingle_words: int, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents' set sizes, each candidate's representative, and the distinct sets."""
    shingle_fn = partial(shingle_sets, width=shingle_words)
    index = build_shared_token_index(
        corpus.texts, shingle_fn, corpus.n_bytes // _BYTES_PER_WORD
    )
    sets = materialize_with_shuffle_cleanup(_filter_candidate_sets(index, threshold))

    representatives = sets.groupBy("digest", "check").agg(
        F.min("key").alias("representative")
    )
    representative_map = lookup_join(
        sets.select("key", "digest", "check"), representatives, ["digest", "check"]
    )
    representative_map = store(representative_map.select("key", "representative"))
    distinct_sets = materialize_with_shuffle_cleanup(
        coalesce_by_input_size(
            filter_by_results(
                sets, representative_map, col("key") == col("representative")
            )
        )
    )
    sizes = index.sizes.withColumnRenamed("size", "n_shingles")
    return (
        corpus.rows.select("key", "doc_id").join(sizes, "key"),
        representative_map,
        distinct_sets,
    )


def _filter_candidate_sets(
    index: SharedTokenIndex, threshold: JaccardThreshold
) -> DataFrame:
    """Return the sets with enough shared shingles to match, with digests for deduplication."""
    size, ranked = col("size"), col("ranked")
    prefix_frequencies = F.slice(
        ranked["spread"], 1, threshold.prefix_length(size, ranked)
    )
    scan_cost = aggregate(
        prefix_frequencies, lit(0).cast("bigint"), lambda acc, n: acc + n
    )
    # A set with a unique shingle cannot be an exact duplicate, so include its key in the digest.
    digest_cols = [ranked["token"], when(F.size(ranked) < size, col("key"))]
    return (
        index.postings.repartition("key")
        .groupBy("key")
        .agg(collect_list(struct("spread", "token")).alias("ranked"))
        .join(index.sizes.hint("shuffle_hash"), "key")
        .where(F.size(ranked) >= threshold.least_overlap(size))
        .withColumn("ranked", sort_array(ranked))
        .select(
            "key",
            "size",
            ranked["token"].alias("tokens"),
            scan_cost.alias("scan_cost"),
            xxhash64(*digest_cols).alias("digest"),
            xxhash64(lit(1), *digest_cols).alias("check"),
        )
    )
