"""Cluster sets by Jaccard similarity using a size-aware set similarity join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With
tokens sorted by ascending frequency, two similar sets share a token in their prefixes, and two
tokens in prefixes extended by one. Small sets enumerate these highly selective two-token subsets.
Large sets would generate too many, so they scan single-token posting lists instead. The size
boundary between the two is chosen to minimize the estimated cost.

A subset or token is a *signature*, and the sets that have it form its *posting list*. Clustering
never expands a posting list into all its pairs. Each set is first compared with one leader, which
clusters a group of near-duplicates in linear time. After that, only sets in different groups are
compared, which still finds every link that would merge two groups.

Sets are rows of ``key``, ``size``, ``tokens`` and ``scan_cost``. ``tokens`` holds the tokens shared
with at least one other set, rarest first, and ``scan_cost`` is the total length of the prefix
tokens' posting lists.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from viewmart.llm.arrays import flat_map, indices
from viewmart.llm.corpus import (
    join_by_key,
    coalesce_by_input_size,
    materialize_with_shuffle_cleanup,
    store,
)
from viewmart.operators.graphs import connected_components
from viewmart.operators.joins import lookup_join

_BITMAP_WORDS = 8
# Number of candidate boundaries per doubling of set size, which keeps the cost table small.
_SIZES_PER_DOUBLING = 4
# Cost of shuffling one signature row, measured in posting list entries scanned.
_SIGNATURE_COST = 10
# Cap on the estimated savings per token: longer posting lists come from near-duplicates, which also
# share their subsets. It also keeps the total subset count within a few times the prefix tokens.
_MAX_SAVED_ENTRIES = 50


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity, given as an integer percentage so that all bounds are exact."""

    percent: int

    def __post_init__(self):
        if not 50 < self.percent <= 100:
            raise ValueError("the similarity must be above 50 percent and at most 100")

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any similar set."""
        return ceil(size * self.percent / 100)

    def prefix_length(self, size: Column, tokens: Column) -> Column:
        """Return the length of the ``tokens`` prefix that must overlap every similar set."""
        return (F.size(tokens) - self.least_overlap(size) + 1).cast("int")

    def is_met(self, overlap: Column, sizes: Column) -> Column:
        """Check whether two sets with this overlap and combined ``sizes`` meet the threshold."""
        return 100 * overlap.cast("bigint") >= self.percent * (sizes - overlap)


def cluster_similar_sets(
    sets: DataFrame, threshold: JaccardThreshold, boundary: int | None = None
) -> DataFrame:
    """Assign each ``key`` a ``group`` identifying its connected component in the similarity graph.

    Sets of up to ``boundary`` tokens are treated as small. This affects performance, not results.
    """
    postings = _build_candidate_postings(sets, threshold, boundary)
    groups = _find_roots(
        sets, _verified(_select_best_leaders(postings), sets, threshold)
    )
    candidates = _find_cross_group_candidates(postings, groups, sets, threshold)
    if candidates.isEmpty():
        return groups
    links = _verified(candidates, sets, threshold)
    components = connected_components(
        links.select("group", "other_group").toDF("node", "peer")
    )
    relabeled = lookup_join(groups, components.toDF("group", "merged"), ["group"])
    return relabeled.select("key", coalesce("merged", "group").alias("group"))


def find_similar_pairs(
    sets: DataFrame, threshold: JaccardThreshold, boundary: int | None = None
) -> DataFrame:
    """Return one row per similar pair, with ``key`` < ``other`` and their ``similarity``."""
    postings = _build_candidate_postings(sets, threshold, boundary)
    singletons = sets.select("key", col("key").alias("group"))
    candidates = _find_cross_group_candidates(
        postings, singletons, sets, threshold
    ).select(
        least("key", "other").alias("key"), greatest("key", "other").alias("other")
    )
    overlap, sizes = col("overlap"), col("sizes")
    return (
        store(_with_overlap(candidates.distinct(), sets))
        .where(threshold.is_met(overlap, sizes))
        .select("key", "other", (overlap / (sizes - overlap)).alias("similarity"))
    )


def choose_size_boundary(sets: DataFrame, threshold: JaccardThreshold) -> int:
    """Return the size cutoff at which subset enumeration saves the most over posting list scans."""
    prefix_len = threshold.prefix_length(col("size"), col("tokens")).cast("double")
    extra_signatures = prefix_len * (prefix_len + 1) / 2 - prefix_len
    saving = (
        least("scan_cost", _MAX_SAVED_ENTRIES * prefix_len)
        - _SIGNATURE_COST * extra_signatures
    )
    size_buckets = sets.groupBy(floor(log2("size") * _SIZES_PER_DOUBLING))
    savings = sorted(size_buckets.agg(F.max("size"), F.sum(saving)).collect())
    running_totals = list(accumulate((saved for _, _, saved in savings), initial=0))
    return [0, *(size for _, size, _ in savings)][
        running_totals.index(max(running_totals))
    ]


def _build_candidate_postings(
    sets: DataFrame, threshold: JaccardThreshold, boundary: int | None
) -> DataFrame:
    """Build the postings that can produce a link, using the lowest-cost boundary by default."""
    if boundary is None:
        boundary = choose_size_boundary(sets, threshold)
    return _with_leaders(store(_generate_signatures(sets, threshold, boundary)))


def _generate_signatures(
    sets: DataFrame, threshold: JaccardThreshold, boundary: int
) -> DataFrame:
    """Generate one row per signature of each set.

    ``reach`` is an upper bound on the overlap of a pair whose first shared signature is this one.
    """
    size, tokens = col("size"), col("tokens")
    prefix_len = threshold.prefix_length(size, tokens)

    def make_posting(signature: Column, max_overlap: Column) -> Column:
        return struct(signature.alias("signature"), max_overlap.alias("reach"))

    def subsets_ending_at(last: Column) -> Column:
        max_overlap = F.size(tokens) - last + 1
        return transform(
            indices(last),
            lambda first: make_posting(
                xxhash64(tokens[first], tokens[last]), max_overlap
            ),
        )

    subset_signatures = flat_map(
        indices(least(prefix_len + 1, F.size(tokens))), subsets_ending_at
    )
    token_signatures = transform(
        indices(prefix_len), lambda idx: make_posting(tokens[idx], F.size(tokens) - idx)
    )
    # Also index a small set by single tokens if it is big enough to match a large set.
    needs_token_index = size >= threshold.least_overlap(
        lit(boundary + 1).cast("bigint")
    )
    signatures = concat(
        when(size <= boundary, subset_signatures).otherwise(array()),
        when(needs_token_index, token_signatures).otherwise(array()),
    )
    return sets.select("key", "size", "scan_cost", inline(signatures))


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Drop single-entry posting lists and add each remaining list's ``length`` and ``leader``.

    The leader is the set with the most widely shared prefix, which is typical of the original
    behind many near-duplicates.
    """
    leader = F.max(struct("scan_cost", "key"))["key"].alias("leader")
    signature_stats = postings.groupBy("signature").agg(
        count("*").alias("length"), leader
    )
    shared_signatures = store(signature_stats.where("length > 1"))
    return store(
        lookup_join(
            postings.drop("scan_cost"), shared_signatures, ["signature"], "inner"
        )
    )


def _select_best_leaders(postings: DataFrame) -> DataFrame:
    """Pair each ``key`` with its top leader (``other``), ranked by total posting list length."""
    leader_scores = (
        postings.where("key != leader")
        .groupBy("key", "leader")
        .agg(F.sum("length").alias("led"))
    )
    return leader_scores.groupBy("key").agg(
        F.max(struct("led", "leader"))["leader"].alias("other")
    )


def _with_overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the ``overlap`` of the sets ``key`` and ``other``, and the sum of their ``sizes``."""
    pairs = store(pairs)
    sets = sets.select("key", "size", "tokens")
    joined = pairs.join(sets, "key").join(
        sets.toDF("other", "other_size", "other_tokens"), "other"
    )
    return joined.select(
        *pairs.columns,
        F.size(array_intersect("tokens", "other_tokens")).alias("overlap"),
        (col("size") + col("other_size")).alias("sizes"),
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Keep the pairs whose ``key`` and ``other`` sets meet the similarity threshold."""
    similar = _with_overlap(pairs, sets).where(
        threshold.is_met(col("overlap"), col("sizes"))
    )
    return materialize_with_shuffle_cleanup(
        coalesce_by_input_size(similar.select(*pairs.columns))
    )


def _find_roots(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``key`` the root of its leader chain as its ``group``, using pointer doubling."""
    parents = links.toDF("key", "group")
    while True:
        ancestors = store(
            lookup_join(parents, parents.toDF("group", "next"), ["group"])
        )
        if ancestors.where("next IS NOT NULL").isEmpty():
            roots = sets.select("key").join(parents, "key", "left")
            return store(roots.withColumn("group", coalesce("group", "key")))
        parents = ancestors.select("key", coalesce("next", "group").alias("group"))


def _find_cross_group_candidates(
    postings: DataFrame, groups: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Find cross-group pairs that share a signature and pass the positional and bitmap filters."""
    postings = store(join_by_key(postings.drop("leader", "length"), groups, "inner"))
    largest_group = F.max(struct("count", "group"))["group"].alias("largest")
    cross_group_signatures = store(
        postings.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(largest_group, count("*").alias("groups"))
        .where("groups > 1")
    )
    postings = store(
        lookup_join(postings, cross_group_signatures, ["signature"], "inner")
    )
    candidate_sets = join_by_key(sets, store(postings.select("key").distinct()), "semi")
    bitmaps = store(
        candidate_sets.select(
            "key", F.size("tokens").alias("shared"), _token_bitmap().alias("bits")
        )
    )
    member = struct("key", "group", "size", "reach", "shared", "bits")
    members = join_by_key(postings, bitmaps, "inner").select(
        "signature", "largest", member.alias("one")
    )
    # Probe each posting list only with sets outside its largest group, to avoid self-joining it.
    probes = members.where("one.group != largest").select(
        "signature", col("one").alias("two")
    )

    left, right = col("one"), col("two")
    hamming_distance = sum(
        bit_count(left["bits"][word_idx].bitwiseXOR(right["bits"][word_idx]))
        for word_idx in range(_BITMAP_WORDS)
    )
    max_overlap = least(
        left["reach"],
        right["reach"],
        (left["shared"] + right["shared"] - hamming_distance) / 2,
    )
    pairs = (
        lookup_join(members, probes, ["signature"], "inner")
        .where("one.group = largest OR one.group < two.group")
        .where(threshold.is_met(max_overlap, left["size"] + right["size"]))
        .selectExpr(
            "one.key", "two.key AS other", "one.group", "two.group AS other_group"
        )
    )
    return store(pairs.distinct())


def _token_bitmap() -> Column:
    """Build a bitmap in which each token toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing tokens.
    See Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2020).
    """

    def build_word(word_idx: int) -> Column:
        word_tokens = F.filter(
            "tokens", lambda token: shiftright(token, 6) % _BITMAP_WORDS == word_idx
        )
        one = lit(1).cast("bigint")
        masks = transform(
            word_tokens,
            lambda token: call_function("shiftleft", one, (token % 64).cast("int")),
        )
        return aggregate(
            masks, lit(0).cast("bigint"), lambda acc, mask: acc.bitwiseXOR(mask)
        )

    return array(*map(build_word, range(_BITMAP_WORDS)))
