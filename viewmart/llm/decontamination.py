"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, and a document that contains the window
contains all of them. With shingles ordered by ascending corpus frequency, the prefix filter
therefore needs only the rarest one (Chaudhuri et al., "A Primitive Operator for Similarity Joins
in Data Cleaning", 2006). Its offset in the window gives the candidate's start position. Length
and position filters prune the candidates, and the rest are verified by exact word comparison.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from viewmart.llm.arrays import flat_map, indices, slice_array
from viewmart.llm.corpus import Corpus
from viewmart.operators.execution import with_column_evaluated_once
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def find_contamination(
    corpus: Corpus,
    benchmark_df: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Return each document's ``n_words``, ``hit_words`` and matching benchmark ``item_ids``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ``hit_words`` holds the zero-based
    indices of the document's words covered by any window match. Matching lowercases A to Z and
    ignores ASCII punctuation.

    Null and empty texts in either input have no words, and long texts are never truncated.
    Duplicate items count once, and a window shared by several items reports all their ids. An item
    with a null id still matches but is omitted from ``item_ids``. An empty benchmark matches
    nothing, and an empty corpus returns no rows. See ``Corpus`` for the handling of null ids,
    duplicate rows and extra columns.
    """
    if window_words < 1 or shingle_words < 1:
        raise ValueError("windows and shingles need at least one word")
    windows_df = materialize(_build_benchmark_windows(benchmark_df, window_words))
    shingles_df = materialize(_build_window_shingles(windows_df, shingle_words))
    scanned_df = materialize(_build_postings(corpus.texts, shingles_df))
    postings_df = scanned_df.where("listed").select(
        "key", "n_words", "position", "shingle"
    )
    candidates_df = _find_candidate_matches(
        postings_df, materialize(_select_rarest_shingles(shingles_df, postings_df))
    )
    verified_df = materialize(_verified(corpus.texts, materialize(candidates_df)))

    hit_words = flat_map(
        "matches", lambda m: sequence(m["start"], m["start"] + m["length"] - 1)
    )
    hits_df = verified_df.select(
        "key", sort_array(array_distinct(hit_words)).alias("hit_words")
    )
    matched_windows_df = verified_df.select(
        "key", explode(array_distinct("matches.window")).alias("window")
    )
    item_ids_df = (
        lookup_join(matched_windows_df, windows_df, ["window"], "inner")
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return (
        scanned_df.where("opens")
        .select("key", "doc_id", col("n_words").cast("bigint"))
        .join(hits_df.join(item_ids_df, "key", "left"), "key", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
    )


def _with_words(df: DataFrame) -> DataFrame:
    normalized = translate(
        "text",
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return with_column_evaluated_once(
        df, "words", array_remove(split(normalized, " "), "")
    )


def _hash_shingles(width: int) -> Column:
    """Hash every sequence of ``width`` consecutive words in the ``words`` column."""
    words = col("words")
    return transform(
        indices(size(words) - (width - 1)),
        lambda start: xxhash64(*(words[start + offset] for offset in range(width))),
    )


def _build_benchmark_windows(benchmark_df: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with each window as space-joined words."""
    length = least(size("words"), lit(window_words))
    windows = transform(
        indices(size("words") - length + 1),
        lambda start: concat_ws(" ", slice_array("words", start, length)),
    )
    items_df = _with_words(benchmark_df.select("item_id", col("text").cast("string")))
    return (
        items_df.where(size("words") > 0)
        .select("item_id", explode(windows).alias("window"))
        .distinct()
    )


def _build_window_shingles(windows_df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each distinct ``window`` into shingles, with their offsets and the window length."""
    df = with_column_evaluated_once(
        windows_df.select("window").distinct(), "words", split("window", " ")
    )
    df = df.withColumn("width", least(size("words"), lit(shingle_words)))
    shingles = posexplode(_shingles_by_width(range(1, shingle_words + 1)))
    return df.select(
        "window",
        size("words").alias("length"),
        "width",
        shingles.alias("offset", "shingle"),
    )


def _shingles_by_width(widths: Sequence[int]) -> Column:
    return coalesce(
        *(when(col("width") == width, _hash_shingles(width)) for width in widths)
    )


def _build_postings(texts_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
    """Return benchmark shingle postings (``listed``) and a marker row per document (``opens``)."""
    widths = sorted(
        width for (width,) in shingles_df.select("width").distinct().collect()
    ) or [1]
    lookup_df = materialize(
        shingles_df.select("shingle", lit(True).alias("listed")).distinct()
    )
    exploded_shingles = posexplode_outer(_shingles_by_width(widths)).alias(
        "position", "shingle"
    )
    doc_shingles_df = (
        _with_words(texts_df)
        .withColumn("width", explode(lit(widths)))
        .withColumn("n_words", size("words"))
        .select("key", "doc_id", "n_words", "width", exploded_shingles)
    )
    is_first_row = (col("width") == widths[0]) & (coalesce("position", lit(0)) == 0)
    return (
        lookup_join(doc_shingles_df, lookup_df, ["shingle"])
        .withColumn("opens", is_first_row)
        .where("opens OR listed")
    )


def _select_rarest_shingles(
    shingles_df: DataFrame, postings_df: DataFrame
) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with a shingle not in the corpus."""
    frequencies_df = lookup_join(
        shingles_df, postings_df.groupBy("shingle").count(), ["shingle"]
    )
    rarest = F.min(
        struct(coalesce("count", lit(0)).alias("count"), "shingle", "offset")
    )
    return (
        frequencies_df.groupBy("window", "length")
        .agg(rarest.alias("rarest"))
        .where("rarest.count > 0")
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )


def _find_candidate_matches(
    postings_df: DataFrame, prefixes_df: DataFrame
) -> DataFrame:
    """Collect each document's candidate ``matches`` as (start, length, window) structs."""
    return (
        lookup_join(postings_df, prefixes_df, ["shingle"], "inner")
        .withColumn("start", col("position") - col("offset"))
        .where("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .groupBy("key")
        .agg(collect_list(struct("start", "length", "window")).alias("matches"))
    )


def _verified(texts_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    candidate_texts_df = lookup_join(
        texts_df, materialize(candidates_df.select("key")), ["key"], "semi"
    )
    matches = F.filter(
        "matches",
        lambda m: concat_ws(" ", slice_array("words", m["start"], m["length"]))
        == m["window"],
    )
    return _with_words(candidate_texts_df.join(candidates_df, "key")).select(
        "key", matches.alias("matches")
    )
