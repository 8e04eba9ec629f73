"""Deduplicate runs of lines across the corpus using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). A window is a minimal run of lines long enough to be eligible for removal, and its
fingerprint is its minimum line hash. Every eligible run contains a window, so all its occurrences
have a fingerprint at the same offset. Fingerprint matches are then extended in both directions.

There is no pairwise comparison. Each extended run is compared with its earliest occurrence, so a
footer repeated in a billion documents costs a billion rows, distributed across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from viewmart.llm.arrays import flat_map, indices, let, slice_array
from viewmart.llm.corpus import Corpus, join_by_key, materialize_with_shuffle_cleanup
from viewmart.operators.execution import with_column_evaluated_once
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize

_LINE_WHITESPACE = " \t\r\x0b\x0c"


def remove_repeated_lines(
    corpus: Corpus, min_lines: int = 3, min_chars: int = 100
) -> DataFrame:
    """Return the corpus rows with ``text`` deduplicated, adding ``n_lines`` and ``removed_lines``.

    A run of lines is eligible if it has at least ``min_lines`` lines or ``min_chars`` characters.
    It is removed if it also occurs in a document with a smaller key, or starts earlier in the same
    document. Runs are evaluated on the original input and may overlap. Lines are trimmed and
    compared by 128-bit hash; blank lines are ignored for matching and preserved in the output.
    ``removed_lines`` holds zero-based line numbers in the input.

    Null and empty texts pass through unchanged, and long texts are never truncated. Among identical
    documents, the first keeps its lines. An empty corpus returns no rows. See ``Corpus`` for the
    handling of null ids, duplicate rows and extra columns.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("a run needs at least one line and one character")
    lines_df = materialize(_hash_lines(corpus.texts))
    matches_df = _find_matching_positions(
        _select_fingerprints(lines_df, min_lines, min_chars)
    )
    runs_df = materialize(
        _extend_matches(lines_df.join(matches_df, "key"), min_lines, min_chars)
    )
    return _remove_lines(
        join_by_key(
            corpus.rows,
            materialize_with_shuffle_cleanup(_find_duplicate_lines(runs_df)),
        )
    )


def _hash_lines(texts_df: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as structs of number, length and two hashes."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        return struct(
            line_number.alias("number"),
            F.length(line).alias("chars"),
            xxhash64(line).alias("hash"),
            xxhash64(lit(1), line).alias("check"),
        )

    trimmed = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_LINE_WHITESPACE))
    )
    lines = F.filter(transform(trimmed, to_line_struct), lambda line: line["chars"] > 0)
    return texts_df.select("key", lines.alias("lines"))


def _counts(start: Column, length: int, min_lines: int, min_chars: int) -> Column:
    """Check whether the run of ``length`` lines at ``start`` is in bounds and eligible."""
    lines = col("lines")
    in_bounds = (start >= 0) & (start + length <= size(lines))
    if length >= min_lines:
        return in_bounds
    n_chars = sum(get(lines, start + offset)["chars"] for offset in range(length))
    return in_bounds & (n_chars >= min_chars)


def _select_fingerprints(
    lines_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Select the ``position`` and ``fingerprint`` of the minimum-hash line in each window."""

    def min_hash_position(start: Column) -> Column:
        lengths = range(1, min_lines + 1)
        length = coalesce(
            *(when(_counts(start, n, min_lines, min_chars), n) for n in lengths)
        )
        hashes = slice_array("lines", start, length)["hash"]
        return (
            start
            + let(hashes, lambda h: array_position(h, array_min(h))).cast("int")
            - 1
        )

    positions = array_distinct(
        array_compact(transform(indices(size("lines")), min_hash_position))
    )
    fingerprints = transform(
        positions,
        lambda pos: struct(
            pos.alias("position"), col("lines")[pos]["hash"].alias("fingerprint")
        ),
    )
    return materialize(lines_df.select("key", inline(fingerprints)))


def _find_matching_positions(fingerprints_df: DataFrame) -> DataFrame:
    """Collect each document's ``positions`` whose fingerprint was also selected elsewhere."""
    duplicates_df = materialize(
        fingerprints_df.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    matched_df = lookup_join(fingerprints_df, duplicates_df, ["fingerprint"], "semi")
    return matched_df.groupBy("key").agg(collect_list("position").alias("positions"))


def _extend_matches(matched_df: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the ``hash``, ``check`` and line ``numbers`` of eligible runs covering each position.

    Extending to ``min_lines`` lines is enough: later fingerprints cover the rest of a longer match.
    """

    def build_runs(length: int) -> Column:
        starts = array_distinct(
            flat_map("positions", lambda pos: sequence(pos - length + 1, pos))
        )
        eligible_starts = F.filter(
            starts, lambda start: _counts(start, length, min_lines, min_chars)
        )
        return transform(
            eligible_starts, lambda start: slice_array("lines", start, length)
        )

    runs = concat(*(build_runs(length) for length in range(1, min_lines + 1)))
    return matched_df.select("key", explode(runs).alias("run")).select(
        "key",
        xxhash64("run.hash").alias("hash"),
        xxhash64("run.check").alias("check"),
        col("run.number").alias("numbers"),
    )


def _find_duplicate_lines(runs_df: DataFrame) -> DataFrame:
    """Collect each document's ``removed_lines`` from all but the first occurrence of each run."""
    location = struct("key", col("numbers")[0].alias("number"))
    run_stats_df = runs_df.groupBy("hash", "check").agg(
        F.min(location).alias("first"), count("*").alias("count")
    )
    repeated_runs_df = materialize(run_stats_df.where("count > 1").drop("count"))
    duplicates_df = lookup_join(
        runs_df, repeated_runs_df, ["hash", "check"], "inner"
    ).where(location != col("first"))
    line_numbers = sort_array(array_distinct(flatten(collect_list("numbers"))))
    return duplicates_df.groupBy("key").agg(line_numbers.alias("removed_lines"))


def _remove_lines(df: DataFrame) -> DataFrame:
    lines = col("_lines")
    removed = col("removed_lines")
    remaining_lines = transform(
        array_except(indices(size(lines)), removed),
        lambda line_number: lines[line_number],
    )
    output_cols = {
        "text": when(removed.isNull(), col("text")).otherwise(
            concat_ws("\n", remaining_lines)
        ),
        "n_lines": when(col("text") != "", size(lines)).otherwise(0).cast("bigint"),
        "removed_lines": coalesce(removed, array().cast("array<int>")),
    }
    return (
        with_column_evaluated_once(df, "_lines", split("text", "\n"))
        .withColumns(output_cols)
        .drop("_lines")
    )
