"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support import get_executed_plan, make_df, sort_rows, rows, settings
from viewmart.operators import ranking, sequences
from viewmart.operators.execution import run_concurrently
from viewmart.operators.joins import RepeatedJoin, lookup_join
from viewmart.operators.skew import find_frequent_keys
from viewmart.storage.scratch import materialize

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def points():
    """Return rows unique by (key, position), mixing dense, sparse and negative positions."""
    rng = random.Random(1)
    keys = ["hot"] * 10 + [f"k{n}" for n in range(20)]
    key_positions = {
        (rng.choice(keys), rng.randrange(-300, 300) ** rng.choice([1, 1, 3]))
        for _ in range(900)
    }
    return [
        (key, position, rng.randrange(1, 9)) for key, position in sorted(key_positions)
    ]


def make_points_df(spark, points):
    return make_df(spark, points, "key STRING, position BIGINT, value BIGINT")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 997 END AS key"
    return materialize(spark.range(30_000, numPartitions=4).selectExpr("id", key_expr))


@pytest.fixture(scope="module")
def lookup(spark):
    values = [(0, "again"), (None, "none")] + [(n, f"v{n}") for n in range(0, 997, 2)]
    return materialize(make_df(spark, values, "key INT, name STRING"))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how, no_broadcast):
    assert rows(lookup_join(skewed, lookup, ["key"], how)) == rows(
        skewed.join(lookup, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed, lookup, no_broadcast
):
    def get_max_partition_share(df):
        sizes = Counter(rows(df.select(spark_partition_id())))
        return max(sizes.values()) / sum(sizes.values())

    with settings(spark, NO_COALESCING):
        assert get_max_partition_share(skewed.join(lookup, "key", "left")) > 0.5
        assert get_max_partition_share(lookup_join(skewed, lookup, ["key"])) < 0.25


def test_lookup_join_broadcasts_only_below_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, lookup, ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "Broadcast" not in get_executed_plan(
            lookup_join(skewed, lookup, ["key"])
        )


def test_lookup_join_rejects_join_types_that_duplicate_rows(skewed, lookup):
    with pytest.raises(ValueError):
        lookup_join(skewed, lookup, ["key"], "full")


def test_repeated_join_shuffles_only_the_lookup(skewed, lookup, no_broadcast):
    with RepeatedJoin(skewed, "key") as repeated:
        assert rows(repeated.join(lookup)) == rows(skewed.join(lookup, "key"))
        plan_above_cache = get_executed_plan(repeated.join(lookup)).split(
            "InMemoryTableScan"
        )[0]
        assert (
            "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache
        )


def test_repeated_join_uses_lower_broadcast_threshold(spark, skewed, lookup):
    larger_lookup = materialize(
        spark.range(100_000).selectExpr("id AS key", "xxhash64(id) AS value")
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(skewed, larger_lookup, ["key"])
    )
    with RepeatedJoin(skewed, "key") as repeated:
        assert "BroadcastHashJoin" in get_executed_plan(repeated.join(lookup))
        assert "Broadcast" not in get_executed_plan(repeated.join(larger_lookup))
        assert rows(repeated.join(larger_lookup)) == rows(
            skewed.join(larger_lookup, "key")
        )


def test_frequent_key_counts_are_exact(skewed):
    expected = [(0, 10_015, 30_000), (None, 5_000, 30_000)]
    assert rows(find_frequent_keys(skewed, ["key"], 0.01)) == expected


def test_global_rank_spans_range_partitions(spark, points):
    order_by = [desc("value"), "key", "position"]
    with settings(spark, NO_COALESCING):
        result = ranking.with_global_rank(
            make_points_df(spark, points), order_by, "value"
        )
    sorted_points = sorted(points, key=lambda p: (-p[2], p[0], p[1]))
    totals = list(accumulate(p[2] for p in sorted_points))
    expected = [(*p, n + 1, totals[n], totals[-1]) for n, p in enumerate(sorted_points)]
    assert rows(result) == sort_rows(expected)


@pytest.mark.parametrize("stretches", [[1], [7], [5, 64]])
def test_with_next_crosses_bucket_boundaries(spark, points, stretches):
    df = make_points_df(spark, points)
    result = sequences.with_next(df, "key", ["position"], stretches, ["value"])
    next_points = [*points[1:], (None,)]
    expected = [
        (*p[:2], *(q[1:] if q[0] == p[0] else (None, None)))
        for p, q in zip(points, next_points, strict=True)
    ]
    assert (
        rows(result.selectExpr("key", "position", "next.position p", "next.value v"))
        == expected
    )


def test_tied_rows_have_same_next_row(spark, points):
    tied = points + [(key, position, 0) for key, position, _ in points[::3]]
    result = sequences.with_next(
        make_points_df(spark, tied), "key", ["position"], [7], ties=True
    )
    expected = sort_rows(
        (*p, min((q[1] for q in points if q[0] == p[0] and q[1] > p[1]), default=None))
        for p in tied
    )
    assert (
        rows(result.selectExpr("key", "position", "value", "next.position p"))
        == expected
    )


@pytest.mark.parametrize("stretch", [2, 25])
def test_next_rows_are_paired_once_across_buckets(spark, points, stretch):
    pairs = sequences.pair_with_next_rows(
        make_points_df(spark, points), "key", ["position"], 3, stretch
    )
    expected = [
        (*p[:2], q[1])
        for n, p in enumerate(points)
        for q in points[n + 1 : n + 4]
        if q[0] == p[0]
    ]
    assert rows(pairs.selectExpr("key", "position", "next.position p")) == expected


def test_latest_value_is_forward_filled_across_empty_buckets(spark, points):
    sparse = [
        (key, position, value if value > 6 else None) for key, position, value in points
    ]
    df = make_points_df(spark, sparse)
    output_filter = col("position") % 2 == 0
    result = sequences.with_latest_as_of(
        df, "key", "position", "value", output_filter, 9
    )
    latest, expected = {}, []
    for key, position, value in sparse:
        if value is not None:
            latest[key] = (position, value)
        if position % 2 == 0:
            expected.append((key, position, *latest.get(key, (None, None))))
    actual = result.selectExpr("key", "position", "latest.position p", "latest.value")
    assert rows(actual) == expected


def test_forward_rolling_sum_crosses_bucket_boundaries(spark, points):
    result = sequences.with_forward_rolling_sum(
        make_points_df(spark, points), "key", "position", "value", 5, 8
    )
    expected = [
        (*p, sum(q[2] for q in points if q[0] == p[0] and 0 <= q[1] - p[1] <= 5))
        for p in points
    ]
    assert rows(result) == expected


def test_long_interval_keeps_later_intervals_in_same_island(spark):
    intervals = [
        ("a", 0, 100),
        ("a", 10, 20),
        ("a", 105, 105),
        ("a", 111, 112),
        ("b", 113, 113),
    ]
    islands = sequences.with_island_start(
        make_df(spark, intervals, "key STRING, first INT, last INT"),
        ["key"],
        "first",
        "last",
        5,
    )
    assert [row[-1] for row in rows(islands)] == [0, 0, 0, 111, 113]


def expected_top_three_similar(sets_by_item, min_overlap):
    expected = []
    for item, item_set in sets_by_item.items():
        scored = sorted(
            (
                -len(item_set & other_set) / len(item_set | other_set),
                other,
                len(item_set & other_set),
            )
            for other, other_set in sets_by_item.items()
            if other != item and len(item_set & other_set) >= min_overlap
        )
        expected += [
            (item, n + 1, o, overlap, -s)
            for n, (s, o, overlap) in enumerate(scored[:3])
        ]
    return expected


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(spark.range(3).count())]
        )
    assert finished == [3]
