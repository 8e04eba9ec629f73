"""Test product transitions for ordinary devices and hot devices that skew the data."""

import re

import pytest
from pyspark.sql.functions import col

from tests.support import make_events_df, get_executed_plan, rows
from viewmart.analytics import navigation
from viewmart.enrichment.views import filter_valid_views
from viewmart.functions.times import from_wall_clock_seconds

# Covers duplicates, a tie, null and empty products, invalid times, and 1,800 s and 1,801 s gaps.
CLICKSTREAM = [
    *[("10:04:59", "a")] * 3,
    *[("10:05:00", "c"), ("10:05:00", "b")] * 2,
    ("10:06:00", None),
    ("10:35:00", "a"),
    ("11:05:01", "b"),
    ("11:06:00", "a"),
    ("11:07:00", "a"),
    ("11:08:00", ""),
    ("11:61:00", "x"),
    (None, "x"),
]


def make_clickstream_views(spark, devices, num_background_devices):
    events = [
        {
            "device_id": device,
            "local_time": time_str and f"2024-05-28 {time_str}",
            "product_id": product,
        }
        for device in devices
        for time_str, product in CLICKSTREAM
    ]
    events += [
        {
            "device_id": f"bystander {n}",
            "local_time": "2024-05-28 10:05:00",
            "product_id": "x",
        }
        for n in range(num_background_devices)
    ]
    return filter_valid_views(make_events_df(spark, events))


def make_cyclic_views(spark, num_rows, device_expr):
    """Generate one view per second, cycling through three products."""
    views = spark.range(num_rows).selectExpr(
        "id", f"{device_expr} device_id", "string(id % 3) product_id"
    )
    return views.withColumn("event_time", from_wall_clock_seconds(col("id")))


def get_device_shuffles(df):
    """Return the keys and partition count of each shuffle whose first key is ``device_id``."""
    pattern = r"- Exchange hashpartitioning\((device_id.*), (\d+)\)"
    matches = re.findall(pattern, re.sub(r"#\d+L?", "", get_executed_plan(df)))
    return [(keys, int(partitions)) for keys, partitions in matches]


@pytest.mark.parametrize(
    ("repeats", "bystanders"),
    [(1, 1_000), (50, 1_000), (1, 0)],
    ids=["ordinary", "mixed", "hot"],
)
def test_transitions_match_for_ordinary_and_hot_devices(spark, repeats, bystanders):
    views = make_clickstream_views(
        spark, ["one", *["other"] * repeats, "", None], bystanders
    )
    assert rows(navigation.compute_transition_shares(views)) == [
        ("a", "", 2, 0.5),
        ("a", "b", 2, 0.5),
        ("b", "a", 2, 0.5),
        ("b", "c", 2, 0.5),
        ("c", "a", 2, 1.0),
    ]


@pytest.mark.parametrize("devices", [[], ["", None]])
def test_no_transitions_without_known_devices(spark, devices):
    assert (
        rows(
            navigation.compute_transition_shares(
                make_clickstream_views(spark, devices, 0)
            )
        )
        == []
    )


def test_ordinary_devices_are_shuffled_once(spark):
    transitions = navigation.moves(
        make_cyclic_views(spark, 120_000, "string(id DIV 3)")
    )
    assert len(get_device_shuffles(transitions)) == 1
    assert rows(transitions) == [("0", "1", 40_000), ("1", "2", 40_000)]


def test_hot_device_sort_partitions_scale_with_view_count(spark):
    transitions = navigation.moves(
        make_cyclic_views(spark, 240_000, "if(id < 120000, 'hot', string(id DIV 3))")
    )
    assert get_device_shuffles(transitions).count(("device_id, _stretch", 3)) == 1
    assert rows(transitions) == [
        ("0", "1", 80_000),
        ("1", "2", 80_000),
        ("2", "0", 39_999),
    ]
