"""Tests for column expressions, using hand-computed expected values."""

import datetime

from pyspark.sql.functions import col

from tests.support import make_df, sort_rows, rows
from viewmart.functions import times, urls


def evaluate_expressions(spark, inputs, *expressions):
    input_df = make_df(spark, [(text,) for text in inputs], "text STRING")
    return rows(
        input_df.select(
            "text", *(expr.alias(f"c{i}") for i, expr in enumerate(expressions))
        )
    )


def test_extracts_hosts_and_domains(spark):
    cases = [
        ("https://www.shop.cl/a.html?x=1", "www.shop.cl", "cl", "www.shop.cl"),
        ("https://www.shop.co.uk/", "www.shop.co.uk", "uk", "www.shop.co.uk"),
        ("https://shop.cl/a b", "shop.cl", "cl", "shop.cl"),
        ("//shop.es/a", "shop.es", "es", "shop.es"),
        ("android-app://com.example.app/", "com.example.app", "app", "com.example.app"),
        ("https://WWW.Shop.DE:8443/a", "WWW.Shop.DE:8443", "DE:8443", "www.shop.de"),
        ("https://shop.cl?x=1.5", "shop.cl?x=1.5", "5", "shop.cl"),
        ("https://guest@shop.it/", "guest@shop.it", "it", "shop.it"),
        ("https://shop.fr./", "shop.fr.", "", "shop.fr"),
        ("https://BÜCHER.example", "BÜCHER.example", "example", "bücher.example"),
        ("shop.de/a/b.html", "b.html", "html", None),
        ("file:///a", "", "", None),
        ("https://", "", "", None),
        ("one/slash", None, None, None),
        ("", None, None, None),
        (None, None, None, None),
    ]
    expressions = [
        extract("text") for extract in (urls.url_host, urls.url_domain, urls.real_host)
    ]
    assert evaluate_expressions(
        spark, [case[0] for case in cases], *expressions
    ) == sort_rows(cases)


def test_canonicalizes_hosts(spark):
    cases = [
        ("A@b@Shop.DE.:80?x@y", "shop.de"),
        ("shop.de..", "shop.de."),
        ("shop.de#a:b", "shop.de"),
        (".", None),
        ("", None),
        (None, None),
    ]
    assert evaluate_expressions(
        spark, dict(cases), urls.canonical_host("text")
    ) == sort_rows(cases)


def test_splits_query_params(spark):
    cases = [
        ("/a?x=1&&x=1&y&z=a?b#c=d", ["x=1", "y", "z=a?b"]),
        ("/ü?", []),
        ("/a#b?c", None),
        (None, None),
    ]
    assert evaluate_expressions(
        spark, dict(cases), urls.split_query_params("text")
    ) == sort_rows(cases)


def test_parses_local_time_as_wall_clock_time(spark):
    valid = {
        "2024-05-28 08:31:22": (2024, 5, 28, 8),
        "2024-02-29 23:59:59": (2024, 2, 29, 23),
        "2024-03-10 02:30:00": (2024, 3, 10, 2),
        "2024-5-8 8:31:22": (2024, 5, 8, 8),
        "0001-01-01 00:00:00": (1, 1, 1, 0),
    }
    invalid = [
        "2023-02-29 01:00:00",
        "2024-05-28 24:00:00",
        "2024-05-28 23:59:60",
        "2024-05-28 8:1:22",
        "2024-05-28 08:31:22.5",
        "2024-05-28 08:31:22\n",
        "2024-05-28T08:31:22",
        "2024-05-28",
        "0000-01-01 00:00:00",
        "２０２４-05-28 08:31:22",
        "",
        None,
    ]
    parts = times.calendar_parts(times.parse_local_time(col("text"))).values()
    expected = [(text, *value) for text, value in valid.items()]
    expected += [(text, None, None, None, None) for text in invalid]
    assert evaluate_expressions(spark, [*valid, *invalid], *parts) == sort_rows(
        expected
    )


def test_wall_clock_seconds_ignore_dst_and_round_trip(spark):
    texts = ["0001-01-01 00:00:00", "1969-12-31 23:59:59", "2024-03-10 02:30:00"]
    texts += ["2024-11-03 01:30:00", "9999-12-31 23:59:59"]
    seconds_col = times.to_wall_clock_seconds(times.parse_local_time(col("text")))
    for text, seconds, timestamp in evaluate_expressions(
        spark, texts, seconds_col, times.from_wall_clock_seconds(seconds_col)
    ):
        assert timestamp == datetime.datetime.fromisoformat(text)
        assert seconds == (timestamp - datetime.datetime(1970, 1, 1)).total_seconds()


def test_parses_epoch_seconds(spark):
    cases = [
        ("0", 0),
        ("1710000000", 1_710_000_000),
        ("1710000000000", None),
        ("-5", None),
    ]
    assert evaluate_expressions(
        spark, dict(cases), times.parse_epoch_seconds(col("text"))
    ) == sort_rows(cases)
