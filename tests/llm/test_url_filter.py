"""Tests for URL rules, URL canonicalization and the Bloom filter. All URLs are synthetic."""

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import make_df, sort_rows, rows
from viewmart.llm import url_filter
from viewmart.llm.bloom import BlockedBloomFilter
from viewmart.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
]
PAGE_SCHEMA = "page_id BIGINT, url STRING"


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "https://A.Example.COM/en/x?q=/#": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "https://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "https://example.com?x=/en/": ("example.com", "", None, ALLOW),
        "https://example.com:8080/en/": ("example.com:8080", "/en/", None, ALLOW),
        "http://listed.example.com/": ("listed.example.com", "/", "com/", ALLOW),
        "https://me@WWW.bad.test:443/a/?y=2&utm_source=z&x=1#top": (
            "me@www.bad.test:443",
            "/a/",
            None,
            BLOCK,
        ),
        "http://bad.test/a?x=1": ("bad.test", "/a", None, ALLOW),
        "x://É.test/a\nb://c": ("É.test", "/a\nb://c", None, ALLOW),
        f"http://bad.test{long_path}": ("bad.test", long_path, None, BLOCK),
        "bad.test/a": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    blocklist = [
        "http://bad.test/a?x=1&y=2",
        "http://listed.example.com",
        f"ftp://bad.test{long_path}/",
        "",
        None,
    ]
    pages = [*enumerate(cases), (None, None), (None, None)]
    result_df = filter_urls(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)),
        RULES,
        make_df(spark, list(zip(blocklist * 2)), "url STRING"),
    )
    assert rows(result_df.drop("listed")) == sort_rows(
        (page_id, *cases[url]) for page_id, url in pages
    )


@pytest.mark.parametrize("n_pages", [0, 1])
def test_handles_empty_tables(spark, n_pages):
    pages_df = make_df(spark, [(1, "http://a.test/")] * n_pages, PAGE_SCHEMA)
    assert (
        rows(filter_urls(pages_df, [], pages_df.limit(0)), "verdict")
        == [(ALLOW,)] * n_pages
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).selectExpr("id", "'v' || id AS value")
    probed_df = BlockedBloomFilter(values_df.where("id < 10000"), "value").probe(
        values_df, "value", "possible"
    )
    counts = dict(
        rows(probed_df.where("possible").groupBy(probed_df.id < 10_000).count())
    )
    assert counts[True] == 10_000 and counts[False] < 450


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(
        url_filter,
        "BlockedBloomFilter",
        lambda *args: BlockedBloomFilter(*args, max_blocks=1),
    )
    pages_df = spark.range(3_000).selectExpr(
        "id AS page_id", "'http://a.test/' || greatest(id, 1000) AS url"
    )
    result_df = filter_urls(pages_df, [], pages_df.where("page_id < 2000"))
    assert rows(result_df.where("verdict = 'block'"), "page_id") == list(
        zip(range(2_000))
    )
