"""Tests for document key assignment."""

from pyspark.sql.functions import col

from tests.llm.support import collect_by_key
from tests.support import make_df
from viewmart.llm.corpus import Corpus, filter_by_results

DOCUMENT_SCHEMA = "doc_id INT, text STRING, lang STRING, key STRING"


def test_unique_ids_are_used_as_keys(spark):
    corpus = Corpus(
        make_df(spark, [(7, "a", "en", "x"), (-3, None, None, "x")], DOCUMENT_SCHEMA),
        ["lang"],
    )
    assert sorted(corpus.rows.collect()) == [(-3, -3, None, None), (7, 7, "a", "en")]


def test_null_and_duplicate_ids_get_keys_above_max_id(spark):
    records = (
        [(5, "a", "en", "x")] * 3
        + [(None, None, None, None)] * 2
        + [(9, "b", "de", "x")]
    )
    keyed_df = Corpus(make_df(spark, records, DOCUMENT_SCHEMA), ["lang"]).rows
    assert sorted(keyed_df.select("key", "doc_id").collect()) == [
        (5, 5),
        (9, 9),
        (11, 5),
        (12, 5),
        (13, None),
        (14, None),
    ]
    assert collect_by_key(
        filter_by_results(keyed_df, keyed_df, col("key") < 10), "lang"
    ) == [("en",), ("de",)]
