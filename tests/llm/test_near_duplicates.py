"""Tests checking the size-aware Jaccard join against a brute-force all-pairs comparison."""

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_key,
    corpus,
    replace_random_words,
    in_key_order,
    make_corpus,
    generate_prose,
)
from tests.support import make_df, rows
from viewmart.llm import set_join
from viewmart.llm.corpus import Corpus
from viewmart.llm.near_duplicates import (
    find_near_duplicate_components,
    find_near_duplicate_links,
)
from viewmart.llm.shingles import shingle_sets


def collect_components(df):
    records = collect_by_key(
        df.withColumn("own", df.key), "own", "n_shingles", "component_key"
    )
    index_by_key = {key: i for i, (key, _, _) in enumerate(records)}
    return [
        (n_shingles, index_by_key[component_key])
        for _, n_shingles, component_key in records
    ]


@pytest.fixture
def texts(rng):
    """Generate overlapping excerpts that form chains of near-duplicates, plus edge cases."""
    texts = []
    for length in (12, 25, 34, 60, 120):
        words = generate_prose(rng, 2 * length, 1_000).split(" ")
        for _ in range(30):
            start = rng.randrange(length)
            excerpt = " ".join(words[start : start + length + rng.randrange(4)])
            texts.append(replace_random_words(rng, excerpt, rng.choice([0, 0, 1])))
    rng.shuffle(texts)
    texts += [
        *BLANK_TEXTS * 2,
        "One two",
        "one\tTWO ",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    # Sharing 4 of 5 shingles exactly meets the 80% threshold; 3 of 4 falls below it.
    return [*texts, "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7"]


@pytest.mark.parametrize("boundary", [None, 0, 30, 1_000])
def test_components_match_brute_force_for_any_size_boundary(spark, texts, boundary):
    result_df = find_near_duplicate_components(corpus(spark, texts), boundary=boundary)
    assert collect_components(result_df) == brute_force.components(in_key_order(texts))


@pytest.mark.parametrize(("percent", "boundary"), [(80, None), (60, 30)])
def test_links_between_representatives_match_brute_force(
    spark, texts, percent, boundary
):
    result = find_near_duplicate_links(
        corpus(spark, texts), percent=percent, boundary=boundary
    )
    sets = brute_force.shingle_sets(in_key_order(texts))
    keys = [key for (key,) in rows(result.members, "key")]
    representatives = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    assert collect_by_key(result.members, "representative") == [
        (keys[i],) for i in representatives
    ]
    assert sorted(result.links.collect()) == [
        (keys[i], keys[j], similarity)
        for i, j, similarity in brute_force.links(sets, percent)
        if representatives[i] == i and representatives[j] == j
    ]


def test_empty_corpus_produces_no_links(spark):
    result = find_near_duplicate_links(corpus(spark, []))
    assert result.members.isEmpty() and result.links.isEmpty()


def test_component_id_is_original_doc_id_even_with_duplicate_ids(spark):
    records = [
        (1, "a"),
        (1, "b"),
        (2, ""),
        (2, ""),
        (3, "a"),
        (4, "b"),
        (None, "b"),
        (None, "c"),
    ]
    result_df = find_near_duplicate_components(
        Corpus(make_df(spark, records, "doc_id INT, text STRING"))
    )
    assert set(rows(result_df, "doc_id", "component_id", "component_size")) == {
        (1, 1, 2),
        (3, 1, 2),
        (1, 1, 3),
        (4, 1, 3),
        (None, 1, 3),
        (2, 2, 1),
        (None, None, 1),
    }


def test_large_component_avoids_all_pairs_comparison(
    spark, rng, monkeypatch, no_broadcast
):
    pair_counts = []
    original_verify = set_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", count_and_verify)
    base_text = generate_prose(rng, 150)
    long_text = generate_prose(rng, 60_000)
    texts = [
        base_text,
        *(replace_random_words(rng, base_text, rng.randrange(4)) for _ in range(400)),
    ]
    texts += [
        long_text,
        replace_random_words(rng, long_text, 100),
        *(generate_prose(rng, 90) + base_text[:300] for _ in range(100)),
    ]
    result_df = find_near_duplicate_components(make_corpus(spark, texts))
    assert collect_components(result_df) == brute_force.components(texts)
    assert sum(pair_counts) < len(texts)


@pytest.mark.parametrize(
    ("list_length", "boundary"), [(2, 0), (15, 10), (40, 30), (10**9, 30)]
)
def test_size_boundary_depends_on_scan_cost(spark, list_length, boundary):
    sets = [
        (size, list(range(size)), list_length * (size // 5 + 1))
        for size in (10, 30, 1_000)
    ]
    sets_df = make_df(
        spark, sets, "size BIGINT, tokens ARRAY<BIGINT>, scan_cost BIGINT"
    )
    assert (
        set_join.choose_size_boundary(sets_df, set_join.JaccardThreshold(80))
        == boundary
    )


def test_only_ascii_whitespace_separates_words():
    texts = ["a\x0bb\x0cc\rd\te\nf", "a\xa0b\x1cc\x85d e f g", "", "  "]
    row_indices, _ = shingle_sets(pa.array(texts), 5)
    assert row_indices.tolist() == [0, 0, 1]
