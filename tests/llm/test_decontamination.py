"""Tests comparing the prefix-filtered decontamination join with a brute-force n-gram lookup."""

import hashlib

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_key,
    corpus,
    in_key_order,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df, rows
from viewmart.llm import jobs
from viewmart.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"


@pytest.mark.parametrize("shuffled", [False, True])
def test_contamination_matches_brute_force(spark, rng, request, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcast")
    question = generate_prose(rng, 30)
    words = question.split(" ")
    items = [
        (1, question),
        (1, question),
        (2, " ".join(words[5:20])),
        (3, "Short, item"),
        (4, "É"),
    ]
    items += [
        (5, None),
        (6, "?!"),
        (None, "seven words that no id is given"),
        (7, "a b " * 6),
    ]
    texts = [
        f"Before: {question.upper().replace('É', 'é')} after",
        *BLANK_TEXTS,
        "é",
        "x É\0y",
    ]
    texts += [
        " ".join(words[:9]),
        "_".join(words[:10]),
        " ".join(words[20:]),
        " ".join(words[::-1]),
    ]
    texts += [
        "SHORT-item short items",
        "seven words that no id is given",
        f"{generate_prose(rng, 40_000)} {question}",
    ]
    texts += [
        " ".join(rng.choices(["a b", "a b", "a b", "b"], k=12)) for _ in range(20)
    ]
    result_df = find_contamination(
        corpus(spark, texts),
        with_conflicting_columns(make_df(spark, items, BENCHMARK_SCHEMA)),
    )
    expected = brute_force.compute_contamination(in_key_order(texts), items)
    assert collect_by_key(result_df, "n_words", "hit_words", "item_ids") == expected


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_corpus(spark, ["two words", None]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert collect_by_key(result_df, "n_words", "hit_words", "item_ids") == [
        (2, [], []),
        (0, [], []),
    ]


def test_job_hashes_item_ids_in_lexicographic_order(spark, shop_dir):
    docs, items = (
        rows(jobs.read_table(spark, shop_dir, name))
        for name in ("documents", "benchmark")
    )
    expected = []
    for doc, (n_words, hit_positions, item_ids) in zip(
        docs,
        brute_force.compute_contamination([d[1] for d in docs], items),
        strict=True,
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                doc[0],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert (
        any(row[-1] for row in expected)
        and rows(jobs.decontamination(spark, shop_dir)) == expected
    )
