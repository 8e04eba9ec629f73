"""Tests comparing winnowing-based line deduplication with a brute-force search of all line runs."""

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    BLANK_TEXTS,
    collect_by_key,
    corpus,
    in_key_order,
    make_corpus,
    generate_prose,
)
from viewmart.llm.line_dedup import remove_repeated_lines


@pytest.mark.parametrize(("min_lines", "min_chars"), [(3, 100), (1, 100), (4, 30)])
def test_removed_lines_match_brute_force(spark, rng, min_lines, min_chars):
    line_pool = [
        "",
        " ",
        "a",
        "b",
        " b\r",
        "c",
        "é" * 20,
        "m" * 49,
        "n" * 50,
        "o" * 99,
        "p" * 100,
    ]
    texts = [
        "\n".join(rng.choices(line_pool, k=rng.randrange(1, 14))) for _ in range(80)
    ]
    texts += [*BLANK_TEXTS, "x\n" * 9, texts[3]]
    cleaned_df = remove_repeated_lines(corpus(spark, texts), min_lines, min_chars)
    ordered_texts = in_key_order(texts)
    expected = [
        (
            text
            and "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in removed
            ),
            removed,
        )
        for text, removed in zip(
            ordered_texts,
            brute_force.removed_lines(ordered_texts, min_lines, min_chars),
            strict=True,
        )
    ]
    assert collect_by_key(cleaned_df, "text", "removed_lines") == expected


def test_common_passage_is_kept_only_in_first_document(spark, rng, no_broadcast):
    passage = generate_prose(rng, 60, 60)
    unique_texts = [generate_prose(rng, 30) for _ in range(300)]
    cleaned_df = remove_repeated_lines(
        make_corpus(spark, [f"{text}\n{passage}" for text in unique_texts])
    )
    assert collect_by_key(cleaned_df, "text") == [
        (f"{unique_texts[0]}\n{passage}",),
        *zip(unique_texts[1:]),
    ]


def test_long_duplicate_passage_is_fully_removed(spark):
    text = "\n".join(map(str, range(30_000)))
    cleaned_df = remove_repeated_lines(make_corpus(spark, [text, f"{text}\nend"]))
    assert collect_by_key(cleaned_df, "text", "n_lines") == [
        (text, 30_000),
        ("end", 30_001),
    ]
