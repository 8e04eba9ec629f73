"""Tests for text quality signals, the label model and quality filtering."""

from collections import Counter

import numpy as np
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
from tests.support import rows
from viewmart.llm import jobs
from viewmart.llm.label_model import LabelModel
from viewmart.llm.quality import score_quality

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_text_counts_match_brute_force(spark, rng):
    alphabet = [
        "a",
        "b",
        "é😀",
        "#",
        "<&>",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x85",
        "\0",
    ]
    texts = ["a a a a", "x\n \n \nx\nx ", *BLANK_TEXTS, generate_prose(rng, 50_000) * 2]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(300))) for _ in range(60)]
    scored_df = score_quality(corpus(spark, texts)).documents
    assert collect_by_key(scored_df, *COUNT_COLUMNS) == [
        brute_force.text_counts(text) for text in in_key_order(texts)
    ]


def test_rejects_low_quality_text_but_tolerates_one_negative_vote(spark, rng):
    clean_text = generate_prose(rng, 200)
    # The low-quality and toxic samples are synthetic test data.
    expected_kept = {
        clean_text: True,
        clean_text.replace(".", ""): True,
        f"{clean_text} Take out the trash.": True,
        generate_prose(rng, 50): True,
        generate_prose(rng, 49): False,
        clean_text.replace(" ", " | "): False,
        clean_text.replace(" ", "### "): False,
        clean_text.upper().replace(" ", "!! "): False,
        "buy it now " * 70: False,
        f"You idiot, you worthless moron. {clean_text}": False,
        "": False,
        None: False,
    }
    background_texts = [generate_prose(rng, 150) for _ in range(40)]
    scored_rows = collect_by_key(
        score_quality(
            make_corpus(spark, [*expected_kept, *background_texts])
        ).documents,
        "kept",
        "objections",
    )
    assert [is_kept for is_kept, _ in scored_rows] == [
        *expected_kept.values(),
        *[True] * 40,
    ]
    assert scored_rows[1] == (True, "line_ends")


def test_base_filter_allows_up_to_half_repeated_words(spark):
    def make_text(n_repeated, n_unique):
        return " ".join(
            [*map(str, range(n_repeated))] * 2 + [f"w{n}" for n in range(n_unique)]
        )

    scored_df = score_quality(
        make_corpus(spark, [make_text(25, 50), make_text(25, 49)])
    ).documents
    assert collect_by_key(scored_df, "base_failed") == [(False,), (True,)]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(
        rng.random((20_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((20_000, 5)) < 0.8)
    model = LabelModel.uniform(5, 0.5, 0.7, 0.7).fitted(
        Counter(map(tuple, votes.tolist()))
    )
    assert model.prior == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_yes == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_no == pytest.approx(accuracies, abs=0.03)
    is_positive = true_labels[:, 0] > 0
    assert ((model.probabilities(votes) > 0.5) == is_positive).mean() > (
        (votes.sum(axis=1) >= 0) == is_positive
    ).mean()


def test_quality_predictions_match_held_out_labels(spark, shop_dir):
    labels_df = (
        jobs.read_table(spark, shop_dir, "labels")
        .where("toxic = 0")
        .withColumnRenamed("quality", "good")
    )
    labeled_df = (
        jobs.quality_rules(spark, shop_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pairs = rows(labeled_df, "kept", "good")
    assert sum(prediction == label for prediction, label in pairs) >= 0.98 * len(pairs)
