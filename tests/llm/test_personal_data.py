"""Tests for PII detection and masking. All names, numbers and keys are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from viewmart.llm.identifiers import find_identifiers
from viewmart.llm.personal_data import find_personal_data, mask_personal_data
from viewmart.llm.span_labelers import find_candidates

FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "0",
    "1.",
    "255",
    "256",
    "4242",
    "4242 4242",
    "٣",
    "😀",
]

MASKING_CASES = {
    "Write to 😀 jo.doe+x@mail.example.org.": "Write to 😀 [EMAIL].",
    "From 192.0.2.7, not 192.0.2.256": "From [IP], not 192.0.2.256",
    "Pay with 4242 4242 4242 4242 today": "Pay with [CARD] today",
    "Ring +1 (555) 010-0199.": "Ring [PHONE].",
    "Both +4242-4242-4242": "Both [PHONE]",
    "Her SSN is 000-12-3456.": "Her SSN is [NUMBER].",
    "Just call (555) 010-0199 or so": "Just call [NUMBER] or so",
    "we met Maria Garcia there": "we met [NAME] there",
    "a letter from Dr. Ilse Quandary came": "a letter from Dr. [NAME] came",
    "she lives at 12 Invented Oak Street now": "she lives at [ADDRESS] now",
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
}
NON_PII_TEXTS = [
    "Licensed under the General Public License, version 3.",
    "It flew from New York to San Marino in 1999-2004.",
    "The population is 12000000 and pi is 3.14159265.",
    "See order 48151623 and a_very_long_variable_name_2 in Quantum Field Theory.",
]


@settings(max_examples=1_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == brute_force.base_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "+1", "Ab ", "1a "])
def test_scans_repetitive_text_in_linear_time(unit):
    text = unit * 100_000
    assert len(find_identifiers(text)) + len(list(find_candidates(text))) < 40_000


def test_masks_pii_and_preserves_other_text(spark, rng):
    long_text = generate_prose(rng, 50_000)
    expected = MASKING_CASES | {
        text: text or "" for text in [*NON_PII_TEXTS, *BLANK_TEXTS]
    }
    expected[f"{long_text} a@b.example"] = f"{long_text} [EMAIL]"
    docs = corpus(spark, list(expected))
    masked_df = mask_personal_data(docs, find_personal_data(docs))
    assert collect_by_key(masked_df, "text") == list(
        zip(in_key_order(list(expected.values())))
    )


def test_handles_corpus_without_candidate_spans(spark):
    result_df = find_personal_data(
        make_corpus(spark, ["nothing here", "a@b.example"])
    ).documents
    assert collect_by_key(result_df, "spans") == [
        ([],),
        ([{"kind": "email", "start": 0, "end": 11}],),
    ]


def test_job_counts_and_hashes_base_spans(spark, shop_dir):
    docs = rows(jobs.read_table(spark, shop_dir, "documents"), "doc_id", "text")
    for (doc_id, text), actual in zip(
        docs, rows(jobs.personal_data(spark, shop_dir)), strict=True
    ):
        spans = brute_force.base_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(actual[-1].split(","))
        assert not actual[-1] or any(char.isdigit() for char in text)
