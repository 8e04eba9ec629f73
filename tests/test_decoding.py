"""Tests for message decoding and validation. The malformed payloads are synthetic."""

import json
import random

from tests.support import make_message, make_messages_df, rows
from viewmart.enrichment import decoding

LOCAL_TIME = "2024-05-28 08:31:22"
# Synthetic payloads, intentionally malformed.
MALFORMED_PAYLOADS = [
    b" ",
    b"null",
    b'""',
    b"7",
    b"timed out",
    b'[{"id": "a"}]',
    b'{"id": "a", "option": [{"option_id":',
    b'{"id": "a"} x',
    b'{"id": "a"}{"id": "b"}',
    b'{"id": "a"},{"id": "b"}',
    b'{"id": "a"},"other":{"id": "b"}',
    b'{"id": "a"}}',
    b'{"id": "a"}}}',
    b'{"id":"a","local_time":"2024-03-14 10:00:00"},"end_of_payload":null}} junk',
    b'{"id": "a",}',
    b"{'id': 'a'}",
    b'{"id": NaN}',
    b'{"id": 01}',
    b'{"id": "\xff"}',
    b'{"id": "a\tb"}',
    b'{"unknown": "\\q", "id": "a"}',
]


def payloads_to_df(spark, payloads):
    return make_messages_df(
        spark,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def decoded(spark, payloads, *columns):
    decoded_df = decoding.decode(payloads_to_df(spark, payloads))
    return [row[1:] for row in rows(decoded_df, "offset_no", *columns)]


def test_fields_are_null_unless_payload_is_single_json_object(spark):
    assert set(decoded(spark, [None, b"", *MALFORMED_PAYLOADS], "is_object", "id")) == {
        (False, None)
    }


def test_decoding_fuzzed_payloads_matches_strict_json_parser(spark):
    rng = random.Random(5)
    valid_event = {
        "id": "aé\n",
        "extra": {"k": [1.5e3, None]},
        "option": [{"value_id": 7}],
        "ip": "b",
    }
    payloads, expected = [], []
    for _ in range(5_000):
        mutated = bytearray(json.dumps(valid_event, ensure_ascii=False).encode())
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(mutated) + 1)
            noise = rng.sample(b'{}[]",:\\ 0e-\xff', rng.randint(0, 2))
            mutated[position : position + rng.choice([0, 1, 9])] = noise
        try:
            parsed = json.loads(mutated.decode())
        except ValueError:
            parsed = None
        payloads.append(bytes(mutated))
        expected.append(
            (True, parsed.get("ip")) if isinstance(parsed, dict) else (False, None)
        )
    for actual_row, expected_row in zip(
        decoded(spark, payloads, "is_object", "ip"), expected, strict=True
    ):
        assert (
            actual_row == expected_row
            if isinstance(expected_row[1], str | None)
            else actual_row[0]
        )


def test_scalars_decode_as_strings(spark):
    payloads = [
        b' {\n"id": "a\\u00e9\\n"}\n',
        {"id": 12345678901234567890123},
        {"id": True},
        {"id": None},
        {"ID": "other case", "consent": {"id": "nested"}},
    ]
    expected = ["aé\n", "12345678901234567890123", "true", None, None]
    assert decoded(spark, payloads, "is_object", "id") == [
        (True, text) for text in expected
    ]


def test_store_id_accepts_quoted_and_unquoted_integers(spark):
    raw_values = [85, "85", -3, 2**63 - 1, 2**63, 12.5, "12.5", " 85", "n/a", True]
    expected = [85, 85, -3, 2**63 - 1] + [None] * 6
    payloads = [{"store_id": value} for value in raw_values]
    assert decoded(spark, payloads, "store_id") == [(value,) for value in expected]


def test_mistyped_option_does_not_affect_other_fields(spark):
    invalid_options = [{"id": "inner"}, "", '[{"option_id": "1"}]', [1, {}], [[{}]], 5]
    payloads = [
        {"ip": "before", "option": option, "id": "after"} for option in invalid_options
    ]
    assert set(decoded(spark, payloads, "ip", "option", "id")) == {
        ("before", None, "after")
    }


def test_explode_options_preserves_order(spark):
    events_df = decoding.decode(
        payloads_to_df(spark, [{"option": [{"option_id": 7}, None, {}]}, {}])
    )
    exploded_df = decoding.explode_options(events_df, ["offset_no"])
    assert rows(exploded_df, "position", "option_id") == [
        (1, "7"),
        (2, None),
        (3, None),
    ]
