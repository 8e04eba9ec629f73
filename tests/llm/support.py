"""Helpers for building small synthetic test corpora."""

import random

from tests.support import make_df
from viewmart.llm.corpus import Corpus

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key words lines kept size length piece offset spans n_words sequence_id host verdict".split()
BLANK_TEXTS = [None, "", " \t\n\x0b\x0c\r"]

_FUNCTION_WORDS = "the of and to a in is that it for".split()


def generate_prose(rng: random.Random, n_words: int, words_per_line: int = 40) -> str:
    """Generate random sentences that are unlikely to contain repeated word sequences."""
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 3 == 0
            else "".join(rng.choices("abdeilmnorstué", k=6))
        )
        for i in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, texts):
    """Build a DataFrame with sequential ids, a null id, a duplicate row and conflicting columns.

    The last text has the null id. The first row is duplicated, and its copy gets the
    second-to-last key. Use ``in_key_order`` to get the texts as an operator sees them.
    """
    ids = [*range(len(texts) - 1), None]
    records = [*zip(ids, texts, strict=True), (0, texts[0])] if texts else []
    return with_conflicting_columns(
        make_df(spark, records, DOCUMENT_SCHEMA).repartition(3)
    )


def corpus(spark, texts) -> Corpus:
    return Corpus(documents(spark, texts))


def make_corpus(spark, texts) -> Corpus:
    """Build a corpus with sequential ids starting at 0."""
    return Corpus(
        make_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA).repartition(3)
    )


def in_key_order(texts):
    return [*texts[:-1], texts[0], texts[-1]]


def collect_by_key(df, *columns):
    """Collect the given columns as tuples, sorted by key."""
    table = df.select("key", *columns).toArrow().sort_by("key").drop_columns("key")
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
