"""Candidate PII span extraction and noisy labeling functions for weak supervision."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from viewmart.llm.identifiers import extract_digits
from viewmart.llm.label_model import ABSTAIN, NO, YES

ENTITY_TYPES = ("secret", "address", "number", "name")

# Gazetteers: common person names, and words that indicate a location or organization name.
GIVEN_NAMES = frozenset("""
    ahmed alice ana andrew anna anne antonio barbara bob carlos carmen charles chloé daniel david
    elena elizabeth emily emma fatima françois george hans james jane javier jean jennifer john josé
    juan julia jürgen karen klaus laura linda lucas luis maria maría marie mark mary michael
    mohammed olivia patricia paul peter pierre priya richard robert sabine sarah sophie stefan susan
    thomas wei william
    """.split())
FAMILY_NAMES = frozenset("""
    anderson becker bernard brown chen davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález jackson johnson jones khan kim lee li lopez lópez martin martínez meyer miller
    moore moreau müller nguyen patel rodríguez sánchez schmidt schneider singh smith taylor thompson
    wagner wang weber williams wilson
    """.split())
NON_PERSON_WORDS = frozenset("""
    a airport an and bank city college commons company county der die east el for foundation general
    hotel in inc institute international kingdom la lake le les license los ltd museum national new
    north of public republic river san school south states the this united university west
    """.split())
STREET_WORDS = frozenset(
    "ave avenue boulevard court drive lane rd road st street way".split()
)

# Keywords that typically precede each type of PII, and those that precede false positives.
CONTEXT_KEYWORDS = {
    "secret": frozenset(
        "auth bearer credential key passwd password secret token".split()
    ),
    "address": frozenset("address deliver home lives resides ship".split()),
    "number": frozenset(
        "account birth born call card fax iban mobile passport phone ssn tel".split()
    ),
    "name": frozenset(
        "contact dear dr frau herr madame mme mr mrs ms name patient señor signed".split()
    ),
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset("""
    build checksum commit doi hash invoice isbn md5 order page population sha sha1 sha256 total
    version
    """.split())

_CANDIDATE_START = re.compile(
    r"[0-9A-ZÀ-Þ](?:(?<=[0-9])[0-9]*|[a-zß-ÿ]+(?: [A-ZÀ-Þ][a-zß-ÿ]+){1,2}\b)"
)
_ADDRESS = re.compile(
    rf"[0-9]{{1,5}}(?: [A-Z][a-z]+){{1,3}} (?i:{'|'.join(sorted(STREET_WORDS))})\b"
)
_NUMBER = re.compile(r"\(?[0-9]+(?:(?:[ ./-]|\) ?)[0-9]+)*")
_KEY_CHARS = re.compile(r"[A-Za-z0-9_]*")
# Matches a word, or the last segment of an identifier such as "api_key".
_CONTEXT_WORD = re.compile(r"[^\W_]+\b")
_PII_FORMAT = re.compile(
    r"""
      [0-9]{3}-[0-9]{2}-[0-9]{4}                        # social security number
    | \(?[0-9]{3}(?:\)\ ?|[ .-])[0-9]{3}[ .-][0-9]{4}   # national phone number
    | [0-9]{4}(?:[ -]?[0-9]{4}){3}                      # account number, or a mistyped card
    | AKIA[A-Z0-9]{16} | (?:gh[pos]|sk_live)_\w+        # access keys with a published prefix
    | [0-9]+\ [A-Z].*                                   # house number and street
    """,
    re.VERBOSE,
)
_NON_PII_FORMAT = re.compile(
    r"""
      [0-9]+\.[0-9]+                                    # decimal fraction
    | [0-9]{1,3}(?:[ .][0-9]{3})+ | [0-9]+000           # grouped or round amount
    | [0-9]{1,3}(?:\.[0-9]+){2,}                        # release number
    | [0-9]{1,2}(?:\ [0-9]{1,2})+                       # list of small numbers
    | [12][0-9]{3}(?:[ /-][12][0-9]{3})+                # years
    | 97[89][0-9-]{10,14}                               # book number
    """,
    re.VERBOSE,
)
_MIN_DIGITS = 7
_MIN_KEY_CHARS = 20
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3


class CandidateSpan(NamedTuple):
    """A candidate PII span with its lowercased words and preceding context words."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]


def find_candidates(text: str) -> Iterator[CandidateSpan]:
    """Yield long alphanumeric strings, street addresses, long numbers and capitalized names."""
    search_pos = 0
    while start_match := _CANDIDATE_START.search(text, search_pos):
        entity_type, start, search_pos = _resolve_span(text, start_match, search_pos)
        if entity_type:
            context = text[max(start - _CONTEXT_CHARS, 0) : start].lower()
            span_text = text[start:search_pos]
            context_words = _CONTEXT_WORD.findall(context)[-_CONTEXT_WORDS:]
            yield CandidateSpan(
                entity_type,
                start,
                search_pos,
                span_text,
                span_text.lower().split(),
                context_words,
            )


def _resolve_span(
    text: str, start_match: re.Match, search_pos: int
) -> tuple[str | None, int, int]:
    """Return the entity type (or None) and bounds of the span around a name or digit match."""
    start = start_match.start()
    if not start_match[0].isdigit():
        return "name", *start_match.span()
    word_start = start - _KEY_CHARS.match(text[search_pos:start][::-1]).end()
    word = _KEY_CHARS.match(text, word_start)
    if not word[0].isdigit():
        return "secret" if len(word[0]) >= _MIN_KEY_CHARS else None, *word.span()
    if address := _ADDRESS.match(text, start):
        return "address", *address.span()
    number = _NUMBER.match(text, start)
    if ")" in number[0] and text.endswith("(", search_pos, start):
        start -= 1
    return (
        "number" if len(extract_digits(number[0])) >= _MIN_DIGITS else None,
        start,
        number.end(),
    )


def by_format(candidate: CandidateSpan) -> int:
    """Label a span by matching it against regexes for known PII and non-PII formats."""
    if _NON_PII_FORMAT.fullmatch(candidate.text):
        return NO
    return YES if _PII_FORMAT.fullmatch(candidate.text) else ABSTAIN


def by_randomness(candidate: CandidateSpan) -> int:
    """Label secrets by letter/digit transitions; generated keys have far more than identifiers."""
    if candidate.kind != "secret":
        return ABSTAIN
    n_transitions = len(re.findall(r"[0-9][A-Za-z]|[A-Za-z][0-9]", candidate.text))
    return YES if n_transitions >= 5 else NO if n_transitions <= 1 else ABSTAIN


def by_given_name(candidate: CandidateSpan) -> int:
    """Label names using the given-name and non-person gazetteers."""
    if candidate.kind != "name":
        return ABSTAIN
    if not NON_PERSON_WORDS.isdisjoint(candidate.words):
        return NO
    return ABSTAIN if GIVEN_NAMES.isdisjoint(candidate.words[:-1]) else YES


def by_last_word(candidate: CandidateSpan) -> int:
    """Vote YES on a known family name or street suffix; NO if no name or context word matches."""
    gazetteer = {"name": FAMILY_NAMES, "address": STREET_WORDS}.get(candidate.kind)
    if gazetteer is None:
        return ABSTAIN
    if candidate.words[-1] in gazetteer:
        return YES
    return (
        NO
        if GIVEN_NAMES.isdisjoint(candidate.words) and by_context(candidate) != YES
        else ABSTAIN
    )


def by_context(candidate: CandidateSpan) -> int:
    """Label a span by its preceding keywords or a leading title such as "Dr"."""
    if not CONTEXT_KEYWORDS[candidate.kind].isdisjoint(
        [*candidate.before, candidate.words[0]]
    ):
        return YES
    return ABSTAIN if NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(candidate.before) else NO


LABELERS: tuple[Callable[[CandidateSpan], int], ...] = (
    by_format,
    by_randomness,
    by_given_name,
    by_last_word,
    by_context,
)


def extract_features(candidate: CandidateSpan, text: str) -> list[str]:
    """Return low-cardinality features that let a classifier generalize beyond the labelers."""
    prev_char = text[max(candidate.start - 3, 0) : candidate.start].rstrip()[-1:]
    context_type = (
        "sentence"
        if prev_char in ".!?"
        else "value" if prev_char in ":=\"'" else "phrase"
    )
    length_bucket = min(len(candidate.text) // 4, 10)
    return [
        f"{candidate.kind} of size {length_bucket}",
        f"{candidate.kind} opening a {context_type}",
    ]
