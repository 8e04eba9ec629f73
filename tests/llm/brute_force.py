"""Brute-force reference implementations of the corpus operators. Texts must be in key order."""

import re
from collections import Counter
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def text_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    counts = Counter(trigrams := windows(words, 3))
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def removed_lines(texts, min_lines, min_chars):
    """Return, per text, the indices of lines in previously seen runs that meet either minimum."""
    seen, result = set(), []
    for text in texts:
        trimmed = (line.strip(" \t\r\x0b\x0c") for line in (text or "").split("\n"))
        lines = [(i, line) for i, line in enumerate(trimmed) if line]
        removed = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            line_indices, run = zip(*lines[start:end], strict=True)
            if run in seen and (
                len(run) >= min_lines or len("".join(run)) >= min_chars
            ):
                removed.update(line_indices)
            seen.add(run)
        result.append(sorted(removed))
    return result


def shingle_sets(texts, width=5):
    tokenized = [WORD.findall(ascii_lower(text)) for text in texts]
    return [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]


def links(sets, percent=80):
    """Yield the indices and Jaccard similarity of each pair of sets that meets the threshold."""
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        intersection_size = len(a & b)
        union_size = len(a) + len(b) - intersection_size
        if intersection_size and 100 * intersection_size >= percent * union_size:
            yield i, j, intersection_size / union_size


def components(texts, width=5, percent=80):
    """Return each text's shingle count and the lowest index in its connected component."""
    sets = shingle_sets(texts, width)
    labels = list(range(len(sets)))
    for i, j, _ in links(sets, percent):
        low, high = sorted((labels[i], labels[j]))
        labels = [low if label == high else label for label in labels]
    return [
        (len(shingles), label) for shingles, label in zip(sets, labels, strict=True)
    ]


def without_repeats(texts, window):
    """Deduplicate byte windows and return each text's remaining bytes and removed spans."""
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        remaining = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        result.append(
            (remaining, [match.span() for match in re.finditer(b"\1+", mask)])
        )
    return result


def compute_contamination(texts, items, width=10):
    """Return each text's word count, matched word positions and matching benchmark item ids."""
    ngram_index = {}
    for item_id, text in items:
        if words := BENCHMARK_WORD.findall(ascii_lower(text)):
            for window in windows(words, min(width, len(words))):
                ngram_index.setdefault(window, set()).add(item_id)
    lengths, result = set(map(len, ngram_index)), []
    for text in texts:
        words = BENCHMARK_WORD.findall(ascii_lower(text))
        hit_positions, item_ids = set(), set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in ngram_index:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[window]
        result.append((len(words), sorted(hit_positions), sorted(item_ids - {None})))
    return result


def base_spans(text):
    """Find email, IP address, card number and international phone spans with simple regexes."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_terms = (
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
