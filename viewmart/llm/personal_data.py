"""Detect and mask personal data (PII) using weak supervision.

Identifiers that pass format validation are always accepted. Other candidates are voted on by
pattern, gazetteer and context labeling functions. A label model estimates their accuracies over the
whole corpus, and its posteriors train a logistic classifier that makes the final prediction. See
Ratner et al., "Data Programming: Creating Large Training Sets, Quickly" (2016).

Votes and features have low cardinality, so both models train on a small table of aggregated counts
that covers every candidate in the corpus.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    concat,
    inline,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
)

from viewmart.llm import identifiers, span_labelers
from viewmart.llm.corpus import Corpus, join_by_key
from viewmart.llm.label_model import ABSTAIN, LabelModel
from viewmart.llm.span_labelers import LABELERS
from viewmart.llm.tasks import Batches, map_batches, slice_batches
from viewmart.storage.scratch import materialize

KINDS = (*identifiers.KINDS, *span_labelers.ENTITY_TYPES)

_SLICE_BYTES = 4 << 20
_WEIGHT_DECAY = 0.1
_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
_CANDIDATE_FIELDS = _SPAN_FIELDS | {
    "votes": pa.list_(pa.int32()),
    "features": pa.list_(pa.string()),
}
_SCAN_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "base_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "candidates": pa.list_(pa.struct(_CANDIDATE_FIELDS)),
    }
)


@dataclass(frozen=True)
class PersonalData:
    """The ``documents`` with detected spans, the fitted label model and the classifier weights."""

    documents: DataFrame
    labelers: LabelModel
    weights: dict[str, float]


def find_personal_data(corpus: Corpus) -> PersonalData:
    """Detect each document's validated identifiers (``base_spans``) and all its PII (``spans``).

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
    start, then in ``KINDS`` order. Predicted spans never overlap base spans.

    A null or empty text has no spans. Texts are never truncated, and identical texts get identical
    spans. An empty corpus returns no rows. See ``Corpus`` for the handling of null ids, duplicate
    rows and extra columns.
    """
    scanned = materialize(map_batches(corpus.texts, _scan, _SCAN_SCHEMA))
    candidates = scanned.select(inline("candidates"))
    pattern_counts = sorted(candidates.groupBy("votes", "features").count().collect())
    label_model = _fit_label_model(pattern_counts)
    weights = _train_classifier(pattern_counts, label_model) if pattern_counts else {}

    accepted = F.filter(
        "candidates", lambda candidate: _log_odds(candidate["features"], weights) > 0
    )
    predicted_spans = transform(
        accepted,
        lambda span: struct(*(span[name].alias(name) for name in _SPAN_FIELDS)),
    )
    spans = array_sort(
        concat("base_spans", predicted_spans),
        lambda left, right: left["start"] - right["start"],
    )
    documents = scanned.select("key", "doc_id", "base_spans", spans.alias("spans"))
    return PersonalData(documents, label_model, weights)


def mask_personal_data(corpus: Corpus, detections: PersonalData) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``text``, replacing each span with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged into one mask, labeled with the first span's kind.
    """
    spans = materialize(
        detections.documents.select("key", "spans").where(size("spans") > 0)
    )
    return map_batches(join_by_key(corpus.texts, spans), _mask, corpus.texts.schema)


def _scan(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = batch["text"].to_pylist()
        base_spans = [identifiers.find_identifiers(text) for text in texts]
        candidates = [
            _label_candidates(text, spans)
            for text, spans in zip(texts, base_spans, strict=True)
        ]
        yield pa.record_batch(
            [batch["key"], batch["doc_id"], base_spans, candidates], schema=_SCAN_SCHEMA
        )


def _label_candidates(text: str, base_spans: list[tuple[str, int, int]]) -> list[tuple]:
    in_base_span = bytearray(len(text))
    for _, start, end in base_spans:
        in_base_span[start:end] = b"\1" * (end - start)
    labeled = []
    for candidate in span_labelers.find_candidates(text):
        if not any(in_base_span[candidate.start : candidate.end]):
            votes = [labeler(candidate) for labeler in LABELERS]
            vote_features = [
                f"{labeler.__name__} {vote:+}"
                for labeler, vote in zip(LABELERS, votes)
                if vote != ABSTAIN
            ]
            features = [
                "any",
                *vote_features,
                *span_labelers.extract_features(candidate, text),
            ]
            labeled.append(
                (candidate.kind, candidate.start, candidate.end, votes, features)
            )
    return labeled


def _fit_label_model(pattern_counts: Sequence[Row]) -> LabelModel:
    counts: Counter[tuple[int, ...]] = Counter()
    for votes, _, count in pattern_counts:
        counts[tuple(votes)] += count
    # Often only one labeler votes, so the data can't distinguish an inaccurate labeler from a rare
    # class. Scale the prior with the data so that it keeps its influence at any corpus size.
    prior_strength = 20 + counts.total() / 2
    return LabelModel.uniform(len(LABELERS), prior=0.3, on_yes=0.9, on_no=0.9).fitted(
        counts, prior_strength
    )


def _train_classifier(
    pattern_counts: Sequence[Row], label_model: LabelModel
) -> dict[str, float]:
    """Fit a logistic regression to the label model's posteriors using Newton's method."""
    votes, features, counts = zip(*pattern_counts, strict=True)
    feature_names = sorted(set().union(*features))
    design_matrix = np.array(
        [[name in row_features for name in feature_names] for row_features in features],
        float,
    )
    targets = label_model.probabilities(np.array(votes))
    counts = np.array(counts)
    weights = np.zeros(len(feature_names))
    decay = _WEIGHT_DECAY + 1e-6 * counts.sum()
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (counts * (predicted - targets)) + decay * weights
        hessian = (
            design_matrix.T * (counts * predicted * (1 - predicted))
        ) @ design_matrix
        step = np.linalg.solve(hessian + decay * np.eye(len(feature_names)), gradient)
        weights -= step
        if np.abs(step).max() < 1e-7:
            return dict(zip(feature_names, weights.tolist(), strict=True))
    raise ArithmeticError("the span classifier did not converge")


def _log_odds(features: Column, weights: dict[str, float]) -> Column:
    if not weights:
        return lit(0.0)
    weight_map = map_from_arrays(lit(list(weights)), lit(list(weights.values())))
    return aggregate(features, lit(0.0), lambda acc, name: acc + weight_map[name])


def _mask(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        texts = map(_masked, batch["text"].to_pylist(), batch["spans"].to_pylist())
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
            }
        )


def _masked(text: str, spans: list[dict] | None) -> str:
    parts, cursor = [], 0
    for span in spans or ():
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
