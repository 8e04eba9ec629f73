"""Quality filtering using weak supervision.

Each rule labels a document as good or bad, or abstains. A label model estimates each rule's
accuracy over the whole corpus, and documents are filtered on their posterior probability of being
good. A document that fails one rule can therefore still be kept if it passes the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, lit, when

from viewmart.llm.corpus import Corpus
from viewmart.llm.label_model import ABSTAIN, NO, YES, LabelModel
from viewmart.llm.text_signals import with_text_signals
from viewmart.storage.scratch import materialize

# Hard filter: documents this short or repetitive are rejected regardless of their score.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# Limits the vote pattern table for each panel (group of rules) to 3 ** 12 rows.
MAX_RULES = 12


@dataclass(frozen=True)
class Rule:
    """A labeling rule defined by two SQL predicates on text signals. Abstains if neither holds."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> Column:
        """Column expression for the rule's vote on a row of signals."""
        return when(expr(self.bad), NO).when(expr(self.good), YES).otherwise(ABSTAIN)


PROSE_RULES = (
    Rule("length", "n_words >= 100", "n_words < 50"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 8 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.1 * word_chars",
        "n_non_letters > 0.2 * word_chars",
    ),
    Rule(
        "separators",
        "n_lone_symbols < 0.02 * n_words",
        "n_lone_symbols > 0.2 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule("mark_runs", "n_mark_runs < 0.01 * n_words", "n_mark_runs > 0.1 * n_words"),
    Rule(
        "stop_words", "n_stop_words > 0.12 * n_words", "n_stop_words < 0.05 * n_words"
    ),
    Rule(
        "line_ends",
        "n_ended_lines > 0.7 * n_lines",
        "n_lines >= 4 AND n_ended_lines < 0.2 * n_lines",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.3 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 5 * sqrt(n_words)",
        "n_distinct_words < 3 * sqrt(n_words)",
    ),
)

TONE_RULES = (
    Rule("insults", "n_insults = 0", "n_insults >= 2"),
    Rule("varied_insults", "n_distinct_insults <= 1", "n_distinct_insults >= 2"),
    Rule("dense_insults", "n_insults < 0.001 * n_words", "n_insults > 0.01 * n_words"),
)


@dataclass(frozen=True)
class QualityScoringResult:
    """The scored ``documents`` and the fitted label model for each panel of rules."""

    documents: DataFrame
    models: list[LabelModel]


def score_quality(
    corpus: Corpus,
    panels: Sequence[Sequence[Rule]] = (PROSE_RULES, TONE_RULES),
    threshold: float = 0.5,
) -> QualityScoringResult:
    """Compute each document's signals, ``base_failed``, ``kept``, ``quality`` and ``objections``.

    A panel is a group of rules that assess the same latent property, such as being prose or being
    non-toxic. ``quality`` is the probability that all those properties hold, and ``objections``
    lists the rules the document failed. A document is kept if it passes the base filter and its
    quality is at least ``threshold``.

    A null or empty text has no words and fails the base filter. Texts are never truncated, and
    identical texts get identical scores. An empty corpus returns no rows. See ``Corpus`` for the
    handling of null ids, duplicate rows and extra columns.
    """
    signals = materialize(with_text_signals(corpus.texts))
    models = [_fit_label_model(signals, rules) for rules in panels]
    quality = lit(1.0)
    for rules, model in zip(panels, models, strict=True):
        quality *= model.probability([rule.vote for rule in rules])
    failed_rules = [
        when(expr(rule.bad), rule.name) for rules in panels for rule in rules
    ]
    scored = signals.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "quality": quality,
            "objections": concat_ws(",", *failed_rules),
        }
    )
    passes_filter = ~col("base_failed") & (col("quality") >= threshold)
    return QualityScoringResult(scored.withColumn("kept", passes_filter), models)


def _fit_label_model(signals: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"a panel takes 1 to {MAX_RULES} rules")
    pattern_counts = (
        signals.groupBy(array(*(rule.vote for rule in rules))).count().collect()
    )
    # A good document passes nearly every rule, while a bad one fails only those for its defect.
    prior_model = LabelModel.uniform(len(rules), prior=0.8, on_yes=0.98, on_no=0.4)
    return prior_model.fitted({tuple(votes): count for votes, count in pattern_counts})
