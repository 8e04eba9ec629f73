"""Classify user-agent strings by browser and operating system using a rules table."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    contains,
    explode,
    lit,
    min_by,
    sequence,
    substr,
    substring,
    transform,
    when,
)

from viewmart.operators.joins import lookup_join

KINDS = ("browser", "os")
UNKNOWN_FAMILY = "Other"

MAX_INLINE_RULES = 500
_ANCHOR_LENGTH = 3


class AgentLabeller(Protocol):
    """Interface for assigning browser and operating system families.

    If ``scans_twice`` is true, the input is scanned once to find the distinct user agents and
    again to join their labels back.
    """

    scans_twice: bool

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``browser`` and ``os`` from ``user_agent``, using ``Other`` if unrecognized."""


class AgentRules:
    """Labels user agents using a table of token rules.

    Each rule has a ``rule_no``, ``kind``, ``token``, ``second_token`` and ``family``. It matches
    a user agent that contains its non-null tokens as literal substrings, and the lowest-numbered
    match of each kind takes precedence. A small table is inlined as one expression per kind,
    which avoids a shuffle. A larger one is joined to the distinct user agents instead.
    """

    def __init__(self, rules: DataFrame, max_inline: int = MAX_INLINE_RULES):
        self.rules = rules
        collected_rules = rules.orderBy("rule_no").take(max_inline + 1)
        self._inline = collected_rules if len(collected_rules) <= max_inline else None
        self.scans_twice = self._inline is None

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``browser`` and ``os`` from ``user_agent``, using ``Other`` if no rule matches."""
        if self._inline is not None:
            return events.withColumns(self._families)
        family_aggs = [
            min_by("family", when(col("kind") == kind, col("rule_no"))).alias(kind)
            for kind in KINDS
        ]
        matches = self.matches(events.select("user_agent").distinct())
        labels = matches.groupBy("user_agent").agg(*family_aggs)
        return lookup_join(events, labels, ["user_agent"]).fillna(
            UNKNOWN_FAMILY, list(KINDS)
        )

    def matches(self, agents: DataFrame) -> DataFrame:
        """Return each row of ``agents`` once per matching rule, with its number, kind and family."""
        if self._inline is not None:
            match_exprs = [when(_matches(rule), rule.rule_no) for rule in self._inline]
            rule_numbers = array_compact(array(*match_exprs).cast("array<bigint>"))
            matched = agents.withColumn("rule_no", explode(rule_numbers))
            matched = lookup_join(matched, self.rules, ["rule_no"], "inner")
        else:
            matched = self._join_by_anchor(agents)
        return matched.select(*agents.columns, "rule_no", "kind", "family")

    @cached_property
    def _families(self) -> dict[str, Column]:
        return {
            kind: first_matching_family(
                [(_matches(r), r.family) for r in self._inline if r.kind == kind]
            )
            for kind in KINDS
        }

    def _join_by_anchor(self, agents: DataFrame) -> DataFrame:
        """Join user-agent n-grams to token prefixes, then evaluate only those candidate rules."""
        agent = col("user_agent")
        start_positions = sequence(lit(1), F.length(agent) + 1)

        def extract_ngrams(length: int) -> Column:
            return transform(
                start_positions, lambda start: substr(agent, start, lit(length))
            )

        anchors = array_distinct(
            concat(*map(extract_ngrams, range(_ANCHOR_LENGTH + 1)))
        )
        candidates = lookup_join(
            agents.withColumn("anchor", explode(anchors)),
            self.rules.withColumn("anchor", substring("token", 1, _ANCHOR_LENGTH)),
            ["anchor"],
            "inner",
        )
        second_token = coalesce("second_token", lit(""))
        return candidates.where(
            agent.contains(col("token")) & agent.contains(second_token)
        )


def first_matching_family(cases: list[tuple[Column, Column | str]]) -> Column:
    """Return the family of the first case whose condition is true, defaulting to ``Other``."""
    if not cases:
        return lit(UNKNOWN_FAMILY)
    family = when(*cases[0])
    for case in cases[1:]:
        family = family.when(*case)
    return family.otherwise(UNKNOWN_FAMILY)


def _matches(rule: Row) -> Column:
    contains_token = contains("user_agent", lit(rule.token))
    if rule.second_token is None:
        return contains_token
    return contains_token & contains("user_agent", lit(rule.second_token))
