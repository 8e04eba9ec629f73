"""Classify browsers and operating systems using a catalog of regular expressions.

Token rules (``AgentRules``) are easy to maintain by hand, but can't extract a name from the
user-agent string, which is needed for the ever-growing set of bots. A catalog can, and it supports
the ``regexes.yaml`` format of the open-source ua-parser project, whose family names most tools use.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_like, trim

from viewmart.enrichment import agent_patterns
from viewmart.enrichment.agents import UNKNOWN_FAMILY, first_matching_family
from viewmart.operators.execution import get_shuffle_partitions
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize

# A (Java regex, family name) pair. "$1" in the family name refers to the first capture group.
Pattern = tuple[str, str]


@dataclass(frozen=True)
class AgentCatalog:
    """Labels user agents using the first matching browser pattern and OS pattern."""

    browsers: Sequence[Pattern] = agent_patterns.BROWSER_PATTERNS
    systems: Sequence[Pattern] = agent_patterns.OS_PATTERNS
    scans_twice = True

    @classmethod
    def from_file(cls, path: str) -> "AgentCatalog":
        """Load a catalog from a local ``regexes.yaml`` or a JSON file with the same structure."""
        text = Path(path).read_text("utf-8")
        if path.endswith(".json"):
            return cls.from_definitions(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise ImportError(
                "a YAML catalogue needs PyYAML; a JSON one doesn't"
            ) from error
        return cls.from_definitions(yaml.safe_load(text))

    @classmethod
    def from_definitions(cls, definitions: Mapping[str, list[dict]]) -> "AgentCatalog":
        """Build a catalog from a parsed ``regexes.yaml``, ignoring versions and devices."""

        def parse_patterns(section: str, replacement_key: str) -> list[Pattern]:
            return [
                (
                    ("(?i)" if entry.get("regex_flag") == "i" else "") + entry["regex"],
                    entry.get(replacement_key, "$1"),
                )
                for entry in definitions[section]
            ]

        return cls(
            parse_patterns("user_agent_parsers", "family_replacement"),
            parse_patterns("os_parsers", "os_replacement"),
        )

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``browser`` and ``os`` from ``user_agent``, using ``Other`` if no pattern matches.

        Evaluating hundreds of regexes on every event is too slow, so they are evaluated once per
        distinct user agent and the labels are joined back.
        """
        user_agents = events.select("user_agent").dropna().distinct()
        repartitioned = user_agents.repartition(
            get_shuffle_partitions(events), "user_agent"
        )
        labels = materialize(repartitioned.withColumns(self._families))
        return lookup_join(events, labels, ["user_agent"]).fillna(
            UNKNOWN_FAMILY, ["browser", "os"]
        )

    @cached_property
    def _families(self) -> dict[str, Column]:
        return {
            "browser": first_matching_family(
                [_build_pattern_case(*pattern) for pattern in self.browsers]
            ),
            "os": first_matching_family(
                [_build_pattern_case(*pattern) for pattern in self.systems]
            ),
        }


def _build_pattern_case(regex: str, family: str) -> tuple[Column, Column | str]:
    is_match = regexp_like("user_agent", lit(regex))
    segments = re.split(r"\$(\d)", family)
    if len(segments) == 1:
        return is_match, family
    # Splitting with a capture group puts literals at even indices and group numbers at odd ones.
    segment_exprs = [
        regexp_extract("user_agent", regex, int(segment)) if index % 2 else lit(segment)
        for index, segment in enumerate(segments)
        if segment
    ]
    return is_match, trim(concat(*segment_exprs))
