"""Allow or block pages by URL, using a small rule set and then a blocklist of any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
)

from viewmart.llm.bloom import BlockedBloomFilter
from viewmart.operators.execution import with_column_evaluated_once
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, scoped to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches the host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the URL authority with ASCII letters lowercased, or an empty string if absent."""
    return translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, trailing slashes and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(concat_ws("&", sort_array(query_params)), lit(""))
    base_url = concat(host, rtrim(_extract_url_part(url, 2), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], blocklist: DataFrame
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``listed``.

    The longest matching rule takes precedence, with ties broken by input order. If no rule
    matches, a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.
    A Bloom filter rules out most pages map-side, so only possible matches reach the exact join.

    A null URL, or one without ``://``, has an empty host and path and is never listed. URLs may be
    of any length. Rows are evaluated independently, preserving null and duplicate IDs; the
    blocklist is deduplicated. Empty inputs are supported, and extra columns are ignored.
    """
    url = col("url").cast("string")
    blocked_urls = materialize(
        blocklist.select(canonical_url(url).alias("canonical")).distinct()
    ).dropna()
    parsed_pages = pages.select(
        "page_id",
        url,
        url_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
    )
    canonical_pages = with_column_evaluated_once(
        parsed_pages, "canonical", canonical_url(url)
    ).drop("url")
    probed_pages = BlockedBloomFilter(blocked_urls, "canonical").probe(
        canonical_pages, "canonical", "possible"
    )

    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    checked_pages = lookup_join(
        materialize(probed_pages.where("possible")), blocklist_lookup, ["canonical"]
    )
    all_pages = checked_pages.unionByName(
        probed_pages.where("NOT possible"), allowMissingColumns=True
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_conditions = [
        (rule.fits(col("host"), col("path")), rule) for rule in sorted_rules
    ]
    rule_names = [when(condition, rule.name) for condition, rule in rule_conditions]
    rule_verdicts = [
        when(condition, rule.verdict) for condition, rule in rule_conditions
    ]
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return all_pages.select(
        "page_id",
        "host",
        "path",
        coalesce(*rule_names, lit(None).cast("string")).alias("rule"),
        coalesce(*rule_verdicts, blocklist_verdict).alias("verdict"),
        col("listed").isNotNull().alias("listed"),
    )


def _extract_url_part(url: Column, number: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, number)
