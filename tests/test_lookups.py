"""Test the country lookup, user-agent rules and regex catalog."""

import json

import pytest

from tests.agent_strings import LABELLED_AGENTS
from tests.support import make_df, sort_rows, rows
from viewmart.enrichment.agent_catalog import AgentCatalog
from viewmart.enrichment.agents import AgentRules
from viewmart.plans import enrichment
from viewmart.quality.events import compute_rule_coverage
from viewmart.sources import lookups, tables

WEBKIT = "AppleWebKit/537.36 (KHTML, like Gecko)"
WINDOWS = (
    f"Mozilla/5.0 (Windows NT 10.0; Win64; x64) {WEBKIT} Chrome/120.0 Safari/537.36"
)
ANDROID = f"Mozilla/5.0 (Linux; Android 13) {WEBKIT}"
IPHONE = f"Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) {WEBKIT}"
COMMON_AGENTS = [
    (WINDOWS, "Chrome", "Windows"),
    (f"{WINDOWS} Edg/120.0", "Edge", "Windows"),
    (f"{WINDOWS} OPR/106.0", "Opera", "Windows"),
    (f"{ANDROID} Chrome/120.0 Mobile Safari/537.36", "Chrome Mobile", "Android"),
    (
        f"{ANDROID} SamsungBrowser/23.0 Chrome/115.0 Mobile Safari/5",
        "Samsung Internet",
        "Android",
    ),
    (f"{IPHONE} Version/17.1 Mobile/15E148 Safari/604.1", "Mobile Safari", "iOS"),
    (f"{IPHONE} CriOS/120.0 Mobile/15E148 Safari/604.1", "Chrome Mobile iOS", "iOS"),
    (
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 14_1) Version/17.0 Safari/605",
        "Safari",
        "Mac OS X",
    ),
    (
        "Mozilla/5.0 (X11; Ubuntu; Linux x86_64) Gecko/20100101 Firefox/121.0",
        "Firefox",
        "Ubuntu",
    ),
    ("x" * 5_000 + " Firefox/121.0", "Firefox", "Other"),
    ("ExampleClient/1.0", "Other", "Other"),
    ("", "Other", "Other"),
    (None, "Other", "Other"),
]
RARER_AGENTS = [
    (
        "Mozilla/5.0 (compatible; ExampleBot/2.1; +https://bot.example/)",
        "ExampleBot",
        "Other",
    ),
    ("curl/8.4.0", "curl", "Other"),
    (f"{IPHONE} Mobile/15E148 [FBAN/FBIOS;FBAV/440.0]", "Facebook", "iOS"),
    (f"{IPHONE} Mobile/15E148 Instagram 309.1", "Instagram", "iOS"),
    (f"{IPHONE} Mobile/15E148", "Mobile Safari UI/WKWebView", "iOS"),
    (
        f"{ANDROID} Version/4.0 Chrome/120.0 Mobile Safari/5",
        "Chrome Mobile WebView",
        "Android",
    ),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko", "IE", "Windows"),
]


def label_agents(spark, classifier, cases):
    agents = make_df(spark, [case[:1] for case in cases], "user_agent STRING")
    return rows(classifier.label(agents), "user_agent", "browser", "os")


def test_parses_manually_maintained_country_csv(spark, tmp_path):
    path = tmp_path / "countries.csv"
    path.write_text(
        'country, tld\n"Côte d’Azur", .ca\n"Isles, ""Upper""", .iu\n"Twin", .iu\n"Twin", .iu\n'
        '"No Dot", nd\n',
        "utf-8",
    )
    profile = lookups.profile_country_lookup(
        lookups.read_country_lines(spark, str(path))
    )
    assert rows(profile) == [
        ("ca", "Côte d’Azur", 1, 1, 1),
        ("iu", 'Isles, "Upper"', 1, 2, 1),
        ("iu", "Twin", 2, 2, 1),
        (None, "No Dot", 1, 1, 1),
    ]


@pytest.mark.parametrize("max_inline", [500, 0], ids=["inline", "joined"])
def test_rules_label_common_agents(spark, shop_dir, max_inline):
    rules = AgentRules(tables.agent_rules(spark, shop_dir), max_inline)
    assert label_agents(spark, rules, COMMON_AGENTS) == sort_rows(COMMON_AGENTS)


@pytest.mark.parametrize("max_inline", [500, 0], ids=["inline", "joined"])
def test_rule_tokens_of_any_length_match_literally(spark, max_inline):
    rules = make_df(
        spark,
        [
            (3, "browser", "", None, "Anything"),
            (2, "browser", "%", "_", "Signs"),
            (1, "browser", "a.c'\\", None, "Quoted"),
            (4, "os", "é", None, "Accented"),
        ],
        "rule_no BIGINT, kind STRING, token STRING, second_token STRING, family STRING",
    )
    cases = [
        ("_ then %", "Signs", "Other"),
        ("%_ a.c'\\ é", "Quoted", "Accented"),
        ("abc'\\ %", "Anything", "Other"),
        ("", "Anything", "Other"),
        (None, "Other", "Other"),
    ]
    assert label_agents(spark, AgentRules(rules, max_inline), cases) == sort_rows(cases)


def test_rule_coverage_matches_for_inline_and_joined_rules(spark, odd_dir):
    events = tables.events(spark, odd_dir)
    rules = tables.agent_rules(spark, odd_dir)
    inline, joined = (
        compute_rule_coverage(events, AgentRules(rules, limit)) for limit in (500, 0)
    )
    assert rows(inline) == rows(joined)


def test_built_in_catalog_labels_agents(spark):
    cases = COMMON_AGENTS + RARER_AGENTS + LABELLED_AGENTS
    assert label_agents(spark, AgentCatalog(), cases) == sort_rows(cases)


def test_catalog_loads_from_file(spark, tmp_path):
    path = tmp_path / "regexes.json"
    definitions = {
        "user_agent_parsers": [
            {"regex": r"(Kite)/(\d+) Phone", "family_replacement": "$1 Mobile"},
            {"regex": r"(kite)/(\d+)", "regex_flag": "i"},
        ],
        "os_parsers": [{"regex": "Phone", "os_replacement": "Pocket OS"}],
    }
    path.write_text(json.dumps(definitions))
    cases = [("Kite/2 Phone", "Kite Mobile", "Pocket OS"), ("KITE/3", "KITE", "Other")]
    assert label_agents(spark, AgentCatalog.from_file(str(path)), cases) == sort_rows(
        cases
    )


def test_catalog_labels_all_events_and_mostly_matches_rules(spark, shop_dir):
    catalog_rows = rows(enrichment.enrich_user_agent_full_catalog(spark, shop_dir))
    rule_rows = rows(enrichment.enrich_user_agent(spark, shop_dir))
    pairs = list(zip(catalog_rows, rule_rows, strict=True))
    assert all(a[:2] == b[:2] for a, b in pairs)
    assert sum(a == b for a, b in pairs) > 0.95 * len(pairs)
