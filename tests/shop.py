"""Helpers for a synthetic shop dataset small enough to verify warehouse loads by hand."""

from tests.support import make_df
from viewmart.enrichment.agents import AgentRules
from viewmart.warehouse import model
from viewmart.warehouse.loader import StarLoader
from viewmart.warehouse.star import count_table_rows

COUNTRIES = [
    ("cl", "Chile"),
    ("de", "Germany"),
    ("fr", "France"),
    ("fr", "Réunion"),
    ("it", "Italy"),
]
AGENT_RULES = [
    (1, "browser", "Firefox", None, "Firefox"),
    (2, "os", "Linux", None, "Linux"),
]

# Expected row counts after each batch, in model.STAR_TABLES order.
EXPECTED_ROW_COUNTS = [[3, 3, 25, 2, 3, 3, 5, 4, 5], [4, 4, 50, 3, 3, 4, 7, 6, 7]]


def countries(spark):
    return make_df(spark, COUNTRIES, "domain STRING, country_name STRING")


def loader(warehouse):
    schema = (
        "rule_no BIGINT, kind STRING, token STRING, second_token STRING, family STRING"
    )
    rules = AgentRules(make_df(warehouse.spark, AGENT_RULES, schema))
    return StarLoader(warehouse, countries(warehouse.spark), rules)


def sizes(warehouse):
    row_counts = dict(
        count_table_rows({"rows": warehouse}, model.STAR_TABLES).collect()
    )
    return [row_counts[table.name] for table in model.STAR_TABLES]
