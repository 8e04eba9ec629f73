"""Standard reports built from archived events and from the stored warehouse.

Archived data is historical, so these jobs report on all days unless one is specified.
"""

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from viewmart.analytics import reports, star_reports
from viewmart.analytics.reports import ALL_DAYS, Day, aggregate_by_country, counted
from viewmart.enrichment.agents import AgentRules
from viewmart.enrichment.views import (
    filter_valid_views,
    with_page_domain,
    with_referrer_host,
)
from viewmart.operators.execution import union_all
from viewmart.sources import tables
from viewmart.storage.scratch import new_workspace_path
from viewmart.storage.store import TableStore
from viewmart.warehouse.model import COUNTRY
from viewmart.warehouse.relational import ExportedWarehouse, import_tables

FEATURED_PRODUCT = "70001"
FEATURED_DOMAIN = "xc"
REQUESTED_DAY = datetime.date(2024, 3, 7)

_REPORT_COLUMN_ALIASES = {
    "product_id": "item",
    "country_name": "item",
    "referrer_host": "item",
    "browser": "item",
    "store_id": "sub_item",
    "os": "sub_item",
}


def report_top_products(
    spark: SparkSession, data_dir: str, day: Day = ALL_DAYS
) -> DataFrame:
    """Return the ten most viewed products per day."""
    return reports.top_products(_read_counted_views(spark, data_dir), day)


def report_top_countries(
    spark: SparkSession, data_dir: str, day: Day = ALL_DAYS
) -> DataFrame:
    """Return the top ten countries by views per day, deriving the country from the page domain."""
    views = with_page_domain(_read_counted_views(spark, data_dir))
    countries = tables.countries(spark, data_dir)
    return reports.top_countries(
        aggregate_by_country(views, countries, "event_date"), day
    )


def report_top_referrers(
    spark: SparkSession, data_dir: str, day: Day = ALL_DAYS
) -> DataFrame:
    """Return the top five referrer hosts by views per day."""
    return reports.top_referrers(
        with_referrer_host(_read_counted_views(spark, data_dir)), day
    )


def report_stores_by_country(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Rank each country's stores by all-time views, including events without a timestamp."""
    events = counted(with_page_domain(tables.events(spark, data_dir)))
    countries = tables.countries(spark, data_dir)
    return reports.stores_by_country(
        aggregate_by_country(events, countries, "store_id"), country
    )


def report_product_hourly(
    spark: SparkSession,
    data_dir: str,
    product_id: str = FEATURED_PRODUCT,
    day: Day = ALL_DAYS,
) -> DataFrame:
    """Count a product's hourly views for each day on which it was viewed."""
    return reports.product_hourly(_read_counted_views(spark, data_dir), product_id, day)


def report_browser_os_hourly(
    spark: SparkSession, data_dir: str, day: Day = ALL_DAYS
) -> DataFrame:
    """Count hourly views by browser, by operating system and by both."""
    rules = AgentRules(tables.agent_rules(spark, data_dir))
    views = filter_valid_views(tables.events(spark, data_dir))
    return reports.browser_os_hourly(counted(rules.label(views)), day)


def star_daily_rankings(
    spark: SparkSession, data_dir: str, day: Day = ALL_DAYS
) -> DataFrame:
    """Return each day's top products, countries and referrers from the daily fact table."""
    return star_reports.daily_rankings(ExportedWarehouse(spark, data_dir), day)


def star_product_hourly(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    day: Day = ALL_DAYS,
) -> DataFrame:
    """Return the hourly view distribution of one or all products from the hourly fact table."""
    shares = star_reports.compute_product_hour_shares(
        ExportedWarehouse(spark, data_dir), day
    )
    return (
        shares if product_id is None else shares.where(col("product_id") == product_id)
    )


def star_browser_os_hourly(
    spark: SparkSession, data_dir: str, day: Day = ALL_DAYS
) -> DataFrame:
    """Return hourly views and shares by browser and OS from the hourly fact table."""
    return star_reports.compute_agent_hour_shares(
        ExportedWarehouse(spark, data_dir), day
    )


def star_stores_by_country(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Rank each country's stores by views from the store fact table."""
    return star_reports.rank_stores_by_country(
        ExportedWarehouse(spark, data_dir), country
    )


def star_reports_on_request(
    spark: SparkSession,
    data_dir: str,
    day: Day = REQUESTED_DAY,
    product_id: str = FEATURED_PRODUCT,
    country: str | None = None,
) -> DataFrame:
    """Run each of the six reports separately against a copy of the stored warehouse.

    ``country`` defaults to the featured domain's first country by name, if it has one.
    """
    store = TableStore(spark, new_workspace_path(spark, "requests"))
    import_tables(ExportedWarehouse(spark, data_dir), store)
    if country is None:
        featured_countries = store.read(COUNTRY).where(col("domain") == FEATURED_DOMAIN)
        country = featured_countries.agg(F.min("country_name")).first()[0]
    report_names = [
        n
        for n in star_reports.REPORT_NAMES
        if country is not None or n != "stores_by_country"
    ]
    return union_reports(
        {
            name: star_reports.build_report(store, name, day, product_id, country)
            for name in report_names
        }
    )


def union_reports(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union the standard reports into a common schema."""

    def with_aliases(df: DataFrame) -> DataFrame:
        item_cols = (name for name in df.columns if name in _REPORT_COLUMN_ALIASES)
        return df.withColumns(
            {_REPORT_COLUMN_ALIASES[c]: col(c).cast("string") for c in item_cols}
        )

    combined_df = union_all(
        with_aliases(df).withColumn("report", lit(name))
        for name, df in reports_by_name.items()
    )
    return combined_df.select("report", "item", "sub_item", "hour", "rank", "views")


def _read_counted_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return counted(filter_valid_views(tables.events(spark, data_dir)))
