"""Reports computed from the star schema rather than directly from events."""

import datetime
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewmart.analytics import reports
from viewmart.analytics.reports import (
    ALL_DAYS,
    Day,
    board_items,
    rank_leaderboards,
    total_views,
)
from viewmart.operators.execution import run_concurrently, union_all
from viewmart.operators.joins import lookup_join
from viewmart.operators.ranking import share_of_small_group
from viewmart.sources.tables import write_parquet
from viewmart.warehouse import model
from viewmart.warehouse.model import DAY_COLUMNS
from viewmart.warehouse.star import count_views, read_fact_views

_LEADERBOARD_DIMENSIONS = {
    "product": (model.PRODUCT, "product_id"),
    "country": (model.COUNTRY, "country_name"),
    "referrer": (model.REFERRER, "referrer_host"),
}
_TOP_N_REPORTS = {
    "top_products": "product",
    "top_countries": "country",
    "top_referrers": "referrer",
}
REPORT_NAMES = (
    *_TOP_N_REPORTS,
    "stores_by_country",
    "product_hourly",
    "browser_os_hourly",
)


def build_report(
    tables: model.Tables,
    report_name: str,
    day: Day = reports.TODAY,
    product_id: str | None = None,
    country: str | None = None,
) -> DataFrame:
    """Build one of ``REPORT_NAMES`` from a single fact table.

    Every report except ``stores_by_country`` is filtered to ``day``. All three top-N reports
    use the daily fact table, as ``daily_rankings`` does.
    """
    if report_name in _TOP_N_REPORTS:
        return daily_rankings(tables, day, [_TOP_N_REPORTS[report_name]]).select(
            "rank", "item", "views"
        )
    if report_name == "stores_by_country":
        return rank_stores_by_country(tables, country)
    if report_name == "browser_os_hourly":
        return compute_agent_hour_shares(tables, day).drop(*DAY_COLUMNS)
    if report_name != "product_hourly":
        raise ValueError(
            f"there is no report {report_name}; choose from {', '.join(REPORT_NAMES)}"
        )
    if product_id is None:
        raise ValueError("product_hourly needs a product")
    hourly_counts = reports.product_hourly(
        _get_hourly_counts(tables, model.PRODUCT, day), product_id, day
    )
    return hourly_counts.select(lit(product_id).alias("product_id"), "hour", "views")


def build_standard_reports(
    tables: model.Tables,
    day: datetime.date,
    product_id: str,
    country: str | None = None,
) -> dict[str, DataFrame]:
    """Build the six standard reports, keyed by name.

    Every report except ``stores_by_country`` reads only the rows for ``day``. Product counts
    come from the hourly fact table, which isn't inflated by domains shared between countries.
    """
    count_hourly = partial(count_views, tables, model.HOURLY_VIEWS, day=day)
    count_daily = partial(count_views, tables, model.DAILY_VIEWS, day=day)
    product_counts = count_hourly([model.PRODUCT, model.DATE])
    return {
        "top_products": reports.top_products(product_counts, day),
        "top_countries": reports.top_countries(
            count_daily([model.COUNTRY, model.DATE]), day
        ),
        "top_referrers": reports.top_referrers(
            count_daily([model.REFERRER, model.DATE]), day
        ),
        "stores_by_country": rank_stores_by_country(tables, country),
        "product_hourly": reports.product_hourly(product_counts, product_id, day),
        "browser_os_hourly": reports.browser_os_hourly(
            count_hourly([model.USER_AGENT, model.DATE]), day
        ),
    }


def publish_reports(
    tables: model.Tables,
    output_dir: str,
    product_id: str,
    day: Day = reports.TODAY,
    country: str | None = None,
) -> dict[str, DataFrame]:
    """Write each standard report to a new folder under ``output_dir`` and read it back."""
    date = reports.resolve_day(tables.spark, day)
    reports_by_name = build_standard_reports(tables, date, product_id, country)
    write_tasks = [
        partial(write_parquet, report, f"{output_dir}/{name}")
        for name, report in reports_by_name.items()
    ]
    return dict(
        zip(reports_by_name, run_concurrently(tables.spark, write_tasks), strict=True)
    )


def rank_stores_by_country(
    tables: model.Tables, country: str | None = None
) -> DataFrame:
    """Rank each country's stores by store fact row count, optionally filtered to ``country``."""
    return reports.stores_by_country(count_views(tables, model.STORE_VIEWS), country)


def daily_rankings(
    tables: model.Tables,
    day: Day = ALL_DAYS,
    boards: Collection[str] = tuple(_LEADERBOARD_DIMENSIONS),
) -> DataFrame:
    """Rank the daily top products, countries and referrers in one scan of the daily fact table."""
    date_dim = (
        tables.read(model.DATE).where(col("hour") == model.WHOLE_DAY_HOUR).drop("hour")
    )
    facts = read_fact_views(
        tables, model.DAILY_VIEWS, reports.resolve_day(tables.spark, day)
    )
    dated_facts = lookup_join(facts, date_dim, [model.DATE.key], "inner")
    key_cols = {board: _LEADERBOARD_DIMENSIONS[board][0].key for board in boards}
    key_counts = board_items(dated_facts, key_cols, DAY_COLUMNS).withColumnRenamed(
        "item", "key"
    )
    item_lookup = union_all(
        tables.read(dimension).select(
            lit(board).alias("board"),
            col(dimension.key).alias("key"),
            col(c).alias("item"),
        )
        for board, (dimension, c) in _LEADERBOARD_DIMENSIONS.items()
        if board in boards
    )
    item_counts = key_counts.join(
        item_lookup.where(col("item").isNotNull()), ["board", "key"]
    )
    return rank_leaderboards(
        total_views(item_counts, *DAY_COLUMNS, "board", "item"), DAY_COLUMNS
    )


def compute_product_hour_shares(tables: model.Tables, day: Day = ALL_DAYS) -> DataFrame:
    """Return hourly views per product and their share of its daily total (``day_share``)."""
    counts = _get_hourly_counts(tables, model.PRODUCT, day).where(
        col("product_id").isNotNull()
    )
    product_day_cols = ["product_id", *DAY_COLUMNS]
    hourly_counts = total_views(
        counts.repartition(*product_day_cols), *product_day_cols, "hour"
    )
    return hourly_counts.withColumn(
        "day_share", share_of_small_group("views", product_day_cols)
    )


def compute_agent_hour_shares(tables: model.Tables, day: Day = ALL_DAYS) -> DataFrame:
    """Return views per hour, browser and OS, and their share of that hour (``hour_share``)."""
    time_cols = [*DAY_COLUMNS, "hour"]
    pair_counts = total_views(
        _get_hourly_counts(tables, model.USER_AGENT, day), *time_cols, "browser", "os"
    )
    return pair_counts.withColumn(
        "hour_share", share_of_small_group("views", time_cols)
    )


def _get_hourly_counts(
    tables: model.Tables, dimension: model.Dimension, day: Day
) -> DataFrame:
    date = reports.resolve_day(tables.spark, day)
    counts = count_views(tables, model.HOURLY_VIEWS, [model.DATE, dimension], date)
    return counts.where(col("hour").between(0, 23))
