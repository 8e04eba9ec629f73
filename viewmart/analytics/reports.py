"""The shop's six standard reports.

Each report takes a *counts* DataFrame containing its grouping columns and ``views``. Rows may be
individual views (see ``counted``), warehouse aggregates, or running totals from a stream.

``day`` is a date, ``TODAY`` in the session time zone, or ``ALL_DAYS``. Top-N reports exclude
null items and break ties by item, so results are independent of input row order.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_date,
    desc,
    grouping,
    lit,
    map_from_arrays,
    posexplode,
    when,
)

from viewmart.operators.ranking import ranked

Day = datetime.date | str | None
TODAY: Day = "today"
ALL_DAYS: Day = None

# Maximum number of entries in each daily leaderboard.
LEADERBOARD_SIZES = {"product": 10, "country": 10, "referrer": 5}


def counted(views: DataFrame) -> DataFrame:
    """Add a ``views`` count of 1 to each row."""
    return views.withColumn("views", lit(1).cast("bigint"))


def total_views(counts: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Sum ``views`` by the given grouping columns."""
    return counts.groupBy(*group_cols).agg(F.sum("views").alias("views"))


def aggregate_by_country(
    counts: DataFrame, countries: DataFrame, *group_cols: str
) -> DataFrame:
    """Sum views by ``country_name`` and the given grouping columns.

    A view counts toward every country mapped to its ``domain``. Views are pre-aggregated by
    domain so that high-traffic domains don't skew the lookup join.
    """
    domain_counts = total_views(counts, "domain", *group_cols)
    return total_views(
        domain_counts.join(countries, "domain"), "country_name", *group_cols
    )


def resolve_day(spark: SparkSession, day: Day) -> datetime.date | None:
    """Resolve a ``day`` setting to a date, or ``None`` for ``ALL_DAYS``."""
    if day == TODAY:
        return spark.range(1).select(current_date()).first()[0]
    return datetime.date.fromisoformat(day) if isinstance(day, str) else day


def top_products(
    counts: DataFrame, day: Day = TODAY, n: int = LEADERBOARD_SIZES["product"]
) -> DataFrame:
    """Return the daily top ``n`` products by views."""
    return _rank_daily_top_n(counts, "product_id", day, n)


def top_countries(
    counts: DataFrame, day: Day = TODAY, n: int = LEADERBOARD_SIZES["country"]
) -> DataFrame:
    """Return the daily top ``n`` countries by views."""
    return _rank_daily_top_n(counts, "country_name", day, n)


def top_referrers(
    counts: DataFrame, day: Day = TODAY, n: int = LEADERBOARD_SIZES["referrer"]
) -> DataFrame:
    """Return the daily top ``n`` referrer hosts by views."""
    return _rank_daily_top_n(counts, "referrer_host", day, n)


def stores_by_country(counts: DataFrame, country: str | None = None) -> DataFrame:
    """Rank stores by all-time views within each country, optionally filtered to ``country``."""
    counts = counts.dropna(subset=["country_name", "store_id"])
    if country is not None:
        counts = counts.where(col("country_name") == country)
    # Aggregating first limits each country to one row per store, regardless of traffic.
    store_counts = total_views(counts, "country_name", "store_id")
    return ranked(store_counts, ["country_name"], [desc("views"), "store_id"]).select(
        "country_name", "rank", "store_id", "views"
    )


def product_hourly(counts: DataFrame, product_id: str, day: Day = TODAY) -> DataFrame:
    """Return a product's views for all 24 hours of a day, filling missing hours with zero.

    A requested day is always included. With ``ALL_DAYS``, only days on which the product was
    viewed are included.
    """
    product_counts = _filter_by_day(counts, day).where(col("product_id") == product_id)
    hourly_sums = [F.sum(when(col("hour") == hour, col("views"))) for hour in range(24)]
    if day is ALL_DAYS:
        by_day = product_counts.groupBy("event_date").agg(
            array(*hourly_sums).alias("hours")
        )
    else:
        by_day = product_counts.agg(
            _to_date_column(day).alias("event_date"), array(*hourly_sums).alias("hours")
        )
    by_hour = by_day.select("event_date", posexplode("hours").alias("hour", "views"))
    return by_hour.fillna(0, "views")


def browser_os_hourly(counts: DataFrame, day: Day = TODAY) -> DataFrame:
    """Aggregate hourly views at three ``grain`` levels: ``browser``, ``os`` and ``pair``."""
    time_cols = ["event_date", "hour"]
    pair_counts = total_views(_filter_by_day(counts, day), *time_cols, "browser", "os")
    grouping_sets = [
        [*time_cols, "browser", "os"],
        [*time_cols, "browser"],
        [*time_cols, "os"],
    ]
    grain = when(grouping("os") == 1, "browser").when(grouping("browser") == 1, "os")
    return (
        pair_counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grain.otherwise("pair").alias("grain"), F.sum("views").alias("views"))
        .select("grain", *grouping_sets[0], "views")
    )


def board_items(
    counts: DataFrame, item_cols: Mapping[str, str], group_cols: Sequence[str]
) -> DataFrame:
    """Sum views by group, ``board`` and non-null ``item`` for several leaderboards in one pass.

    ``item_cols`` maps each leaderboard name to its item column.
    """
    wide_df = counts.select(
        *group_cols, "views", *(col(c).alias(board) for board, c in item_cols.items())
    )
    unpivoted_df = wide_df.unpivot(
        [*group_cols, "views"], list(item_cols), "board", "item"
    )
    return total_views(
        unpivoted_df.where(col("item").isNotNull()), *group_cols, "board", "item"
    )


def rank_leaderboards(item_counts: DataFrame, day_cols: Sequence[str]) -> DataFrame:
    """Return each leaderboard's daily top N, given one row per day, ``board`` and ``item``."""
    size_by_board = map_from_arrays(
        lit(list(LEADERBOARD_SIZES)), lit(list(LEADERBOARD_SIZES.values()))
    )
    max_size = max(LEADERBOARD_SIZES.values())
    return (
        ranked(item_counts, [*day_cols, "board"], [desc("views"), "item"], max_size)
        .where(col("rank") <= size_by_board[col("board")])
        .select(*day_cols, "board", "rank", "item", "views")
    )


def _rank_daily_top_n(counts: DataFrame, item_col: str, day: Day, n: int) -> DataFrame:
    item_counts = total_views(
        _filter_by_day(counts, day).where(col(item_col).isNotNull()),
        "event_date",
        item_col,
    )
    return ranked(item_counts, ["event_date"], [desc("views"), item_col], n).select(
        "event_date", "rank", item_col, "views"
    )


def _filter_by_day(counts: DataFrame, day: Day) -> DataFrame:
    return (
        counts
        if day is ALL_DAYS
        else counts.where(col("event_date") == _to_date_column(day))
    )


def _to_date_column(day: Day) -> Column:
    return current_date() if day == TODAY else lit(str(day)).cast("date")
