"""The standard reports, updated incrementally from the event topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from viewmart.analytics import reports
from viewmart.analytics.reports import counted, total_views
from viewmart.enrichment.agents import AgentLabeller
from viewmart.enrichment.decoding import decode_views
from viewmart.enrichment.views import with_hosts, with_page_domain
from viewmart.operators.joins import lookup_join
from viewmart.storage.scratch import cached
from viewmart.storage.store import LoadId, Table, TableStore, Transaction, partitions_of
from viewmart.streaming.live_table import IncrementalTable, build_incremental_aggregate
from viewmart.streaming.runner import StreamSettings, start_foreach_batch

PRODUCT_HOURS = Table(
    "product_hours",
    {"product_id": "STRING", "event_date": "DATE", "hour": "INT", "views": "BIGINT"},
    split_by="event_date",
)
AGENT_HOURS = Table(
    "agent_hours",
    {
        "event_date": "DATE",
        "hour": "INT",
        "browser": "STRING",
        "os": "STRING",
        "views": "BIGINT",
    },
    split_by="event_date",
)
BOARD_ITEMS = Table(
    "board_items",
    {"event_date": "DATE", "board": "STRING", "item": "STRING", "views": "BIGINT"},
    split_by="event_date",
)
DAILY_RANKINGS = Table(
    "daily_rankings",
    {
        "event_date": "DATE",
        "board": "STRING",
        "rank": "BIGINT",
        "item": "STRING",
        "views": "BIGINT",
    },
    split_by="event_date",
)
STORE_RANKINGS = Table(
    "store_rankings",
    {
        "country_name": "STRING",
        "store_id": "BIGINT",
        "views": "BIGINT",
        "rank": "BIGINT",
    },
)


def product_hours() -> IncrementalTable:
    """Count hourly views per product. Late events update past hours."""

    def transform(messages: DataFrame) -> DataFrame:
        return counted(decode_views(messages, ["product_id"])).dropna(
            subset="product_id"
        )

    return build_incremental_aggregate(PRODUCT_HOURS, transform, {"views": F.sum})


def agent_hours(labeller: AgentLabeller | None = None) -> IncrementalTable:
    """Count hourly views per browser and OS. ``labeller`` is only required for writes."""

    def transform(messages: DataFrame) -> DataFrame:
        return counted(labeller.label(decode_views(messages, ["user_agent"])))

    return build_incremental_aggregate(AGENT_HOURS, transform, {"views": F.sum})


def daily_rankings(countries: DataFrame | None = None) -> IncrementalTable:
    """Maintain each day's top products, countries and referrers in ``DAILY_RANKINGS``.

    Counts for all items are stored in ``BOARD_ITEMS``, since any item may enter a ranking later.
    ``countries`` is only required for writes.
    """
    item_columns = {
        "product": "product_id",
        "country": "domain",
        "referrer": "referrer_host",
    }

    def transform(messages: DataFrame) -> DataFrame:
        country_names = countries.selectExpr(
            "'country' AS board", "domain AS item", "country_name"
        )
        views = with_hosts(
            decode_views(messages, ["product_id", "current_url", "referrer_url"])
        )
        item = when(col("board") == "country", col("country_name")).otherwise(
            col("item")
        )
        return (
            reports.board_items(counted(views), item_columns, ["event_date"])
            .join(country_names, ["board", "item"], "left")
            .withColumn("item", item)
            .dropna(subset="item")
        )

    return build_incremental_aggregate(
        BOARD_ITEMS, transform, {"views": F.sum}, _update_rankings
    )


def _update_rankings(transaction: Transaction, changes: DataFrame) -> None:
    """Recompute the rankings from the previous top items and the changed items.

    Counts only increase, so no other item can enter a ranking.
    """
    dates = partitions_of(changes, "event_date")
    keys = ["event_date", "board", "item"]
    changed = lookup_join(
        transaction.read(BOARD_ITEMS, dates), changes.select(*keys), keys, "semi"
    )
    candidates = (
        total_views(changed, *keys)
        .unionByName(transaction.read(DAILY_RANKINGS, dates).drop("rank"))
        .groupBy(*keys)
        .agg(F.max("views").alias("views"))
    )
    transaction.replace(
        DAILY_RANKINGS, reports.rank_leaderboards(candidates, ["event_date"]), dates
    )


def start_store_rankings(
    messages: DataFrame,
    settings: StreamSettings,
    store: TableStore,
    countries: DataFrame,
) -> StreamingQuery:
    """Maintain ``STORE_RANKINGS``, which ranks each country's stores by all-time views.

    State is bounded at one total per domain and store, so it is kept in Spark's state store.
    Countries are joined after aggregation, so corrections to the lookup apply retroactively.
    """
    views = with_page_domain(decode_views(messages, ["store_id", "current_url"]))
    totals = total_views(counted(views), "domain", "store_id")

    def write_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df), store.transaction(load_id) as transaction:
            # State is only committed if the whole batch is evaluated, which a join may skip.
            batch_df.count()
            country_totals = reports.aggregate_by_country(
                batch_df, countries, "store_id"
            )
            transaction.replace(
                STORE_RANKINGS, reports.stores_by_country(country_totals)
            )

    return start_foreach_batch(totals, store, settings, write_batch, "complete")
