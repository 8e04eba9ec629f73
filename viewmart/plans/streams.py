"""Streaming jobs replayed over archived messages. Each returns its final persisted output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewmart.enrichment.agents import AgentRules
from viewmart.sources import tables
from viewmart.storage.scratch import new_workspace_path
from viewmart.storage.store import TableStore
from viewmart.streaming import carts, dedupe, monitors, reports, sessions
from viewmart.streaming.live_table import IncrementalTable
from viewmart.streaming.replay import replay


def stream_daily_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily rankings of the top products, countries and referrers."""
    rankings = reports.daily_rankings(tables.countries(spark, data_dir))
    return _replay_to_store(spark, data_dir, rankings.start).read(
        reports.DAILY_RANKINGS
    )


def stream_stores_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running view totals and ranks per country and store."""
    start_query = partial(
        reports.start_store_rankings, countries=tables.countries(spark, data_dir)
    )
    return _replay_to_store(spark, data_dir, start_query).read(reports.STORE_RANKINGS)


def stream_product_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly view counts per product, updating past hours when late events arrive."""
    return _replay_and_read(spark, data_dir, reports.product_hours())


def stream_browser_os_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly view counts per browser and operating system."""
    hourly_table = reports.agent_hours(AgentRules(tables.agent_rules(spark, data_dir)))
    return _replay_and_read(spark, data_dir, hourly_table)


def stream_sliding_store_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and cart adds per store over a one-hour window that slides every 15 minutes."""
    return _replay_and_read(spark, data_dir, monitors.store_windows()).drop(
        "window_date"
    )


def stream_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly event counts by delay in reaching the topic."""
    return _replay_and_read(spark, data_dir, monitors.arrival_delays())


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by log id and return the remaining events."""
    events = dedupe.read_deduplicated_events(
        _replay_to_store(spark, data_dir, dedupe.start_dedupe)
    )
    return events.select("partition_no", "offset_no", "id", "local_time", "product_id")


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream, allowing late events to extend or merge earlier sessions."""
    return sessions.read_sessions(
        _replay_to_store(spark, data_dir, sessions.session_pieces().start)
    )


def stream_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match product page views with the cart adds that follow within 30 minutes."""
    workspace = new_workspace_path(spark, "stream")
    path = f"{workspace}/pairs"
    start_query = partial(carts.start_cart_matching, path=path)
    replay(tables.messages(spark, data_dir), workspace, start_query)
    return carts.read_pairs(spark, path)


def _replay_and_read(
    spark: SparkSession, data_dir: str, table: IncrementalTable
) -> DataFrame:
    return table.read(_replay_to_store(spark, data_dir, table.start))


def _replay_to_store(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> TableStore:
    workspace = new_workspace_path(spark, "stream")
    store = TableStore(spark, f"{workspace}/tables")
    replay(
        tables.messages(spark, data_dir), workspace, partial(start_query, store=store)
    )
    return store
