"""CLI command handlers."""

import datetime
import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from viewmart.analytics.star_reports import publish_reports, build_report
from viewmart.cli import streams
from viewmart.cli.settings import Settings
from viewmart.enrichment.decoding import REJECTED_MESSAGES
from viewmart.plans.catalog import discover_jobs
from viewmart.quality import warehouse as checks
from viewmart.schema import EVENT_COLUMNS, REPAIR_COLUMNS, MESSAGE_COLUMNS
from viewmart.sources.tables import read_parquet
from viewmart.storage.files import Folder
from viewmart.storage.store import LoadId, Table, TableStore
from viewmart.streaming.star_load import start_star_load
from viewmart.warehouse import maintenance, model, repair, retention
from viewmart.warehouse.relational import ExportedWarehouse, import_tables

log = logging.getLogger(__name__)

AUDITS = {
    "tables": checks.table_health,
    "keys": checks.key_integrity,
    "days": checks.reconcile_facts,
}


def stream_load(settings: Settings) -> None:
    """Stream messages from the topic into the star schema."""
    start_star_load(*settings.topic(), settings.loader()).awaitTermination()


def backfill(settings: Settings) -> None:
    """Idempotently load archived events or messages into the star schema."""
    spark = settings.spark
    args = settings.args
    loader = settings.loader()
    name = args.name or Folder(spark, args.events or args.messages).full_path()
    load_id = LoadId(f"backfill-{name}")
    if loader.warehouse.has_applied(load_id):
        log.info("%s was loaded before; nothing to do", name)
    elif args.events:
        loader.load_events(read_parquet(spark, args.events, EVENT_COLUMNS), load_id)
    else:
        loader.load_messages(
            read_parquet(spark, args.messages, MESSAGE_COLUMNS), load_id
        )


def publish(settings: Settings) -> None:
    """Write the six standard reports for a day from the star schema."""
    args = settings.args
    publish_reports(
        settings.warehouse(), args.output, args.product, args.day, args.country
    )


def report(settings: Settings) -> None:
    """Build one of the standard reports from the star schema."""
    args = settings.args
    _write_or_show(
        build_report(
            settings.warehouse(), args.report, args.day, args.product, args.country
        ),
        settings,
    )


def stream(settings: Settings) -> None:
    """Run a named streaming job on the topic."""
    streams.JOBS[settings.args.job].start(settings).awaitTermination()


def show(settings: Settings) -> None:
    """Read the current result of a streaming job."""
    _write_or_show(streams.JOBS[settings.args.job].read(settings), settings)


def audit(settings: Settings) -> None:
    """Check the star schema's table health, key integrity or daily fact consistency."""
    _write_or_show(AUDITS[settings.args.check](settings.warehouse()), settings)


def compact(settings: Settings) -> None:
    """Compact the small files written by loads, and print unused folders."""
    store = settings.store()
    expired_tables = [fact.expired for fact in model.DATED_FACTS]
    tables = [
        *model.STAR_TABLES,
        *expired_tables,
        model.REJECTED_EVENTS,
        REJECTED_MESSAGES,
        *streams.TABLES,
    ]
    for table in tables:
        maintenance.compact(store, table)
    for live_table in streams.LIVE_TABLES:
        live_table.fold(store)
    _print_unused_folders(
        store, [*tables, *(live_table.table for live_table in streams.LIVE_TABLES)]
    )


def expire(settings: Settings) -> None:
    """Aggregate old fact rows into counts, and print unused folders."""
    store = settings.store()
    retention.expire_facts(store, settings.args.before)
    _print_unused_folders(store, model.DATED_FACTS)


def reload(settings: Settings) -> None:
    """Reprocess rejected messages that have a valid corrected payload."""
    repairs = read_parquet(settings.spark, settings.args.mends, REPAIR_COLUMNS)
    repair.reload_repaired_events(settings.loader(), repairs)


def rebuild(settings: Settings) -> None:
    """Rebuild days with inconsistent fact tables from archived events."""
    archived_events = read_parquet(settings.spark, settings.args.events, EVENT_COLUMNS)
    _write_or_show(repair.rebuild_days(settings.loader(), archived_events), settings)


def merge_referrers(settings: Settings) -> None:
    """Merge referrer dimension rows that are variants of the same host."""
    store = settings.store()
    maintenance.merge_referrers(store, store, store.next_load("merge-referrers"))


def export(settings: Settings) -> None:
    """Export a relational warehouse to a data folder."""
    settings.database().export(settings.args.data)


def import_export(settings: Settings) -> None:
    """Initialize a Parquet warehouse from an export, preserving its keys."""
    import_tables(
        ExportedWarehouse(settings.spark, settings.args.data), settings.store()
    )


def run(settings: Settings) -> None:
    """Run a named job on a data folder."""
    options = dict(option.split("=", 1) for option in settings.args.set)
    if "cutoff" in options:
        options["cutoff"] = datetime.date.fromisoformat(options["cutoff"])
    job = discover_jobs()[settings.args.job]
    _write_or_show(job(settings.spark, settings.args.data, **options), settings)


def _print_unused_folders(store: TableStore, tables: Iterable[Table]) -> None:
    for table in tables:
        for folder in store.unused_folders(table):
            print(folder)


def _write_or_show(df: DataFrame, settings: Settings) -> None:
    if settings.args.output:
        df.write.parquet(settings.args.output)
    else:
        df.show(50, truncate=60)
