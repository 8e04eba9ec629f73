"""Jobs that enrich and clean archived events."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.enrichment import cleaning, views
from viewmart.enrichment.agent_catalog import AgentCatalog
from viewmart.enrichment.agents import AgentRules
from viewmart.functions.times import calendar_parts
from viewmart.sources import tables
from viewmart.storage.scratch import new_workspace_path


def enrich_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table of enriched views, partitioned by day and with PII columns removed."""
    events = tables.events(spark, data_dir)
    rules = AgentRules(tables.agent_rules(spark, data_dir))
    workspace = new_workspace_path(spark, "views")
    views.get_invalid_time_events(events).write.parquet(f"{workspace}/rejected_events")
    countries = tables.countries(spark, data_dir)
    enriched_df = views.build_enriched_views(events, countries, rules)
    return tables.write_parquet(
        enriched_df, f"{workspace}/views", split_by="event_date"
    )


def enrich_page_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host from each event's page URL."""
    events = views.with_page_domain(tables.events(spark, data_dir))
    return events.select("id", "current_url", "page_host")


def enrich_tld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level domain from each event's page host."""
    events = views.with_page_domain(tables.events(spark, data_dir))
    return events.select("id", "page_host", "domain")


def enrich_page_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's page host and domain, with one row per country mapped to the domain."""
    hosts = enrich_tld(spark, data_dir)
    enriched_df = views.with_country(hosts, tables.countries(spark, data_dir))
    return enriched_df.select(*hosts.columns, "country_name")


def enrich_referrer_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's referrer host and flag whether it matches the page host."""
    events = views.with_hosts(tables.events(spark, data_dir))
    return events.select("id", "referrer_url", "referrer_host", "same_site")


def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract year, month, day and hour from each event's local time, or nulls if it is invalid."""
    calendar_cols = calendar_parts("event_time")
    events = views.with_event_time(tables.events(spark, data_dir))
    return events.withColumns(calendar_cols).select("id", "local_time", *calendar_cols)


def enrich_user_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event's browser and operating system using the shop's user-agent rules."""
    rules = AgentRules(tables.agent_rules(spark, data_dir))
    return rules.label(tables.events(spark, data_dir)).select(
        "id", "user_agent", "browser", "os"
    )


def enrich_user_agent_full_catalog(
    spark: SparkSession, data_dir: str, catalog: AgentCatalog | None = None
) -> DataFrame:
    """Classify each event's browser and operating system using a user-agent pattern catalog."""
    events = tables.events(spark, data_dir).select("id", "user_agent")
    return (
        (catalog or AgentCatalog())
        .label(events)
        .select("id", "user_agent", "browser", "os")
    )


def clean_url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw host in the page and referrer URLs to its normalized hostname."""
    return cleaning.build_host_mapping(tables.events(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated events and return them with occurrence counts and id conflicts."""
    deduplicated_df = tables.write_parquet(
        cleaning.deduplicate_events(tables.events(spark, data_dir)),
        new_workspace_path(spark, "distinct"),
    )
    return cleaning.with_id_conflict(
        deduplicated_df.select("id", "local_time", "device_id", "product_id", "copies")
    )
