"""Data quality jobs for the topic, events, lookup tables and stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.enrichment.agents import AgentRules
from viewmart.enrichment.views import filter_valid_views
from viewmart.quality import events, topic, warehouse
from viewmart.sources import tables
from viewmart.warehouse.model import DAILY_VIEWS, HOURLY_VIEWS
from viewmart.warehouse.relational import (
    EXPORT_NAMES,
    ExportedWarehouse,
    relational_names,
)


def audit_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, orphaned and unused ids per fact table foreign key, using the exported names."""
    facts = [HOURLY_VIEWS, DAILY_VIEWS]
    return (
        warehouse.key_integrity(ExportedWarehouse(spark, data_dir), facts)
        .replace({fact.name: EXPORT_NAMES[fact] for fact in facts}, subset="fact_table")
        .replace(
            relational_names(facts[0]) | relational_names(facts[1]), subset="key_column"
        )
        .withColumnRenamed("key_column", "id_column")
    )


def reconcile_hourly_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily view totals between the stored hourly and daily fact tables."""
    return warehouse.reconcile_facts(ExportedWarehouse(spark, data_dir))


def audit_domain_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic with no country mapping, and the fact row fan-out from shared domains."""
    return events.check_domain_mapping(
        tables.events(spark, data_dir), tables.countries(spark, data_dir)
    )


def audit_agent_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much traffic each user-agent rule classifies, and how much is unclassified."""
    rules = AgentRules(tables.agent_rules(spark, data_dir))
    return events.compute_rule_coverage(tables.events(spark, data_dir), rules)


def audit_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload keys and JSON types observed for each producer API version."""
    return topic.profile_payload_fields(tables.messages(spark, data_dir))


def audit_topic_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic."""
    return topic.find_offset_gaps(tables.messages(spark, data_dir))


def profile_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and skew of each event field."""
    return events.profile_fields(tables.events(spark, data_dir))


def store_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each store's time zone and report clock skew among its visitors."""
    return events.compute_clock_offsets(
        filter_valid_views(tables.events(spark, data_dir))
    )
