"""Data quality checks for decoded events and lookup table coverage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from viewmart.analytics.reports import counted, total_views
from viewmart.enrichment.agents import KINDS, UNKNOWN_FAMILY, AgentRules
from viewmart.enrichment.views import with_page_domain
from viewmart.functions.times import to_wall_clock_seconds, parse_epoch_seconds
from viewmart.operators.execution import union_all
from viewmart.schema import EVENT_FIELDS

_QUARTER_HOUR_SECONDS = 900


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile the completeness, cardinality and skew of each scalar field in a single scan."""
    fields = [name for name in EVENT_FIELDS if name != "option"]
    unpivoted_df = events.select(
        *(col(name).cast("string") for name in fields)
    ).unpivot([], fields, "field_name", "value")
    value, row_count = col("value"), col("count")
    most_frequent = F.min(
        when(value.isNotNull(), struct((-row_count).alias("less"), value))
    )
    return (
        unpivoted_df.groupBy("field_name", "value")
        .count()
        .groupBy("field_name")
        .agg(
            F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
            F.sum(when(value == "", row_count).otherwise(0)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["less"], lit(0)).alias("top_rows"),
        )
    )


def check_domain_mapping(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Report each page domain's country mapping status, and its fact row fan-out if shared."""
    countries_per_domain = countries.groupBy("domain").agg(
        F.count("*").alias("countries")
    )
    count = col("countries")
    status = (
        when(col("domain").isNull(), "no_host")
        .when(count == 0, "unlisted")
        .when(count == 1, "single")
        .otherwise("shared")
    )
    return (
        total_views(counted(with_page_domain(events)), "domain")
        .join(countries_per_domain, "domain", "left")
        .fillna(0, "countries")
        .withColumns(
            {
                "status": status,
                "extra_fact_rows": col("views") * greatest(count - 1, lit(0)),
            }
        )
    )


def compute_rule_coverage(events: DataFrame, rules: AgentRules) -> DataFrame:
    """Count the events each rule matches, and those it classifies as the first matching rule.

    A rule that matches events but classifies none is shadowed by earlier rules. For each kind,
    a row with a null ``rule_no`` counts the unclassified events.
    """
    agent_counts = events.groupBy("user_agent").count()
    fallback_cols = {"kind": explode(lit(list(KINDS))), "family": lit(UNKNOWN_FAMILY)}
    priority_window = Window.partitionBy("user_agent", "kind").orderBy(
        asc_nulls_last("rule_no")
    )
    is_first_match = col("decides")
    matches = (
        union_all(
            [rules.matches(agent_counts), agent_counts.withColumns(fallback_cols)]
        )
        .withColumn("decides", row_number().over(priority_window) == 1)
        .where(is_first_match | col("rule_no").isNotNull())
    )
    all_rule_dfs = [
        rules.rules.select("kind", "rule_no", "family"),
        events.sparkSession.range(1).withColumns(fallback_cols).drop("id"),
    ]
    return (
        union_all([matches, *all_rule_dfs])
        .groupBy("kind", "rule_no", "family")
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("matched_rows"),
            F.sum(when(is_first_match, col("count")).otherwise(0)).alias(
                "decided_rows"
            ),
            F.count(when(is_first_match, col("user_agent"))).alias("decided_agents"),
        )
    )


def compute_clock_offsets(views: DataFrame) -> DataFrame:
    """Compute per-store offsets of local time from the epoch timestamp, rounded to 15 minutes.

    The offset with the most views is flagged ``is_usual`` and indicates the store's time zone.
    Other offsets come from visitors abroad or from clock skew.
    """
    seconds = to_wall_clock_seconds(col("event_time")) - parse_epoch_seconds(
        col("time_stamp")
    )
    minutes = 15 * floor((seconds + _QUARTER_HOUR_SECONDS // 2) / _QUARTER_HOUR_SECONDS)
    offsets = total_views(
        counted(views), "store_id", minutes.alias("offset_minutes")
    ).dropna()
    most_frequent_offsets = offsets.groupBy("store_id").agg(
        min_by("offset_minutes", struct(-col("views"), "offset_minutes")).alias("usual")
    )
    return (
        offsets.join(most_frequent_offsets, "store_id")
        .withColumn("is_usual", col("offset_minutes") == col("usual"))
        .drop("usual")
    )
