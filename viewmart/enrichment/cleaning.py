"""Tidying an event archive: resent events and the many spellings of a host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index

from viewmart.functions.urls import top_level_domain, real_host, url_host
from viewmart.operators.joins import lookup_join
from viewmart.schema import EVENT_FIELDS
from viewmart.storage.scratch import materialize


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Each event once, with the number of ``copies`` that agreed in every field."""
    return events.groupBy(*EVENT_FIELDS).agg(count("*").alias("copies"))


def with_id_conflict(distinct: DataFrame) -> DataFrame:
    """Add ``id_conflict`` to distinct events: whether a different event has the same log id."""
    uses = distinct.where(col("id") != "").groupBy("id").count()
    # Written out, the few reused ids have a known size and can usually be broadcast.
    reused = materialize(uses.where(col("count") > 1))
    return (
        lookup_join(distinct, reused, ["id"])
        .withColumn("id_conflict", col("count").isNotNull())
        .drop("count")
    )


def build_host_mapping(events: DataFrame) -> DataFrame:
    """Map each raw host piece of page and referrer URLs to its real host, counting ``urls``."""
    urls = events.unpivot([], ["current_url", "referrer_url"], "url_field", "url")
    # Neither kind of host depends on anything after the third slash.
    sites = urls.groupBy(
        "url_field", substring_index("url", "/", 3).alias("site")
    ).count()
    return (
        sites.groupBy(
            "url_field",
            url_host("site").alias("raw_host"),
            real_host("site").alias("clean_host"),
        )
        .agg(F.sum("count").alias("urls"))
        .withColumn("clean_domain", top_level_domain("clean_host"))
        .select("url_field", "raw_host", "clean_host", "clean_domain", "urls")
    )
