"""Build sources and sinks from CLI arguments."""

import os
import re
from argparse import Namespace
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewmart.enrichment.agent_catalog import AgentCatalog
from viewmart.enrichment.agents import AgentLabeller, AgentRules
from viewmart.sources.jdbc import DEFAULT_CONNECTIONS, Database
from viewmart.sources.lookups import read_agent_rules, read_country_lookup
from viewmart.sources.topic import read_file_stream, read_kafka_stream
from viewmart.storage.scratch import materialize
from viewmart.storage.store import TableStore
from viewmart.streaming.runner import StreamSettings
from viewmart.warehouse.database import DatabaseWarehouse
from viewmart.warehouse.loader import StarLoader
from viewmart.warehouse.model import Warehouse


def read_options(path: str) -> dict[str, str]:
    """Parse a file of ``name=value`` lines, expanding ``${NAME}`` secrets from the environment."""

    def resolve_env_var(match: re.Match) -> str:
        if match[1] not in os.environ:
            raise SystemExit(f"{path} needs the environment variable {match[1]}")
        return os.environ[match[1]]

    lines = (line.strip() for line in Path(path).read_text("utf-8").splitlines())
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {
        k.strip(): re.sub(r"\$\{(\w+)}", resolve_env_var, v.strip())
        for k, _, v in pairs
    }


@dataclass(frozen=True)
class Settings:
    """Parsed CLI arguments and the Spark session used to open the configured sources and sinks."""

    spark: SparkSession
    args: Namespace

    def topic(self) -> tuple[DataFrame, StreamSettings]:
        """Return the message stream and its streaming query settings."""
        args = self.args
        stream_settings = StreamSettings(
            args.checkpoint, args.trigger_seconds, args.drain, args.share_target
        )
        if self.args.kafka:
            return (
                read_kafka_stream(self.spark, read_options(self.args.kafka)),
                stream_settings,
            )
        return read_file_stream(self.spark, self.args.folder), stream_settings

    def target(self) -> TableStore:
        """Return the table store for a streaming job's output."""
        return TableStore(self.spark, self.args.target)

    def warehouse(self) -> Warehouse:
        """Return the configured warehouse, either relational or Parquet."""
        return self.database() if getattr(self.args, "database", None) else self.store()

    def store(self) -> TableStore:
        """Return the Parquet warehouse."""
        return TableStore(self.spark, self.args.warehouse)

    def database(self) -> DatabaseWarehouse:
        """Return the relational warehouse.

        Its options file accepts ``url``, ``connections``, ``table.<name>`` and JDBC options.
        """
        options = read_options(self.args.database)
        if "url" not in options:
            raise SystemExit(f"{self.args.database} needs a url")
        url = options.pop("url")
        connections = int(options.pop("connections", DEFAULT_CONNECTIONS))
        override_keys = [key for key in options if key.startswith("table.")]
        table_names = {
            key.removeprefix("table."): options.pop(key) for key in override_keys
        }
        return DatabaseWarehouse(
            Database(self.spark, url, options, connections), table_names
        )

    def loader(self) -> StarLoader:
        """Return a loader for the warehouse, creating any missing database tables.

        The loader re-reads the country lookup for each batch.
        """
        warehouse = self.warehouse()
        if isinstance(warehouse, DatabaseWarehouse):
            warehouse.create_tables()
        read_countries = partial(read_country_lookup, self.spark, self.args.countries)
        return StarLoader(warehouse, read_countries, self.agents())

    def countries(self) -> DataFrame:
        """Snapshot the country lookup so that edits to its source don't affect a running job."""
        if not self.args.countries:
            raise SystemExit("this job needs --countries")
        return materialize(read_country_lookup(self.spark, self.args.countries))

    def agents(self) -> AgentLabeller:
        """Return the configured user agent labeller."""
        if self.args.agent_rules:
            return AgentRules(read_agent_rules(self.spark, self.args.agent_rules))
        if self.args.agent_catalog:
            return AgentCatalog.from_file(self.args.agent_catalog)
        return AgentCatalog()
