"""Load a batch of messages or events into the star schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, translate

from viewmart.enrichment.agents import AgentLabeller
from viewmart.enrichment.decoding import REJECTED_MESSAGES, validate_messages
from viewmart.enrichment.views import (
    get_invalid_time_events,
    filter_valid_views,
    with_page_domain,
    with_referrer_host,
)
from viewmart.functions.times import calendar_parts
from viewmart.operators.execution import run_concurrently
from viewmart.operators.joins import fits_broadcast
from viewmart.storage.scratch import materialize, scratch_scope
from viewmart.storage.store import LoadId, Table
from viewmart.warehouse.dimensions import (
    get_max_surrogate_key,
    resolve_members,
    to_dimension_rows,
    extract_dimension_values,
    get_stored_members,
    with_surrogate_keys,
)
from viewmart.warehouse.facts import fact_rows
from viewmart.warehouse.model import (
    DATE,
    DIMENSIONS,
    FACTS,
    REJECTED_EVENTS,
    USER_AGENT,
    Dimension,
    Fact,
    Load,
    Warehouse,
)

# Event fields loaded into the warehouse. IP address, e-mail and device are excluded.
LOADED_FIELDS = (
    "local_time",
    "product_id",
    "store_id",
    "current_url",
    "referrer_url",
    "user_agent",
)


def extract_natural_keys(
    views: DataFrame,
    dimensions: Sequence[Dimension],
    agent_labeller: AgentLabeller | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project timestamped events to the dimension join keys and the ``keep`` columns."""
    enriched_df = with_referrer_host(with_page_domain(views)).withColumns(
        calendar_parts("event_time")
    )
    if USER_AGENT in dimensions:
        enriched_df = agent_labeller.label(enriched_df)
    join_keys = [
        c
        for dimension in dimensions
        for c in dimension.natural_key
        if c != "country_name"
    ]
    return enriched_df.select(*keep, *join_keys)


@dataclass(frozen=True)
class StarLoader:
    """Inserts new dimension members, then appends fact rows, once per load ID.

    Each batch is decoded and labelled once and reused for all its writes. ``dimensions`` and
    ``facts`` restrict a load to part of the schema; ``countries`` and ``agents`` are required
    only if their dimensions are loaded. If ``countries`` is callable, it is called once per load,
    so a stream picks up lookup changes without a restart. With ``skips_undated``, dated facts
    omit views whose time slot is missing from the date dimension.
    """

    warehouse: Warehouse
    countries: DataFrame | Callable[[], DataFrame] | None = None
    agents: AgentLabeller | None = None
    dimensions: Sequence[Dimension] = DIMENSIONS
    facts: Sequence[Fact] = FACTS
    skips_undated: bool = False

    def load_messages(self, messages: DataFrame, load_id: LoadId) -> None:
        """Load raw messages, quarantining invalid ones in ``REJECTED_MESSAGES`` with a reason."""
        if self.warehouse.has_applied(load_id):
            return
        with scratch_scope(), self.warehouse.transaction(load_id) as transaction:
            validated_df = validate_messages(messages, LOADED_FIELDS)
            if self.agents and self.agents.scans_twice:
                validated_df = materialize(validated_df)
            batch_df = materialize(
                self._natural_keys(validated_df, keep=REJECTED_MESSAGES.columns)
            )
            rejected = {REJECTED_MESSAGES: batch_df.where("reason IS NOT NULL")}
            self._write(transaction, batch_df.where("reason IS NULL"), rejected)

    def load_events(self, events: DataFrame, load_id: LoadId) -> None:
        """Load decoded events, quarantining those without a valid time in ``REJECTED_EVENTS``."""
        self.load_views(
            filter_valid_views(events),
            load_id,
            {REJECTED_EVENTS: get_invalid_time_events(events)},
        )

    def load_views(
        self,
        views: DataFrame,
        load_id: LoadId,
        rejected: dict[Table, DataFrame] | None = None,
    ) -> None:
        """Load every row of ``views``, which are events with an ``event_time`` column."""
        if self.warehouse.has_applied(load_id):
            return
        with scratch_scope(), self.warehouse.transaction(load_id) as transaction:
            self.add_views(transaction, views, rejected)

    def add_views(
        self,
        transaction: Load,
        views: DataFrame,
        rejected: dict[Table, DataFrame] | None = None,
    ) -> None:
        """Add views to an open transaction, which the caller commits with its other changes."""
        batch_df = self._natural_keys(views)
        # A dimension-only load scans the batch once, so it doesn't need to be materialized.
        self._write(
            transaction,
            materialize(batch_df) if self.facts else batch_df,
            rejected or {},
        )

    def _natural_keys(self, views: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        if self.warehouse.refuses_nul:
            # PostgreSQL can't store NUL, so a single event containing it would fail the stream.
            string_columns = ("product_id", "current_url", "referrer_url", "user_agent")
            views = views.withColumns(
                {c: translate(c, "\0", "\ufffd") for c in string_columns}
            )
        return extract_natural_keys(views, self.dimensions, self.agents, keep)

    def _write(
        self, transaction: Load, views: DataFrame, rejected: dict[Table, DataFrame]
    ) -> None:
        batch_members = self._extend_dimensions(transaction, views)
        dimension_dfs = {
            dimension: to_dimension_rows(dimension, batch_members)
            for dimension in self.dimensions
        }
        if self.facts and not fits_broadcast(batch_members):
            # Materialize each dimension separately so the small ones can still be broadcast.
            dimension_dfs = {
                dimension: materialize(df) for dimension, df in dimension_dfs.items()
            }

        def append_fact(fact: Fact) -> None:
            fact_df = fact_rows(fact, views, dimension_dfs)
            if self.skips_undated and DATE in fact.dimensions:
                fact_df = fact_df.where(col(DATE.key).isNotNull())
            transaction.append(fact, fact_df)

        def append_rejected(table: Table) -> None:
            if not rejected[table].isEmpty():
                transaction.append(table, rejected[table].hint("rebalance"))

        fact_appends = [partial(append_fact, fact) for fact in self.facts]
        run_concurrently(
            self.warehouse.spark,
            fact_appends + [partial(append_rejected, t) for t in rejected],
        )

    def _extend_dimensions(self, transaction: Load, views: DataFrame) -> DataFrame:
        """Insert new dimension members and return all the batch's members with surrogate keys."""
        batch_values = materialize(extract_dimension_values(views, self.dimensions))
        countries = (
            materialize(self.countries())
            if callable(self.countries)
            else self.countries
        )
        members, dimensions_to_extend, max_key = self._find_members(
            transaction, batch_values, countries
        )
        appends = [
            partial(
                transaction.append, d, to_dimension_rows(d, members.where("is_new"))
            )
            for d in dimensions_to_extend
        ]
        run_concurrently(self.warehouse.spark, appends)
        transaction.highest_keys.update(
            {dimension.name: max_key for dimension in self.dimensions}
        )
        if dimensions_to_extend and self.warehouse.assigns_keys:
            members, incomplete_dimensions, _ = self._find_members(
                transaction, batch_values, countries
            )
            if incomplete_dimensions:
                raise RuntimeError(
                    f"the database altered the new members of {incomplete_dimensions[0].name}"
                )
        return members

    def _find_members(
        self, transaction: Load, batch_values: DataFrame, countries: DataFrame | None
    ) -> tuple[DataFrame, list[Dimension], int]:
        """Return the batch's members, the dimensions with new members, and the maximum key."""
        stored_members = get_stored_members(
            transaction.read_together(self.dimensions, batch_values), self.dimensions
        )
        members = resolve_members(
            batch_values, self.dimensions, stored_members, countries
        )
        max_key = 0
        if not self.warehouse.assigns_keys:
            recorded_max_keys = [
                transaction.highest_keys.get(dimension.name)
                for dimension in self.dimensions
            ]
            max_key = (
                get_max_surrogate_key(stored_members)
                if None in recorded_max_keys
                else max(recorded_max_keys)
            )
            members = with_surrogate_keys(members, max_key)
        members = materialize(members)
        new_max_keys = dict(
            members.where("is_new").groupBy("dimension").max("key").collect()
        )
        dimensions_to_extend = [
            dimension for dimension in self.dimensions if dimension.name in new_max_keys
        ]
        return (
            members,
            dimensions_to_extend,
            max([max_key, *(key or 0 for key in new_max_keys.values())]),
        )
