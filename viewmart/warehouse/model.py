"""Definitions of the warehouse's six dimension tables and three fact tables.

Dimensions are insert-only: a member's surrogate key never changes once assigned. Fact tables have
one row per view and hold only keys, so view counts are row counts. A view on a domain shared by
several countries has one row per country in the two facts that reference the country dimension.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from viewmart.storage.store import LoadId, Table

# The date dimension has a time slot for each hour from 0 to 23, plus this one for the whole day.
WHOLE_DAY_HOUR = 24
DAY_COLUMNS = ["year", "month", "day"]
# Dated facts are partitioned by day. The value is a string because legacy loads left invalid dates.
DAY_PARTITION_COLUMN = "day_name"


@dataclass(frozen=True)
class Dimension(Table):
    """A dimension table whose columns are the surrogate key followed by the natural key.

    ``fans_out`` names the natural key column along which one view expands to multiple members.
    """

    fans_out: str | None = None

    @property
    def key(self) -> str:
        """The surrogate key column, which has the same name in the fact tables."""
        return next(iter(self.columns))

    @property
    def natural_key(self) -> list[str]:
        """The columns that identify a member."""
        return list(self.columns)[1:]

    @property
    def seen_as(self) -> list[str]:
        """The source columns that determine a view's members in this dimension."""
        return [column for column in self.natural_key if column != self.fans_out]


@dataclass(frozen=True)
class Fact(Table):
    """A fact table of views. With ``whole_day``, its date key is at day rather than hour grain."""

    dimensions: tuple[Dimension, ...] = ()
    whole_day: bool = False

    @classmethod
    def of(
        cls, name: str, dimensions: Sequence[Dimension], whole_day: bool = False
    ) -> "Fact":
        """Define a fact table with one foreign key column per dimension."""
        columns = {dimension.key: "BIGINT" for dimension in dimensions}
        partition_column = DAY_PARTITION_COLUMN if DATE in dimensions else None
        return cls(name, columns, partition_column, tuple(dimensions), whole_day)

    @property
    def expired(self) -> Table:
        """The rollup table that stores this fact's expired rows as view counts."""
        return Table(
            f"{self.name}_expired", {**self.columns, "views": "BIGINT"}, self.split_by
        )


PRODUCT = Dimension("dim_product", {"product_key": "BIGINT", "product_id": "STRING"})
COUNTRY = Dimension(
    "dim_country",
    {"country_key": "BIGINT", "domain": "STRING", "country_name": "STRING"},
    fans_out="country_name",
)
DATE = Dimension(
    "dim_date",
    {"date_key": "BIGINT", "year": "INT", "month": "INT", "day": "INT", "hour": "INT"},
    fans_out="hour",
)
USER_AGENT = Dimension(
    "dim_user_agent", {"user_agent_key": "BIGINT", "os": "STRING", "browser": "STRING"}
)
REFERRER = Dimension(
    "dim_referrer", {"referrer_key": "BIGINT", "referrer_host": "STRING"}
)
STORE = Dimension("dim_store", {"store_key": "BIGINT", "store_id": "BIGINT"})
DIMENSIONS = (PRODUCT, COUNTRY, DATE, USER_AGENT, REFERRER, STORE)

STORE_VIEWS = Fact.of("fact_store_views", [STORE, COUNTRY])
HOURLY_VIEWS = Fact.of("fact_hourly_views", [PRODUCT, USER_AGENT, DATE])
DAILY_VIEWS = Fact.of(
    "fact_daily_views", [DATE, COUNTRY, PRODUCT, REFERRER], whole_day=True
)
FACTS = (STORE_VIEWS, HOURLY_VIEWS, DAILY_VIEWS)
DATED_FACTS = (HOURLY_VIEWS, DAILY_VIEWS)

STAR_TABLES = (*DIMENSIONS, *FACTS)

REJECTED_EVENTS = Table("rejected_events", {"event": "STRING", "reason": "STRING"})


class Tables(Protocol):
    """A readable source of warehouse tables."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""


class Load(Protocol):
    """An open load transaction."""

    highest_keys: dict[str, int]

    def read_together(
        self, tables: Sequence[Dimension], batch_values: DataFrame
    ) -> DataFrame:
        """Read at least the members matching ``batch_values``, including those this load added."""

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table."""


class Warehouse(Tables, Protocol):
    """A load target: a ``TableStore`` or a ``DatabaseWarehouse``."""

    assigns_keys: bool
    refuses_nul: bool

    def has_applied(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""

    def writers(self) -> set[str]:
        """Return the writers that have committed a load."""

    def transaction(self, load_id: LoadId) -> AbstractContextManager[Load]:
        """Open a transaction that atomically commits its fact rows and the load ID."""
