"""Map warehouse column names to and from the relational database schema.

In the relational schema, every dimension's surrogate key is ``id`` and fact foreign keys end in
``_id``, so ``product_id`` is a surrogate key in one table and the shop's natural key in another.
The library uses ``..._key`` throughout and renames columns at the I/O boundary.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from viewmart.operators.execution import run_concurrently
from viewmart.sources.tables import read_parquet, table_path
from viewmart.storage.files import Folder
from viewmart.storage.store import LoadId, Table, TableStore
from viewmart.warehouse import model
from viewmart.warehouse.facts import repartition_by_day

_FACT_COLUMNS = {
    "product_key": "product_id",
    "country_key": "country_id",
    "date_key": "date_id",
    "user_agent_key": "user_agent_id",
    "referrer_key": "referrer_url_id",
    "store_key": "store_id",
}

EXPORT_NAMES = {
    model.PRODUCT: "stored_products",
    model.COUNTRY: "stored_countries",
    model.DATE: "stored_dates",
    model.USER_AGENT: "stored_agents",
    model.REFERRER: "stored_referrers",
    model.STORE: "stored_stores",
    model.STORE_VIEWS: "stored_store_facts",
    model.HOURLY_VIEWS: "stored_hourly_facts",
    model.DAILY_VIEWS: "stored_daily_facts",
}


def relational_names(table: Table) -> dict[str, str]:
    """Map each of the table's columns to its name in the relational schema."""
    if isinstance(table, model.Dimension):
        column_mapping = {table.key: "id", "referrer_host": "referrer_url"}
    else:
        column_mapping = _FACT_COLUMNS
    return {column: column_mapping.get(column, column) for column in table.columns}


def from_relational(table: Table, df: DataFrame) -> DataFrame:
    """Convert a DataFrame with relational column names to the table's schema."""
    return table.conform(
        df.select(*relational_names(table).values()).toDF(*table.columns)
    )


class ExportedWarehouse:
    """Reads a relational warehouse exported as ``stored_...`` tables in a data directory.

    ``excluded_tables`` are read as empty, as is the store fact if it is missing from the export.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, excluded_tables: Sequence[Table] = ()
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._left_out = excluded_tables

    def read(self, table: Table) -> DataFrame:
        """Read the table from the export."""
        path = table_path(self._data_dir, EXPORT_NAMES[table])
        is_missing = (
            table == model.STORE_VIEWS and not Folder(self.spark, path).exists()
        )
        if is_missing or table in self._left_out:
            return table.empty(self.spark)
        columns = {
            name: table.columns[c] for c, name in relational_names(table).items()
        }
        return read_parquet(self.spark, path, columns).toDF(*table.columns)


def import_tables(
    source: model.Tables, store: TableStore, tables: Sequence[Table] = model.STAR_TABLES
) -> None:
    """Initialize a new store from another warehouse, preserving its keys. Reruns are no-ops."""
    load_id = LoadId("import")
    if store.has_applied(load_id):
        return
    if any(store.manifest().tables.get(table.name) for table in tables):
        raise ValueError(f"{store.root.path} already holds rows whose keys could clash")

    def read_source_table(table: Table) -> DataFrame:
        df = source.read(table)
        return repartition_by_day(df, source.read(model.DATE)) if table.split_by else df

    with store.transaction(load_id) as transaction:
        run_concurrently(
            store.spark,
            [partial(transaction.append, t, read_source_table(t)) for t in tables],
        )
