"""Helpers for building small test inputs and comparing results."""

import datetime
import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb

from viewmart.plans import sql
from viewmart.schema import EVENT_COLUMNS, EVENT_FIELDS, MESSAGE_COLUMNS, to_ddl

NOON = datetime.datetime(2024, 5, 28, 12, tzinfo=datetime.timezone.utc)


def make_events_df(spark, events):
    """Create an events DataFrame from dicts, filling missing fields with null."""
    values = [tuple(event.get(name) for name in EVENT_FIELDS) for event in events]
    return make_df(spark, values, to_ddl(EVENT_COLUMNS))


def make_message(offset, payload, partition=0, received_at=None):
    """Build a message tuple. The payload may be bytes, None, or a dict to serialize as JSON."""
    body = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return (
        partition,
        offset,
        received_at or NOON + datetime.timedelta(seconds=offset),
        body,
    )


def make_messages_df(spark, messages):
    return make_df(spark, messages, to_ddl(MESSAGE_COLUMNS))


def make_df(spark, values, schema):
    """Create a DataFrame from tuples, using Arrow so Spark has size statistics for it."""
    empty_df = spark.createDataFrame([], schema)
    empty_table = empty_df.limit(0).toArrow()
    records = [dict(zip(empty_df.columns, row, strict=True)) for row in values]
    return spark.createDataFrame(
        empty_table.from_pylist(records, empty_table.schema), empty_df.schema
    )


def rows(df, *columns):
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(records):
    def sort_key(row):
        return [
            (v is None, 0 if v is None or isinstance(v, float | list) else v)
            for v in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def assert_same_rows(actual, expected):
    """Assert rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_duckdb_query(data_dir, query):
    """Run a standalone DuckDB query with each Parquet file in data_dir registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection.execute(query)


def query_with_shared_terms(data_dir, query):
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return run_duckdb_query(data_dir, sql.with_shared_ctes(query)).fetchall()


def assert_matches_sql(df, data_dir, query):
    """Assert df matches the DuckDB result on the query's columns, and return their names."""
    cursor = run_duckdb_query(data_dir, query)
    columns = [column[0] for column in cursor.description]
    assert_same_rows(rows(df, *columns), cursor.fetchall())
    return columns


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _is_close(a, b):
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b
