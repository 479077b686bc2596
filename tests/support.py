"""Test helpers for building small DataFrames and comparing results."""

import datetime
import math
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.model.fuel_model import Boosting
from keelson.plans import sql
from keelson.sources.schemas import SCHEMAS

NOON = datetime.datetime(2024, 3, 9, 12)

# A small model is enough for tests of downstream logic, each of which has to train at least one.
SMALL_BOOSTING_CONFIG = Boosting(rounds=20, depth=4)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema), StructType.fromDDL(schema)
    )


def make_raw_table(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Missing IDs default to the 1-based row number."""
    id_column = SCHEMAS[table_name].split()[0]
    return make_df(
        spark,
        SCHEMAS[table_name],
        [{id_column: row_id, **row} for row_id, row in enumerate(rows, 1)],
    )


def report(ship_id: str | None, day, **cells) -> dict:
    """Build a raw noon report, converting non-null cell values to strings."""
    raw_cells = {
        name: None if value is None else str(value)
        for name, value in {"noon_utc": day, **cells}.items()
    }
    return {
        "source_file": "noon-reports/a.csv",
        "received_at": NOON,
        "ship_id": ship_id,
        **raw_cells,
    }


def make_event(ship_id: str | None, day, event_type: str | None, **cells) -> dict:
    """Build a raw maintenance event."""
    return {
        "ship_id": ship_id,
        "event_day": None if day is None else str(day),
        "event_type": event_type,
        **cells,
    }


def collect_rows(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of Python dicts."""
    return rows.toArrow().to_pylist()


def collect_by_key(rows: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dict keyed by `key_cols`, asserting that the key is unique."""
    records = collect_rows(rows)
    by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in records
    }
    assert len(by_key) == len(records)
    return by_key


def collect_column(rows: DataFrame, column: str, *order_by: str) -> list:
    """Collect one column's values, sorted by the `order_by` columns."""
    return [
        row[column]
        for row in sorted(
            collect_rows(rows), key=lambda row: [row[name] for name in order_by]
        )
    ]


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a raw table from Parquet without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows_scanned(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    rows.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        (query := rows.select("*")).collect()
    finally:
        rows.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert scans
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def to_local_path(uri: str) -> Path:
    """Convert a Spark path or URI to a local filesystem path."""
    return Path(urlparse(uri).path)


def run_duckdb_statement(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return pa.table(connection.sql(sql.build_statement(statement_name)))


def is_close(actual, expected, tolerance: float = 1e-9) -> bool:
    """Compare nested values recursively, using a relative or absolute tolerance for floats."""
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    return actual == expected


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables match, ignoring row order. Non-float scalar columns must uniquely identify each row."""
    actual, expected = (
        collect_rows(table) if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert len(actual) == len(expected)
    approx_cols = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float | list | dict)
    }

    def row_key(row: dict) -> str:
        return repr([row[name] for name in sorted(row.keys() - approx_cols)])

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            key: (actual_row[key], expected_row[key])
            for key in actual_row
            if not is_close(actual_row[key], expected_row[key], tolerance)
        }
        assert not mismatches, row_key(actual_row)
