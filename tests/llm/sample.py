"""Helper for querying the sample corpus with DuckDB."""

import duckdb
import pyarrow as pa


def fetch_sql_rows(data_dir: str, statement: str) -> list[dict]:
    connection = duckdb.connect()
    for table in ("documents", "conversations", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return pa.table(connection.sql(statement)).to_pylist()
