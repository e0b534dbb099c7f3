"""Test helpers for building small input tables and comparing results with reference SQL."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark.schemas import INPUT_TABLES

NOON = datetime(2026, 9, 7, 12)

# A synthetic record that satisfies the data contract.
VALID_BOOK = {
    "book_id": "1",
    "isbn": "0123456789012",
    "title": "Tides",
    "author": "N. Salem",
    "publisher_name": "Dune Press",
    "publisher_city": "Jeddah",
    "category": "Science",
    "language": "Arabic",
    "publication_year": "2020",
    "submission_date": "2026-09-07",
}


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_raw_book(**overrides) -> dict:
    return VALID_BOOK | overrides


def make_typed_book(**overrides) -> dict:
    return VALID_BOOK | {"book_id": 1, "publication_year": 2020} | overrides


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named input table, as a producer would, and return the data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, INPUT_TABLES[name]),
            table_dir / f"part-{len(os.listdir(table_dir))}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sorted_rows(table, table.column_names)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    columns = sorted(
        actual.column_names,
        key=lambda name: pa.types.is_floating(actual.schema.field(name).type),
    )
    actual_rows = _sorted_rows(actual, columns)
    expected_rows = _sorted_rows(expected, columns)
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right)
        ), f"{columns}\n   found {left}\nexpected {right}"
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value) -> tuple:
    return value is not None, repr(value) if isinstance(value, list | dict) else value


def _is_close(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
