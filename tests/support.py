"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.schemas import FEATURES, SCHEMAS

FIRST_FRIDAY = date(2021, 1, 8)


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def get_week_date(week_offset: int) -> str:
    """Return the ``week_date`` string for ``week_offset`` weeks after ``FIRST_FRIDAY``."""
    return f"{FIRST_FRIDAY + timedelta(weeks=week_offset):%d/%m/%Y}"


def make_feature_row(store: int | None, week_date: str | None, **values) -> tuple:
    """Build a feature row, with unspecified columns set to null."""
    return store, week_date, *(values.get(name) for name in SCHEMAS[FEATURES].names[2:])


def make_line_rows(*lines: str, file_name: str = "delivery.csv") -> list[tuple]:
    """Build a (line number, file name, line) row for each input line."""
    return [(line_number, file_name, line) for line_number, line in enumerate(lines)]


def make_arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table using the named table's schema."""
    records = [dict(zip(SCHEMAS[table_name].names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result into a list of tuples, preserving row order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def _collect_sorted_rows(result) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (0, 0) if v is None else (1, round(v, 4) if type(v) is float else v)
            for v in row
        ]

    return sorted(collect_rows(result), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert rows match, including duplicates, ignoring order and float rounding error."""
    actual = _collect_sorted_rows(actual)
    expected = _collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same column names, types and rows."""
    actual_schema, expected_schema = (
        [(f.name, f.type) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_rows_equal(actual, expected)
