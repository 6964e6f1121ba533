"""Test helpers for comparing results and building input data."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hearthstat.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a flat Spark DDL ``schema``."""
    columns = [column.split() for column in schema.split(",")]
    fields = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(arrow_table(rows, SCHEMAS.get(schema, schema)))


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in tables:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS
) -> None:
    """Assert that the column names and rows match the DuckDB result for ``sql``."""
    columns, expected = run_sql(sql, data_dir, tables)
    assert actual.columns == columns
    assert_rows(actual, expected)


def assert_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring order."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_row_sort_key)
        for rows in (actual.collect(), expected)
    )
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _same_row(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first as (actual, expected): {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    """Override Spark session config for the duration of a ``with`` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that floating-point error rarely affects the order."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [f"{value + 0.0:.8e}" for value in floats],
    )


def _same_row(left: tuple, right: tuple) -> bool:
    return len(left) == len(right) and all(map(_same_value, left, right))


def _same_value(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right
