"""Shared test utilities."""

import math
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placewords.operators import joins, term_pyramid
from placewords.queries.catalog import QUERIES
from placewords.queries.statements import load_sql_statement
from placewords.sources.tables import SCHEMAS


def march_timestamp(day: float) -> datetime:
    """Return a UTC timestamp in March 2026. The fractional part of `day` is the time of day."""
    return datetime(2026, 3, 1, tzinfo=UTC) + timedelta(days=day - 1)


@contextmanager
def configured(spark: SparkSession, setting: str, value: str):
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


@contextmanager
def as_if_large(spark: SparkSession):
    """Force the large-input code paths: multiple tasks, salting, tiling and no broadcast joins."""
    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        patch.multiple(joins, BROADCAST_ROWS=-1, ROWS_PER_SALT=5),
        patch.object(term_pyramid, "FEWEST_TILES", 0),
    ):
        yield


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _plain(value):
    if isinstance(value, Decimal):
        return int(value)
    if isinstance(value, datetime):
        return value.timestamp()
    return value


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value):
        if value is None or value != value:
            return (value is None, 0)
        return (2, float(f"{value:.9g}") if isinstance(value, float) else value)

    return tuple(map(value_sort_key, row))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order, with 1e-9 relative float tolerance."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted(
            (tuple(map(_plain, row.values())) for row in table.to_pylist()),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{str(actual_row)[:400]} != {str(expected_row)[:400]}"
    assert len(actual_rows) == len(expected_rows)


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's SQL statement in DuckDB and return the result."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(load_sql_statement(name)).to_arrow_table()


def run_queries(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Run queries concurrently, since a single query on small tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


def get_selected_param_values(request, param_name: str = "name") -> list[str]:
    """Return a parameter's distinct values across the selected tests in the requesting module."""
    tests = (test for test in request.session.items if test.module is request.module)
    param_sets = (test.callspec.params for test in tests if hasattr(test, "callspec"))
    return sorted({params[param_name] for params in param_sets if param_name in params})
