"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb

_TABLES = (
    "bronze_credits",
    "bronze_movies",
    "bronze_movies_typed",
    "credits_csv",
    "movies_csv",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


@dataclass(frozen=True)
class CollectedResult:
    """The column types and rows of a collected DataFrame."""

    dtypes: list
    rows: list

    def collect(self):
        return self.rows


@contextmanager
def results_ahead(request, parameter, run):
    """Yield futures of the collected ``run(value)`` for each ``parameter`` value in the module's selected tests.

    Jobs on small data are dominated by Spark scheduling overhead, so running them concurrently saves minutes.
    """

    def run_and_collect(value):
        df = run(value)
        return CollectedResult(df.dtypes, df.collect())

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    values = dict.fromkeys(
        test.callspec.params[parameter]
        for test in tests
        if parameter in test.callspec.params
    )
    pool = ThreadPoolExecutor(4)
    try:
        yield {value: pool.submit(run_and_collect, value) for value in values}
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(query, data_dir):
    """Run ``query`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in _TABLES:
        if (path := Path(data_dir, f"{table}.parquet")).exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.sql(query)


def _spark_type(sql_type):
    if sql_type.endswith("[]"):
        return f"array<{_spark_type(sql_type[:-2])}>"
    return _SPARK_TYPES.get(sql_type, sql_type.lower())


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that DataFrames or row lists are equal as multisets, with a tolerance for float summation order."""
    actual, expected = (
        sorted(
            map(tuple, data.collect() if hasattr(data, "collect") else data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the result of ``query``."""
    result = run_sql(query, data_dir)
    expected_dtypes = [
        (name, _spark_type(str(sql_type))) for name, sql_type, *_ in result.description
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, wanted {expected_dtypes}"
    assert_same_rows(df, result.fetchall())
