"""Helpers to create and collect DataFrames, and to compare results as multisets of rows."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system time zone."""
    return list(zip(*df.toArrow().to_pydict().values()))


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame, so that reading it does not start a Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(names)
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, columns)))), schema)


def evaluate(spark: SparkSession, expression: Column, values: Iterable) -> dict:
    """Evaluate an expression on the string column ``value``, mapping each input to its result."""
    input_df = create_df(spark, zip(values), "value string").repartition(4)
    return dict(collect_rows(input_df.select("value", expression.alias("result"))))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a folder's Parquet tables and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = list(
        map(
            _split_exact_and_floats,
            collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        )
    )
    expected = list(map(_split_exact_and_floats, expected))
    actual_counts = Counter(row for row, _ in actual)
    expected_counts = Counter(row for row, _ in expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (unexpected or missing), (
        f"{len(unexpected)} surplus rows, such as {unexpected[:3]}; "
        f"{len(missing)} lacking rows, such as {missing[:3]}"
    )
    order = {row: index for index, row in enumerate(expected_counts)}
    floats = [
        [
            value
            for _, values in sorted((order[row], v) for row, v in rows if v)
            for value in values
        ]
        for rows in (actual, expected)
    ]
    assert floats[0] == pytest.approx(floats[1], rel=1e-9)


def _split_exact_and_floats(row: tuple) -> tuple[tuple, list[float]]:
    exact = (
        float if isinstance(v, float) else tuple(v) if isinstance(v, list) else v
        for v in row
    )
    return tuple(exact), [value for value in row if isinstance(value, float)]
