"""Test helpers for capturing job results and comparing tables."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession


def parametrize_jobs(*jobs: str, on: Sequence[str] = ("sample", "messy")):
    """Parametrize a test, and its ``outcome`` and ``database`` fixtures, by job and data folder."""
    return pytest.mark.parametrize(
        ("job", "folder"), [(job, folder) for job in jobs for folder in on]
    )


class Outcome(NamedTuple):
    """A job's collected output and the physical plan of its final step."""

    columns: list[str]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> "Outcome":
        rows = df.collect()
        return cls(df.columns, rows, df._jdf.queryExecution().executedPlan().toString())


def assert_scalable(plan: str) -> None:
    """Assert that a physical plan has no cross join, nested loop join or row-at-a-time Python UDF."""
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"{operator} in {plan}"


def group_rows(rows: Iterable[Row], *keys: str) -> dict:
    """Group rows by the value of one key column, or by a tuple of values for multiple keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return groups


def open_duckdb_session(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB session with a view for each Parquet table in ``folder``."""
    database = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        database.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{pattern}')"
        )
    return database


def write_text_file(path: Path, text: str) -> str:
    """Write a text file without translating line endings and return its path."""
    path.parent.mkdir(exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Create a session that limits each input partition to ``split_bytes`` bytes."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    return session


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return left == right


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by non-float columns first so that rounding errors cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same rows in any order, with a float tolerance of 1e-9."""
    actual_rows, expected_rows = (
        _sort_rows(data.collect() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _values_equal(*pair)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {mismatches[:1]}"
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} rows differ, first {mismatches[0]}"
