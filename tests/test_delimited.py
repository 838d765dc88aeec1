"""Tests for the CSV reader against Python's ``csv`` module, using synthetic files (some malformed)."""

import csv
import io
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

import shelfprice
from shelfprice.session import run_concurrently
from shelfprice.sources import files
from tests.support import session_with_split_size, write_text_file

LINE_ENDINGS = ("\n", "\r\n", "\r")
COLUMN_NAMES = ("item", "item_name", "region")
LARGE_SPLIT_BYTES = 10**9


def reference_rows(*texts: str) -> list[tuple]:
    """Parse CSV file contents into numbered records, skipping headers and whitespace-only lines."""
    records = []
    for text in texts:
        lines = list(io.StringIO(text, newline=""))
        reader = csv.reader(lines)
        records += [
            row for row in reader if lines[reader.line_num - 1].strip(" \t\r\n")
        ][1:]
    return [
        (row_no, *[*row, "", ""][:3]) for row_no, row in enumerate(records, start=1)
    ]


def read_rows(spark, folder: Path, split_bytes: int) -> list[tuple]:
    stock_df = files.read_stock(
        session_with_split_size(spark, split_bytes), folder, COLUMN_NAMES
    )
    return sorted(
        map(tuple, stock_df.fillna("").select("row_no", *COLUMN_NAMES).collect())
    )


def assert_reads_match_reference(
    spark, folder: Path, texts: list[str], *split_sizes: int
) -> None:
    for i, text in enumerate(texts):
        write_text_file(folder / f"{i:03}.csv", text)
    read_tasks = [
        lambda size=size: read_rows(spark, folder, size) for size in split_sizes
    ]
    for rows in run_concurrently(spark, *read_tasks):
        assert rows == reference_rows(*texts)


def close_open_quote(text: str) -> str:
    """Append a closing quote if the text ends inside a quoted field."""
    *_, last_row = csv.reader(io.StringIO(f"{text}\nend", newline=""))
    return text if last_row == ["end"] else f'{text}"'


CSV_FRAGMENTS = ['"', '""', ',"', ",", " ", "a", "é", "\\", *LINE_ENDINGS]
CSV_FRAGMENTS_STRATEGY = st.lists(st.sampled_from(CSV_FRAGMENTS), min_size=30)


def test_header_supports_newlines_and_empty_or_duplicate_column_names(spark, tmp_path):
    path = write_text_file(tmp_path / "a.csv", 'item,"sent\nby",,x,X\r\nA,me,1,2,3\r\n')
    (row,) = files.read_stock(spark, path, ["item"]).collect()
    assert list(row.asDict()) == ["row_no", "item", "sent\nby", "_c2", "x3", "X4"]
    assert tuple(row) == (1, "A", "me", *"123")


def test_parquet_rows_are_numbered_in_file_order(spark, tmp_path):
    path = f"{tmp_path}/stock.parquet"
    spark.range(1, 500, numPartitions=3).selectExpr("string(id) AS item").write.parquet(
        path
    )
    stock_df = files.read_stock(spark, path, ["item"])
    assert sorted(stock_df.collect()) == [(n, str(n)) for n in range(1, 500)]


@pytest.fixture(scope="module")
def exports(folders, tmp_path_factory) -> dict[str, str]:
    """Write the messy dataset as upstream CSV exports: no ``row_no``, one file per line ending."""
    root = tmp_path_factory.mktemp("exports")
    paths = {}
    for name in ("stock_snapshot", "till_lines", "elasticity_feed"):
        table = pq.read_table(f"{folders['messy']}/{name}.parquet")
        if "row_no" in table.column_names:
            table = table.sort_by("row_no").drop_columns("row_no")
        rows = [row.values() for row in table.to_pylist()]
        rows_per_file = len(table) // 3 + 1
        for i, line_ending in enumerate(LINE_ENDINGS):
            lines = [",".join(table.column_names)]
            for row in rows[i * rows_per_file : (i + 1) * rows_per_file]:
                fields = [None if v is None else str(v).replace('"', '""') for v in row]
                lines.append(
                    ",".join("" if field is None else f'"{field}"' for field in fields)
                )
            write_text_file(root / name / f"{i}.csv", line_ending.join(lines))
        paths[name] = str(root / name)
    return paths


def test_daily_pricing_scans_and_materializes_each_input_once(
    spark, folders, exports, written_plans
):
    stock_path, till_path, _ = exports.values()
    clusters_path = f"{folders['messy']}/saved_clusters.parquet"
    shelfprice.run_daily_pricing(
        spark, stock_path, till_path, clusters_path=clusters_path
    )
    assert sum("FileScan text" in plan for plan in written_plans) == 2
    # The prices table is the only other table with stock data.
    assert sum("inventory_flag" in plan for plan in written_plans) == 1


def test_header_detection_does_not_sort(spark, tmp_path, monkeypatch):
    dataframe_cls, plans = type(spark.range(0)), []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    files.read_till(
        spark, write_text_file(tmp_path / "a.csv", "tpnd\nA\nB\n"), ["tpnd"]
    )
    assert plans and not any("Sort" in plan for plan in plans)
