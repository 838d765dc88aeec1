"""Tests for input file readers and the jobs that load files into saved tables."""

import gzip
import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

import shelfprice
from shelfprice.__main__ import main
from shelfprice.definitions import build_definition_sql
from shelfprice.inventory.shelf import has_shelf_key
from shelfprice.pricing.queries import price_recommendations
from shelfprice.sources import files, schemas
from shelfprice.sources.tables import Tables
from tests import chains
from tests.support import (
    assert_same_rows,
    open_duckdb_session,
    session_with_split_size,
    write_text_file,
)


@pytest.fixture(scope="module")
def delivery(spark, folders, tmp_path_factory) -> dict[str, str]:
    """Write the messy dataset's stock and till lines to CSV and return the paths."""
    folder = tmp_path_factory.mktemp("delivery")
    tables = Tables(spark, folders["messy"])
    files.write_csv(
        tables.stock.select(*reversed(tables.stock.columns)), f"{folder}/stock"
    )
    files.write_csv(tables.till.repartition(3), f"{folder}/till")
    return {"stock_path": f"{folder}/stock", "till_path": f"{folder}/till"}


def assert_matches_sql_definition(actual_df, folder: str, definition_name: str) -> None:
    expected = open_duckdb_session(folder).sql(build_definition_sql(definition_name))
    assert sorted(actual_df.columns) == sorted(expected.columns)
    assert_same_rows(actual_df.select(*expected.columns), expected.fetchall())


@pytest.mark.parametrize("split_bytes", [10**8, 10**4])
def test_csv_round_trip_preserves_strings(spark, tmp_path, split_bytes):
    spark = session_with_split_size(spark, split_bytes)
    texts = [
        None,
        "",
        " ",
        "007",
        "NA",
        "null",
        " a\t",
        "#1",
        '"',
        '""',
        'a "b", c',
        "a\\",
        '\\"',
    ]
    texts += ["a\nb", "a\rb", "a\r\nb", "\n", "a\r", "чай \U0001f34e", "n" * 50_000]
    schema = {"row_no": "bigint", "item": "string", "item_name": "string"}
    df = chains.create_df(
        spark, schema, [(n, text, text) for n, text in enumerate(texts)]
    )
    files.write_csv(
        df.select("item", "row_no", "item_name").coalesce(1), f"{tmp_path}/csv"
    )
    assert_same_rows(
        files.read_stock(spark, f"{tmp_path}/csv", schema).select(*schema), df
    )


def test_csv_round_trip_preserves_timestamps_and_amounts(spark, tmp_path):
    # This timestamp falls in a daylight saving gap, so it does not exist in the session time zone.
    edge_values = {
        "sold_at": datetime(2026, 3, 8, 2, 30, 0, 123456),
        "customer_id": 2**63 - 1,
    }
    edge_values |= {"discount_amt": 0.1 + 0.2, "total_net_spend_amt": -1e-7}
    files.write_csv(
        chains.till(spark, edge_values, {"discount_amt": math.nan}), f"{tmp_path}/csv"
    )
    expected = chains.till(spark, edge_values, {"discount_amt": None}).collect()
    assert set(files.read_till(spark, f"{tmp_path}/csv").collect()) == set(expected)


def test_save_table_overwrites_only_on_success(spark, tmp_path):
    path = f"{tmp_path}/prices"
    files.save_table(spark.range(3), path)
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('stop'), id) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        files.save_table(failing_df, path)
    assert_same_rows(spark.read.parquet(path), spark.range(3))
    files.save_table(spark.read.parquet(path).filter("id > 0"), path)
    assert_same_rows(spark.read.parquet(path), spark.range(1, 3))
    (backup_path,) = tmp_path.glob("_prices.runs/replaced-*")
    assert_same_rows(spark.read.parquet(str(backup_path)), spark.range(3))


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = tmp_path / "stock files"
    write_text_file(folder / "a 100%.csv", "item,region\nA,North\n")
    write_text_file(folder / "b.csv", "REGION,note,Item\nSouth,an item,B\n")
    (folder / "c.csv.gz").write_bytes(gzip.compress(b"item,region\nC,West\n"))
    write_text_file(folder / "empty.csv", "")
    assert_same_rows(
        files.read_stock(spark, folder, ["item", "region"])[
            "row_no", "item", "region", "note"
        ],
        [(1, "A", "North", None), (2, "B", "South", "an item"), (3, "C", "West", None)],
    )
    write_text_file(folder / "d.csv", "item\nD\n")
    with pytest.raises(ValueError, match="columns: region$"):
        files.read_stock(spark, folder, ["item", "region"])


def test_file_without_header_raises(spark, tmp_path):
    write_text_file(tmp_path / "till" / "a.csv", "tpnd,cc_flag\nA,cc\n")
    write_text_file(tmp_path / "till" / "b.csv", "B,cc\nC,cc\n")
    with pytest.raises(ValueError, match="lacks required columns: tpnd$"):
        files.read_till(spark, f"{tmp_path}/till", ["tpnd"]).collect()


def test_error_lists_missing_required_columns(spark, tmp_path):
    path = write_text_file(tmp_path / "short.csv", "tpnd,item\nA,A\n")
    with pytest.raises(
        ValueError, match="columns: store_cluster_id, elasticity_coeff$"
    ):
        shelfprice.load_elasticities(spark, path)
    with pytest.raises(ValueError, match="columns: location, format_desc"):
        files.read_typed_stock(spark, path)
    with pytest.raises(ValueError, match="columns: transaction_uid, line_no, store_id"):
        shelfprice.load_till_files(spark, path)


@pytest.mark.parametrize("name", [None, "absent.csv", "absent.parquet"])
def test_missing_elasticity_file_loads_as_empty_table(spark, tmp_path, name):
    elasticities_df = shelfprice.load_elasticities(spark, name and str(tmp_path / name))
    assert (dict(elasticities_df.dtypes), elasticities_df.count()) == (
        schemas.ELASTICITIES_SCHEMA,
        0,
    )


def test_header_only_elasticity_file_loads_as_empty_table(spark, tmp_path):
    path = write_text_file(tmp_path / "feed.csv", ",".join(schemas.ELASTICITIES_SCHEMA))
    assert shelfprice.load_elasticities(spark, path).isEmpty()


def test_elasticity_deduplication_keeps_last_row_per_key(spark, tmp_path):
    lines = ["A,0,-1.5", "A,0,-0.8", "B,1,-3", "B,1,NaN", "0A,-1,4", ",0,-2", "C,,-2"]
    path = write_text_file(
        tmp_path / "feed.csv",
        "\n".join([",".join(schemas.ELASTICITIES_SCHEMA), *lines]),
    )
    expected = [("A", 0, -0.8), ("B", 1, -1.2), ("0A", -1, 4.0)]
    assert_same_rows(shelfprice.load_elasticities(spark, path), expected)


def test_stock_and_till_files_load_as_typed_tables(spark, folders, delivery, tmp_path):
    stock_df = files.read_typed_stock(spark, delivery["stock_path"])
    assert stock_df.dtypes == list(schemas.TYPED_STOCK_SCHEMA.items())
    assert_matches_sql_definition(stock_df, folders["messy"], "typed_stock")
    totals_df = shelfprice.load_till_files(
        spark, delivery["till_path"], f"{tmp_path}/till"
    )
    assert_matches_sql_definition(totals_df, folders["messy"], "till_control_totals")
    assert spark.read.parquet(f"{tmp_path}/till").dtypes == list(
        schemas.TILL_LINES_SCHEMA.items()
    )


def test_stages_run_standalone_from_csv(spark, folders, delivery, tmp_path):
    clusters_path = Tables(spark, folders["messy"]).path("saved_clusters")
    scores_df = shelfprice.score_items_from_files(
        spark, **delivery, clusters_path=clusters_path
    )
    assert_matches_sql_definition(scores_df, folders["messy"], "kvi_scores")
    decisions_df = shelfprice.decide_inventory_from_file(spark, delivery["stock_path"])
    assert_matches_sql_definition(decisions_df, folders["messy"], "inventory_decisions")

    scores_df.write.parquet(f"{tmp_path}/scores")
    elasticity_path = Tables(spark, folders["messy"]).path("elasticity_feed")
    repriced_df = shelfprice.reprice_from_files(
        spark,
        f"{tmp_path}/scores",
        delivery["stock_path"],
        "2026-04-01",
        elasticity_path,
    )
    end_to_end_df = price_recommendations(spark, folders["messy"])
    assert_same_rows(
        repriced_df.filter(has_shelf_key()), end_to_end_df.filter(has_shelf_key())
    )


def test_cli_price_uses_current_date_and_default_elasticity(
    spark, folders, tmp_path, capsys, monkeypatch
):
    monkeypatch.delenv("DB_URL", raising=False)
    table_path = Tables(spark, folders["messy"]).path
    options = [
        "--clusters",
        table_path("saved_clusters"),
        "--output",
        f"{tmp_path}/prices",
    ]
    start_date = date.today()
    main(["price", table_path("stock_snapshot"), table_path("till_lines"), *options])
    prices_df = spark.read.parquet(f"{tmp_path}/prices")
    counts_df = prices_df.groupBy(to_date("calendar_date"), "elasticity_coeff").count()
    ((calendar_date, elasticity, row_count),) = counts_df.collect()
    assert start_date <= calendar_date <= date.today() and elasticity == -1.2
    assert f"{row_count} prices recommended" in capsys.readouterr().out


def test_cli_lists_and_runs_reports(spark, folders, tmp_path, capsys):
    main(["jobs"])
    assert "Find stock unsold for four weeks" in capsys.readouterr().out
    options = ["--as-of", "2030-01-02", "--output", f"{tmp_path}/idle"]
    main(["run", "zero_sales_detection", folders["messy"], *options])
    assert (
        spark.read.parquet(f"{tmp_path}/idle").agg(F.min("idle_days")).first()[0] > 1000
    )
