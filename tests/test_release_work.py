"""Query plan tests that check the release avoids redundant or expensive work."""

from shelfprice.sources import files
from tests.support import write_text_file


def test_unquoted_csv_uses_plain_comma_split(spark, tmp_path, written_plans):
    path = write_text_file(
        tmp_path / "a.csv", "tpnd,channel\r\nA,web\r\nB\r\nC,\r\nD,app,extra\r\n"
    )
    rows = files.read_till(spark, path, ["tpnd", "channel"]).collect()
    assert sorted(rows) == [("A", "web"), ("B", None), ("C", None), ("D", "app")]
    (plan,) = written_plans
    assert ", ,, -1)" in plan
