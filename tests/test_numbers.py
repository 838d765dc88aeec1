"""Tests for numeric parsing, rounding, magnitude buckets and week boundaries."""

import math
import re
from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql.functions import col

from shelfprice.functions.numbers import (
    magnitude_bucket,
    parse_double,
    round_money,
    round_score,
)
from shelfprice.functions.weeks import week_of, week_start
from tests.chains import create_df

DECIMAL_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
HALF_CENTS = [(2 * cents + 1) / 200 for cents in range(-200, 20_000)]


def evaluate(spark, data_type: str, values: list, build_expr) -> list:
    df = create_df(spark, {"x": data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(build_expr(df)).collect()]


def test_parse_double_accepts_only_decimal_strings(spark):
    valid = {
        "7": 7,
        "7.00": 7,
        " 7\t": 7,
        "7e+00": 7,
        "-.5": -0.5,
        "+3.": 3,
        "1E2\n": 100,
    }
    invalid = ["", " ", "n/a", "NaN", "-nan", "inf", "Infinity", "1,200", "12 days"]
    invalid += ["7d", "7F", "0x1p3", ".", "1.2.3"]
    parsed = evaluate(
        spark, "string", [*valid, *invalid, None], lambda df: parse_double(df, "x")
    )
    assert parsed == [*valid.values(), *[None] * (len(invalid) + 1)]


def test_parse_double_matches_reference_regex_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("07.+-eE \tdf,", repeat=length)
    ]
    expected = [
        float(text) if DECIMAL_PATTERN.fullmatch(text) else None for text in texts
    ]
    assert (
        evaluate(spark, "string", texts, lambda df: parse_double(df, "x")) == expected
    )


def test_parse_double_uses_default_for_nan_null_and_missing_column(spark):
    values = [1.5, math.nan, None]
    assert evaluate(spark, "double", values, lambda df: parse_double(df, "x", 999)) == [
        1.5,
        999,
        999,
    ]
    assert evaluate(spark, "double", values, lambda df: parse_double(df, "y", 0)) == [
        0,
        0,
        0,
    ]


def test_round_money_uses_exact_binary_value(spark):
    near_ties = [
        math.nextafter(x, toward) for x in HALF_CENTS[::7] for toward in (-1e9, 1e9)
    ]
    amounts = [46.625, 11.425, 0.0, 1e-300, 123456789.125, 98765432109.875, 1e300]
    amounts += HALF_CENTS + near_ties
    rounded = evaluate(spark, "double", amounts, lambda _: round_money(col("x")))
    assert rounded[:2] == [46.62, 11.43]
    assert rounded == [round(amount, 2) for amount in amounts]


def test_round_score_rounds_half_to_even_after_scaling(spark):
    rounded = evaluate(spark, "double", HALF_CENTS, lambda _: round_score(col("x")))
    assert rounded == np.round(HALF_CENTS, 2).tolist()


def test_magnitude_bucket_is_monotonic(spark):
    values = sorted([-math.inf, -1e308, 0.0, 1e-320, 1e308, math.inf, *HALF_CENTS])
    buckets = evaluate(spark, "double", values, lambda _: magnitude_bucket("x"))
    assert buckets == sorted(buckets)
    assert len(set(buckets)) > 300


def test_weeks_start_on_wednesday(spark):
    wednesday = date(2025, 12, 31)
    days = [wednesday + timedelta(days=offset) for offset in range(-1, 8)]
    expected = [date(2025, 12, 24), *[wednesday] * 7, date(2026, 1, 7)]
    assert evaluate(spark, "date", days, lambda _: week_start("x")) == expected
    assert [week_of(day) for day in days] == expected
