"""Inventory rules that flag each stock row as hold, markdown or OK."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    replace,
    struct,
    try_divide,
    when,
)

from shelfprice.functions.logic import first_match
from shelfprice.functions.numbers import nan_to_null, parse_double, or_zero
from shelfprice.inventory.siblings import get_full_price_rows, with_has_sibling
from shelfprice.policy import HOLD, MARKDOWN, OK, InventoryPolicy
from shelfprice.sources import schemas

DECISION_COLUMNS = ("inventory_flag", "markdown_pct", "trigger_reason")
CAPPED_SUFFIX = "|cannibal_capped"

REQUIRED_NUMERIC_COLUMNS = (
    "lasted_price",
    "doh",
    "expected_doh",
    "avail_stock_volume",
    "soh_on_order_qty",
    "shelflifedur",
)
OPTIONAL_NUMERIC_COLUMNS = (
    "avg_daily_sales_365",
    "avg_daily_sales_13wk",
    "forecast_next_7_days",
)
STOCK_COLUMNS = ("item", "location", "subclass", *REQUIRED_NUMERIC_COLUMNS)
OPTIONAL_FLAGS = ("perishable_flag", "provision_status", "incident_zoh")


class Rule(NamedTuple):
    """A condition on a cleaned stock row and the decision to apply when it matches."""

    reason: str
    flag: str
    depth: float
    fires: Column


def _text(stock: DataFrame, col_name: str) -> Column:
    """Cast an optional column to string, using an empty string if it is missing or null."""
    return (
        coalesce(col(col_name).cast("string"), lit(""))
        if col_name in stock.columns
        else lit("")
    )


def is_discontinued(stock: DataFrame, policy: InventoryPolicy) -> Column:
    """Check whether ``provision_status`` matches a discontinued status, ignoring case."""
    status_pattern = "|".join(map(re.escape, policy.discontinued_statuses)) or "(?!)"
    return _text(stock, "provision_status").rlike(rf"(?i)\A({status_pattern})\z")


def velocity_trend(recent_avg: Column, yearly_avg: Column) -> Column:
    """Return the relative change in recent daily sales from the yearly average, or 0 if undefined."""
    return or_zero(try_divide(recent_avg - yearly_avg, yearly_avg))


def clean_stock(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Normalize rule inputs, default missing or invalid numbers to 0 and add ``velocity_trend``."""
    stock = schemas.normalize_column_names(stock, schemas.STOCK_SCHEMA)
    schemas.require_columns(stock, STOCK_COLUMNS, "The stock table")
    numeric_cols = [
        name
        for name in (*REQUIRED_NUMERIC_COLUMNS, *OPTIONAL_NUMERIC_COLUMNS)
        if name in stock.columns
    ]
    double_cols = [
        name
        for name, dtype in stock.dtypes
        if dtype == schemas.STOCK_SCHEMA.get(name) == "double"
    ]
    perishable_flag = btrim(_text(stock, "perishable_flag"), lit(" \t\n\r\f\v"))
    cleaned_stock = stock.withColumns(
        {name: nan_to_null(name) for name in double_cols}
        | {name: parse_double(stock, name, 0) for name in numeric_cols}
        | {
            "perishable_flag": perishable_flag.isin(*policy.perishable_flags).cast(
                "int"
            )
        }
    )
    recent_avg, yearly_avg = (
        parse_double(cleaned_stock, f"avg_daily_sales_{period}", 0)
        for period in ("13wk", "365")
    )
    return cleaned_stock.withColumn(
        "velocity_trend", velocity_trend(recent_avg, yearly_avg)
    )


def build_rules(
    cleaned_stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> list[Rule]:
    """Build the rules in priority order. Markdowns take precedence over the replenish signal."""
    days_on_hand = col("doh")
    expected_days_on_hand = col("expected_doh")
    in_stock = col("avail_stock_volume") > 0
    shelf_life_limit = col("shelflifedur") * policy.shelf_life_share
    discontinued = is_discontinued(cleaned_stock, policy)

    needs_clearance = discontinued & (
        days_on_hand > expected_days_on_hand * policy.clearance_cover_ratio
    )
    has_zero_sales_risk = in_stock & (
        parse_double(cleaned_stock, "incident_zoh", 0) == 1
    )
    has_spoilage_risk = (
        (col("perishable_flag") == 1)
        & (shelf_life_limit > 0)
        & (days_on_hand > shelf_life_limit)
    )
    has_seasonal_decline = (col("velocity_trend") < policy.seasonal_trend) & (
        expected_days_on_hand > policy.seasonal_cover_days
    )
    needs_replenishment = (
        in_stock
        & (col("soh_on_order_qty") == 0)
        & (days_on_hand < policy.replenish_cover_days)
    )
    return [
        Rule("clearance", MARKDOWN, policy.clearance_depth, needs_clearance),
        Rule("zero_sales_risk", MARKDOWN, policy.zero_sales_depth, has_zero_sales_risk),
        Rule(
            "perishable_overstock", MARKDOWN, policy.perishable_depth, has_spoilage_risk
        ),
        Rule(
            "seasonal_ramp_down", MARKDOWN, policy.seasonal_depth, has_seasonal_decline
        ),
        Rule("replenish_signal", HOLD, 0.0, needs_replenishment),
    ]


def _decision(flag: str, depth: float, reason: str) -> Column:
    """Build a decision as a single-element array of structs.

    Unpacking it with a generator prevents Spark from inlining all the rule expressions, and their
    upstream parsing, into every downstream filter on the decision.
    """
    values = (flag, float(depth), reason)
    return array(
        struct(
            *[lit(v).alias(n) for n, v in zip(DECISION_COLUMNS, values, strict=True)]
        )
    )


def apply_rules(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Clean the stock and add each row's decision, without applying the cannibalization guard."""
    cleaned_stock = clean_stock(stock, policy)
    cases = [
        (rule.fires, _decision(rule.flag, rule.depth, rule.reason))
        for rule in build_rules(cleaned_stock, policy)
    ]
    return cleaned_stock.drop(*DECISION_COLUMNS).select(
        "*", inline(first_match(cases, _decision(OK, 0, "")))
    )


def decide_inventory(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Add the final ``inventory_flag``, ``markdown_pct`` and ``trigger_reason`` to every row."""
    return apply_cannibalization_guard(apply_rules(stock, policy), policy)


def apply_cannibalization_guard(
    decisions: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Cap deep markdowns from ``apply_rules`` that could cannibalize a sibling's sales.

    A sibling is a similarly priced, full-price item in the same store and subclass. Only deep
    markdowns are shuffled for the check, but ``decisions`` is scanned four times.
    """
    is_deep = col("markdown_pct") > policy.capped_depth
    adjusted_markdowns = cap_markdowns_with_siblings(
        decisions.filter(is_deep), get_full_price_rows(decisions), policy
    )
    return decisions.filter(~is_deep).unionByName(adjusted_markdowns)


def cap_markdowns_with_siblings(
    deep_markdowns: DataFrame, siblings: DataFrame, policy: InventoryPolicy
) -> DataFrame:
    """Cap each deep markdown that has a sibling within its price band."""
    flagged_markdowns = with_has_sibling(
        deep_markdowns, siblings, policy.sibling_tolerance
    )
    is_capped = col("has_sibling")
    adjusted_markdowns = flagged_markdowns.withColumns(
        {
            "markdown_pct": when(is_capped, policy.capped_depth).otherwise(
                col("markdown_pct")
            ),
            "trigger_reason": concat_ws(
                "", "trigger_reason", when(is_capped, CAPPED_SUFFIX)
            ),
        }
    )
    return adjusted_markdowns.drop("has_sibling")


def rule_name() -> Column:
    """Extract the rule name from ``trigger_reason`` by removing the capped suffix."""
    return replace("trigger_reason", lit(CAPPED_SUFFIX))
