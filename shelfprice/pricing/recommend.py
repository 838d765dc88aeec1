"""Bounded, explainable price recommendations for each item and store.

Three candidate prices reflect demand, margin and inventory pressure. The item's tier determines
their blend weights, and its score limits how far the result may deviate from the current price.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when

from shelfprice.demand.elasticity import with_elasticity
from shelfprice.functions.logic import first_match, total
from shelfprice.functions.numbers import clip, parse_double, round_money
from shelfprice.inventory.rules import (
    OPTIONAL_FLAGS,
    apply_rules,
    apply_cannibalization_guard,
)
from shelfprice.inventory.shelf import (
    SHELF_KEY,
    deduplicate_by_shelf_key,
    has_shelf_key,
)
from shelfprice.inventory.siblings import LADDER_KEY
from shelfprice.kvi.scoring import STOCK_COLUMNS, Scorer
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.ranking import first_per_key
from shelfprice.policy import (
    BACKGROUND,
    DEFAULT_ELASTICITY,
    HOLD,
    MARKDOWN,
    NO_CLUSTER,
    OK,
    BlendWeights,
    Policy,
    PricingPolicy,
)
from shelfprice.sources import schemas
from shelfprice.sources.files import STOCK_REQUIRED
from shelfprice.stores.assignment import CLUSTER_COLUMN
from shelfprice.workspace import materialize

RECOMMENDATIONS_SCHEMA = {
    "calendar_date": "string",
    "item": "string",
    "item_name": "string",
    "location": "bigint",
    CLUSTER_COLUMN: "bigint",
    "kvi_score": "double",
    "kvi_tier": "string",
    "current_price": "double",
    "recommended_price": "double",
    "price_lower_bound": "double",
    "price_upper_bound": "double",
    "trigger_reason": "string",
    "elasticity_coeff": "double",
    "inventory_flag": "string",
}
DECISION_FIGURES = ("markdown_pct", "doh", "expected_doh", "avail_stock_cost_value")
DECISION_COLUMNS = ("inventory_flag", "trigger_reason", *DECISION_FIGURES)

# Columns that pricing reads from a stock row, before and after inventory rules and scoring.
STOCK_INPUTS = ("row_no", "item_name", *STOCK_REQUIRED, *OPTIONAL_FLAGS)
PRICING_INPUTS = (
    *SHELF_KEY,
    "item_name",
    CLUSTER_COLUMN,
    "kvi_score",
    "kvi_tier",
    "lasted_price",
    *DECISION_COLUMNS,
)


def _candidates(policy: PricingPolicy) -> dict[str, Column]:
    price = col("current_price")
    flag = col("inventory_flag")
    markdown_pct = col("markdown_pct")
    # Cap the markdown by elasticity, since discounts are less effective on inelastic demand.
    discount = least(
        markdown_pct, F.abs("elasticity_coeff") * policy.cut_per_elasticity
    )
    is_marked_down = (flag == MARKDOWN) & (markdown_pct > 0)
    demand_factor = when(is_marked_down, 1 - discount).when(
        flag == HOLD, policy.hold_factor
    )
    max_doh = col("expected_doh") * policy.overstock_ratio
    is_overstocked = (max_doh > 0) & (col("doh") > max_doh)
    return {
        "demand_price": price * demand_factor.otherwise(1.0),
        "economics_price": greatest(price, col("unit_cost") * policy.margin_floor),
        "category_price": price
        * when(is_overstocked, policy.overstock_factor).otherwise(1.0),
    }


def _weights(policy: PricingPolicy) -> dict[str, Column]:
    tier_cases = [(col("kvi_tier") == tier, blend) for tier, blend in policy.blends]
    fallback = dict(policy.blends)[BACKGROUND]
    return {
        f"{name}_weight": first_match(
            [(condition, blend[i]) for condition, blend in tier_cases], fallback[i]
        )
        for i, name in enumerate(BlendWeights._fields)
    }


def _price_bounds(policy: PricingPolicy) -> dict[str, Column]:
    price = col("current_price")
    bound_scale = 1 - col("kvi_score") / 100
    return {
        "price_lower_bound": price * (1 - bound_scale * policy.max_cut),
        "price_upper_bound": price * (1 + bound_scale * policy.max_rise),
    }


def clamp_to_bounds(price: Column) -> Column:
    """Round the price to cents and clamp it to the row's bounds."""
    return clip(round_money(price), "price_lower_bound", "price_upper_bound")


def with_prices(
    df: DataFrame, elasticities: DataFrame, policy: PricingPolicy = PricingPolicy()
) -> DataFrame:
    """Price rows that have scores and inventory decisions, keeping all intermediate columns.

    Rows without a positive price are dropped. ``unit_cost`` is null unless the cost is positive.
    """
    return _compute_prices(with_elasticity(df, elasticities), policy)


def _compute_prices(df: DataFrame, policy: PricingPolicy) -> DataFrame:
    cost = parse_double(df, "avail_stock_cost_value")
    valid_df = df.withColumns(
        {
            "current_price": parse_double(df, "lasted_price"),
            "unit_cost": when(cost > 0, cost),
        }
    ).filter(col("current_price") > 0)
    return with_pricing_steps(valid_df, policy)


def with_pricing_steps(df: DataFrame, policy: PricingPolicy) -> DataFrame:
    """Add candidate, blended and recommended prices and bounds based on ``current_price``."""
    bounds = _price_bounds(policy)
    blended_price = total(
        col(f"{name}_weight") * col(f"{name}_price") for name in BlendWeights._fields
    )
    return (
        df.withColumns(_candidates(policy) | _weights(policy) | bounds)
        .withColumns(
            {"blended_price": blended_price}
            | {name: round_money(col(name)) for name in bounds}
        )
        .withColumn("recommended_price", clamp_to_bounds(col("blended_price")))
    )


def apply_stock_rules(stock: DataFrame, policy: Policy) -> DataFrame:
    """Normalize stock and apply row-level inventory rules, without the cannibalization guard."""
    return apply_rules(schemas.normalize_stock(stock, STOCK_REQUIRED), policy.inventory)


def price_rows(
    decisions: DataFrame,
    stock: DataFrame,
    signals: DataFrame,
    clusters: DataFrame,
    elasticities: DataFrame,
    policy: Policy,
) -> DataFrame:
    """Score the rows in ``decisions`` against the full ``stock`` table, then price them."""
    scorer = Scorer(stock, signals, clusters, policy.scoring)
    coefficients = elasticities.select(*schemas.ELASTICITIES_SCHEMA)
    scored_df = scorer.score(decisions.drop("elasticity_coeff"), coefficients)
    return _compute_prices(
        scored_df.fillna({"elasticity_coeff": DEFAULT_ELASTICITY}), policy.pricing
    )


def price_stock(
    stock: DataFrame,
    signals: DataFrame,
    clusters: DataFrame,
    elasticities: DataFrame,
    policy: Policy = Policy(),
    *,
    unique_keys: bool = False,
    stored: bool = False,
    wanted: Collection[str] | None = None,
) -> DataFrame:
    """Apply inventory rules, scoring and pricing to a stock table using cluster sales signals.

    The stock is read, parsed and evaluated against the rules once, and later stages reuse the result.
    Each stage adds columns to the same rows, so their outputs need no join. Duplicate and unpriced
    rows contribute to scaling and the cannibalization guard before being dropped. The remaining
    rows are shuffled once by item and cluster to join both signals and elasticities.

    Set ``unique_keys`` if the stock is unique by item and store, to skip deduplication. Set
    ``stored`` if it is cheap to rescan, to skip materialization. If ``wanted`` is given, only those
    columns and the ones required for pricing are kept.
    """
    stock = apply_stock_rules(stock, policy)
    if wanted is not None:
        stock = schemas.among(
            stock, ["row_no", *PRICING_INPUTS, *STOCK_COLUMNS, *LADDER_KEY, *wanted]
        )
    stock = stock if stored else materialize(stock, "ruled-stock")
    decisions = apply_cannibalization_guard(stock, policy.inventory)
    deduplicated_df = decisions if unique_keys else deduplicate_by_shelf_key(decisions)
    return price_rows(deduplicated_df, stock, signals, clusters, elasticities, policy)


def price_scores(
    scores: DataFrame,
    decisions: DataFrame,
    elasticities: DataFrame,
    policy: PricingPolicy = PricingPolicy(),
) -> DataFrame:
    """Price a score table using separately computed inventory decisions.

    The current price comes from the score table. Rows without a matching decision get no
    inventory adjustment. If a key has multiple decisions, the first is used.
    """
    order_by = ["row_no"] if "row_no" in decisions.columns else DECISION_COLUMNS
    unique_decisions_df = first_per_key(
        decisions.filter(has_shelf_key()), SHELF_KEY, *order_by
    )
    joined_df = skew_safe_join(
        scores.drop(*DECISION_COLUMNS),
        unique_decisions_df.select(*SHELF_KEY, *DECISION_COLUMNS),
        SHELF_KEY,
    )
    numeric_columns = {
        name: parse_double(joined_df, name, 0)
        for name in ("kvi_score", *DECISION_FIGURES)
    }
    defaults = {
        "inventory_flag": OK,
        "trigger_reason": "",
        "kvi_tier": BACKGROUND,
        CLUSTER_COLUMN: NO_CLUSTER,
    }
    return with_prices(
        joined_df.withColumns(numeric_columns).fillna(defaults), elasticities, policy
    )


def as_recommendations(
    priced_df: DataFrame, calendar_date: date | str, *extra_columns: str
) -> DataFrame:
    """Add ``calendar_date`` and select the published columns plus any ``extra_columns``."""
    if "item_name" not in priced_df.columns:
        priced_df = priced_df.withColumn("item_name", lit(""))
    dated_df = priced_df.withColumn("calendar_date", lit(str(calendar_date)))
    return dated_df.select(*RECOMMENDATIONS_SCHEMA, *extra_columns)


def preview(recommendations: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first ``num_rows`` recommendations in stock file order. Requires ``row_no``."""
    return recommendations.orderBy("row_no").limit(num_rows).drop("row_no")
