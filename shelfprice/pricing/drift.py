"""Simulation of price drift when recommendations are accepted every day.

Bounds are relative to the current price, so small daily changes compound. Scores and inventory
rules do not depend on prices and are computed once. Only the cannibalization guard makes one price
depend on another, and the dependency is one-way because a sibling is never marked down. Therefore
only deep markdowns are joined to their siblings each day; other rows are simulated independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_repeat,
    coalesce,
    col,
    nullifzero,
    struct,
    transform,
    when,
)

from shelfprice.inventory.rules import cap_markdowns_with_siblings
from shelfprice.inventory.shelf import (
    SHELF_KEY,
    deduplicate_by_shelf_key,
    has_shelf_key,
)
from shelfprice.inventory.siblings import LADDER_KEY, get_full_price_rows
from shelfprice.policy import Policy
from shelfprice.pricing import recommend
from shelfprice.workspace import materialize

RUNS_PER_WEEK = 7
_BOUND_COLUMNS = ("price_lower_bound", "price_upper_bound")
_FIXED_COLUMNS = (
    "row_no",
    "item",
    *LADDER_KEY,
    "kvi_score",
    "kvi_tier",
    "elasticity_coeff",
    "unit_cost",
    "inventory_flag",
    "doh",
    "expected_doh",
)


def _apply_recommendations(df: DataFrame, policy: Policy) -> DataFrame:
    """Simulate one pricing run, updating ``current_price`` and appending it to ``path``."""
    priced_df = recommend.with_pricing_steps(df, policy.pricing)
    new_price = when(col("current_price") > 0, col("recommended_price")).otherwise(0.0)
    updated_df = priced_df.withColumns(
        {"current_price": new_price, "path": array_append("path", new_price)}
    )
    return updated_df.select(*df.columns)


def _simulate_deep_markdowns(
    markdowns_df: DataFrame, siblings_df: DataFrame, runs: int, policy: Policy
) -> DataFrame:
    """Simulate deep markdowns, re-evaluating the cap against each day's sibling prices."""
    markdowns_df = markdowns_df.withColumn("rule_depth", col("markdown_pct"))
    for run in range(runs):
        sibling_prices_df = siblings_df.withColumn("lasted_price", col("path")[run])
        sibling_prices_df = sibling_prices_df.filter("lasted_price != 0")
        cap_inputs = {
            "lasted_price": col("current_price"),
            "markdown_pct": col("rule_depth"),
        }
        markdowns_df = cap_markdowns_with_siblings(
            markdowns_df.withColumns(cap_inputs), sibling_prices_df, policy.inventory
        )
        if run == 0:
            markdowns_df = markdowns_df.withColumn(
                "first_reason", col("trigger_reason")
            )
        markdowns_df = materialize(
            _apply_recommendations(markdowns_df, policy), "markdown-paths"
        )
    return markdowns_df.withColumn("trigger_reason", col("first_reason"))


def price_drift(
    stock_df: DataFrame,
    signals_df: DataFrame,
    clusters_df: DataFrame,
    elasticities_df: DataFrame,
    runs: int = RUNS_PER_WEEK,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return each shelf row's ``prices`` per run and the first run outside its initial bounds.

    Each recommendation updates only the price of the stock row it was computed for; all other
    inputs are held constant. A price that reaches 0 stays at 0. The trigger reason and bounds come
    from the first run.
    """
    if runs < 1:
        raise ValueError("runs must be at least 1")
    decisions_df = materialize(
        recommend.apply_stock_rules(stock_df, policy), "ruled-stock"
    )
    first_run_df = recommend.price_rows(
        deduplicate_by_shelf_key(decisions_df),
        decisions_df,
        signals_df,
        clusters_df,
        elasticities_df,
        policy,
    )
    initial_cols = [
        array("current_price").alias("path"),
        struct(*_BOUND_COLUMNS).alias("bounds"),
    ]
    first_run_df = first_run_df.select(
        *_FIXED_COLUMNS,
        "markdown_pct",
        "trigger_reason",
        "current_price",
        *initial_cols,
    )
    first_run_df = materialize(first_run_df, "first-run")

    is_deep_markdown = col("markdown_pct") > policy.inventory.capped_depth
    independent_df = first_run_df.filter(~is_deep_markdown)
    for _ in range(runs):
        independent_df = _apply_recommendations(independent_df, policy)
    independent_df = materialize(independent_df, "price-paths")
    # Duplicate and negatively priced rows are not repriced, but remain siblings at their old price.
    price_history = coalesce("path", array_repeat("lasted_price", runs)).alias("path")
    siblings_df = get_full_price_rows(decisions_df).join(
        independent_df.select("row_no", "path"), "row_no", "left"
    )
    siblings_df = materialize(
        siblings_df.select(*LADDER_KEY, price_history), "sibling-paths"
    )
    deep_markdowns_df = _simulate_deep_markdowns(
        first_run_df.filter(is_deep_markdown), siblings_df, runs, policy
    )

    prices, (lower, upper) = F.slice("path", 2, runs), (
        col("bounds")[name] for name in _BOUND_COLUMNS
    )
    first_run_outside = array_position(
        transform(prices, lambda price: ~price.between(lower, upper)), True
    )
    return (
        independent_df.unionByName(deep_markdowns_df.select(*independent_df.columns))
        .filter(has_shelf_key())
        .select(
            *SHELF_KEY,
            "kvi_tier",
            "trigger_reason",
            col("path")[0].alias("current_price"),
            "bounds.*",
            prices.alias("prices"),
            (col("path")[runs] / col("path")[0]).alias("price_ratio"),
            nullifzero(first_run_outside.cast("int")).alias("first_run_outside"),
        )
    )
