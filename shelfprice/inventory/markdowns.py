"""Reports on the markdowns triggered by the inventory rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from shelfprice.functions.logic import first_match, all_not_null
from shelfprice.functions.numbers import parse_double
from shelfprice.inventory.rules import (
    DECISION_COLUMNS,
    apply_rules,
    clean_stock,
    decide_inventory,
    rule_name,
    build_rules,
)
from shelfprice.inventory.shelf import get_unique_shelf_rows
from shelfprice.inventory.siblings import (
    LADDER_KEY,
    get_full_price_rows,
    with_has_sibling,
    with_sibling_details,
)
from shelfprice.policy import MARKDOWN, InventoryPolicy

# The range of depths that each markdown rule allows.
SCENARIOS = ("low", "standard", "high")
SCENARIO_DEPTHS = {
    "clearance": (0.20, 0.30, 0.40),
    "zero_sales_risk": (0.15, 0.20, 0.25),
    "perishable_overstock": (0.10, 0.15, 0.20),
    "seasonal_ramp_down": (0.05, 0.10, 0.15),
}

_LADDER_COLUMNS = ("row_no", "item", *LADDER_KEY, "lasted_price")


def count_rule_overlaps(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Count rows per store and combination of matching rules, ignoring priority.

    This exposes replenish signals overridden by a markdown. ``defaulted_rows`` counts rows whose
    actual or expected days on hand were missing or invalid.
    """
    is_defaulted = (
        parse_double(stock, "doh").isNull()
        | parse_double(stock, "expected_doh").isNull()
    )
    cleaned_stock = clean_stock(stock.withColumn("defaulted", is_defaulted), policy)
    rule_flags = [
        rule.fires.alias(rule.reason) for rule in build_rules(cleaned_stock, policy)
    ]
    return cleaned_stock.groupBy("location", *rule_flags).agg(
        count("*").alias("stock_rows"), count_if("defaulted").alias("defaulted_rows")
    )


def summarize_item_markdowns(decisions: DataFrame) -> DataFrame:
    """Summarize store counts, maximum depth and reasons for each item with a markdown."""
    is_markdown = col("inventory_flag") == MARKDOWN
    reasons = sorted(SCENARIO_DEPTHS)
    item_store_stats = (
        decisions.filter(all_not_null("item"))
        .groupBy("item", "location")
        .agg(
            count_if(is_markdown).alias("rows"),
            F.max("markdown_pct").alias("depth"),
            *[F.max(rule_name() == reason).alias(reason) for reason in reasons],
        )
    )
    return (
        item_store_stats.groupBy("item")
        .agg(
            F.sum("rows").alias("markdown_rows"),
            count_if(all_not_null("location") & (col("rows") > 0)).alias(
                "markdown_stores"
            ),
            count("location").alias("stocked_stores"),
            F.max("depth").alias("deepest_markdown"),
            concat_ws(",", *[when(F.max(reason), reason) for reason in reasons]).alias(
                "reasons"
            ),
        )
        .filter(col("markdown_rows") > 0)
    )


def build_price_ladders(stock: DataFrame) -> DataFrame:
    """Collect item and price arrays per store and subclass, sorted by ascending price.

    Each ladder is a single output row, so it must fit in one task's memory. This is for reporting
    only; the cannibalization guard does not use it.
    """
    price_entry = struct(
        parse_double(stock, "lasted_price", 0).alias("price"), "row_no", "item"
    )
    return (
        stock.filter(all_not_null(*LADDER_KEY))
        .groupBy(*LADDER_KEY)
        .agg(
            count("*").alias("rungs"),
            sort_array(collect_list(price_entry)).alias("ladder"),
        )
        .select(
            *LADDER_KEY,
            "rungs",
            col("ladder.item").alias("ladder_items"),
            col("ladder.price").alias("ladder_prices"),
        )
    )


def find_markdown_siblings(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Count each markdown's full-price siblings and find the closest in price."""
    decisions = apply_rules(stock, policy)
    markdowns = decisions.filter(col("inventory_flag") == MARKDOWN).select(
        *_LADDER_COLUMNS
    )
    sibling_details = with_sibling_details(
        markdowns, get_full_price_rows(decisions), policy.sibling_tolerance
    )
    return sibling_details.select(
        "row_no",
        "item",
        "location",
        col("lasted_price").alias("price"),
        "sibling_count",
        "nearest_item",
        "nearest_price",
    )


def find_locally_uncapped_markdowns(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Find deep markdowns uncapped only because their siblings are marked down in other stores."""
    uncapped = decide_inventory(stock, policy).filter(
        col("markdown_pct") > policy.capped_depth
    )
    siblings = get_full_price_rows(apply_rules(stock, policy), per_store=True)
    return (
        with_sibling_details(
            uncapped.select(*_LADDER_COLUMNS, *DECISION_COLUMNS),
            siblings,
            policy.sibling_tolerance,
        )
        .filter(col("sibling_count") > 0)
        .select(
            "row_no",
            "item",
            "location",
            "trigger_reason",
            "markdown_pct",
            col("sibling_count").alias("local_siblings"),
        )
    )


def compute_depth_scenarios(
    stock: DataFrame, policy: InventoryPolicy = InventoryPolicy()
) -> DataFrame:
    """Compute markdown cost per store and rule at the low, standard and high depths."""
    decisions = apply_rules(stock, policy)
    markdowns = get_unique_shelf_rows(decisions).filter(
        (col("inventory_flag") == MARKDOWN)
        & (col("lasted_price") > 0)
        & (col("avail_stock_volume") > 0)
    )
    reason = col("trigger_reason")
    scenario_depths = first_match(
        [
            (reason == name, lit(list(depths)))
            for name, depths in SCENARIO_DEPTHS.items()
        ],
        None,
    )
    scenarios = explode(map_from_arrays(lit(list(SCENARIOS)), scenario_depths))
    is_capped = col("has_sibling") & (col("depth") > policy.capped_depth)
    effective_depth = when(is_capped, policy.capped_depth).otherwise(col("depth"))
    stock_value = col("lasted_price") * col("avail_stock_volume")
    return (
        with_has_sibling(
            markdowns, get_full_price_rows(decisions), policy.sibling_tolerance
        )
        .select("*", scenarios.alias("scenario", "depth"))
        .groupBy("scenario", "location", reason.alias("rule_name"))
        .agg(
            count("*").alias("markdown_rows"),
            count_if(is_capped).alias("capped_rows"),
            F.sum(stock_value).alias("stock_value"),
            F.sum(stock_value * effective_depth).alias("markdown_cost"),
        )
    )
