"""Validation metrics for KVI tiers: weekly KPIs and month-over-month tier migration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    to_date,
    trunc,
    try_divide,
)

from shelfprice.demand.elasticity import with_elasticity
from shelfprice.functions.flags import is_sale
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.weeks import week_start
from shelfprice.inventory.shelf import SHELF_KEY, get_unique_shelf_rows
from shelfprice.kvi import scoring
from shelfprice.kvi.signals import sales_signals
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join
from shelfprice.operators.scaling import compute_value_ranges
from shelfprice.policy import TIERS, ScoringPolicy
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster

UNSCORED = "Unscored"
_TIERS = (*TIERS, UNSCORED)


def compute_tier_kpis(
    scores: DataFrame,
    transactions: DataFrame,
    clusters: DataFrame,
    elasticities: DataFrame,
) -> DataFrame:
    """Compute volume, revenue, basket reach and elasticity per tier, week and cluster."""
    group_cols = ["week_start", CLUSTER_COLUMN]
    sales = with_cluster(transactions.filter(is_sale()), clusters).withColumnsRenamed(
        {"tpnd": "item", "store_id": "location"}
    )
    tiered_sales = skew_safe_join(
        sales, scores.select(*SHELF_KEY, "kvi_tier"), SHELF_KEY
    )
    measures = {
        "units": "quantity",
        "revenue": "total_net_spend_amt",
        "response": "quantity * elasticity_coeff",
    }
    # Pivot tiers into columns so one row per basket gives both per-tier and total basket counts.
    tier_aggs = {
        f"{name}_{i}": F.expr(f"sum(if(kvi_tier = '{tier}', {expr}, NULL))")
        for i, tier in enumerate(_TIERS)
        for name, expr in measures.items()
    }
    has_basket_id = all_not_null("transaction_uid")
    tier_structs = [
        struct(
            lit(tier).alias("kvi_tier"),
            *[F.sum(f"{name}_{i}").alias(name) for name in measures],
            count_if(has_basket_id & all_not_null(f"units_{i}")).alias("baskets"),
        )
        for i, tier in enumerate(_TIERS)
    ]
    revenue = col("revenue")
    return (
        with_elasticity(tiered_sales.fillna({"kvi_tier": UNSCORED}), elasticities)
        .groupBy(
            week_start("sold_at").alias("week_start"), CLUSTER_COLUMN, "transaction_uid"
        )
        .agg(*[expr.alias(name) for name, expr in tier_aggs.items()])
        .groupBy(*group_cols)
        .agg(
            count_if(has_basket_id).alias("all_baskets"),
            array(*tier_structs).alias("tiers"),
        )
        .select(*group_cols, "all_baskets", inline("tiers"))
        .filter(all_not_null("units"))
        .select(
            *group_cols,
            "kvi_tier",
            "units",
            revenue,
            (revenue / F.sum(revenue).over(Window.partitionBy(*group_cols))).alias(
                "revenue_share"
            ),
            try_divide("baskets", "all_baskets").alias("basket_reach"),
            (col("response") / col("units")).alias("mean_elasticity"),
        )
    )


def _monthly_sales_components(
    stock_signals: DataFrame,
    transactions: DataFrame,
    clusters: DataFrame,
    policy: ScoringPolicy,
) -> DataFrame:
    """Collect sales components into a date-sorted ``months`` array per stocked item and cluster."""
    month = trunc(to_date("sold_at"), "month").alias("month_start")
    signals = sales_signals(
        transactions.filter(all_not_null("sold_at")), clusters, month
    )
    months = (
        transactions.select(month).distinct().agg(collect_list("month_start")).scalar()
    )
    item_months = (
        stock_signals.select("item", CLUSTER_COLUMN)
        .distinct()
        .withColumn("months", months)
        .select("item", CLUSTER_COLUMN, explode("months").alias("month_start"))
    )
    monthly = scoring.with_sales_signals(item_months, signals, policy, ["month_start"])
    group_cols = [CLUSTER_COLUMN, "month_start"]
    components = [expr.alias(name) for name, expr in scoring.sales_components().items()]
    return (
        skew_safe_join(
            monthly,
            compute_value_ranges(monthly, group_cols, scoring.SALES_SIGNALS),
            group_cols,
        )
        .groupBy("item", CLUSTER_COLUMN)
        .agg(
            sort_array(collect_list(struct("month_start", *components))).alias("months")
        )
    )


def compute_tier_migration(
    stock: DataFrame,
    transactions: DataFrame,
    clusters: DataFrame,
    policy: ScoringPolicy = ScoringPolicy(),
) -> DataFrame:
    """Rescore stocked items on each month's sales and count month-over-month tier transitions.

    Only the sales components of a score vary by month, and they are the same for every store in a
    cluster. The monthly history is therefore collected per item and cluster, which avoids
    shuffling each stock row once per month.
    """
    stock_signals = scoring.with_stock_signals(stock, clusters, policy)
    ranges = compute_value_ranges(
        stock_signals, [CLUSTER_COLUMN], scoring.STOCK_SIGNALS
    )
    shelf_rows = skew_safe_join(
        get_unique_shelf_rows(stock_signals),
        broadcast_if_small(ranges, clusters.count() + 1),
        [CLUSTER_COLUMN],
    )
    scaled = shelf_rows.withColumns(scoring.stock_components(policy))
    history = _monthly_sales_components(stock_signals, transactions, clusters, policy)
    transitions = (
        skew_safe_join(scaled, history, ["item", CLUSTER_COLUMN], "inner")
        .select("*", posexplode("months").alias("position", "month"))
        .filter(col("position") > 0)
        .withColumn("earlier", get("months", col("position") - 1))
    )
    tier = scoring.tier_of(scoring.weighted_score(policy), policy)
    for tier_col, month_col in (("from_tier", "earlier"), ("to_tier", "month")):
        components = {name: col(month_col)[name] for name in scoring.sales_components()}
        transitions = transitions.withColumns(components).withColumn(tier_col, tier)
    return transitions.groupBy(
        "month.month_start", CLUSTER_COLUMN, "from_tier", "to_tier"
    ).agg(count("*").alias("shelf_rows"))
