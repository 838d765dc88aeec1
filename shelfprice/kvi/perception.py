"""Price perception models used to cross-check the KVI scores and the legacy KVI list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    expm1,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from shelfprice.competitors.prices import observations
from shelfprice.functions.flags import is_discounted, is_listed, is_sale
from shelfprice.functions.logic import all_not_null, total
from shelfprice.functions.numbers import safe_log1p, parse_double, or_zero
from shelfprice.kvi.shoppers import (
    aggregate_online_signals,
    compute_repeat_purchases,
    compute_shopping_habits,
)
from shelfprice.operators.crossfit import predict_out_of_fold
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.scaling import standardize
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster
from shelfprice.workspace import materialize

# The features that raise (+1) or lower (-1) each role's score.
ROLE_TRAITS = {
    "destination": {"price": 1, "research": 1, "dominance": 1},
    "everyday": {"repeat": 1, "frequency": 1},
    "impulse": {"price": -1, "research": -1, "dominance": -1, "repeat": -1},
}

# Component weights of the recognition index.
RECOGNITION_WEIGHTS = {
    "exposure": 0.35,
    "recall": 0.30,
    "comparison": 0.20,
    "steadiness": 0.15,
}

# Pseudocount added to denominators to shrink small-sample rates towards 0.
SMOOTHING_COUNT = 5

# Coefficient of variation at which paid prices are too volatile for shoppers to remember.
ERRATIC_PRICE_SPREAD = 0.25


def _aggregate_item_sales(sales: DataFrame, *keys: str) -> DataFrame:
    unit_price = col("total_net_spend_amt") / col("quantity")
    return sales.groupBy(*keys).agg(
        count("*").alias("sales"),
        avg(is_discounted().cast("int")).alias("discount_rate"),
        avg(unit_price).alias("paid_price"),
        stddev_pop(unit_price).alias("price_deviation"),
    )


def _repeat_share() -> Column:
    return col("repeat_buyers") / (col("buyers") + SMOOTHING_COUNT)


def predict_list_membership(
    stock: DataFrame, transactions: DataFrame, signals: DataFrame
) -> DataFrame:
    """Predict each stocked item's out-of-fold probability of being on the legacy KVI list."""
    metric_cols = (
        "avg_daily_sales_365",
        "avg_daily_sales_13wk",
        "unique_customer",
        "lasted_price",
    )
    stock_metrics = (
        stock.filter(all_not_null("item"))
        .groupBy("item")
        .agg(
            F.max(is_listed()).alias("listed"),
            count_distinct("location").alias("stores"),
            *[avg(parse_double(stock, name)).alias(name) for name in metric_cols],
        )
    )
    sales_metrics = _aggregate_item_sales(
        transactions.filter(is_sale()), "tpnd"
    ).withColumnRenamed("tpnd", "item")
    items = stock_metrics.join(sales_metrics, "item", "left").join(
        aggregate_online_signals(signals), "item", "left"
    )
    log_cols = (
        *metric_cols,
        "stores",
        "sales",
        "impressions",
        "click_throughs",
        "reviews",
    )
    features = {name: safe_log1p(name) for name in log_cols} | {
        "discount_rate": col("discount_rate"),
        "search_prominence": F.pow("mean_search_rank", -0.5),
    }
    return predict_out_of_fold(
        items, ["item"], features, "listed", "item", "kvi_probability", penalty=0.01
    )


def item_roles(
    transactions: DataFrame, catalog: DataFrame, signals: DataFrame
) -> DataFrame:
    """Assign each catalog item its highest-scoring role, using feature z-scores over sold items.

    Destination items are expensive, researched online and account for most of their baskets'
    spend. Everyday items have high purchase frequency and repeat rates. Impulse items are cheap
    add-ons that are rarely researched or repurchased. An item without sales falls back to its
    subclass's mean scores, as recorded in ``role_basis``, or to a null role if the subclass has
    no sales.
    """
    sales_metrics = compute_shopping_habits(transactions).join(
        _aggregate_item_sales(transactions.filter(is_sale()), "tpnd"), "tpnd"
    )
    features = {
        "price": log("paid_price"),
        "research": safe_log1p(
            col("click_throughs") / (col("baskets") + SMOOTHING_COUNT)
        ),
        "dominance": col("mean_spend_share"),
        "repeat": _repeat_share(),
        "frequency": log("baskets"),
    }
    products = catalog.select("item", "subclass")
    item_features = (
        products.join(sales_metrics.withColumnRenamed("tpnd", "item"), "item")
        .join(aggregate_online_signals(signals), "item", "left")
        .withColumns(features)
        .select("item", "subclass", "baskets", "paid_price", *features)
    )
    role_scores = {
        f"{role}_score": total(
            sign * col(f"z_{feature}") for feature, sign in signs.items()
        )
        / len(signs)
        for role, signs in ROLE_TRAITS.items()
    }
    scored_items = standardize(
        materialize(item_features, "item-traits"), list(features)
    ).withColumns(role_scores)
    subclass_means = scored_items.groupBy("subclass").agg(
        *[avg(name).alias(f"peer_{name}") for name in role_scores]
    )
    best_role = greatest(
        *[
            struct(col(f"{role}_score").alias("fit"), lit(role).alias("role"))
            for role in ROLE_TRAITS
        ]
    )
    has_score = best_role["fit"].isNotNull()
    role_basis = (
        when(all_not_null("baskets"), "own_sales")
        .when(has_score, "subclass")
        .otherwise("none")
    )
    return (
        skew_safe_join(
            products.join(scored_items.drop("subclass"), "item", "left"),
            subclass_means,
            ["subclass"],
        )
        .withColumns({name: coalesce(name, f"peer_{name}") for name in role_scores})
        .select(
            "item",
            when(has_score, best_role["role"]).alias("role"),
            role_basis.alias("role_basis"),
            *role_scores,
            or_zero("baskets").alias("baskets"),
            "paid_price",
            expm1("research").alias("clicks_per_basket"),
            col("repeat").alias("repeat_share"),
            col("dominance").alias("mean_spend_share"),
        )
    )


def score_price_recognition(
    transactions: DataFrame,
    clusters: DataFrame,
    signals: DataFrame,
    competitor_prices: DataFrame,
) -> DataFrame:
    """Compute a 0-100 price recognition index and its four components per item and cluster.

    Shoppers know a price better when the item sells often (exposure), is repurchased (recall),
    can be checked online or at competitors (comparison), and is priced consistently (steadiness).
    Each component ranges from 0 to 1, with counts normalized by the cluster maximum on a log scale.
    """
    keys = ["tpnd", CLUSTER_COLUMN]
    sales = with_cluster(transactions.filter(is_sale()), clusters)
    competitor_counts = (
        observations(competitor_prices)
        .groupBy("item")
        .agg(count_distinct("competitor").alias("rivals"))
    )
    comparison_signals = (
        aggregate_online_signals(signals)
        .join(competitor_counts, "item", "full")
        .withColumnRenamed("item", "tpnd")
    )
    volatility = col("price_deviation") / col("paid_price") / ERRATIC_PRICE_SPREAD
    confidence = col("sales") / (col("sales") + SMOOTHING_COUNT)
    item_metrics = materialize(
        _aggregate_item_sales(sales, *keys)
        .join(compute_repeat_purchases(sales, *keys), keys, "left")
        .join(comparison_signals, "tpnd", "left")
        .select(
            *keys,
            "sales",
            "click_throughs",
            "rivals",
            or_zero(_repeat_share()).alias("recall"),
            (greatest(1 - volatility, lit(0.0)) * confidence).alias("steadiness"),
        ),
        "recognition",
    )
    count_cols = ("sales", "click_throughs", "rivals")
    cluster_maxima = item_metrics.groupBy(CLUSTER_COLUMN).agg(
        *[F.max(name).alias(f"most_{name}") for name in count_cols]
    )
    exposure, click_score, competitor_score = (
        or_zero(try_divide(safe_log1p(name), safe_log1p(f"most_{name}")))
        for name in count_cols
    )
    index = 100 * total(
        weight * col(component) for component, weight in RECOGNITION_WEIGHTS.items()
    )
    return (
        skew_safe_join(item_metrics, cluster_maxima, [CLUSTER_COLUMN])
        .withColumns(
            {"exposure": exposure, "comparison": (click_score + competitor_score) / 2}
        )
        .select(*keys, "sales", *RECOGNITION_WEIGHTS, index.alias("recognition_index"))
    )
