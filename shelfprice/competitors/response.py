"""Compare our net selling prices and sales volumes with competitor prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, log, regr_sxy

from shelfprice.competitors.prices import MARKET, OFFER, observations, price_periods
from shelfprice.functions.flags import is_sale
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.weeks import week_start
from shelfprice.inventory.shelf import SHELF_KEY
from shelfprice.operators.joins import skew_safe_join
from shelfprice.operators.periods import join_periods
from shelfprice.workspace import materialize


def compute_price_index(
    scored: DataFrame, transactions: DataFrame, competitor_prices: DataFrame
) -> DataFrame:
    """Index our net prices to each competitor's at time of sale (base 100), by week and tier."""
    periods = materialize(price_periods(competitor_prices), "rival-prices")
    line_items = transactions.filter(is_sale()).withColumnsRenamed(
        {"tpnd": "item", "store_id": "location"}
    )
    sales = skew_safe_join(
        line_items, scored.select(*SHELF_KEY, "region", "kvi_tier"), SHELF_KEY, "inner"
    )
    sales = materialize(
        sales.groupBy(*MARKET, "kvi_tier", "sold_at").agg(
            count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("total_net_spend_amt").alias("paid"),
        ),
        "regional-sales",
    )
    week = week_start("sold_at").alias("week_start")
    return (
        join_periods(sales, periods, MARKET, "sold_at", sales.select(week).distinct())
        .groupBy(week, "competitor", "kvi_tier")
        .agg(
            F.sum("lines").alias("matched_lines"),
            F.sum("paid").alias("paid"),
            F.sum(col("quantity") * col("price")).alias("at_rival_prices"),
        )
        .withColumn("price_index", 100 * col("paid") / col("at_rival_prices"))
    )


def fit_sensitivities(
    transactions: DataFrame,
    competitor_prices: DataFrame,
    clusters: DataFrame,
    catalog: DataFrame,
    min_points: int = 10,
) -> DataFrame:
    """Estimate own-price and cross-price elasticities per competitor and division.

    Log weekly units are regressed on both log prices, with a fixed effect per (item, region).
    Groups in which the two prices are collinear are dropped.
    """
    weekly_sales = (
        transactions.filter(is_sale())
        .join(clusters.select("store_id", "region"), "store_id")
        .groupBy(
            col("tpnd").alias("item"), "region", week_start("sold_at").alias("week")
        )
        .agg(
            log(F.sum("quantity")).alias("units"),
            log(F.sum("total_net_spend_amt") / F.sum("quantity")).alias("own"),
        )
    )
    weekly_competitor_prices = (
        observations(competitor_prices)
        .distinct()
        .groupBy(*OFFER, week_start("observed_at").alias("week"))
        .agg(log(avg("price")).alias("rival"))
    )
    moment_columns = ["own_own", "own_rival", "rival_rival", "own_units", "rival_units"]
    moments = (
        weekly_sales.join(weekly_competitor_prices, [*MARKET, "week"])
        .groupBy(*OFFER)
        .agg(
            count("*").alias("points"),
            *[regr_sxy(*c.split("_")).alias(c) for c in moment_columns]
        )
    )
    own_own, own_rival, rival_rival, own_units, rival_units = map(col, moment_columns)
    determinant = own_own * rival_rival - own_rival * own_rival
    own_elasticity = (own_units * rival_rival - rival_units * own_rival) / determinant
    cross_elasticity = (rival_units * own_own - own_units * own_rival) / determinant
    return (
        moments.join(
            catalog.filter(all_not_null("division_name")).select(
                "item", "division_name"
            ),
            "item",
        )
        .groupBy("competitor", "division_name")
        .agg(*[F.sum(name).alias(name) for name in ("points", *moment_columns)])
        .filter((col("points") >= min_points) & (determinant > 1e-6))
        .withColumns(
            {"own_elasticity": own_elasticity, "cross_elasticity": cross_elasticity}
        )
        .drop(*moment_columns)
    )
