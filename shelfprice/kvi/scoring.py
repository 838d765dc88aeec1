"""Scoring from 0 to 100 how much each item in each store shapes price perception.

Shoppers notice the price of an item that sells fast, to many people, often and without discounts.
Each of these four signals is scaled within the store's cluster, so an item can lead in one kind
of store and be background in another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shelfprice.functions.flags import is_listed
from shelfprice.functions.logic import first_match
from shelfprice.functions.numbers import clip, parse_double, round_score
from shelfprice.inventory.shelf import deduplicate_by_shelf_key
from shelfprice.kvi.signals import SIGNAL_KEY, sales_signals
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join
from shelfprice.operators.scaling import min_max_scale, compute_value_ranges
from shelfprice.policy import SUPER_KVI, ScoringPolicy
from shelfprice.sources import schemas
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster

STOCK_COLUMNS = (
    "item",
    "location",
    "avg_daily_sales_365",
    "avg_daily_sales_13wk",
    "unique_customer",
    "top300_kvi",
    "doh",
    "avail_stock_volume",
)
STOCK_SIGNALS = ("velocity_combined", "unique_customers")
SALES_SIGNALS = ("purchase_freq", "discount_rate")
COMPONENTS = (
    "velocity_score",
    "customer_breadth_score",
    "purchase_frequency_score",
    "discount_inv_score",
    "existing_kvi_bonus",
)

# The published table. Names, price and hierarchy appear only if the stock file has them.
SCORE_COLUMNS = (
    "row_no",
    "item",
    "item_name",
    "location",
    CLUSTER_COLUMN,
    "kvi_score",
    "kvi_tier",
    *STOCK_SIGNALS,
    "doh",
    "avail_stock",
    "lasted_price",
    "division_name",
    "department_name",
    "section_name",
)

# The days of stock that the score table shows where the figure is unusable.
UNKNOWN_COVER_DAYS = 999


def combined_velocity(recent: Column, yearly: Column, policy: ScoringPolicy) -> Column:
    """Units a day, leaning on the recent average."""
    return policy.recent_velocity_share * recent + policy.yearly_velocity_share * yearly


def with_stock_signals(
    stock: DataFrame, clusters: DataFrame, policy: ScoringPolicy
) -> DataFrame:
    """Add the cluster, the sales velocity and the number of buyers."""
    recent, yearly = (
        parse_double(stock, f"avg_daily_sales_{span}", 0) for span in ("13wk", "365")
    )
    return with_cluster(stock, clusters, "location").withColumns(
        {
            "velocity_combined": combined_velocity(recent, yearly, policy),
            "unique_customers": parse_double(stock, "unique_customer", 0),
        }
    )


def with_sales_signals(
    rows: DataFrame,
    signals: DataFrame,
    policy: ScoringPolicy,
    periods: Sequence[str] = (),
    beside: DataFrame | None = None,
) -> DataFrame:
    """Add the item's frequency and discount rate in the cluster, or the defaults if unsold.

    ``beside`` has further columns by ``tpnd`` and cluster. Taking them in the same join keeps a hot
    item splittable, which two joins that share a shuffle would not.
    """
    table = signals.select(*SIGNAL_KEY, *periods, *SALES_SIGNALS)
    if beside is not None:
        table = table.join(beside, SIGNAL_KEY, "full")
    table = table.withColumnRenamed("tpnd", "item")
    unsold = {"purchase_freq": 0, "discount_rate": policy.unsold_discount_rate}
    return skew_safe_join(rows, table, ["item", CLUSTER_COLUMN, *periods]).fillna(
        unsold
    )


def stock_components(policy: ScoringPolicy) -> dict[str, Column]:
    """The parts of the score that come from the stock file, given the cluster's ranges."""
    return {
        "velocity_score": min_max_scale("velocity_combined"),
        "customer_breadth_score": min_max_scale("unique_customers"),
        "existing_kvi_bonus": when(is_listed(), policy.listed_bonus).otherwise(0.0),
    }


def sales_components() -> dict[str, Column]:
    """The parts of the score that come from the transaction log, given the cluster's ranges."""
    return {
        "purchase_frequency_score": min_max_scale("purchase_freq"),
        "discount_inv_score": 1 - min_max_scale("discount_rate"),
    }


def weighted_score(policy: ScoringPolicy) -> Column:
    """The rounded score of a row that has all components."""
    share = (
        policy.velocity_weight * col("velocity_score")
        + policy.breadth_weight * col("customer_breadth_score")
        + policy.frequency_weight * col("purchase_frequency_score")
        + policy.full_price_weight * col("discount_inv_score")
    )
    return round_score(
        clip(share * 100 + col("existing_kvi_bonus"), lit(0.0), lit(100.0))
    )


def tier_of(score: Column, policy: ScoringPolicy = ScoringPolicy()) -> Column:
    """The tier of a score. A score on an edge belongs to the lower tier."""
    return first_match(
        [(score <= top, tier) for tier, top in policy.tier_ceilings], SUPER_KVI
    )


def with_score(components: DataFrame, policy: ScoringPolicy) -> DataFrame:
    """Add ``kvi_score`` and ``kvi_tier`` to rows that have all components."""
    scored = components.withColumn("kvi_score", weighted_score(policy))
    return scored.withColumn("kvi_tier", tier_of(col("kvi_score"), policy))


class Scorer:
    """Scores rows of a stock table against the range of each signal in their cluster.

    The ranges come from all of ``stock``, repeated and unpriced rows included. There is one row
    of them per cluster, so their number is bounded by the stores in the grouping.
    """

    def __init__(
        self,
        stock: DataFrame,
        signals: DataFrame,
        clusters: DataFrame,
        policy: ScoringPolicy = ScoringPolicy(),
    ) -> None:
        self._signals = signals
        self._clusters = clusters
        self._policy = policy
        # Two rows of extremes for each item and cluster give the same ranges as all stock rows.
        ends = [
            struct(*[end(name).alias(name) for name in STOCK_SIGNALS])
            for end in (F.min, F.max)
        ]
        extremes = (
            with_stock_signals(stock, clusters, policy)
            .groupBy("item", CLUSTER_COLUMN)
            .agg(array(*ends).alias("ends"))
        )
        extremes = with_sales_signals(extremes, signals, policy).select(
            "*", inline("ends")
        )
        ranges = compute_value_ranges(
            extremes, [CLUSTER_COLUMN], STOCK_SIGNALS + SALES_SIGNALS
        )
        self._ranges = broadcast_if_small(ranges, clusters.count() + 1)

    def score(self, rows: DataFrame, beside: DataFrame | None = None) -> DataFrame:
        """Add the cluster, the signals, their scaled components, ``kvi_score`` and ``kvi_tier``."""
        rows = with_stock_signals(rows, self._clusters, self._policy)
        rows = with_sales_signals(rows, self._signals, self._policy, beside=beside)
        components = (
            skew_safe_join(rows, self._ranges, [CLUSTER_COLUMN])
            .withColumns(stock_components(self._policy) | sales_components())
            .drop(*[name for name in self._ranges.columns if name != CLUSTER_COLUMN])
        )
        return with_score(components, self._policy)


def score_stock(
    stock: DataFrame,
    till: DataFrame,
    clusters: DataFrame,
    policy: ScoringPolicy = ScoringPolicy(),
) -> DataFrame:
    """The first stock row of each item and store, with all its columns and its score."""
    return Scorer(stock, sales_signals(till, clusters), clusters, policy).score(
        deduplicate_by_shelf_key(stock)
    )


def score_items(
    stock: DataFrame,
    till: DataFrame,
    clusters: DataFrame,
    policy: ScoringPolicy = ScoringPolicy(),
) -> DataFrame:
    """The score table: one row per item and store."""
    stock = schemas.normalize_stock(stock, STOCK_COLUMNS)
    figures = {
        "doh": parse_double(stock, "doh", UNKNOWN_COVER_DAYS),
        "avail_stock": parse_double(stock, "avail_stock_volume", 0),
    }
    if "lasted_price" in stock.columns:
        figures["lasted_price"] = parse_double(stock, "lasted_price")
    scored = score_stock(stock.withColumns(figures), till, clusters, policy)
    return schemas.among(scored, SCORE_COLUMNS)
