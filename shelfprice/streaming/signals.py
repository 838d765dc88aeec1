"""Streaming jobs that update sales signals and KVI scores as till lines arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfprice.functions.logic import all_not_null
from shelfprice.functions.weeks import explode_period_starts, week_start
from shelfprice.inventory.shelf import deduplicate_by_shelf_key
from shelfprice.kvi import scoring
from shelfprice.kvi.signals import (
    LINE_COUNTS,
    SIGNAL_KEY,
    TILL_COLUMNS,
    counts_to_rates,
    count_lines,
)
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join
from shelfprice.operators.scaling import compute_value_ranges
from shelfprice.policy import ScoringPolicy
from shelfprice.stores.assignment import CLUSTER_COLUMN
from shelfprice.streaming.job import StreamJob

SCORE_SCHEMA = {
    "row_no": "bigint",
    "item": "string",
    "location": "bigint",
    CLUSTER_COLUMN: "bigint",
    "kvi_score": "double",
    "kvi_tier": "string",
}


class RollingSignals(StreamJob):
    """Computes sales signals over sliding four-week windows that start every Wednesday."""

    columns = (*TILL_COLUMNS, "sold_at")

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        clusters: DataFrame,
        period_weeks: int = 4,
    ) -> None:
        super().__init__(spark, state_dir)
        self._clusters = clusters
        self._period_weeks = period_weeks
        counts_schema = {"period_start": "date"} | LINE_COUNTS
        self._counts = self._table("counts", counts_schema, col("period_start"))

    def process(self, batch_df: DataFrame, version: int) -> None:
        week = week_start("sold_at").alias("week")
        period_counts_df = (
            count_lines(batch_df.filter(all_not_null("sold_at")), self._clusters, week)
            .withColumn(
                "period_start", explode_period_starts("week", self._period_weeks)
            )
            .drop("week")
        )
        self._counts.accumulate(
            version, period_counts_df, ["period_start", *SIGNAL_KEY]
        )

    def result(self) -> DataFrame:
        return counts_to_rates(self._counts.read())


class KviRefresh(StreamJob):
    """Rescores a static stock table after each batch and logs the rows that changed tier.

    The stock table is read once, to compute the initial scores before any sales. The scores table
    retains the sales-independent components, and earlier lines are stored only as counts per item
    and cluster. Every row is rescored because a new minimum or maximum rescales its whole cluster.
    """

    columns = TILL_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        stock: DataFrame,
        clusters: DataFrame,
        policy: ScoringPolicy = ScoringPolicy(),
    ) -> None:
        super().__init__(spark, state_dir)
        self._stock = stock
        self._clusters = clusters
        self._policy = policy
        self._counts = self._table("counts", LINE_COUNTS)
        component_schema = dict.fromkeys(scoring.stock_components(policy), "double")
        self._scores = self._table(
            "scores", SCORE_SCHEMA | component_schema | {"previous_tier": "string"}
        )
        tier_change_schema = (
            {"batch": "bigint"} | SCORE_SCHEMA | {"previous_tier": "string"}
        )
        self.tier_changes = self._table("tier-changes", tier_change_schema)

    def _rescored(self, scores_df: DataFrame) -> DataFrame:
        signals_df = counts_to_rates(self._counts.read())
        policy = self._policy
        item_signals_df = scoring.with_sales_signals(
            scores_df["item", CLUSTER_COLUMN].distinct(), signals_df, policy
        )
        ranges_df = compute_value_ranges(
            item_signals_df, [CLUSTER_COLUMN], scoring.SALES_SIGNALS
        )
        ranges_df = broadcast_if_small(ranges_df, self._clusters.count() + 1)
        joined_df = skew_safe_join(
            scoring.with_sales_signals(scores_df, signals_df, policy),
            ranges_df,
            [CLUSTER_COLUMN],
        )
        updated_columns = scoring.sales_components() | {
            "previous_tier": col("kvi_tier")
        }
        return scoring.with_score(joined_df.withColumns(updated_columns), policy)

    def process(self, batch_df: DataFrame, version: int) -> None:
        if not self._scores.has(0):
            empty_signals_df = counts_to_rates(self._counts.read(before=0))
            scorer = scoring.Scorer(
                self._stock, empty_signals_df, self._clusters, self._policy
            )
            initial_scores_df = scorer.score(deduplicate_by_shelf_key(self._stock))
            self._scores.replace(
                0, initial_scores_df.withColumn("previous_tier", col("kvi_tier"))
            )
        self._counts.accumulate(
            version, count_lines(batch_df, self._clusters), SIGNAL_KEY
        )
        self._scores.replace(version, self._rescored(self._scores.read(before=version)))
        changes_df = self._scores.read().filter("kvi_tier <> previous_tier")
        self.tier_changes.append(version, changes_df.withColumn("batch", lit(version)))

    def result(self) -> DataFrame:
        return self._scores.read().select(*SCORE_SCHEMA)
