"""Streaming alerts on stock updates and competitor prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    struct,
    when,
)

from shelfprice.competitors import prices
from shelfprice.functions.flags import is_kvi
from shelfprice.functions.logic import all_not_null
from shelfprice.functions.numbers import is_positive
from shelfprice.inventory.rules import apply_rules
from shelfprice.inventory.shelf import SHELF_KEY, has_shelf_key, get_unique_shelf_rows
from shelfprice.inventory.updates import RECENCY
from shelfprice.operators.joins import broadcast_if_small, skew_safe_join
from shelfprice.operators.running import RunningAggregate, with_running_aggregates
from shelfprice.policy import OK, InventoryPolicy
from shelfprice.sources import schemas
from shelfprice.streaming.job import StreamJob

ABSENT = "absent"

# Each key's updates are split into blocks of this many IDs so separate tasks can scan them.
UPDATE_BLOCK_SIZE = 100_000

SHELF_STATES_SCHEMA = {
    "item": "string",
    "location": "bigint",
    "changed_at": "timestamp_ntz",
    "update_id": "bigint",
    "reason": "string",
}
ALERTS_SCHEMA = {
    "update_id": "bigint",
    "item": "string",
    "location": "bigint",
    "old_reason": "string",
    "new_reason": "string",
}
SHELF_PRICES_SCHEMA = {
    "item": "string",
    "region": "string",
    "lasted_price": "double",
    "stores": "bigint",
}
UNDERCUT_SCHEMA = {
    "competitor": "string",
    "item": "string",
    "region": "string",
    "observation_id": "bigint",
    "rival_price": "double",
    "dearer_stores": "bigint",
    "highest_price": "double",
}


class InventoryAlerts(StreamJob):
    """Emit an alert for each stock update that starts, changes or ends a hold or markdown.

    Updates must arrive in ``update_id`` order. An update applies only if it is newer than all
    previous updates for its key, which filters out stale and duplicate records.
    """

    columns = tuple(schemas.STOCK_UPDATES_SCHEMA)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshot: DataFrame,
        policy: InventoryPolicy = InventoryPolicy(),
    ) -> None:
        super().__init__(spark, folder)
        self._snapshot, self._policy = snapshot, policy
        self._states = self._keyed("states", SHELF_STATES_SCHEMA, SHELF_KEY, RECENCY)
        self._alerts = self._table("alerts", ALERTS_SCHEMA)

    def _with_reason(self, df: DataFrame) -> DataFrame:
        reason = (
            when(col("is_delete"), ABSENT)
            .when(col("inventory_flag") == OK, OK)
            .otherwise(col("trigger_reason"))
        )
        flagged = apply_rules(
            schemas.select_schema_columns(df, schemas.STOCK_UPDATES_SCHEMA),
            self._policy,
        )
        return flagged.withColumn("reason", reason).select(*SHELF_STATES_SCHEMA)

    def process(self, batch: DataFrame, version: int) -> None:
        if not self._states.versions.has(0):
            self._states.reset(
                0, self._with_reason(get_unique_shelf_rows(self._snapshot))
            )
        updates = self._with_reason(batch.filter(has_shelf_key()))
        state = struct(*RECENCY, "reason")
        stored_states = self._states.read_for(batch, before=version)
        running_states = with_running_aggregates(
            updates.distinct(),
            SHELF_KEY,
            ["update_id"],
            floor(col("update_id") / UPDATE_BLOCK_SIZE),
            {"in_batch": RunningAggregate(F.max, state)},
        )
        previous_state = greatest("stored", "in_batch")
        alerts = (
            skew_safe_join(
                running_states,
                stored_states.select(*SHELF_KEY, state.alias("stored")),
                SHELF_KEY,
            )
            .filter(previous_state.isNull() | (state > previous_state))
            .withColumn("old_reason", coalesce(previous_state["reason"], lit(ABSENT)))
            .withColumnRenamed("reason", "new_reason")
            .filter("old_reason <> new_reason")
        )
        self._alerts.append(version, alerts)
        self._states.upsert(version, updates)

    def result(self) -> DataFrame:
        return self._alerts.read()


class CompetitorUndercuts(StreamJob):
    """Track key value items that a competitor currently sells below our price in the same region.

    Our shelf prices are loaded from ``scored_stock`` once, on the job's first run in its folder.
    Each batch upserts a row per observed offer, with null ``dearer_stores`` if it is not an undercut.
    """

    columns = tuple(schemas.COMPETITOR_PRICES_SCHEMA)

    def __init__(
        self, spark: SparkSession, folder: str, scored_stock: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._scored = scored_stock
        self._ours = self._table("our-prices", SHELF_PRICES_SCHEMA)
        self._theirs = self._keyed(
            "rival-prices",
            schemas.COMPETITOR_PRICES_SCHEMA,
            prices.OFFER,
            prices.RECENCY,
        )
        self._undercuts = self._keyed("undercuts", UNDERCUT_SCHEMA, prices.OFFER)

    def process(self, batch: DataFrame, version: int) -> None:
        if not self._ours.has(0):
            kvis = self._scored.filter(
                is_kvi() & all_not_null("location") & is_positive("lasted_price")
            )
            price_points = kvis.groupBy(*prices.MARKET, "lasted_price").agg(
                count("*").alias("stores")
            )
            self._ours.replace(0, price_points)
        observations = prices.observations(batch)
        self._theirs.upsert(version, observations)
        markets = broadcast_if_small(
            observations.select(*prices.MARKET).distinct(), observations.count()
        )
        shelf_prices = self._ours.read().join(markets, list(prices.MARKET), "left_semi")
        is_undercut = col("lasted_price") > col("price")
        undercuts = (
            skew_safe_join(
                self._theirs.read_for(observations),
                shelf_prices,
                prices.MARKET,
                "inner",
            )
            .groupBy(*prices.OFFER, "observation_id", col("price").alias("rival_price"))
            .agg(
                F.sum(when(is_undercut, col("stores"))).alias("dearer_stores"),
                F.max("lasted_price").alias("highest_price"),
            )
        )
        self._undercuts.upsert(version, undercuts)

    def result(self) -> DataFrame:
        return self._undercuts.read().filter("dearer_stores > 0")
