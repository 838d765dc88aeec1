"""Refresh the published price list as till lines and stock updates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from shelfprice.inventory.updates import StockTable
from shelfprice.kvi.signals import (
    LINE_COUNTS,
    SIGNAL_KEY,
    TILL_COLUMNS,
    counts_to_rates,
    count_lines,
)
from shelfprice.policy import Policy
from shelfprice.pricing.recommend import (
    RECOMMENDATIONS_SCHEMA,
    STOCK_INPUTS,
    price_stock,
)
from shelfprice.session import run_concurrently
from shelfprice.sources import schemas
from shelfprice.streaming.job import StreamJob

PUBLISHED_PRICE_SCHEMA = {
    name: dtype
    for name, dtype in RECOMMENDATIONS_SCHEMA.items()
    if name not in ("calendar_date", "item_name")
}

# Pricing scans the stock five times, merging pending updates on each read. Above this many updates,
# the merged stock is materialized once in a scratch table for the duration of the batch.
SMALL_CHANGESET_THRESHOLD = 10_000

# Snapshot columns that the price list does not depend on.
_NON_PRICING_COLUMNS = (
    "item_name",
    *[name for name in schemas.STOCK_SCHEMA if name not in STOCK_INPUTS],
)


def arrivals(lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Union both streams into a single ``PriceRefresh`` input so they share a checkpoint."""
    return lines.select(struct(*TILL_COLUMNS).alias("line")).unionByName(
        updates.select(struct(*schemas.STOCK_UPDATES_SCHEMA).alias("update")),
        allowMissingColumns=True,
    )


class PriceRefresh(StreamJob):
    """Merge each batch into the stored stock and sales counts, then publish updated prices.

    All stock is repriced, since one update can rescale a cluster or change which items are siblings.
    The price list is published last and atomically, so an interruption leaves the previous one readable.
    """

    columns = ("line", "update")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snapshot: DataFrame,
        clusters: DataFrame,
        elasticities: DataFrame,
        policy: Policy = Policy(),
    ) -> None:
        super().__init__(spark, folder)
        self._snapshot = snapshot
        self._clusters = clusters
        self._elasticities = elasticities
        self._policy = policy
        self._stock = StockTable(spark, f"{folder}/stock")
        self._counts = self._table("counts", LINE_COUNTS)
        self._prices = self._table("prices", PUBLISHED_PRICE_SCHEMA)

    def process(self, batch: DataFrame, version: int) -> None:
        lines, updates = (
            batch.filter(isnotnull(n)).select(f"{n}.*") for n in self.columns
        )
        self._stock.seed(self._snapshot.drop(*_NON_PRICING_COLUMNS))
        run_concurrently(
            self._spark,
            lambda: self._stock.merge(updates, version - 1),
            lambda: self._counts.accumulate(
                version, count_lines(lines, self._clusters), SIGNAL_KEY
            ),
        )
        stock = schemas.among(self._stock.read(), STOCK_INPUTS).drop("item_name")
        signals = counts_to_rates(self._counts.read())
        inputs = stock, signals, self._clusters, self._elasticities, self._policy
        merge_on_read = self._stock.pending_changes() <= SMALL_CHANGESET_THRESHOLD
        priced = price_stock(*inputs, unique_keys=True, stored=merge_on_read, wanted=())
        self._prices.replace(version, priced)

    def result(self) -> DataFrame:
        return self._prices.read()
