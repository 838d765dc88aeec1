"""Persisted price lists: recommendation history by date, and price changes to publish to stores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfprice.inventory.shelf import SHELF_KEY
from shelfprice.pricing.recommend import RECOMMENDATIONS_SCHEMA, as_recommendations
from shelfprice.sources.keyed import KeyedTable
from shelfprice.sources.versioned import VersionedTable

PRICE_LIST_SCHEMA = {
    "item": "string",
    "location": "bigint",
    "recommended_price": "double",
}


class RecommendationHistory:
    """Recommendations partitioned by date. Each run is committed atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, RECOMMENDATIONS_SCHEMA, col("calendar_date")
        )

    def record(self, priced_df: DataFrame, run_date: date) -> None:
        """Overwrite the partition for ``run_date``, leaving other dates unchanged."""
        recommendations = as_recommendations(priced_df, run_date)
        self._table.replace(
            self._table.next_version(), recommendations, {str(run_date)}
        )

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read all dates, or a single date with partition pruning."""
        return self._table.read(None if run_date is None else {str(run_date)})


class PriceList:
    """Current store prices. Updates write only the changed rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, PRICE_LIST_SCHEMA, SHELF_KEY)

    def exists(self) -> bool:
        """Return whether a price list has ever been written to this path."""
        return self._table.versions.has(0)

    def read(self) -> DataFrame:
        """Return the current price for each item and store."""
        return self._table.read().filter("recommended_price IS NOT NULL")

    def reset(self, priced_df: DataFrame) -> None:
        """Overwrite the entire price list."""
        self._table.reset(self._table.versions.next_version(), priced_df)

    def changes_to(self, priced_df: DataFrame) -> DataFrame:
        """Return the prices added, removed or changed in ``priced_df`` relative to this list."""
        old_price = col("old_price")
        new_price = col("new_price")
        change_type = (
            when(old_price.isNull(), "added")
            .when(new_price.isNull(), "removed")
            .otherwise("changed")
        )
        new_prices_df = priced_df.select(
            *SHELF_KEY, col("recommended_price").alias("new_price")
        )
        return (
            self.read()
            .withColumnRenamed("recommended_price", "old_price")
            .join(new_prices_df, SHELF_KEY, "full")
            .filter(~old_price.eqNullSafe(new_price))
            .select(*SHELF_KEY, change_type.alias("change_type"), old_price, new_price)
        )

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert changes into the price list. This operation is idempotent."""
        prices_df = changes_df.selectExpr(*SHELF_KEY, "new_price AS recommended_price")
        self._table.upsert(self._table.versions.next_version(), prices_df)
