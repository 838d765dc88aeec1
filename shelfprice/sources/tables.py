"""Readers for the source tables in a data folder, each stored as a Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfprice.sources import schemas


@dataclass(frozen=True)
class Tables:
    """Lazy access to ``<folder>/<table>.parquet`` with the declared schemas.

    If ``streaming`` is set, each table is read as a file stream.
    """

    spark: SparkSession
    folder: str
    streaming: bool = False

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: schemas.Columns) -> DataFrame:
        if self.streaming:
            # File streams require a directory or a glob. This glob also matches a single file.
            pattern = f"{self.folder}/{{{table}}}.parquet"
            return self.spark.readStream.schema(schemas.to_ddl(schema)).parquet(pattern)
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path(table))

    @property
    def stock(self) -> DataFrame:
        """End-of-day stock snapshot for the day before pricing."""
        return self._read("stock_snapshot", schemas.STOCK_SCHEMA)

    @property
    def stock_updates(self) -> DataFrame:
        """Full-row change records since the stock snapshot."""
        return self._read("stock_updates", schemas.STOCK_UPDATES_SCHEMA)

    @property
    def stock_history(self) -> DataFrame:
        """Weekly stock counts with shelf prices."""
        return self._read("stock_history", schemas.STOCK_HISTORY_SCHEMA)

    @property
    def till(self) -> DataFrame:
        """Transaction log with one row per scanned item."""
        return self._read("till_lines", schemas.TILL_LINES_SCHEMA)

    @property
    def elasticity_feed(self) -> DataFrame:
        """Raw price elasticities from an external vendor."""
        return self._read("elasticity_feed", schemas.ELASTICITY_FEED_SCHEMA)

    @property
    def clusters(self) -> DataFrame:
        """Saved store cluster assignments."""
        return self._read("saved_clusters", schemas.CLUSTERS_SCHEMA)

    @property
    def catalog(self) -> DataFrame:
        """One row per product, stocked or not."""
        return self._read("product_catalog", schemas.CATALOG_SCHEMA)

    @property
    def competitor_prices(self) -> DataFrame:
        """Competitor price observations."""
        return self._read("competitor_prices", schemas.COMPETITOR_PRICES_SCHEMA)

    @property
    def competitor_weights(self) -> DataFrame:
        """Competitor sensitivity weights by division and region."""
        return self._read("competitor_weights", schemas.COMPETITOR_WEIGHTS_SCHEMA)

    @property
    def overrides(self) -> DataFrame:
        """Manual price overrides entered by managers."""
        return self._read("price_overrides", schemas.PRICE_OVERRIDES_SCHEMA)

    @property
    def store_profiles(self) -> DataFrame:
        """Local demographics and pricing trial group for each store."""
        return self._read("store_profiles", schemas.STORE_PROFILES_SCHEMA)

    @property
    def online_signals(self) -> DataFrame:
        """Search, click and review metrics from the online store."""
        return self._read("online_signals", schemas.ONLINE_SIGNALS_SCHEMA)

    @property
    def recall_survey(self) -> DataFrame:
        """Price recall responses from customer exit surveys."""
        return self._read("price_recall_survey", schemas.RECALL_SURVEY_SCHEMA)

    @property
    def role_labels(self) -> DataFrame:
        """Item role labels assigned by category managers."""
        return self._read("item_role_labels", schemas.ROLE_LABELS_SCHEMA)
