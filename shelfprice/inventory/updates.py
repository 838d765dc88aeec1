"""Merge stock updates, handling late arrivals, duplicates and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfprice.inventory.shelf import SHELF_KEY, has_shelf_key, get_unique_shelf_rows
from shelfprice.operators.ranking import last_per_key
from shelfprice.sources import schemas
from shelfprice.sources.keyed import KeyedTable

# Last-write-wins ordering. Both columns are null in snapshot rows, so any update supersedes them.
RECENCY = ["changed_at", "update_id"]


def _drop_tombstones(latest_records: DataFrame) -> DataFrame:
    is_deleted = col("is_delete").eqNullSafe(True)
    return latest_records.filter(~is_deleted).select(
        *schemas.STOCK_VALUES_SCHEMA, "update_id"
    )


def merge_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply all updates to the snapshot in a single pass, returning one row per item and store."""
    records = snapshot.withColumn("earliness", -col("row_no")).unionByName(
        updates, allowMissingColumns=True
    )
    return _drop_tombstones(
        last_per_key(records.filter(has_shelf_key()), SHELF_KEY, *RECENCY, "earliness")
    )


class StockTable:
    """A persistent stock table updated through batch upserts.

    Deleted keys are retained as tombstones so that an older, late-arriving update cannot
    restore them. Each batch writes only its own rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(
            spark, path, schemas.STOCK_UPDATES_SCHEMA, SHELF_KEY, RECENCY
        )

    def seed(self, snapshot: DataFrame) -> None:
        """Initialize the table from a snapshot, unless it is already initialized."""
        self._table.reset(
            0,
            schemas.select_schema_columns(
                get_unique_shelf_rows(snapshot), schemas.STOCK_UPDATES_SCHEMA
            ),
        )

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. Batch IDs start at 0."""
        self._table.upsert(batch_id + 1, updates.filter(has_shelf_key()))

    def pending_changes(self) -> int:
        """Return the number of updates that every scan of ``read`` must merge into the stock."""
        return self._table.pending_changes()

    def read(self) -> DataFrame:
        """Return the current stock, with the ``update_id`` that last changed each row."""
        return _drop_tombstones(self._table.read())
