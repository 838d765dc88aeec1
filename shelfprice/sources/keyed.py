"""A merge-on-read table with one row per key, where each batch appends only its own rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfprice.operators.joins import broadcast_if_small, skew_safe_join
from shelfprice.operators.ranking import last_per_key
from shelfprice.sources.schemas import Columns
from shelfprice.sources.versioned import VersionedTable

_BASE, _CHANGES = "0", "1"
MAX_CHANGE_SETS = 16


class KeyedTable:
    """A table that keeps the last row per key by ``order``, breaking ties by the latest batch.

    Batches are appended as change sets and merged on read. Change sets are compacted every
    ``MAX_CHANGE_SETS`` batches. The base is rewritten only once they reach half its row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        keys: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        storage_schema = {**columns, "step": "bigint", "layer": "string"}
        self.versions = VersionedTable(spark, path, storage_schema, col("layer"))
        self._columns = list(columns)
        self._keys = list(keys)
        self._order = [*order, "step"]

    def _resolved(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._keys, *self._order)

    def _stamped(self, df: DataFrame, version: int, layer: str) -> DataFrame:
        return df.select(
            *self._columns, lit(version).alias("step"), lit(layer).alias("layer")
        )

    def _keys_of(self, df: DataFrame) -> DataFrame:
        return broadcast_if_small(df.select(*self._keys).distinct(), df.count())

    def reset(self, version: int, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self.versions.replace(version, self._stamped(df, version, _BASE), gathered=True)

    def upsert(self, version: int, batch_df: DataFrame) -> None:
        """Upsert a batch. Replaying it with the same version is a no-op."""
        table = self.versions
        changes_df = self._stamped(batch_df, version, _CHANGES)
        layers_to_compact = set()
        if table.pieces(_CHANGES) >= MAX_CHANGE_SETS:
            should_rewrite_base = (
                2 * table.read({_CHANGES}).count() >= table.read({_BASE}).count()
            )
            layers_to_compact = {_CHANGES, _BASE} if should_rewrite_base else {_CHANGES}
            changes_df = (
                table.read(layers_to_compact)
                .union(changes_df)
                .withColumn("layer", lit(min(layers_to_compact)))
            )
        table.replace(version, self._resolved(changes_df), layers_to_compact)

    def pending_changes(self) -> int:
        """Return the number of change rows that every scan of ``read`` has to merge."""
        return self.versions.read({_CHANGES}).count()

    def read(self) -> DataFrame:
        """Read the current snapshot. If few keys have changed, unchanged rows are not shuffled."""
        base_df = self.versions.read({_BASE})
        changes_df = self.versions.read({_CHANGES})
        changed_keys_df = self._keys_of(changes_df)
        matched_df, unchanged_df = (
            skew_safe_join(base_df, changed_keys_df, self._keys, how, nulls_match=True)
            for how in ("left_semi", "left_anti")
        )
        return unchanged_df.union(self._resolved(matched_df.union(changes_df))).select(
            *self._columns
        )

    def read_for(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Look up rows by the keys in ``df``, optionally as of just before version ``before``."""
        stored_df = self.versions.read(before=before)
        lookup_keys_df = self._keys_of(df)
        matched_df = skew_safe_join(
            stored_df, lookup_keys_df, self._keys, "left_semi", nulls_match=True
        )
        return self._resolved(matched_df).select(*self._columns)
