"""Running aggregates over groups that are too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc, col, desc, lit


@dataclass(frozen=True)
class RunningAggregate:
    """An ``aggregate`` of ``value`` over the preceding rows, or the following rows if ``after``.

    The aggregate must be able to merge its own partial results: ``sum``, ``min`` or ``max``.
    """

    aggregate: Callable[[Column | str], Column]
    value: Column
    after: bool = False

    def frame(
        self, partition_by: Sequence[str], order_by: Sequence[str], *sort_prefix: Column
    ) -> WindowSpec:
        """Return a window over all rows before the current one in this aggregate's sort order."""
        direction = desc if self.after else asc
        window = Window.partitionBy(*partition_by).orderBy(
            *sort_prefix, *map(direction, order_by)
        )
        return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, excluding the current row. Empty frames yield null.

    ``bucket`` partitions each group and must be non-decreasing along ``order_by``, such as the date
    of a timestamp. Each bucket is scanned independently, seeded with one extra row holding the
    aggregate of the preceding buckets. Only a group's bucket totals are ever shuffled to a single
    task. ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    bucket_keys = [*keys, "_block"]
    bucketed_df = df.withColumns(
        {"_block": bucket} | {name: spec.value for name, spec in aggregates.items()}
    )
    bucket_totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        *[spec.aggregate(name).alias(name) for name, spec in aggregates.items()]
    )
    prefix_totals_df = bucket_totals_df.withColumns(
        {
            name: spec.aggregate(name).over(spec.frame(keys, ["_block"]))
            for name, spec in aggregates.items()
        }
    )
    running_exprs = {
        name: spec.aggregate(name).over(
            spec.frame(bucket_keys, order_by, desc("_carried"))
        )
        for name, spec in aggregates.items()
    }
    return (
        bucketed_df.withColumn("_carried", lit(False))
        .unionByName(
            prefix_totals_df.withColumn("_carried", lit(True)), allowMissingColumns=True
        )
        .withColumns(running_exprs)
        .filter(~col("_carried"))
        .drop("_block", "_carried")
    )
