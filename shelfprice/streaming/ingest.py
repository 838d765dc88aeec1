"""Ingest till lines exactly once and quarantine invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, to_date, xxhash64

from shelfprice.functions.logic import first_match
from shelfprice.functions.numbers import nan_to_null
from shelfprice.operators.spreading import task_count
from shelfprice.session import run_concurrently
from shelfprice.sources.schemas import TILL_LINES_SCHEMA
from shelfprice.sources.versioned import VersionedTable
from shelfprice.streaming.job import StreamJob

ACCEPTED = "accepted"
LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def _deduplicate_new_lines(
    incoming: DataFrame, existing: DataFrame, row_count: int
) -> DataFrame:
    """Return distinct incoming lines not in ``existing``. ``row_count`` is the total of both inputs.

    A single shuffle range-partitions the lines by day and hash. This co-locates duplicates, spreads
    high-volume days across tasks, and limits the number of date partitions each task writes.
    """
    partition_cols = {
        "_day": to_date("received_at"),
        "_hash": xxhash64(*TILL_LINES_SCHEMA),
    }
    return (
        incoming.withColumn("_seen", lit(False))
        .unionByName(existing.withColumn("_seen", lit(True)))
        .withColumns(partition_cols)
        .repartitionByRange(task_count(incoming, row_count), *partition_cols)
        .groupBy(*partition_cols, *incoming.columns)
        .agg(F.max("_seen").alias("_seen"))
        .filter("NOT _seen")
        .select(*incoming.columns)
    )


class TillIngest(StreamJob):
    """Append new lines to ``accepted`` or ``quarantine``, dropping duplicates.

    A redelivered line keeps its original ``received_at``, however late it arrives. Deduplication
    therefore reads only the batch's date partitions, filtered to the batch's time range.
    """

    columns = tuple(TILL_LINES_SCHEMA)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = TILL_LINES_SCHEMA | {"status": "string"}
        received_date = to_date("received_at")
        self.accepted = self._table("accepted", schema, received_date)
        self.quarantine = self._table("quarantine", schema, received_date)

    def process(self, batch: DataFrame, version: int) -> None:
        null_checks = {
            "no_item": col("tpnd"),
            "no_store": col("store_id"),
            "no_time": col("sold_at"),
            "no_amount": nan_to_null("total_net_spend_amt"),
        }
        status = first_match(
            [(value.isNull(), reason) for reason, value in null_checks.items()],
            ACCEPTED,
        )
        lines = batch.withColumn("status", status)
        is_valid = col("status") == ACCEPTED
        # Collect the timestamps as strings to avoid time zone conversion of local times.
        valid_count, invalid_count, dates, *time_range = lines.selectExpr(
            f"count_if(status = '{ACCEPTED}')",
            f"count_if(status != '{ACCEPTED}')",
            "collect_set(string(date(received_at)))",
            "string(min(received_at))",
            "string(max(received_at))",
        ).first()
        in_time_range = col("received_at").between(
            *[lit(ts).cast("timestamp_ntz") for ts in time_range]
        )

        def append_new_lines(
            table: VersionedTable, incoming: DataFrame, count: int
        ) -> None:
            existing = table.read(set(dates)).filter(in_time_range)
            table.append(
                version,
                _deduplicate_new_lines(incoming, existing, count + existing.count()),
                gathered=True,
            )

        run_concurrently(
            self._spark,
            lambda: append_new_lines(
                self.accepted, lines.filter(is_valid), valid_count
            ),
            lambda: append_new_lines(
                self.quarantine, lines.filter(~is_valid), invalid_count
            ),
        )

    def result(self) -> DataFrame:
        """Return total and late-arriving line counts by received date and status."""
        is_late = col("received_at") > col("sold_at") + expr(LATE_ARRIVAL_THRESHOLD)
        return (
            self.accepted.read()
            .union(self.quarantine.read())
            .groupBy(to_date("received_at").alias("received_date"), "status")
            .agg(
                F.count("*").alias("line_count"), count_if(is_late).alias("late_lines")
            )
        )
