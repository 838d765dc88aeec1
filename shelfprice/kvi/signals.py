"""Aggregate the transaction log into sales signals per item and store cluster."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from shelfprice.functions.flags import is_discounted, is_loyalty
from shelfprice.functions.logic import all_not_null
from shelfprice.sources.schemas import normalize_till
from shelfprice.stores.assignment import CLUSTER_COLUMN, with_cluster

TILL_COLUMNS = ("tpnd", "store_id", "transaction_uid", "discount_amt", "cc_flag")

SIGNAL_KEY = ["tpnd", CLUSTER_COLUMN]
LINE_COUNTS = {
    "tpnd": "string",
    CLUSTER_COLUMN: "bigint",
    "line_count": "bigint",
    "purchase_freq": "bigint",
    "discounted_lines": "bigint",
    "loyalty_lines": "bigint",
}


def count_lines(
    transactions: DataFrame, clusters: DataFrame, *period_cols: Column
) -> DataFrame:
    """Count lines per item, cluster and optional period. Counts are additive across batches."""
    return (
        with_cluster(transactions.filter(all_not_null("tpnd")), clusters)
        .groupBy(*period_cols, *SIGNAL_KEY)
        .agg(
            count("*").alias("line_count"),
            count("transaction_uid").alias("purchase_freq"),
            count_if(is_discounted()).alias("discounted_lines"),
            count_if(is_loyalty()).alias("loyalty_lines"),
        )
    )


def counts_to_rates(counts: DataFrame) -> DataFrame:
    """Convert discounted and loyalty line counts to shares of all lines."""
    rate_to_count_col = {
        "discount_rate": "discounted_lines",
        "loyalty_share": "loyalty_lines",
    }
    rates = {
        name: col(count_col) / col("line_count")
        for name, count_col in rate_to_count_col.items()
    }
    return counts.withColumns(rates).drop(*rate_to_count_col.values())


def sales_signals(
    transactions: DataFrame, clusters: DataFrame, *period_cols: Column
) -> DataFrame:
    """Compute purchase frequency, discount rate and loyalty share over all lines, including returns."""
    return counts_to_rates(
        count_lines(normalize_till(transactions, TILL_COLUMNS), clusters, *period_cols)
    )
