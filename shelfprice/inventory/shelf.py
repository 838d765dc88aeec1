"""The stock file's item-store key. It should be unique; deduplication keeps the first row."""

from pyspark.sql import Column, DataFrame

from shelfprice.functions.logic import all_not_null
from shelfprice.operators.ranking import first_per_key

SHELF_KEY = ["item", "location"]


def has_shelf_key() -> Column:
    """Check that both ``item`` and ``location`` are non-null."""
    return all_not_null(*SHELF_KEY)


def deduplicate_by_shelf_key(df: DataFrame) -> DataFrame:
    """Keep the first row per item and store, treating null as a regular key value."""
    return first_per_key(df, SHELF_KEY, "row_no")


def get_unique_shelf_rows(df: DataFrame) -> DataFrame:
    """Drop rows with null keys and keep the first row per item and store."""
    return deduplicate_by_shelf_key(df.filter(has_shelf_key()))
