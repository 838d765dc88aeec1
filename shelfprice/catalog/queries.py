"""Catalog reports that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from shelfprice.sources.tables import Tables
