"""Readers and writers: CSV and Parquet files, versioned tables and databases."""
