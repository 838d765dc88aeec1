"""Fixed-size sketches for approximate aggregations over very large groups."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# The relative rank error of an approximate quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 1000

# 2^14 registers take at most about 8 kB and give a standard error of 0.8%.
_REGISTER_BITS = 14


def distinct_sketch(col_name: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column's distinct non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_agg(hashed, _REGISTER_BITS)
