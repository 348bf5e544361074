"""Fixed-size, mergeable sketches for approximate distinct counts without shuffling the values."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2**14 registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values, including empty strings, into a HyperLogLog sketch."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG_REGISTERS
    )
