"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor


def exact_median(
    df: DataFrame,
    key: Sequence[str],
    value_col: str,
    output_col: str,
    bin_width: int = 2**16,
) -> DataFrame:
    """Compute the exact median of the non-null integers in ``value_col`` for each key.

    Spark's ``median`` holds all of a group's distinct values in one task. This instead uses a
    histogram to find the bins containing the two middle ranks, and sorts only those bins' values.
    """
    counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*key, floor(col(value_col) / bin_width).alias("_bin"), value_col)
        .agg(count("*").alias("_rows"))
    )
    group_size = F.sum("_rows").over(Window.partitionBy(*key))
    contains_middle_rank = (col("_below") < col("_high")) & (
        col("_below") + col("_rows") >= col("_low")
    )

    bin_window = Window.partitionBy(*key).orderBy("_bin")
    median_bins = (
        counts.groupBy(*key, "_bin")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_below", F.sum("_rows").over(bin_window) - col("_rows"))
        .withColumns(
            {"_low": floor((group_size + 1) / 2), "_high": floor(group_size / 2) + 1}
        )
        .where(contains_middle_rank)
        .drop("_rows")
    )

    value_window = Window.partitionBy(*key, "_bin").orderBy(value_col)
    return (
        counts.join(median_bins, [*key, "_bin"])
        .withColumn(
            "_below", col("_below") + F.sum("_rows").over(value_window) - col("_rows")
        )
        .where(contains_middle_rank)
        .groupBy(*key)
        .agg(avg(value_col).alias(output_col))
    )
