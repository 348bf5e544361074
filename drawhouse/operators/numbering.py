"""Gapless row numbers for tables of any size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from drawhouse.sources.scratch import Scratch


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str = "id",
    start: int = 0,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order_by``, from ``start``.

    A global ``row_number`` would sort everything in one task. This instead range-partitions the
    data, numbers the rows in each partition, and offsets them by the preceding partitions' sizes.
    The sorted rows are materialized first because Spark resamples range bounds on every evaluation.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
    )
    sorted_df = (scratch or Scratch(df.sparkSession)).keep(sorted_df)
    partitions = sorted(
        sorted_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )

    offsets = [0] * (partitions[-1][0] + 1 if partitions else 0)
    for partition_id, min_row_id, row_count in partitions:
        offsets[partition_id] = start - min_row_id
        start += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), col("_range"))
    return sorted_df.select((col("_place") + offset).alias(name), *df.columns)
