"""Shuffle partition sizing based on input size."""

from pyspark.sql import DataFrame

from drawhouse.operators.joins import shuffle_partitions

TASK_INPUT_SETTING = "spark.drawhouse.taskInputBytes"
DEFAULT_TASK_INPUT = 8 * 2**20

_UNKNOWN_SIZE = 2**63 - 1


def get_input_sizes(df: DataFrame) -> list[int]:
    """Return each source table's size in bytes from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by ``key`` for a high-cardinality aggregation with nearly one group per row.

    By default Spark runs a map-side partial aggregation, which barely reduces such data, and sizes
    tasks by compressed bytes, which expand twentyfold in a hash table. This scales the partition
    count with the input so that the amount of data per task stays constant.
    """
    spark = df.sparkSession
    sizes = get_input_sizes(df)
    if _UNKNOWN_SIZE in sizes:
        return df.repartition(shuffle_partitions(df), *key)
    bytes_per_task = int(spark.conf.get(TASK_INPUT_SETTING, str(DEFAULT_TASK_INPUT)))
    return df.repartition(
        max(spark.sparkContext.defaultParallelism, sum(sizes) // bytes_per_task), *key
    )
