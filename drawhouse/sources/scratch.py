"""Intermediate results materialized to shared storage so that they survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from drawhouse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Parquet v2 delta-encodes ids and timestamps, which makes them much smaller. Avoid it for tables
# that would compress to almost nothing: Spark chooses broadcast joins based on file size.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.conf.get("spark.master").split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors; only local mode has a default."""
    configured = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not runs_locally(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_folder = Folder(spark, f"file:{tempfile.gettempdir()}").new_temporary(
        "drawhouse"
    )
    spark.sparkContext.setCheckpointDir(temp_folder.uri)
    return spark.sparkContext.getCheckpointDir()


class Scratch:
    """A temporary folder for intermediate results.

    It is deleted when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self.spark = spark
        self._folder = Folder(spark, get_shared_folder(spark)).new_temporary(
            f"drawhouse-{label}"
        )
        self.uri = self._folder.uri

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame, compact: bool = False) -> DataFrame:
        """Materialize a DataFrame to Parquet and read it back, truncating its lineage."""
        path = f"{self.uri}/{uuid4().hex}"
        df.write.options(**COMPACT_PARQUET if compact else {}).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a scratch folder that lasts until the application ends."""
    return Scratch(df.sparkSession).keep(df)


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that lasts until the application ends, and return its URI."""
    return Scratch(spark, label).uri
