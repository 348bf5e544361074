"""Read the jobs' input corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory.

    The jobs require ``documents (doc_id, text, source)``, ``labels (doc_id, quality)``,
    ``embeddings (vec_id, embedding)``, ``pages (page_id, url, html)`` and
    ``conversations (conv_id, turn, role, text)``. Extra columns are allowed.
    """
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
