"""Migration of website and product dimensions from an existing warehouse, preserving their ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from drawhouse.model.warehouse import TABLES, Warehouse
from drawhouse.plans.tables import add_names
from drawhouse.sources.scratch import Scratch


def merge_existing_dimension(
    warehouse: Warehouse, dimension: str, legacy_df: DataFrame, names: DataFrame
) -> DataFrame:
    """Import a dimension's legacy rows unchanged, then append any new ``names``.

    Returns the merged rows, each with its ``stored_id`` and a ``status``: ``kept``, ``new``, or
    ``unused`` for a legacy name that is not in ``names``. Takes effect on publish.
    """
    warehouse.create(TABLES[dimension])
    current_df = warehouse.table(dimension)
    warehouse.write(dimension, legacy_df.join(current_df, "name", "left_anti"))
    with Scratch(warehouse.spark) as scratch:
        add_names(warehouse, dimension, names, scratch)

    status = (
        when(col("stored_id").isNull(), "new")
        .when(col("in_use"), "kept")
        .otherwise("unused")
    )
    return (
        warehouse.table(dimension)
        .join(legacy_df.select("name", col("id").alias("stored_id")), "name", "left")
        .join(names.select("name", lit(True).alias("in_use")), "name", "left")
        .withColumns({"dimension": lit(dimension), "status": status})
        .drop("in_use")
    )
