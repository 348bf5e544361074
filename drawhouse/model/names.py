"""Lookups between website or product names and the surrogate keys used in stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, lit, raise_error

from drawhouse.operators.joins import Lookup


class NameDimension:
    """A lookup on a dimension's ``name`` and ``id``, aliased as ``column`` and ``<column>_id``."""

    def __init__(self, column: str, dimension: DataFrame):
        self._name, self._id = column, f"{column}_id"
        self._lookup = Lookup(dimension.select("name", "id").toDF(self._name, self._id))

    @property
    def is_broadcast(self) -> bool:
        """Whether lookups use a broadcast join, which avoids shuffling the input."""
        return self._lookup.is_small

    def find_ids(self, df: DataFrame) -> DataFrame:
        """Add the id for each row's name, or null if the name is not in the dimension."""
        return self._lookup.join(df, [self._name], spread_by="timestamp", how="left")

    def require_ids(self, df: DataFrame) -> DataFrame:
        """Like ``find_ids``, but fail the job on an unknown name so that no fact rows are lost."""
        error = raise_error(
            concat(lit(f"the {self._name} dimension lacks "), self._name)
        )
        return self.find_ids(df).withColumn(self._id, coalesce(self._id, error))

    def add_names(self, df: DataFrame) -> DataFrame:
        """Add the name for each row's id."""
        return self._lookup.join(df, [self._id], spread_by="timestamp")
