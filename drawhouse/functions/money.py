"""Money is stored and summed as exact decimals, and cast to double only for presentation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

MONEY = "decimal(12,2)"


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, treating nulls as zero."""
    return coalesce(F.sum(amount), lit(0).cast(MONEY))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double, as charting tools expect."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
