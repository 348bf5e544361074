"""Feature scaling for counts and amounts of very different magnitudes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, greatest, lit, log1p, stddev_pop, struct

_MIN_STDDEV = 1e-9


def standardised_logs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Apply ``ln(1 + max(x, 0))`` to each column and standardise to mean 0 and variance 1.

    The log transform keeps a few very active accounts from dominating the scale. Constant columns
    become 0.
    """
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in columns
    ]
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    return [
        (col - mean) / stddev if (stddev or 0) > _MIN_STDDEV else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
