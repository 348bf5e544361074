"""Outlier detection for accounts, such as bots, shared logins and faulty clients."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    concat,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    element_at,
    greatest,
    lit,
    sqrt,
    when,
)

from drawhouse.functions.calendar import DAY, time_bucket, utc_hour
from drawhouse.functions.money import total
from drawhouse.learning.scaling import standardised_logs
from drawhouse.model.star import Star
from drawhouse.model.warehouse import FACTS
from drawhouse.operators.numbering import number_rows
from drawhouse.operators.partitioning import spread
from drawhouse.sources.scratch import materialize

FEATURES = (
    "registrations",
    "logins",
    "bookings",
    "night_events",
    "total_bill",
    "active_days",
    "busiest_day",
    "websites",
)

_NIGHT_END_HOUR = 5
# Added to the covariance diagonal so that highly correlated features can't amplify tiny deviations.
_RIDGE = 0.05


def behaviour(star: Star) -> DataFrame:
    """Compute ``FEATURES`` for every account with any activity, registered or not."""
    counts = {fact: count_if(col("fact") == fact) for fact in FACTS}
    counts["night_events"] = count_if(utc_hour() < _NIGHT_END_HOUR)
    by_day = Window.partitionBy("customernumber").orderBy("day")
    group_keys = ("customernumber", "website", "day")
    daily_activity = (
        spread(star.activity().withColumn("day", time_bucket(DAY)), *group_keys)
        .groupBy(*group_keys)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.sum("amount").alias("amount"),
            F.count("*").alias("events"),
        )
        .withColumn("nth_day", dense_rank().over(by_day))
        .withColumn("events_that_day", F.sum("events").over(by_day.rangeBetween(0, 0)))
    )
    return daily_activity.groupBy("customernumber").agg(
        *(F.sum(name).alias(name) for name in counts),
        total("amount").alias("total_bill"),
        F.max("nth_day").alias("active_days"),
        F.max("events_that_day").alias("busiest_day"),
        count_distinct("website").alias("websites"),
    )


def score_account_outliers(star: Star) -> DataFrame:
    """Rank accounts by descending outlier score, with the top contributing feature as ``reason``.

    ``score`` is the Mahalanobis distance from the mean. It accounts for feature correlations, so a
    high login count is normal for a frequent player but anomalous for one who never buys.
    """
    accounts = materialize(behaviour(star))
    scaled_cols = [f"scaled_{name}" for name in FEATURES]
    df = accounts.withColumns(
        dict(zip(scaled_cols, standardised_logs(accounts, FEATURES)))
    )
    precision = np.linalg.inv(
        _covariance(df, scaled_cols) + _RIDGE * np.eye(len(scaled_cols))
    )

    contributions = [
        col(name)
        * sum(weight * col(other) for weight, other in zip(weights, scaled_cols))
        for name, weights in zip(scaled_cols, precision.tolist())
    ]
    distance = sqrt(
        greatest(aggregate("shares", lit(0.0), lambda a, b: a + b), lit(0.0))
    )
    top_idx = array_position("shares", array_max("shares")).cast("int")
    direction = when(element_at(array(*scaled_cols), top_idx) < 0, "low_").otherwise(
        "high_"
    )
    scored = df.withColumn("shares", array(*contributions)).select(
        "customernumber",
        distance.alias("score"),
        concat(direction, element_at(lit(list(FEATURES)), top_idx)).alias("reason"),
        *FEATURES,
    )
    return number_rows(
        scored, [desc("score"), "customernumber"], name="position", start=1
    )


def _covariance(df: DataFrame, centred_cols: list[str]) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(centred_cols)), 2))
    means = df.agg(
        *(avg(col(centred_cols[i]) * col(centred_cols[j])) for i, j in pairs)
    ).first()
    matrix = np.zeros((len(centred_cols), len(centred_cols)))
    for (i, j), mean in zip(pairs, means):
        matrix[i, j] = matrix[j, i] = mean or 0.0
    return matrix
