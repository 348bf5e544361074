"""Churn prediction for recent buyers.

The model is trained on historical snapshots whose labels are known by the cut-off. Each snapshot
holds the recent buyers as of that date, their prior activity, and whether they bought again.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    log1p,
    when,
)

from drawhouse.functions.calendar import DAY, midnight_epoch, time_bucket
from drawhouse.model.star import Star
from drawhouse.sources.scratch import materialize

FEATURES = (
    "days_since_booking",
    "days_since_seen",
    "days_known",
    "visits_missed",
    "booking_days_lately",
    "booking_days_recently",
    "booking_days_ever",
    "login_days_lately",
    "login_days_recently",
    "login_days_ever",
)

_REGULARISATION = 1e-3

_log = logging.getLogger(__name__)


def churn_scores(
    star: Star, cut_off: date, horizon_days: int = 90, training_snapshots: int = 5
) -> DataFrame:
    """Score every customer with a booking in the ``horizon_days`` before the cut-off.

    ``score`` is the probability of no booking in the following ``horizon_days``, and uses only data
    from before the cut-off. ``churned`` is the observed label.

    The training set is all recent buyers on ``training_snapshots`` earlier dates, spaced half a
    horizon apart. If it has fewer than two classes, no classifier can be trained: every customer
    gets the training set's smoothed churn rate, and a warning is logged.
    """
    as_of = midnight_epoch(cut_off)
    horizon = horizon_days * DAY
    train_times = [
        as_of - horizon - n * (horizon_days // 2) * DAY
        for n in range(training_snapshots)
    ]
    buyers = materialize(
        build_snapshots(star, sorted({as_of, *train_times}), horizon_days)
    )
    train_df = buyers.where(col("as_of") < as_of)
    scoring_df = buyers.where(col("as_of") == as_of)

    n_rows, n_churned = train_df.agg(count("*"), count_if("churned")).first()
    if 0 < n_churned < n_rows:
        scored = train(train_df).transform(scoring_df)
    else:
        _log.warning(
            "%d of %d past buyers churned, so only a rate is learned", n_churned, n_rows
        )
        scored = scoring_df.withColumn("score", lit((n_churned + 1) / (n_rows + 2)))
    return scored.select("customernumber", "last_booking", "churned", "score")


def build_snapshots(
    star: Star, snapshot_times: Sequence[int], horizon_days: int
) -> DataFrame:
    """Build features and churn labels for recent buyers at each snapshot time (a UTC midnight)."""
    is_booking = col("fact") == "bookings"
    daily_activity = (
        star.activity("logins", "bookings", repeats=True)
        .groupBy("customernumber", time_bucket(DAY).alias("day"))
        .agg(
            F.max(when(is_booking, col("timestamp"))).alias("booking"),
            F.max(when(~is_booking, col("timestamp"))).alias("login"),
        )
        .repartition("customernumber")
        .withColumn("as_of", explode(lit(list(snapshot_times))))
        .withColumn("days_ago", (col("as_of") - greatest("booking", "login")) / DAY)
    )

    days_ago = col("days_ago")
    is_past = days_ago > 0
    in_label_window = (days_ago <= 0) & (days_ago > -horizon_days)
    windows = {
        "lately": days_ago <= horizon_days / 3,
        "recently": days_ago <= horizon_days,
        "ever": is_past,
    }
    snapshots = daily_activity.groupBy("customernumber", "as_of").agg(
        F.max(when(is_past, col("booking"))).alias("last_booking"),
        (count_if(in_label_window & isnotnull("booking")) == 0).alias("churned"),
        F.min(when(is_past, days_ago)).alias("days_since_seen"),
        F.max(when(is_past, days_ago)).alias("days_known"),
        *(
            count_if(is_past & in_window & isnotnull(event)).alias(
                f"{event}_days_{window}"
            )
            for event in ("booking", "login")
            for window, in_window in windows.items()
        ),
    )

    active_span = col("days_known") - col("days_since_seen") + horizon_days / 3
    visits_per_day = greatest("booking_days_ever", "login_days_ever") / active_span
    return (
        snapshots.withColumn(
            "days_since_booking", (col("as_of") - col("last_booking")) / DAY
        )
        .where(col("days_since_booking") <= horizon_days)
        .withColumn("visits_missed", col("days_since_seen") * visits_per_day)
        .withColumns({name: log1p(name) for name in FEATURES})
    )


def train(snapshots: DataFrame) -> PipelineModel:
    """Fit a logistic regression on snapshots using IRLS, which needs only a few passes."""
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARISATION, predictionCol="score"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    labelled = snapshots.withColumn("label", col("churned").cast("double"))
    return Pipeline(stages=[assembler, regression]).fit(labelled)
