"""Forecast daily billing per website with a linear trend and multiplicative weekly seasonality.

Lottery draws fall on the same weekdays everywhere, so each website's seasonality is shrunk towards
the global one. All trends are fitted by weighted least squares in a single aggregation.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from drawhouse.functions.calendar import utc_date
from drawhouse.functions.money import total
from drawhouse.model.star import Star
from drawhouse.sources.scratch import materialize

_HALF_LIFE_DAYS = 112
_MIN_HISTORY_DAYS = 28
_MIN_WEEKDAY_FACTOR = 0.01
# Recency-weighted days with sales at which website and global seasonality get equal weight.
_PRIOR_DAYS = 28


def forecast_billing(star: Star, start: date, days: int = 28) -> DataFrame:
    """Return ``forecast_bill`` and ``actual_bill`` per website for ``days`` days from ``start``.

    The forecast uses only bookings before ``start``. It is an expected value, so a website with
    sparse sales gets a small amount for every day.
    """
    daily = (
        star.dated("bookings")
        .groupBy("website", datediff(utc_date(), lit(start)).alias("day"))
        .agg(total("amount").alias("bill"))
    )
    daily = materialize(daily.where(col("day") < days))
    history = daily.where("day < 0").withColumn("bill", col("bill").cast("double"))

    trend = col("mean_level") + col("slope") * (col("day") - col("mean_day"))
    return (
        _fit_website_models(history, _global_seasonality(history))
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(daily, ["website", "day"], "left")
        .select(
            "website",
            date_add(lit(start), "day").alias("forecast_date"),
            coalesce("bill", lit(0)).alias("actual_bill"),
            (greatest(trend, lit(0.0)) * get("rhythm", _weekday())).alias(
                "forecast_bill"
            ),
        )
    )


def _global_seasonality(history: DataFrame) -> Column:
    """Return the seasonal factor for ``day``: its weekday's billing relative to the daily mean."""
    totals = history.groupBy(_weekday()).agg(F.sum("bill"), F.min("day")).collect()
    first_day = min((min_day for _, _, min_day in totals), default=0)
    means = [0.0] * 7
    for weekday, bill, _ in totals:
        means[weekday] = max(bill, 0.0) / len(range(weekday - 7, first_day - 1, -7))
    average = sum(means) / 7
    factors = [
        max(mean / average, _MIN_WEEKDAY_FACTOR) if average else 1.0 for mean in means
    ]
    return get(lit(factors), _weekday())


def _fit_website_models(history: DataFrame, global_factor: Column) -> DataFrame:
    """Fit each website's weekday factors (``rhythm``) and linear trend on its daily history.

    Recent days are weighted most. The fewer days with sales a website has, the more its seasonality
    is shrunk towards ``global_factor`` and its slope towards zero.
    """
    first_day = least(F.min("day"), lit(-_MIN_HISTORY_DAYS))
    date_spine = history.groupBy("website").agg(
        sequence(first_day, lit(-1)).alias("days")
    )
    daily = date_spine.select("website", explode("days").alias("day"))
    daily = daily.join(history, ["website", "day"], "left").fillna(0.0, ["bill"])

    day = col("day").cast("double")
    sales = greatest("bill", lit(0.0))
    decay = F.pow(2.0, day / _HALF_LIFE_DAYS)
    by_site = Window.partitionBy("website")
    by_weekday = Window.partitionBy("website", _weekday())

    def avg_sales(window: WindowSpec) -> Column:
        return F.sum(decay * sales).over(window) / F.sum(decay).over(window)

    days_with_sales = F.sum(when(sales > 0, decay).otherwise(0.0)).over(by_site)
    site_factor = coalesce(
        try_divide(avg_sales(by_weekday), avg_sales(by_site)), global_factor
    )
    daily = daily.withColumn(
        "trust", days_with_sales / (days_with_sales + _PRIOR_DAYS)
    ).withColumn("own", site_factor)
    blended_factor = col("trust") * col("own") + (1 - col("trust")) * global_factor
    daily = daily.withColumn("factor", blended_factor)

    level = col("bill") / col("factor")
    weight = decay * col("factor")

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = mean(day * level) - mean(day) * mean(level)
    factors = (
        F.max(when(_weekday() == weekday, col("factor"))) for weekday in range(7)
    )
    return daily.groupBy("website").agg(
        array(*factors).alias("rhythm"),
        mean(day).alias("mean_day"),
        mean(level).alias("mean_level"),
        (F.max("trust") * covariance / (mean(day * day) - mean(day) * mean(day))).alias(
            "slope"
        ),
    )


def _weekday() -> Column:
    return pmod("day", lit(7))
