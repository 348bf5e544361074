"""Machine learning jobs that run on a directory of feed tables or a stored warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.money import money_as_double
from drawhouse.learning.churn import churn_scores
from drawhouse.learning.forecast import forecast_billing
from drawhouse.learning.outliers import score_account_outliers
from drawhouse.learning.recommendations import recommend
from drawhouse.learning.segments import segment_customers
from drawhouse.model.star import StarSource, resolve_star

CUT_OFF = date(2019, 12, 1)
FORECAST_START = date(2020, 2, 1)


def churn_prediction(
    spark: SparkSession, source: StarSource, cut_off: date = CUT_OFF
) -> DataFrame:
    """Predict each recent buyer's probability of no purchase in the 90 days from the cut-off."""
    return churn_scores(resolve_star(spark, source), cut_off)


def customer_segments(spark: SparkSession, source: StarSource) -> DataFrame:
    """Cluster known customers into five segments by visit, play and spending behaviour."""
    return money_as_double(segment_customers(resolve_star(spark, source)))


def product_recommendations(
    spark: SparkSession, source: StarSource, cut_off: date = CUT_OFF
) -> DataFrame:
    """Recommend five unplayed games per customer, based on bookings before the cut-off."""
    return recommend(resolve_star(spark, source), cut_off)


def billing_forecast(
    spark: SparkSession, source: StarSource, start: date = FORECAST_START
) -> DataFrame:
    """Forecast four weeks of daily billing per website, alongside the actuals."""
    return money_as_double(forecast_billing(resolve_star(spark, source), start))


def unusual_account_scores(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank all accounts by outlier score and report each one's top contributing feature."""
    return money_as_double(score_account_outliers(resolve_star(spark, source)))
