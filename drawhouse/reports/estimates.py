"""Sketch-based reports for queries that would otherwise shuffle every customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    pmod,
    xxhash64,
)

from drawhouse.functions.calendar import utc_month, utc_year, year_month
from drawhouse.functions.money import total
from drawhouse.functions.sketches import distinct_sketch
from drawhouse.model.star import Star
from drawhouse.operators.rows import with_pushdown_barrier

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 10_000
_COUNTERS_PER_HEAVY_HITTER = 16


def active_customers(logins: DataFrame) -> DataFrame:
    """Estimate distinct customers per website and month; null keys mark totals.

    ``logins`` may contain duplicates. Totals are merged from the per-website monthly HLL sketches.
    """
    sketches = (
        logins.groupBy("website", utc_year(), utc_month())
        .agg(distinct_sketch("customernumber").alias("sketch"))
        .select("website", year_month(), "sketch")
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return sketches.cube("website", "year_month").agg(
        estimate.alias("active_customers")
    )


def spend_quantiles(star: Star) -> DataFrame:
    """Return each month's buyer count and approximate median and upper percentiles of buyer spend."""
    monthly_spend = (
        star.dated("bookings")
        .groupBy(utc_year(), utc_month(), "customernumber")
        .agg(total("amount").cast("double").alias("spend"))
    )
    quantiles = percentile_approx(
        "spend", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return monthly_spend.groupBy("year", "month").agg(
        F.count("*").alias("buyers"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitters(logins: DataFrame, k: int = 1000) -> DataFrame:
    """Return the customers with at least ``1 / k`` of all login rows, with their counts.

    The first pass hashes customers into a fixed number of buckets and counts the rows in each.
    A heavy hitter's bucket must also reach the threshold, so the second pass only counts the
    customers in those few buckets.
    """
    bucket = pmod(xxhash64("customernumber"), k * _COUNTERS_PER_HEAVY_HITTER)
    customer_ids = with_pushdown_barrier(
        logins.select("customernumber"), "customernumber"
    ).dropna()
    bucket_counts = dict(customer_ids.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    candidate_buckets = [
        index for index, count in bucket_counts.items() if count * k >= total_rows
    ]
    return (
        customer_ids.where(bucket.isin(candidate_buckets))
        .groupBy("customernumber")
        .agg(F.count("*").alias("login_rows"))
        .where(col("login_rows") * k >= total_rows)
    )
