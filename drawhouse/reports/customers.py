"""Customer activity and spend reports. Windows run over aggregated rows, never over raw events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from drawhouse.functions.calendar import utc_date, utc_month, utc_year
from drawhouse.functions.money import total
from drawhouse.model.dimensions import INSTANT_GAME, LOTTERY_GAME
from drawhouse.model.star import Star
from drawhouse.model.warehouse import FACTS


def monthly_billing(star: Star) -> DataFrame:
    """Return each known customer's monthly billing by product type, with a running total."""

    def sum_billing(product_type: str) -> Column:
        return total(when(col("type") == product_type, col("amount")))

    monthly_totals = (
        star.typed_bookings()
        .groupBy("customernumber", utc_year(), utc_month())
        .agg(
            count("*").alias("bookings"),
            sum_billing(LOTTERY_GAME).alias("lottery_bill"),
            sum_billing(INSTANT_GAME).alias("instant_bill"),
        )
    )
    cumulative_window = Window.partitionBy("customernumber").orderBy("year", "month")
    running_total = F.sum(col("lottery_bill") + col("instant_bill")).over(
        cumulative_window
    )
    return star.of_known_customers(monthly_totals).withColumn(
        "running_bill", running_total
    )


def top_per_website(star: Star, top_n: int = 10) -> DataFrame:
    """Return the known customers with the highest billing per website and year.

    Spark applies the ``top_n`` window group limit within each task before the shuffle.
    """
    customer_totals = (
        star.dated("bookings")
        .groupBy("website", utc_year(), "customernumber")
        .agg(count("*").alias("bookings"), total("amount").alias("total_bill"))
        .join(star.customers(), "customernumber")
    )
    rank_window = Window.partitionBy("website", "year").orderBy(
        desc("total_bill"), "customernumber"
    )
    ranked = customer_totals.withColumn("position", row_number().over(rank_window))
    return ranked.where(col("position") <= top_n).select(
        "website",
        "year",
        "position",
        "customernumber",
        "email",
        "bookings",
        "total_bill",
    )


def rolling_spend(star: Star, window_days: Sequence[int] = (7, 30)) -> DataFrame:
    """Return daily spend and trailing ``window_days`` totals per customer and booking date."""
    daily_totals = (
        star.dated("bookings")
        .groupBy("customernumber", utc_date().alias("booking_date"))
        .agg(total("amount").alias("day_bill"))
    )
    customer_window = Window.partitionBy("customernumber").orderBy(
        unix_date("booking_date")
    )
    return daily_totals.withColumns(
        {
            f"bill_{n}d": F.sum("day_bill").over(customer_window.rangeBetween(1 - n, 0))
            for n in window_days
        }
    )


def summary(star: Star) -> DataFrame:
    """Return one row per known customer with fact totals, activity timestamps and top product."""

    def get_fact_timestamp(fact: str) -> Column:
        return when(col("fact") == fact, col("timestamp"))

    partial_aggregates = star.activity().groupBy("customernumber", "website", "product")
    partial_aggregates = partial_aggregates.agg(
        *(count_if(col("fact") == fact).alias(fact) for fact in FACTS),
        F.sum("amount").alias("total_bill"),
        F.max(get_fact_timestamp("logins")).alias("last_login"),
        F.min(get_fact_timestamp("bookings")).alias("first_booking"),
        F.max(get_fact_timestamp("bookings")).alias("last_booking"),
    )
    product_booking_count = F.sum("bookings").over(
        Window.partitionBy("customernumber", "product")
    )
    # Each customer now has at most one row per website and product. Repartitioning by customer
    # lets the window and the final aggregation share a single shuffle.
    activity = (
        partial_aggregates.repartition("customernumber")
        .withColumn("plays", product_booking_count)
        .groupBy("customernumber")
        .agg(
            *(F.sum(name).alias(name) for name in (*FACTS, "total_bill")),
            count_distinct("website").alias("websites"),
            F.max("last_login").alias("last_login"),
            F.min("first_booking").alias("first_booking"),
            F.max("last_booking").alias("last_booking"),
            F.min(struct(-col("plays"), "product"))["product"].alias("top_product"),
        )
    )
    metrics = (
        coalesce(name, lit(0)).alias(name)
        for name in (*FACTS, "websites", "total_bill")
    )
    timestamp_columns = ("last_login", "first_booking", "last_booking")
    customer_activity = star.customers().join(activity, "customernumber", "left")
    return customer_activity.select(
        "customernumber", *metrics, *timestamp_columns, "top_product"
    )


def registrations_by_location(star: Star) -> DataFrame:
    """Count known customers' registrations by month and by the country and state on record."""
    return (
        star.dated("registrations")
        .groupBy("customernumber", utc_year(), utc_month())
        .count()
        .join(star.customers(), "customernumber")
        .groupBy("year", "month", "sovereignstate", "federalstate")
        .agg(F.sum("count").alias("registrations"), count("*").alias("customers"))
    )
