"""Billing reports. Amounts exclude fees and are in euros, regardless of their currency label."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    least,
    lit,
    when,
)

from drawhouse.functions.calendar import (
    age_on,
    utc_date,
    utc_month,
    utc_year,
    year_month,
)
from drawhouse.functions.money import total
from drawhouse.functions.parsing import date_from_text
from drawhouse.model.star import Star
from drawhouse.operators.rows import union_by_name
from drawhouse.operators.sequences import asof_join_backward
from drawhouse.sources.scratch import materialize


def by_year(star: Star) -> DataFrame:
    """Sum known customers' billing per year; null if no booking in the year has an amount."""
    return _sum_known_customer_billing(star, year=utc_year())


def by_month(star: Star) -> DataFrame:
    """Sum known customers' billing per month; null if no booking in the month has an amount."""
    monthly_totals = _sum_known_customer_billing(
        star, year=utc_year(), month=utc_month()
    )
    return monthly_totals.select(year_month(), "total_bill")


def monthly_difference(star: Star) -> DataFrame:
    """Compute the change in all customers' billing from the previous month with bookings."""
    monthly = star.dated("bookings").groupBy(utc_year(), utc_month())
    monthly = monthly.agg(F.sum("amount").alias("bill"))
    # The unpartitioned window is safe because the aggregation leaves only one row per month.
    previous_bill = lag("bill").over(Window.orderBy("year", "month"))
    monthly = monthly.withColumn("monthly_diff", col("bill") - previous_bill)
    return monthly.orderBy("year", "month").select(year_month(), "monthly_diff")


def cube(star: Star) -> DataFrame:
    """Cube bookings, buyers and billing by year, website and type; null keys mark totals."""
    per_buyer = (
        star.typed_bookings()
        .groupBy(utc_year(), "website", "type", "customernumber")
        .agg(count("*").alias("bookings"), F.sum("amount").alias("amount"))
    )
    return per_buyer.cube("year", "website", "type").agg(
        F.sum("bookings").alias("bookings"),
        count_distinct("customernumber").alias("buyers"),
        total("amount").alias("total_bill"),
    )


def by_customer_age(star: Star) -> DataFrame:
    """Aggregate known customers' billing by product type and age on the purchase date."""
    daily_totals = (
        star.typed_bookings()
        .groupBy("customernumber", utc_date().alias("day"), "type")
        .agg(count("*").alias("bookings"), F.sum("amount").alias("amount"))
    )
    birth_date = date_from_text(col("dateofbirth")).alias("born")
    return (
        daily_totals.join(
            star.customers().select("customernumber", birth_date), "customernumber"
        )
        .groupBy(age_on(col("day"), col("born")).alias("age"), "type")
        .agg(
            F.sum("bookings").alias("bookings"),
            count_distinct("customernumber").alias("customers"),
            total("amount").alias("total_bill"),
        )
    )


def by_residence(star: Star, address_history: DataFrame) -> DataFrame:
    """Aggregate known customers' yearly billing by country and state of residence at purchase time.

    ``address_history`` holds effective-dated address versions. A customer's first version also
    applies to earlier bookings, so the yearly totals match ``by_year``.
    """
    effective_from = least(
        "valid_from", when(col("version") == 1, lit(star.rules.calendar_start))
    )
    addresses = address_history.select(
        col("id").alias("customernumber"),
        effective_from.alias("since"),
        "sovereignstate",
        "federalstate",
    )
    addresses = materialize(addresses)
    bookings = materialize(
        star.dated("bookings").select("customernumber", "timestamp", "amount")
    )
    address_changes = addresses.withColumnRenamed("since", "timestamp")
    return (
        asof_join_backward(bookings, address_changes, ["customernumber"], "since")
        .groupBy("customernumber", "since", utc_year())
        .agg(count("*").alias("bookings"), F.sum("amount").alias("amount"))
        .join(addresses, ["customernumber", "since"])
        .groupBy("year", "sovereignstate", "federalstate")
        .agg(
            F.sum("bookings").alias("bookings"),
            count_distinct("customernumber").alias("buyers"),
            total("amount").alias("total_bill"),
        )
    )


def reconcile_billing(star: Star, registrations: DataFrame) -> DataFrame:
    """Aggregate all bookings by month and customer status to reconcile the other reports' totals.

    A customer is ``known`` if in the dimension, ``rejected`` if only in the staged
    ``registrations``, and ``unregistered`` otherwise. Bookings before the calendar start are
    ``undated``.
    """
    is_dated = col("timestamp") >= star.rules.calendar_start
    bookings = star.fact("bookings").withColumn(
        "timestamp", when(is_dated, col("timestamp"))
    )
    monthly_totals = bookings.groupBy("customernumber", utc_year(), utc_month()).agg(
        count("*").alias("bookings"), F.sum("amount").alias("amount")
    )
    known_customers = star.customers().select(
        "customernumber", lit(True).alias("known")
    )
    registered_customers = registrations.select(
        "customernumber", lit(False).alias("known")
    )
    accounts = union_by_name([known_customers, registered_customers])
    customer_flags = accounts.groupBy("customernumber").agg(
        F.max("known").alias("known")
    )
    status = when(col("known"), "known").when(~col("known"), "rejected")
    return (
        monthly_totals.join(customer_flags, "customernumber", "left")
        .groupBy(
            coalesce(year_month(), lit("undated")).alias("period"),
            status.otherwise("unregistered").alias("customer_status"),
        )
        .agg(F.sum("bookings").alias("bookings"), F.sum("amount").alias("total_bill"))
    )


def _sum_known_customer_billing(star: Star, **group_columns: Column) -> DataFrame:
    per_customer = star.dated("bookings").groupBy(
        "customernumber", *group_columns.values()
    )
    known_customer_totals = star.of_known_customers(
        per_customer.agg(F.sum("amount").alias("amount"))
    )
    return known_customer_totals.groupBy(*group_columns).agg(
        F.sum("amount").alias("total_bill")
    )
