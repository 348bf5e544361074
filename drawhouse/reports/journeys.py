"""Customer journey reports: sessions, website transitions, funnels and cohorts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from drawhouse.functions.calendar import month_index, utc_month, utc_year
from drawhouse.functions.money import total
from drawhouse.model.facts import BOOKING_KEY
from drawhouse.model.star import Star
from drawhouse.operators import sequences
from drawhouse.operators.medians import exact_median
from drawhouse.operators.rows import first_per_key
from drawhouse.sources.scratch import materialize

VISITOR_KEY = ("customernumber", "website")
SESSION_GAP_SECONDS = 30 * 60


def to_session_intervals(logins: DataFrame) -> DataFrame:
    """Convert each login to a zero-length session interval."""
    return logins.select(
        *VISITOR_KEY,
        col("timestamp").alias("session_start"),
        col("timestamp").alias("session_end"),
        lit(1).alias("logins"),
    )


def sessions(star: Star, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize logins per customer and website, splitting on gaps over ``gap_seconds``."""
    return sequences.merge_intervals(
        to_session_intervals(star.dated("logins")), VISITOR_KEY, gap_seconds, "logins"
    )


def login_before_booking(star: Star) -> DataFrame:
    """As-of join each booking to the customer's latest login on the same website, if any."""
    bookings = star.dated("bookings").select(*BOOKING_KEY)
    logins = star.dated("logins", repeats=True)
    joined = sequences.asof_join_backward(
        materialize(bookings), logins, VISITOR_KEY, "login_timestamp"
    )
    elapsed = col("timestamp") - col("login_timestamp")
    return joined.select(
        *BOOKING_KEY, "login_timestamp", elapsed.alias("seconds_since_login")
    )


def website_transitions(star: Star) -> DataFrame:
    """Count website transitions between consecutive logins, including self-transitions."""
    logins = materialize(star.dated("logins"))
    transitions = (
        sequences.with_lag_and_lead(logins, ["customernumber"], ["website"])
        .where(isnotnull("previous"))
        .groupBy(
            col("previous.website").alias("from_website"),
            col("website").alias("to_website"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customernumber").alias("customers"),
        )
    )
    outgoing_total = F.sum("moves").over(Window.partitionBy("from_website"))
    return transitions.withColumn("share", col("moves") / outgoing_total)


def funnel(star: Star) -> DataFrame:
    """Compute the registration-login-booking funnel per website and registration month.

    Includes the median time from registration to booking.
    """
    customer_key = ["customernumber"]
    cohort_key = ["website", "year", "month"]
    registrations = star.dated("registrations", repeats=True)
    first_registrations = first_per_key(
        registrations, customer_key, ["timestamp", "website"]
    )
    steps = first_registrations.select(
        *customer_key, "website", utc_year(), utc_month(), "timestamp"
    )
    steps = materialize(steps.withColumnRenamed("timestamp", "start"))
    logins = star.dated("logins", repeats=True)
    steps = materialize(
        sequences.asof_join_forward(steps, logins, customer_key, "start", "login")
    )
    bookings = materialize(star.dated("bookings").select(*customer_key, "timestamp"))
    steps = materialize(
        sequences.asof_join_forward(steps, bookings, customer_key, "login", "booking")
    )

    counts = steps.groupBy(*cohort_key).agg(
        count("*").alias("registered"),
        count("login").alias("logged_in"),
        count("booking").alias("booked"),
    )
    conversion_times = steps.withColumn("wait", col("booking") - col("start"))
    medians = exact_median(
        conversion_times, cohort_key, "wait", "median_seconds_to_booking"
    )
    return counts.join(medians, cohort_key, "left")


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly retention and spend for cohorts defined by first registration month."""
    is_registration = col("fact") == "registrations"
    cohort_month = F.min(when(col("registered"), month_index()))
    customer_months = (
        star.activity(repeats=True)
        .groupBy("customernumber", utc_year(), utc_month())
        .agg(
            F.max(is_registration).alias("registered"),
            F.max(~is_registration).alias("active"),
            F.sum("amount").alias("amount"),
        )
        .withColumn("cohort", cohort_month.over(Window.partitionBy("customernumber")))
        .withColumn("months_since", month_index() - col("cohort"))
        .where("months_since >= 0")
    )
    metrics = customer_months.groupBy("cohort", "months_since").agg(
        count_if(col("months_since") == 0).alias("joined"),
        count_if("active").alias("active_customers"),
        total("amount").alias("total_bill"),
    )
    metrics = metrics.withColumn(
        "cohort_size", F.sum("joined").over(Window.partitionBy("cohort"))
    )
    return metrics.where("active_customers > 0").selectExpr(
        "int((cohort - 1) div 12) AS cohort_year",
        "(cohort - 1) % 12 + 1 AS cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "total_bill",
    )
