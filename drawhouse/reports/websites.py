"""Website traffic reports. Events are pre-aggregated to one row per customer and day or month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dayname,
    explode,
    isnull,
    lag,
    lead,
    least,
    lit,
    when,
)

from drawhouse.functions.calendar import (
    month_index,
    utc_date,
    utc_month,
    utc_year,
    year_month,
)
from drawhouse.functions.money import total
from drawhouse.model.star import Star
from drawhouse.model.warehouse import FACTS
from drawhouse.operators.partitioning import spread


def logins_by_month(star: Star) -> DataFrame:
    """Count logins per website and month."""
    counts = star.dated("logins").groupBy("website", utc_year(), utc_month()).count()
    return counts.select("website", year_month(), "count").toDF(
        "name", "year_month", "num_access"
    )


def registrations_by_weekday(star: Star) -> DataFrame:
    """Count registrations per website and weekday."""
    return (
        star.dated("registrations")
        .groupBy(col("website").alias("name"), dayname(utc_date()).alias("weekday"))
        .agg(count("*").alias("num_registrations"))
    )


def daily_scorecard(star: Star) -> DataFrame:
    """Compute registration, login and booking metrics per website and day."""
    visit_key = ("website", "activity_date", "customernumber")
    per_customer = (
        spread(star.activity().withColumn("activity_date", utc_date()), *visit_key)
        .groupBy(*visit_key)
        .agg(
            *(count_if(col("fact") == fact).alias(fact) for fact in FACTS),
            F.sum("amount").alias("amount"),
        )
    )
    return per_customer.groupBy("website", "activity_date").agg(
        F.sum("registrations").alias("registrations"),
        F.sum("logins").alias("logins"),
        count_if(col("logins") > 0).alias("visitors"),
        F.sum("bookings").alias("bookings"),
        count_if(col("bookings") > 0).alias("buyers"),
        total("amount").alias("total_bill"),
    )


def activity_trend(star: Star) -> DataFrame:
    """Segment monthly visitors per website: new, retained from last month, or back after a gap."""
    visitor_window = Window.partitionBy("website", "customernumber").orderBy(
        "year", "month"
    )
    visitors = (
        star.dated("logins")
        .groupBy("website", "customernumber", utc_year(), utc_month())
        .count()
        .withColumn(
            "months_away", month_index() - lag(month_index()).over(visitor_window)
        )
    )
    monthly_counts = visitors.groupBy("website", "year", "month").agg(
        F.sum("count").alias("logins"),
        count("*").alias("active_customers"),
        count_if(isnull("months_away")).alias("new_customers"),
        count_if(col("months_away") == 1).alias("retained_customers"),
        count_if(col("months_away") > 1).alias("returning_customers"),
    )
    prior_month_window = (
        Window.partitionBy("website").orderBy(month_index()).rangeBetween(-1, -1)
    )
    prior_active = coalesce(F.max("active_customers").over(prior_month_window), lit(0))
    return monthly_counts.withColumn(
        "active_change", col("active_customers") - prior_active
    )


def rolling_active_visitors(
    star: Star, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct visitors per website over rolling windows, for each day with a login.

    Each visit emits a +1 delta on its date and a -1 delta when the window expires or the customer
    next visits, whichever comes first. A running sum of the deltas gives the counts without
    exploding each visit into one row per day it covers.
    """
    logins = star.dated("logins", repeats=True)
    visits = logins.select("website", "customernumber", utc_date().alias("day"))
    next_visit = lead("day").over(
        Window.partitionBy("website", "customernumber").orderBy("day")
    )
    gap_counts = (
        visits.distinct()
        .withColumn("pause", least(datediff(next_visit, "day"), lit(max(window_days))))
        .groupBy("website", "day", "pause")
        .count()
        .withColumn("window", explode(lit(list(window_days))))
    )
    deltas = gap_counts.selectExpr(
        "website",
        "window",
        "stack(2, day, count, date_add(day, least(pause, window)), -count) AS (login_date, step)",
    )
    daily_deltas = deltas.groupBy("website", "login_date").agg(
        (F.max("step") > 0).alias("visited"),
        *(
            F.sum(when(col("window") == n, col("step"))).alias(f"step_{n}")
            for n in window_days
        ),
    )
    running_window = Window.partitionBy("website").orderBy("login_date")
    active_counts = {
        f"active_{n}d": F.sum(f"step_{n}").over(running_window) for n in window_days
    }
    return (
        daily_deltas.withColumns(active_counts)
        .where("visited")
        .select("website", "login_date", *active_counts)
    )
