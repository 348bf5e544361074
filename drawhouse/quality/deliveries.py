"""Checks on supplier deliveries: duplicates, delays, outages and rows dropped during a load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    isnotnull,
    lead,
    lit,
    log10,
    sequence,
    unix_date,
    when,
)

from drawhouse.functions.calendar import DAY, time_bucket, utc_date, utc_month, utc_year
from drawhouse.functions.money import total
from drawhouse.functions.parsing import epoch_from_digits
from drawhouse.functions.predicates import all_present
from drawhouse.model import dimensions, facts
from drawhouse.model.staging import Staged, with_purchase_columns, stage
from drawhouse.operators.rows import with_pushdown_barrier, first_per_key, union_by_name
from drawhouse.sources.feeds import FEEDS, INSTANT, LOGINS, LOTTERY, REGISTRATIONS, Feed
from drawhouse.sources.scratch import materialize

_FEED_KEYS = {
    LOGINS: ("customernumber", "site", "timestamp"),
    REGISTRATIONS: ("customernumber",),
    LOTTERY: ("ticketid",),
    INSTANT: ("ticketexternalid", "aggregationkey"),
}


def find_duplicate_keys(staged: Staged) -> DataFrame:
    """Find duplicate keys per feed. One version means exact duplicates; more means a conflict."""

    def find_feed_duplicates(feed: Feed) -> DataFrame:
        key_cols = _FEED_KEYS[feed]
        grouped = staged.raw[feed].groupBy(*feed.columns)
        versions = grouped.agg(
            count("*").alias("copies"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
        keyed_df = with_pushdown_barrier(
            stage(feed, versions, staged.rules), *key_cols
        ).where(all_present(key_cols))
        key_text = concat_ws("|", *(col(name).cast("string") for name in key_cols))
        key_counts = keyed_df.groupBy(key_text.alias("key_text")).agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        return key_counts.where("copies > 1").select(lit(feed.name).alias("feed"), "*")

    return union_by_name(find_feed_duplicates(feed) for feed in FEEDS)


def summarize_delivery_delays(staged: Staged) -> DataFrame:
    """Count on-time (by the next day), late and future-dated rows per feed and event date."""
    return (
        _dated_rows(staged)
        .groupBy("feed", utc_date().alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(_is_on_time()).alias("on_time_rows"),
            count_if(_delay_days() > 1).alias("late_rows"),
            count_if(_delay_days() < 0).alias("future_rows"),
            F.max(_delay_days()).alias("max_delay_days"),
        )
    )


def find_outages(staged: Staged) -> DataFrame:
    """Find gaps of consecutive event dates for which a website delivered no rows on time.

    A gap ``is_open`` if it extends to the last date for which any website in the feed delivered on
    time. ``recovered_rows`` counts rows for the gap's dates that arrived at any other time. Compare
    it with ``expected_rows`` to tell delayed data from lost data.

    Low-volume websites often have gaps by chance, so sort by ``strength``. A strength of 6 means a
    one-in-a-million probability that the website's active days, randomly distributed over the time
    since it opened, would all fall outside the gap. ``expected_rows`` is based on its daily average
    outside the gap, capped at its total on-time row count.
    """
    day, is_active = col("day"), col("fresh") > 0
    daily_counts = materialize(
        _dated_rows(staged)
        .where(isnotnull("website"))
        .groupBy("feed", "website", utc_date().alias("day"))
        .agg(count_if(_is_on_time()).alias("fresh"), count("*").alias("rows"))
    )
    # Safe to broadcast: one row per feed, so at most four.
    feed_end_dates = (
        daily_counts.where(is_active).groupBy("feed").agg(F.max(day).alias("last_day"))
    )
    daily_counts = daily_counts.join(broadcast(feed_end_dates), "feed").where(
        day <= col("last_day")
    )

    site_window = Window.partitionBy("feed", "website")
    active_day = col("served")
    intervals = (
        daily_counts.withColumn(
            "served", F.max(when(is_active, day)).over(site_window.orderBy("day"))
        )
        .where(active_day.isNotNull())
        .groupBy("feed", "website", "last_day", "served")
        .agg(
            F.sum("fresh").alias("fresh"),
            F.sum(when(is_active, 0).otherwise(col("rows"))).alias("recovered_rows"),
        )
    )
    next_active_day = lead(active_day).over(site_window.orderBy(active_day))
    end_date = date_add("last_day", 1)
    gap_days_expr = datediff(coalesce(next_active_day, end_date), active_day) - 1
    gaps = intervals.withColumns(
        {
            "silent_days": gap_days_expr,
            "is_open": next_active_day.isNull(),
            "open_days": datediff(end_date, F.min(active_day).over(site_window)),
            "served_days": count("*").over(site_window),
            "fresh": F.sum("fresh").over(site_window),
        }
    ).where("silent_days > 0")

    def accumulate_strength(acc: Column, remaining_days: Column) -> Column:
        return acc + log10(remaining_days / (remaining_days - col("served_days")))

    gap_days = col("silent_days")
    other_days = col("open_days") - col("silent_days")
    strength = aggregate(
        sequence(other_days + 1, "open_days"), lit(0.0), accumulate_strength
    )
    return gaps.select(
        "feed",
        "website",
        date_add(active_day, 1).alias("silent_from"),
        "silent_days",
        "is_open",
        (gap_days * col("fresh") / greatest(other_days, gap_days)).alias(
            "expected_rows"
        ),
        "recovered_rows",
        F.round(strength, 2).alias("strength"),
    )


def summarize_misdated_tickets(staged: Staged) -> DataFrame:
    """Summarize lottery tickets mistakenly timestamped in seconds, by website and actual month.

    Parsed as milliseconds they fall in 1970, so date-based reports miss their amounts. A timestamp
    is treated as seconds if that puts it within the calendar and no later than its load date.
    """
    calendar_start = staged.rules.calendar_start
    misdated_df = (
        with_purchase_columns(LOTTERY, staged[LOTTERY], staged.rules)
        .where(col("timestamp") < calendar_start)
        .where(all_present(facts.BOOKING_REQUIRED_COLUMNS))
        .withColumn("timestamp", epoch_from_digits(col("timestampunix"), "s"))
        .where(
            (col("timestamp") >= calendar_start)
            & (time_bucket(DAY) <= unix_date("load_date"))
        )
    )
    return (
        first_per_key(misdated_df, ["ticket_id"], ["timestamp", "website", "amount"])
        .groupBy("website", utc_year(), utc_month())
        .agg(count("*").alias("tickets"), total("amount").alias("total_bill"))
    )


def reconcile_row_counts(staged: Staged) -> DataFrame:
    """Count raw, rejected, duplicate and loaded rows for each table that filters its input."""
    registrations = staged[REGISTRATIONS]
    logins = staged[LOGINS]
    purchases = staged.purchases
    sources = {
        "customers": (registrations, dimensions.customer_versions(staged), ["id"]),
        "registrations": (
            registrations,
            facts.valid_events(registrations),
            facts.EVENT_KEY,
        ),
        "logins": (logins, facts.valid_events(logins), facts.EVENT_KEY),
        "tickets": (purchases, dimensions.ticket_versions(staged), ["id"]),
    }

    def count_rows(table_name: str, df: DataFrame, *count_exprs: str) -> DataFrame:
        return df.selectExpr(f"'{table_name}' AS table_name", *count_exprs)

    candidates = facts.booking_candidates(purchases)
    counts = [
        count_rows("bookings", purchases, "count(*) AS raw"),
        count_rows("bookings", candidates, "count(*) AS valid"),
        count_rows("bookings", facts.bookings(candidates), "count(*) AS loaded"),
    ]
    for table_name, (source_df, valid_df, key_cols) in sources.items():
        key_counts = valid_df.groupBy(*key_cols).count()
        counts.append(count_rows(table_name, source_df, "count(*) AS raw"))
        counts.append(
            count_rows(
                table_name,
                key_counts,
                "nvl(sum(count), 0) AS valid",
                "count(*) AS loaded",
            )
        )
    return (
        union_by_name(counts)
        .groupBy("table_name")
        .agg(
            F.sum("raw").alias("raw_rows"),
            (F.sum("raw") - F.sum("valid")).alias("rejected_rows"),
            (F.sum("valid") - F.sum("loaded")).alias("duplicate_rows"),
            F.sum("loaded").alias("loaded_rows"),
        )
    )


def _dated_rows(staged: Staged) -> DataFrame:
    events = union_by_name(
        staged[feed].selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.site_column} AS website",
            "timestamp",
            "load_date",
        )
        for feed in FEEDS
    )
    return with_pushdown_barrier(events, "timestamp").where(
        col("timestamp") >= staged.rules.calendar_start
    )


def _delay_days() -> Column:
    return datediff("load_date", utc_date())


def _is_on_time() -> Column:
    return _delay_days().between(0, 1)
