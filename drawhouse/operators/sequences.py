"""Skew-resistant operations on ordered events that avoid sending a key's full history to one task.

Events are processed in time buckets, usually weeks. State is passed between buckets through one
summary row per key and bucket, so groups are bounded by time range rather than a key's total
volume. Events are therefore read twice and should be materialized first if expensive to compute.
Event time is read from the epoch column ``timestamp``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from drawhouse.functions.calendar import WEEK, time_bucket
from drawhouse.operators.partitioning import spread
from drawhouse.operators.rows import union_by_name


def with_lag_and_lead(
    events: DataFrame, key: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number (``place``), lag (``previous``) and lead (``next``) per key.

    Events must be distinct and are ordered by timestamp, then by ``value_cols``. ``previous`` and
    ``next`` are structs of those columns, and are null for a key's first and last event
    respectively. Spark prunes any of the three columns that is unused.
    """
    events = events.withColumn("_week", time_bucket(WEEK))
    event = struct("timestamp", *value_cols)

    summary_window = Window.partitionBy(*key).orderBy("_week")
    summaries = (
        events.groupBy(*key, "_week")
        .agg(
            count("*").alias("size"),
            F.min(event).alias("first"),
            F.max(event).alias("last"),
        )
        .select(
            *key,
            "_week",
            (F.sum("size").over(summary_window) - col("size")).alias("_earlier"),
            lag("last").over(summary_window).alias("previous"),
            lead("first").over(summary_window).alias("next"),
        )
    )

    event_window = Window.partitionBy(*key, "_week").orderBy("timestamp", *value_cols)
    new_cols = {
        "place": col("_earlier") + row_number().over(event_window),
        "previous": coalesce(lag(event).over(event_window), "previous"),
        "next": coalesce(lead(event).over(event_window), "next"),
    }
    return (
        events.join(summaries, [*key, "_week"])
        .withColumns(new_cols)
        .drop("_week", "_earlier")
    )


def asof_join_backward(
    df: DataFrame, events: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Add the timestamp of the key's latest event at or before each row, or null if none exists."""
    join_key = [*key, "timestamp"]
    query_times = df.select(*join_key, lit(True).alias("_asked"))
    event_times = events.select(*join_key, col("timestamp").alias("_event"))
    timeline = (
        union_by_name([query_times, event_times])
        .groupBy(*join_key)
        .agg(F.max("_asked").alias("_asked"), F.max("_event").alias("_event"))
        .withColumn("_week", time_bucket(WEEK))
    )

    prior_weeks_window = (
        Window.partitionBy(*key)
        .orderBy("_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_prior_events = (
        spread(timeline, *key, "_week")
        .groupBy(*key, "_week")
        .agg(F.max("_asked").alias("_asked"), F.max("_event").alias("_event"))
        .withColumn("_event", F.max("_event").over(prior_weeks_window))
        .where(col("_asked") & col("_event").isNotNull())
        .select(*key, "_week", "_event", col("_event").alias("timestamp"))
    )

    running_window = Window.partitionBy(*key, "_week").orderBy("timestamp")
    seeded_timeline = spread(
        union_by_name([timeline, latest_prior_events]), *key, "_week"
    )
    forward_filled = seeded_timeline.withColumn(
        output_col, F.max("_event").over(running_window)
    )
    return df.join(
        forward_filled.where("_asked").select(*join_key, output_col), join_key, "left"
    )


def asof_join_forward(
    anchors: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    start_col: str,
    output_col: str,
) -> DataFrame:
    """Add the timestamp of the key's first event at or after ``start_col``, or null if none exists.

    ``anchors`` must have one row per key. Individual events are joined only within the anchor's
    week; later weeks are pre-aggregated to their earliest event.
    """
    start_times = anchors.select(*key, start_col)
    events = (
        events.select(*key, "timestamp")
        .distinct()
        .withColumn("_week", time_bucket(WEEK))
    )
    same_week_events = events.join(
        start_times.withColumn("_week", time_bucket(WEEK, start_col)), [*key, "_week"]
    )
    first_per_week = events.groupBy(*key, "_week").agg(
        F.min("timestamp").alias("timestamp")
    )
    first_events = (
        union_by_name([same_week_events, first_per_week.join(start_times, list(key))])
        .where(col("timestamp") >= col(start_col))
        .groupBy(*key)
        .agg(F.min("timestamp").alias(output_col))
    )
    return anchors.join(first_events, list(key), "left")


def merge_intervals(
    intervals: DataFrame, key: Sequence[str], max_gap: int, count_col: str
) -> DataFrame:
    """Merge each key's intervals that are at most ``max_gap`` seconds apart, summing ``count_col``.

    An interval runs from ``session_start`` to ``session_end``; a single event has zero length.
    Intervals that start in the same ``max_gap``-second bucket always merge, so they are
    pre-aggregated and only one row per bucket needs sorting.
    """
    session_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum(count_col).alias(count_col),
    ]
    window = Window.partitionBy(*key).orderBy("session_start")
    session_cutoff = (
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1))
        + max_gap
    )
    return (
        intervals.groupBy(*key, time_bucket(max_gap, "session_start").alias("_stretch"))
        .agg(*session_aggs)
        .withColumn("_breaks", col("session_start") > session_cutoff)
        .withColumn("_session", count_if("_breaks").over(window))
        .groupBy(*key, "_session")
        .agg(*session_aggs)
        .drop("_session")
    )
