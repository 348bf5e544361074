"""Streams on the login feed: the login fact table, hourly counts and sessions.

Each stream must deduplicate logins regardless of file arrival order, and a watermark would drop
rows from delayed files. Logins are therefore deduplicated against stored tables, and each batch
reads only the partitions it affects.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, datediff, explode, lit, sequence, when

from drawhouse.functions.calendar import DAY, HOUR, time_bucket, utc_date
from drawhouse.functions.predicates import all_present
from drawhouse.model.facts import EVENT_KEY, valid_events
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import TABLES, Warehouse
from drawhouse.operators.merge import (
    accumulate,
    replace_rows,
    prefilter_by_keys,
    unseen,
)
from drawhouse.operators.rows import with_pushdown_barrier
from drawhouse.operators.sequences import merge_intervals
from drawhouse.plans.incremental import append_logins
from drawhouse.reports.journeys import (
    SESSION_GAP_SECONDS,
    VISITOR_KEY,
    to_session_intervals,
)
from drawhouse.sources.feeds import LOGINS
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import Table
from drawhouse.streaming.runner import Batch, Stream

MAX_LATENESS_DAYS = 7

SEEN_LOGINS = Table(
    "seen_logins",
    {"customernumber": "bigint", "website": "string", "timestamp": "bigint"},
    key=EVENT_KEY,
    dated_by="timestamp",
)
COUNTED_LOGINS = replace(SEEN_LOGINS, name="counted_logins")
HOURLY_LOGINS = Table(
    "hourly_logins",
    {"website": "string", "hour_start": "bigint", "logins": "bigint"},
    key=["website", "hour_start"],
    dated_by="hour_start",
)
UNTIMELY_LOGINS = Table(
    "untimely_logins",
    {
        "timestamp": "bigint",
        "datetime": "string",
        "site": "string",
        "customernumber": "bigint",
        "load_date": "date",
    },
    dated_by="load_date",
)
SESSIONS = Table(
    "sessions",
    {
        "customernumber": "bigint",
        "website": "string",
        "session_start": "bigint",
        "session_end": "bigint",
        "logins": "bigint",
    },
    key=[*VISITOR_KEY, "session_start"],
    # A shared account's session can span months and must be found from any of its days. Only
    # sessions of up to a day get a date partition; every batch reads the few longer ones.
    bookkeeping={"filed_under": "bigint"},
    dated_by="filed_under",
)


def _select_fact_rows(staged: Staged) -> DataFrame:
    return staged[LOGINS].select("customernumber", "site", "timestamp")


def _write_fact_batch(warehouse: Warehouse, batch: Batch) -> None:
    append_logins(warehouse, batch.rows, batch.scratch)


def _select_hourly_rows(staged: Staged) -> DataFrame:
    logins = with_pushdown_barrier(staged[LOGINS], "customernumber", "timestamp")
    logins = logins.where(all_present(["customernumber", "site"]))
    return logins.where(col("timestamp") >= staged.rules.calendar_start)


def _write_hourly_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Add new on-time logins to the hourly counts and quarantine too-late or future-dated rows."""
    is_on_time = (
        datediff("load_date", utc_date()).between(0, MAX_LATENESS_DAYS).eqNullSafe(True)
    )
    on_time = (
        batch.rows.where(is_on_time)
        .withColumnRenamed("site", "website")
        .select(*EVENT_KEY)
    )
    new_logins = _insert_new_logins(warehouse, COUNTED_LOGINS, on_time, batch.scratch)
    increments = new_logins.select("website", time_bucket(HOUR) * HOUR, lit(1))
    accumulate(warehouse, HOURLY_LOGINS.name, increments.toDF(*HOURLY_LOGINS.columns))
    warehouse.write(UNTIMELY_LOGINS.name, batch.rows.where(~is_on_time))


def _insert_new_logins(
    warehouse: Warehouse, dedup_table: Table, logins: DataFrame, scratch: Scratch
) -> DataFrame:
    """Insert the distinct logins not yet in ``dedup_table`` and return them."""
    new_logins = scratch.keep(unseen(warehouse, dedup_table.name, logins.distinct()))
    warehouse.write(dedup_table.name, new_logins)
    return new_logins


def _select_dated_logins(staged: Staged) -> DataFrame:
    return valid_events(staged[LOGINS]).where(
        col("timestamp") >= staged.rules.calendar_start
    )


def _write_sessions_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Merge new logins into adjacent stored sessions; one login may combine two sessions."""
    new_logins = _insert_new_logins(warehouse, SEEN_LOGINS, batch.rows, batch.scratch)
    if not warehouse.folders(SESSIONS.name):
        warehouse.write(
            SESSIONS.name, _merge_sessions(to_session_intervals(new_logins))
        )
        return
    candidates = batch.scratch.keep(_read_candidate_sessions(warehouse, new_logins))
    merged = _merge_sessions(
        candidates.drop("filed_under").unionByName(to_session_intervals(new_logins))
    )
    replace_rows(warehouse, SESSIONS.name, candidates, merged, batch.scratch)


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    start = col("session_start")
    end = col("session_end")
    sessions = merge_intervals(intervals, VISITOR_KEY, SESSION_GAP_SECONDS, "logins")
    return sessions.withColumn(
        "filed_under", when(end - start <= DAY - SESSION_GAP_SECONDS, end)
    )


def _read_candidate_sessions(warehouse: Warehouse, logins: DataFrame) -> DataFrame:
    """Read a superset of the stored sessions that the logins fall within, extend or combine."""
    ts = col("timestamp")
    lookup_times = logins.select(
        explode(array(ts - SESSION_GAP_SECONDS, ts, ts + DAY)).alias("filed_under")
    )
    padded_bounds = {
        "_from": col("session_start") - SESSION_GAP_SECONDS,
        "_until": col("session_end") + SESSION_GAP_SECONDS,
    }
    session_days = (
        warehouse.read(SESSIONS.name, SESSIONS.periods_of(lookup_times) | {0})
        .withColumns(padded_bounds)
        .withColumn(
            "_day",
            explode(sequence(time_bucket(DAY, "_from"), time_bucket(DAY, "_until"))),
        )
    )
    login_keys = logins.select(*VISITOR_KEY, time_bucket(DAY).alias("_day"))
    candidates = prefilter_by_keys(
        warehouse, SESSIONS.name, session_days, login_keys
    ).join(login_keys, login_keys.columns, "semi")
    return candidates.select(*SESSIONS.stored_columns).distinct()


LOGIN_FACT = Stream(
    "logins",
    [LOGINS],
    [TABLES["websites"], TABLES["logins"]],
    _select_fact_rows,
    _write_fact_batch,
)
HOURLY_COUNTS = Stream(
    "hourly_logins",
    [LOGINS],
    [COUNTED_LOGINS, HOURLY_LOGINS, UNTIMELY_LOGINS],
    _select_hourly_rows,
    _write_hourly_batch,
)
LOGIN_SESSIONS = Stream(
    "sessions",
    [LOGINS],
    [SEEN_LOGINS, SESSIONS],
    _select_dated_logins,
    _write_sessions_batch,
)
