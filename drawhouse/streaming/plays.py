"""Detection of instant plays without a recent login, which may indicate data loss or misuse.

A login must match a play no matter how late it arrives, which rules out a watermarked stream-stream
join. Instead, logins and unmatched plays are stored in tables, and each batch reads only the
partitions it affects.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from drawhouse.functions.calendar import time_bucket
from drawhouse.functions.predicates import all_present
from drawhouse.model.facts import BOOKING_KEY, valid_events
from drawhouse.model.staging import Staged, with_purchase_columns
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.joins import salted_join
from drawhouse.operators.merge import replace_rows, prefilter_by_keys, unseen
from drawhouse.operators.rows import with_pushdown_barrier, union_by_name
from drawhouse.reports.journeys import VISITOR_KEY
from drawhouse.sources.feeds import INSTANT, LOGINS
from drawhouse.sources.store import Table
from drawhouse.streaming.logins import SEEN_LOGINS
from drawhouse.streaming.runner import Batch, Stream

LOGIN_WINDOW_SECONDS = 30 * 60

COVERING_LOGINS = replace(SEEN_LOGINS, name="covering_logins")
UNCOVERED_PLAYS = Table(
    "plays_without_login",
    {"ticket_id": "string", **SEEN_LOGINS.columns},
    key=BOOKING_KEY,
    dated_by="timestamp",
)


def find_plays_without_recent_login(plays: DataFrame, logins: DataFrame) -> DataFrame:
    """Return plays with no login by the same customer on that website in the preceding 30 minutes.

    Timestamps are grouped into 30-minute buckets. A play is covered if it occurs at or after the
    first login in its bucket, or within the window of the previous bucket's last login. Each play
    therefore joins to at most one row, regardless of the number of logins.
    """
    bucket = time_bucket(LOGIN_WINDOW_SECONDS)
    ts = col("timestamp")
    null = lit(None)

    def make_bounds(bucket: Column, since: Column, until: Column) -> Column:
        return struct(
            bucket.alias("stretch"), since.alias("since"), until.alias("until")
        )

    bounds = array(
        make_bounds(bucket, ts, null),
        make_bounds(bucket + 1, null, ts + LOGIN_WINDOW_SECONDS),
    )
    join_key = [*VISITOR_KEY, "stretch"]
    coverage = logins.select(*VISITOR_KEY, inline(bounds)).groupBy(*join_key)
    coverage = coverage.agg(
        F.min("since").alias("since"), F.max("until").alias("until")
    )
    joined = salted_join(
        plays.withColumn("stretch", bucket), coverage, join_key, "ticket_id", "left"
    )
    is_covered = (ts >= col("since")) | (ts <= col("until"))
    return joined.where(~is_covered.eqNullSafe(True)).select(*plays.columns)


def _union_plays_and_logins(staged: Staged) -> DataFrame:
    """Union both feeds into one stream, in which rows with a null ``ticket_id`` are logins."""
    plays = with_purchase_columns(INSTANT, staged[INSTANT], staged.rules).select(
        *BOOKING_KEY
    )
    plays = with_pushdown_barrier(plays, "customernumber", "timestamp").where(
        all_present(BOOKING_KEY) & (col("timestamp") >= staged.rules.calendar_start)
    )
    return union_by_name([plays, valid_events(staged[LOGINS])])


def _write_plays_batch(warehouse: Warehouse, batch: Batch) -> None:
    """Match new plays against all logins, and previously unmatched plays against new logins."""
    plays = batch.rows.where(isnotnull("ticket_id"))
    logins = batch.rows.where(isnull("ticket_id")).drop("ticket_id").distinct()
    logins = batch.scratch.keep(unseen(warehouse, COVERING_LOGINS.name, logins))

    stored_plays = _read_rows_in_window(
        warehouse, UNCOVERED_PLAYS, union_by_name([logins, plays]), LOGIN_WINDOW_SECONDS
    )
    stored_plays = batch.scratch.keep(stored_plays)
    stored_logins = _read_rows_in_window(
        warehouse, COVERING_LOGINS, plays, -LOGIN_WINDOW_SECONDS
    )
    unmatched_plays = find_plays_without_recent_login(
        union_by_name([plays, stored_plays]).distinct(),
        union_by_name([logins, stored_logins]),
    )
    replace_rows(
        warehouse, UNCOVERED_PLAYS.name, stored_plays, unmatched_plays, batch.scratch
    )
    warehouse.write(COVERING_LOGINS.name, logins)


def _read_rows_in_window(
    warehouse: Warehouse, table: Table, events: DataFrame, offset: int
) -> DataFrame:
    """Read a superset of each visitor's stored rows within ``offset`` seconds of their events.

    A positive offset looks ahead; a negative one looks back.
    """
    ts = col("timestamp")
    bucket = time_bucket(LOGIN_WINDOW_SECONDS).alias("stretch")
    bounds = events.select(
        *VISITOR_KEY, explode(array(ts, ts + offset)).alias("timestamp")
    )
    stored = warehouse.read(table.name, table.periods_of(bounds)).select("*", bucket)
    return prefilter_by_keys(
        warehouse, table.name, stored, bounds.select(*VISITOR_KEY, bucket)
    ).drop("stretch")


PLAYS_WITHOUT_LOGIN = Stream(
    "plays_without_login",
    [INSTANT, LOGINS],
    [COVERING_LOGINS, UNCOVERED_PLAYS],
    _union_plays_and_logins,
    _write_plays_batch,
)
