"""Transformations that build the three fact tables, referencing websites and products by name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, collect_list, inline, lag, struct

from drawhouse.functions.money import MONEY
from drawhouse.functions.predicates import all_present
from drawhouse.operators.rows import with_pushdown_barrier, first_per_key, union_by_name

EVENT_KEY = ("customernumber", "website", "timestamp")
BOOKING_KEY = ("ticket_id", *EVENT_KEY)
BOOKING_REQUIRED_COLUMNS = (*BOOKING_KEY, "product")

# Lineage columns stored with each booking for ``merge_booking_candidates``.
BOOKING_LINEAGE_COLUMNS = {
    "ticket_source": "int",
    "hidden_claims": (
        f"array<struct<ticket_source: int, product: string, amount: {MONEY}, currency: string>>"
    ),
}

_BOOKING_DETAILS = ("product", "amount", "currency")


def valid_events(staged_df: DataFrame) -> DataFrame:
    """Return the event key of each complete login or registration row, including duplicates."""
    events_df = staged_df.selectExpr("customernumber", "site AS website", "timestamp")
    return with_pushdown_barrier(events_df, "customernumber", "timestamp").where(
        all_present(EVENT_KEY)
    )


def events(staged_df: DataFrame) -> DataFrame:
    """Build the login or registration fact: one row per customer, website and second."""
    return valid_events(staged_df).distinct()


def booking_candidates(purchases: DataFrame) -> DataFrame:
    """Return the purchases that have all the fields required for a booking."""
    candidates = purchases.selectExpr("ticket_source", *BOOKING_KEY, *_BOOKING_DETAILS)
    return with_pushdown_barrier(candidates, "customernumber", "timestamp").where(
        all_present(BOOKING_REQUIRED_COLUMNS)
    )


def bookings(candidates: DataFrame) -> DataFrame:
    """Build the booking fact from the earliest candidate for each ticket.

    Ticket ids from different sources can collide. Such tickets remain separate bookings unless
    customer, website and timestamp also match.
    """
    return resolve_bookings(candidates).drop(*BOOKING_LINEAGE_COLUMNS)


def merge_booking_candidates(
    existing: DataFrame, candidates: DataFrame, by_time: bool = False
) -> DataFrame:
    """Merge new candidates with all existing bookings for the same tickets.

    An existing booking lists the suppressed candidates from other sources that share its key. If an
    earlier row supersedes the booking, the top-ranked of those is promoted, as in a full load.
    """
    suppressed = existing.select(*BOOKING_KEY, inline("hidden_claims"))
    return resolve_bookings(
        union_by_name([candidates, existing.select(*candidates.columns), suppressed]),
        by_time,
    )


def resolve_bookings(candidates: DataFrame, by_time: bool = False) -> DataFrame:
    """Deduplicate candidates into bookings, keeping lineage for ``merge_booking_candidates``.

    With ``by_time``, the shuffle that groups candidates by booking key also range-partitions them
    by time, so writing the bookings needs no further shuffle.
    """
    earliest_per_source = first_per_key(
        candidates,
        ["ticket_id", "ticket_source"],
        ["timestamp", "customernumber", "website", *_BOOKING_DETAILS],
    )
    if by_time:
        earliest_per_source = earliest_per_source.repartitionByRange(
            "timestamp", "ticket_id"
        )
    # Only one row per ticket and source remains, so these window partitions are tiny.
    # The timestamp comes first because it sorts much faster than ticket ids, which share a prefix.
    key_window = Window.partitionBy(*reversed(BOOKING_KEY)).orderBy(
        *map(asc_nulls_last, _BOOKING_DETAILS), "ticket_source"
    )
    following_window = key_window.rowsBetween(1, Window.unboundedFollowing)
    window_columns = {
        "_ahead": lag("ticket_source").over(key_window),
        "hidden_claims": collect_list(struct("ticket_source", *_BOOKING_DETAILS)).over(
            following_window
        ),
    }
    return (
        earliest_per_source.withColumns(window_columns)
        .where("_ahead IS NULL")
        .drop("_ahead")
    )
