"""Release manually corrected rows from quarantine and merge them into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, lower, size, when

from drawhouse.model import dimensions, facts
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import TABLES, Warehouse
from drawhouse.operators.joins import salted_join
from drawhouse.operators.merge import replace_rows, merge, prefilter_by_keys
from drawhouse.operators.rows import first_per_key, union_by_name
from drawhouse.plans.deliveries import get_verified_feeds
from drawhouse.plans.tables import (
    resolve_booking_keys,
    load_tables,
    update_product_types,
)
from drawhouse.quality.quarantine import validate_feed
from drawhouse.quality.rejects import (
    QUARANTINE,
    RELEASED_ROWS,
    feed_rows,
    apply_corrections,
)
from drawhouse.session import run_concurrently
from drawhouse.sources.feeds import FEEDS, LOTTERY, REGISTRATIONS, Feeds
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import Table

CORRECTION_OUTCOMES = Table(
    "correction_outcomes",
    {
        "correction_id": "bigint",
        "feed": "string",
        "corrected_on": "date",
        "outcome": "string",
        "released_rows": "bigint",
        "resolved_faults": "string",
        "remaining_faults": "string",
    },
    key=["correction_id"],
    dated_by="corrected_on",
)

_ROW_KEY = ["feed", "fields"]


def readmit(
    warehouse: Warehouse,
    raw: Feeds,
    corrections: DataFrame,
    since: date | None = None,
    before: date | None = None,
) -> None:
    """Apply corrections dated from ``since`` (inclusive) to ``before`` (exclusive) and publish.

    The earliest valid correction matching a quarantined row replaces and releases all its copies.
    ``correction_outcomes`` records each correction as ``applied``, ``no_match``, ``still_faulty``,
    ``malformed`` or ``unknown_feed``. Corrections that are already recorded are skipped.

    The resulting tables match a full load of the corrected feeds, except that websites, products
    and times keep all their rows and ids. ``raw`` must be the feeds that were loaded. They are
    scanned for other rows that produce the same facts as the replaced rows.
    """
    warehouse.refresh()
    for table in (QUARANTINE, RELEASED_ROWS, CORRECTION_OUTCOMES):
        warehouse.create(table)
    corrected_on = col("corrected_on")
    pending_df = corrections.where(corrected_on >= since if since else lit(True))
    pending_df = pending_df.where(corrected_on < before if before else lit(True))
    pending_df = pending_df.join(
        warehouse.table(CORRECTION_OUTCOMES.name), "correction_id", "left_anti"
    )

    with Scratch(warehouse.spark) as scratch:
        validated_df = scratch.keep(
            _validate_corrections(warehouse, scratch.keep(pending_df))
        )
        if validated_df.isEmpty():
            return
        released_df = scratch.keep(_get_released_rows(warehouse, validated_df))
        warehouse.write(
            CORRECTION_OUTCOMES.name,
            _build_correction_outcomes(validated_df, released_df),
        )
        if not released_df.isEmpty():
            _merge_released(
                warehouse, get_verified_feeds(warehouse, raw), released_df, scratch
            )
    warehouse.publish()


def _validate_corrections(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Validate each correction's content and add the rejection reason, if any, as ``refusal``."""
    field_count = coalesce(
        *(when(col("feed") == feed.name, len(feed.columns)) for feed in FEEDS)
    )
    is_well_formed = (size("original") == field_count) & (
        size("corrected") == field_count
    )
    corrected_by_feed = {
        feed: feed_rows(feed, corrections, col("corrected"), "correction_id")
        for feed in FEEDS
    }
    validation_results = union_by_name(
        validate_feed(feed, df, warehouse.rules).select("correction_id", "reasons")
        for feed, df in corrected_by_feed.items()
    )
    rejection_reason = (
        when(field_count.isNull(), "unknown_feed")
        .when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(col("reasons") != "", "still_faulty")
    )
    return corrections.join(validation_results, "correction_id", "left").withColumn(
        "refusal", rejection_reason
    )


def _get_released_rows(warehouse: Warehouse, validated_df: DataFrame) -> DataFrame:
    """Return the quarantined rows that have a valid correction, each joined to the earliest."""
    valid_df = validated_df.where("refusal IS NULL").withColumnRenamed(
        "original", "fields"
    )
    earliest_df = first_per_key(
        valid_df, _ROW_KEY, ["corrected_on", "correction_id", "corrected"]
    )
    quarantined_df = prefilter_by_keys(
        warehouse,
        QUARANTINE.name,
        warehouse.table(QUARANTINE.name),
        valid_df.select(*_ROW_KEY),
    )
    return salted_join(
        quarantined_df, earliest_df, _ROW_KEY, spread_by="load_date"
    ).select(*RELEASED_ROWS.columns)


def _build_correction_outcomes(
    validated_df: DataFrame, released_df: DataFrame
) -> DataFrame:
    release_stats = released_df.groupBy("correction_id").agg(
        count("*").alias("released_rows"), F.min("reasons").alias("resolved_faults")
    )
    match_outcome = when(isnull("released_rows"), "no_match").otherwise("applied")
    return validated_df.join(release_stats, "correction_id", "left").withColumns(
        {
            "outcome": coalesce("refusal", match_outcome),
            "released_rows": coalesce("released_rows", lit(0)),
            "remaining_faults": when(col("refusal") == "still_faulty", col("reasons")),
        }
    )


def _merge_released(
    warehouse: Warehouse, raw: Feeds, released_df: DataFrame, scratch: Scratch
) -> None:
    """Merge the corrected rows and reconcile the facts derived from their originals.

    A rejected row may have produced a registration or booking, but no customer, ticket or login.
    """
    rules = warehouse.rules
    warehouse.write(RELEASED_ROWS.name, released_df)
    original, corrected = (
        Staged(
            Feeds(
                lambda feed, column=column: feed_rows(feed, released_df, col(column))
            ),
            rules,
        )
        for column in ("fields", "corrected")
    )
    current = Staged(apply_corrections(warehouse, raw, rules), rules)
    load_tables(warehouse, corrected, [name for name in TABLES if name != "bookings"])

    to_delete_df = scratch.keep(released_df.select(*QUARANTINE.columns).distinct())
    run_concurrently(
        warehouse.spark,
        lambda: replace_rows(
            warehouse, QUARANTINE.name, to_delete_df, to_delete_df.limit(0), scratch
        ),
        lambda: _delete_stale_registrations(
            warehouse, original, corrected, current, scratch
        ),
        lambda: _recompute_bookings(warehouse, original, corrected, current, scratch),
    )

    # A game reverts to an instant game if only replaced rows referenced it in the lottery feed.
    games = [
        staged[LOTTERY].select(lower("game")).dropna()
        for staged in (original, corrected)
    ]
    if not games[0].subtract(games[1]).isEmpty():
        update_product_types(warehouse, dimensions.product_names(current))


def _delete_stale_registrations(
    warehouse: Warehouse,
    original: Staged,
    corrected: Staged,
    current: Staged,
    scratch: Scratch,
) -> None:
    """Delete registrations that came from replaced rows and no longer have any source row."""
    stale_candidates = scratch.keep(
        facts.events(original[REGISTRATIONS]).subtract(
            facts.events(corrected[REGISTRATIONS])
        )
    )
    current_events = prefilter_by_keys(
        warehouse,
        "registrations",
        facts.valid_events(current[REGISTRATIONS]),
        stale_candidates,
    )
    stale_df = warehouse.websites().find_ids(
        stale_candidates.subtract(current_events.distinct())
    )
    stale_keys = scratch.keep(stale_df.select(*TABLES["registrations"].key))
    merge(
        warehouse,
        "registrations",
        stale_keys,
        lambda existing_df: existing_df.limit(0),
        scratch,
    )


def _recompute_bookings(
    warehouse: Warehouse,
    original: Staged,
    corrected: Staged,
    current: Staged,
    scratch: Scratch,
) -> None:
    """Recompute bookings for tickets in replaced or corrected rows from all their candidates."""
    corrected_df = facts.booking_candidates(corrected.purchases)
    affected_df = union_by_name(
        [facts.booking_candidates(original.purchases), corrected_df]
    )
    ticket_ids = scratch.keep(affected_df.select("ticket_id").distinct())
    candidates = prefilter_by_keys(
        warehouse, "bookings", facts.booking_candidates(current.purchases), ticket_ids
    )
    bookings = facts.resolve_bookings(union_by_name([candidates, corrected_df])).join(
        ticket_ids, "ticket_id", "left_semi"
    )
    merge(
        warehouse,
        "bookings",
        ticket_ids,
        lambda _: resolve_booking_keys(warehouse, bookings),
        scratch,
    )
