"""Tracking of the deliveries that have been loaded into the warehouse.

A delivery is identified by its date and its fingerprint: the row count and the sum of row hashes.
The fingerprint is independent of row order and distinguishes deliveries of the same size.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.rows import union_by_name
from drawhouse.sources.feeds import FEEDS, Feed, Feeds


class ChangedInputError(ValueError):
    """Raised when a job requires the originally loaded rows but the input has changed."""


def fingerprint_deliveries(raw: Feeds) -> dict[str, list[int]]:
    """Return the fingerprint of each day's rows across all feeds, keyed by ISO date."""
    hashes = union_by_name(
        raw[feed].select("load_date", _row_hash(feed).alias("hash")) for feed in FEEDS
    )
    totals = hashes.groupBy("load_date").agg(
        count("*"), F.sum(col("hash").cast("decimal(20)"))
    )
    return {
        day.isoformat(): [row_count, int(hash_sum)]
        for day, row_count, hash_sum in sorted(totals.collect())
    }


def get_loaded_deliveries(warehouse: Warehouse) -> dict[str, list[list[int]]]:
    """Return the loaded fingerprints by day. Mutations to the result are persisted on publish."""
    return warehouse.notes.setdefault("deliveries", {})


def get_verified_feeds(warehouse: Warehouse, raw: Feeds) -> Feeds:
    """Filter the feeds to the loaded days, raising ``ChangedInputError`` if their rows differ.

    A day with several deliveries must match either all of them combined, or the latest one if it
    is also the largest (a cumulative redelivery).
    """
    loaded = get_loaded_deliveries(warehouse)
    raw = on_days(raw, loaded)
    actual = fingerprint_deliveries(raw)
    changed_days = [
        day
        for day, fingerprints in loaded.items()
        if actual.get(day)
        not in (
            _get_superseding_fingerprint(fingerprints),
            [sum(part) for part in zip(*fingerprints)],
        )
    ]
    if changed_days:
        raise ChangedInputError(
            f"the feeds don't hold what {warehouse.root} took in on {min(changed_days)}"
            f" ({len(changed_days)} of {len(loaded)} days differ)"
        )
    return raw


def on_days(raw: Feeds, days: Collection[str]) -> Feeds:
    """Filter the feeds to the given ISO dates. The extra range predicate enables file skipping."""
    if not days:
        return raw.where(lit(False))
    load_date = col("load_date")
    date_literals = ", ".join(f"DATE'{date.fromisoformat(day)}'" for day in days)
    in_range = load_date.between(
        date.fromisoformat(min(days)), date.fromisoformat(max(days))
    )
    return raw.where(in_range & expr(f"load_date IN ({date_literals})"))


def _get_superseding_fingerprint(fingerprints: list[list[int]]) -> list[int]:
    """Return the latest fingerprint if its row count exceeds all earlier ones, otherwise ``[]``."""
    *earlier, latest = fingerprints
    return latest if all(row_count < latest[0] for row_count, _ in earlier) else []


def _row_hash(feed: Feed) -> Column:
    """Hash a feed row, including a null flag per column because Spark's hash ignores nulls."""
    fields = ", ".join(f"`{name}`, `{name}` IS NULL" for name in feed.columns)
    return expr(f"xxhash64('{feed.name}', {fields})")
