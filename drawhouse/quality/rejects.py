"""Persistent quarantine that keeps all deliveries' rejected rows until a correction releases them.

Each row is stored in full as ``fields``, an array of its raw string values in the feed's column
order. Corrections reference rows in the same format.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit

from drawhouse.operators.rows import with_pushdown_barrier, union_by_name
from drawhouse.quality.quarantine import validate_feed
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.sources.feeds import FEEDS, Feed, Feeds
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import Table, TableStore

QUARANTINE = Table(
    "quarantine",
    {
        "feed": "string",
        "fields": "array<string>",
        "load_date": "date",
        "reasons": "string",
    },
    key=["feed", "fields", "load_date"],
    dated_by="load_date",
    compact=True,
)
RELEASED_ROWS = Table(
    "released_rows",
    {**QUARANTINE.columns, "correction_id": "bigint", "corrected": "array<string>"},
    dated_by="load_date",
    compact=True,
)


def quarantine_rejected_rows(
    store: TableStore, raw: Feeds, rules: Rules = DEFAULT_RULES
) -> None:
    """Append the feeds' rejected rows to the quarantine table; takes effect on publish.

    For each load date, only occurrences of a row beyond those already quarantined or released are
    added, so deliveries may overlap, grow or be replayed. Nothing is deleted or rewritten.
    """
    tables = (QUARANTINE, RELEASED_ROWS)
    for table in tables:
        store.create(table)
    with Scratch(store.spark) as scratch:
        rejected = scratch.keep(
            union_by_name(_get_rejected_rows(feed, raw[feed], rules) for feed in FEEDS)
        )
        periods = QUARANTINE.periods_of(rejected)
        existing = union_by_name(
            store.read(table.name, periods) for table in tables
        ).select(*rejected.columns)
        store.write(
            QUARANTINE.name,
            rejected if existing.isEmpty() else rejected.exceptAll(existing),
        )


def apply_corrections(
    store: TableStore, raw: Feeds, rules: Rules = DEFAULT_RULES
) -> Feeds:
    """Return the feeds with each released row replaced by its corrected version.

    Only invalid rows are shuffled. They are deduplicated per load date, which does not affect any
    downstream table.
    """
    if RELEASED_ROWS.name not in store.names() or not store.folders(RELEASED_ROWS.name):
        return raw
    corrections = (
        store.table(RELEASED_ROWS.name).select(*QUARANTINE.key, "corrected").distinct()
    )

    def correct_feed(feed: Feed) -> DataFrame:
        valid_rows = (
            validate_feed(feed, raw[feed], rules).where("reasons = ''").drop("reasons")
        )
        invalid_rows = _get_rejected_rows(feed, raw[feed], rules).distinct()
        invalid_rows = invalid_rows.join(corrections, list(QUARANTINE.key), "left")
        return valid_rows.unionByName(
            feed_rows(feed, invalid_rows, coalesce("corrected", "fields"))
        )

    return Feeds(correct_feed)


def feed_rows(
    feed: Feed, df: DataFrame, fields: Column, passthrough_column: str = "load_date"
) -> DataFrame:
    """Filter to the rows of ``feed`` and expand the ``fields`` array into the feed's columns."""
    feed_columns = (
        get(fields, index).alias(name) for index, name in enumerate(feed.columns)
    )
    return df.where(col("feed") == feed.name).select(*feed_columns, passthrough_column)


def _get_rejected_rows(feed: Feed, raw: DataFrame, rules: Rules) -> DataFrame:
    rejected = with_pushdown_barrier(validate_feed(feed, raw, rules), "reasons").where(
        "reasons <> ''"
    )
    quarantine_rows = rejected.select(
        lit(feed.name), array(*feed.columns), "load_date", "reasons"
    )
    return quarantine_rows.toDF(*QUARANTINE.columns)
