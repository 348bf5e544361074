"""Append, merge and upsert operations that minimize how much of a table is rewritten."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from drawhouse.operators.joins import apply_bloom_filter, split_by_bloom_filter
from drawhouse.operators.rows import union_by_name
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import TableStore

SMALL_TABLE_SETTING = "spark.drawhouse.smallTableBytes"
DEFAULT_SMALL_TABLE = 4 * 2**20


@dataclass(frozen=True)
class Changes:
    """The rows deleted and inserted by a merge."""

    removed: DataFrame
    added: DataFrame


def prefilter_by_keys(
    store: TableStore, table_name: str, existing: DataFrame, keys: DataFrame
) -> DataFrame:
    """Use a Bloom filter to drop most rows that don't match ``keys``, unless the table is small.

    The shuffle in a subsequent join then scales with the batch size, not the table's full history.
    """
    return (
        existing if _is_small(store, table_name) else apply_bloom_filter(existing, keys)
    )


def unseen(store: TableStore, table_name: str, df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the table, scanning only the partitions they belong to.

    This requires the table's date column to be part of its key. ``df`` is read several times, so
    it should be materialized.
    """
    if not store.folders(table_name):
        return df
    table = store.definition(table_name)
    keys = df.select(*table.key)
    existing = prefilter_by_keys(
        store, table_name, store.read(table_name, table.periods_of(df)), keys
    )
    return df.join(existing, keys.columns, "left_anti")


def append_new_rows(
    store: TableStore,
    table_name: str,
    df: DataFrame,
    scratch: Scratch,
    gathered: bool = False,
) -> DataFrame:
    """Append the new rows of an already deduplicated ``df`` without modifying existing files.

    Returns all of ``df`` in a form that is cheap to read for the lifetime of ``scratch``.
    Set ``gathered`` if ``df`` is already clustered by time, to skip the shuffle on an initial load.
    """
    if not store.folders(table_name):
        store.write(table_name, df, gathered=gathered)
        return store.table(table_name)
    df = scratch.keep(df)
    store.write(table_name, unseen(store, table_name, df))
    return df


def merge(
    store: TableStore,
    table_name: str,
    keys: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    gathered: bool = False,
) -> Changes:
    """Replace the existing rows that match ``keys`` with the output of ``merge_fn``.

    ``merge_fn`` receives the matched rows and returns their full replacement, including new rows.
    The returned changes are readable for the lifetime of ``scratch``. Set ``gathered`` if the
    output of ``merge_fn`` is already clustered by time, to skip the shuffle on an initial load.
    """
    table = store.definition(table_name)

    def read_existing(periods: set[int] | None = None) -> DataFrame:
        df = store.read(table_name, periods)
        return df.drop(table.serial) if table.serial else df

    def filter_by_keys(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
        return prefilter_by_keys(store, table_name, df, lookup_keys).join(
            lookup_keys, keys.columns, "left_semi"
        )

    if not store.folders(table_name):
        empty_df = read_existing()
        store.write(table_name, merge_fn(empty_df), gathered=gathered)
        return Changes(removed=empty_df, added=read_existing())

    # Scan only the key columns of the full table. Then read complete rows for just the few
    # matched keys, pruning to the partitions that contain them.
    distinct_keys = (
        keys.distinct()
        if _is_small(store, table_name)
        else scratch.keep(keys.distinct())
    )
    matched_keys = filter_by_keys(read_existing(), distinct_keys)
    matched_keys = scratch.keep(
        matched_keys.select(*keys.columns, table.period().alias("_period"))
    )
    periods = {
        period for (period,) in matched_keys.select("_period").distinct().collect()
    }
    before = scratch.keep(
        filter_by_keys(read_existing(periods), matched_keys.drop("_period"))
    )
    return replace_rows(store, table_name, before, merge_fn(before), scratch)


def upsert(
    store: TableStore,
    table_name: str,
    df: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
) -> Changes:
    """Upsert rows in the table's schema; ``deduplicate`` reduces old and new to one row per key."""
    keys = df.select(*store.definition(table_name).key)
    return merge(
        store,
        table_name,
        keys,
        lambda existing: deduplicate(df.unionByName(existing)),
        scratch,
    )


def replace_rows(
    store: TableStore,
    table_name: str,
    before: DataFrame,
    after: DataFrame,
    scratch: Scratch,
) -> Changes:
    """Replace the existing rows in ``before`` with the rows in ``after``.

    Rows present in both are unchanged and keep their surrogate key. Only partitions with deletions
    are rewritten; elsewhere new rows are appended. Unless the table is small, rows in rewritten
    partitions that a Bloom filter shows to be unaffected are copied without a shuffle.
    """
    table = store.definition(table_name)
    changes = _compute_changes(
        store, table_name, before, after.select(*before.columns), scratch
    )
    periods = table.periods_of(changes.removed)
    candidates = store.read(table_name, periods)
    unaffected = None
    if periods and not _is_small(store, table_name):
        candidates, unaffected = split_by_bloom_filter(
            candidates, changes.removed.select(*table.key)
        )
    merged = union_by_name(
        [candidates.join(changes.removed, list(table.key), "left_anti"), changes.added]
    )
    if unaffected is not None:
        merged = union_by_name(
            [unaffected, table.gather(merged, by_day=store.is_large(table_name))]
        )
    store.write(table_name, merged, replacing=periods, gathered=unaffected is not None)
    return changes


def accumulate(store: TableStore, table_name: str, df: DataFrame) -> None:
    """Add ``df`` to an aggregate table in which every non-key column is a sum.

    Unlike the other merges this is not idempotent, so publish it together with a record of which
    rows were added.
    """
    table = store.definition(table_name)
    periods = table.periods_of(df) if table.dated_by else {0}
    sums = [
        F.sum(column).alias(column)
        for column in table.columns
        if column not in table.key
    ]
    totals = (
        store.read(table_name, periods).unionByName(df).groupBy(*table.key).agg(*sums)
    )
    store.write(table_name, totals, replacing=periods)


def compact(
    store: TableStore, table_names: Sequence[str], max_folders: int = 1
) -> None:
    """Compact partitions that small appends have split across more than ``max_folders`` folders."""
    for name in table_names:
        folder_counts = Counter(store.folders(name).values())
        periods = {
            period for period, count in folder_counts.items() if count > max_folders
        }
        if periods:
            store.write(
                name, store.read(name, periods).hint("rebalance"), replacing=periods
            )


def _is_small(store: TableStore, table_name: str) -> bool:
    """Return whether shuffling the whole table is cheaper than the extra jobs to avoid it."""
    threshold_bytes = int(
        store.spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_SMALL_TABLE))
    )
    return store.written_bytes(table_name) < threshold_bytes and not store.is_large(
        table_name
    )


def _compute_changes(
    store: TableStore,
    table_name: str,
    before: DataFrame,
    after: DataFrame,
    scratch: Scratch,
) -> Changes:
    """Compute the rows removed and added between ``before`` and ``after``.

    Most of ``after`` is new, so only rows whose key may be in ``before`` are compared in full.
    """

    def join_on_all_columns(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        row_struct = struct(*before.columns).alias("_row")
        return (
            left.select("*", row_struct)
            .join(right.select(row_struct), "_row", how)
            .drop("_row")
        )

    candidates = scratch.keep(after)
    new_rows = candidates.limit(0)
    if not _is_small(store, table_name):
        candidates, new_rows = split_by_bloom_filter(
            candidates, before.select(*store.definition(table_name).key)
        )
    unchanged = join_on_all_columns(candidates, before, "left_semi")
    return Changes(
        removed=scratch.keep(join_on_all_columns(before, unchanged, "left_anti")),
        added=join_on_all_columns(candidates, before, "left_anti").unionByName(
            new_rows
        ),
    )
