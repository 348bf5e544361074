"""Loaders that write staged rows to each warehouse table.

Every loader merges its rows into the existing table, and the result doesn't depend on how the
rows were batched. A full load is a merge into empty tables. Loaders don't publish.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from drawhouse.model import dimensions, facts
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import DIMENSIONS, FACTS, TABLES, Warehouse
from drawhouse.operators.merge import append_new_rows, merge, upsert
from drawhouse.operators.numbering import number_rows
from drawhouse.quality.rejects import apply_corrections
from drawhouse.rules import Rules
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import FEEDS, LOGINS, PURCHASE_FEEDS, REGISTRATIONS, Feeds
from drawhouse.sources.scratch import Scratch


def stage_feeds_for_load(
    warehouse: Warehouse,
    raw: Feeds,
    rules: Rules,
    scratch: Scratch,
    table_names: Sequence[str] = tuple(TABLES),
) -> Staged:
    """Return the parsed feeds, with corrections applied, for loading the given tables.

    Only feeds read by more than one of the tables are materialized, so that they are parsed once.
    """
    shared_feeds = [
        feed
        for feed in FEEDS
        if sum(feed in _SOURCE_FEEDS[name] for name in table_names) > 1
    ]
    return Staged(apply_corrections(warehouse, raw, rules), rules).kept_in(
        scratch, shared_feeds
    )


def load_tables(
    warehouse: Warehouse,
    staged: Staged,
    table_names: Sequence[str] = tuple(TABLES),
    on_written: Callable[[str], None] | None = None,
    in_turn: bool = False,
) -> None:
    """Load the given dimensions concurrently, then the given facts.

    Facts look up their foreign keys in the stored websites and products, and fail without them.
    ``on_written`` is called for each table, in schema order, once its rows are written. If a table
    fails, it is still called for the concurrent loads that succeeded. With ``in_turn``, tables load
    sequentially, each after ``on_written`` returns for the previous one, so an interruption loses
    at most one table's work.
    """

    def load_table(name: str) -> str:
        warehouse.create(TABLES[name])
        with Scratch(warehouse.spark) as scratch:
            _LOADERS[name](warehouse, staged, scratch)
        return name

    groups = [[name] for name in TABLES] if in_turn else [DIMENSIONS, FACTS]
    for group in groups:
        selected_tables = [name for name in group if name in table_names]
        for name in map_concurrently(
            warehouse.spark, load_table, selected_tables, failures_last=True
        ):
            if on_written:
                on_written(name)


def add_names(
    warehouse: Warehouse, dimension: str, names: DataFrame, scratch: Scratch
) -> None:
    """Append new names to a dimension, assigning ids in name order above the current maximum."""
    if not warehouse.folders(dimension):
        new_df, next_id = names, 0
    else:
        existing_df = warehouse.table(dimension)
        new_df = scratch.keep(names.join(existing_df, "name", "left_anti"))
        if new_df.isEmpty():
            return
        next_id = existing_df.agg(greatest(F.max("id") + 1, lit(0))).first()[0]
    warehouse.write(
        dimension, number_rows(new_df, ["name"], start=next_id, scratch=scratch)
    )


def resolve_event_keys(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Deduplicate staged logins or registrations and look up their website ids."""
    return warehouse.websites().require_ids(facts.events(staged_df))


def resolve_booking_keys(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Look up the website and product ids for each booking."""
    return warehouse.products().require_ids(warehouse.websites().require_ids(bookings))


def update_product_types(warehouse: Warehouse, product_types: DataFrame) -> None:
    """Update the types of existing products from ``product_types``, matching on name."""
    joined_df = warehouse.table("products").join(
        product_types.toDF("name", "new_type"), "name", "left"
    )
    warehouse.overwrite(
        "products", joined_df.withColumn("type", coalesce("new_type", "type"))
    )


def _load_customers(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    versions = dimensions.customer_versions(staged)
    upsert(warehouse, "customers", versions, dimensions.customers, scratch)


def _load_websites(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    add_names(warehouse, "websites", dimensions.website_names(staged), scratch)


def _load_tickets(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    versions = dimensions.ticket_versions(staged).drop("load_date")
    upsert(warehouse, "tickets", versions, dimensions.tickets, scratch)


def _load_products(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    products = dimensions.product_names(staged)
    if warehouse.folders("products"):
        # An instant game is reclassified as a lottery game once it appears in the lottery feed.
        update_product_types(
            warehouse, products.where(col("type") == dimensions.LOTTERY_GAME)
        )
    add_names(warehouse, "products", products, scratch)


def _load_times(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    append_new_rows(
        warehouse, "times", dimensions.times(staged), scratch, gathered=True
    )


def _load_registrations(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    registrations = resolve_event_keys(warehouse, staged[REGISTRATIONS])
    append_new_rows(warehouse, "registrations", registrations, scratch)


def _load_logins(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    append_new_rows(
        warehouse, "logins", resolve_event_keys(warehouse, staged[LOGINS]), scratch
    )


def _load_bookings(warehouse: Warehouse, staged: Staged, scratch: Scratch) -> None:
    websites = warehouse.websites()
    products = warehouse.products()
    candidates = facts.booking_candidates(staged.purchases)
    lookups_are_broadcast = websites.is_broadcast and products.is_broadcast

    def merge_candidates(existing_df: DataFrame) -> DataFrame:
        denormalized_df = products.add_names(websites.add_names(existing_df))
        return resolve_booking_keys(
            warehouse,
            facts.merge_booking_candidates(denormalized_df, candidates, by_time=True),
        )

    merge(
        warehouse,
        "bookings",
        candidates.select("ticket_id"),
        merge_candidates,
        scratch,
        lookups_are_broadcast,
    )


_LOADERS = {
    "customers": _load_customers,
    "websites": _load_websites,
    "tickets": _load_tickets,
    "products": _load_products,
    "times": _load_times,
    "registrations": _load_registrations,
    "logins": _load_logins,
    "bookings": _load_bookings,
}
_SOURCE_FEEDS = {
    "customers": [REGISTRATIONS],
    "websites": FEEDS,
    "tickets": PURCHASE_FEEDS,
    "products": PURCHASE_FEEDS,
    "times": FEEDS,
    "registrations": [REGISTRATIONS],
    "logins": [LOGINS],
    "bookings": PURCHASE_FEEDS,
}
