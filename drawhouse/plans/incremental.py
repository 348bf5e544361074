"""Incremental loads that merge new deliveries into the warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from drawhouse.model.dimensions import website_names
from drawhouse.model.warehouse import TABLES, Warehouse
from drawhouse.operators.merge import append_new_rows
from drawhouse.plans.deliveries import (
    fingerprint_deliveries,
    get_loaded_deliveries,
    on_days,
)
from drawhouse.plans.tables import (
    add_names,
    resolve_event_keys,
    load_tables,
    stage_feeds_for_load,
)
from drawhouse.quality.rejects import quarantine_rejected_rows
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.sources.feeds import LOGINS, DeliveryDays, Feeds
from drawhouse.sources.scratch import Scratch


def load_deliveries(
    warehouse: Warehouse,
    raw: Feeds,
    days: DeliveryDays,
    rules: Rules = DEFAULT_RULES,
    quarantine: bool = False,
) -> list[str]:
    """Merge the deliveries in a date range into all eight tables and return the merged days.

    The result matches a full load of all deliveries so far, except that websites and products keep
    their ids. A day is skipped only if identical rows were already merged for it. With
    ``quarantine``, rejected rows from every day in the range are also quarantined.
    All tables and the delivery log are updated atomically.
    """
    warehouse.refresh()
    warehouse.keep_to(rules)
    loaded = get_loaded_deliveries(warehouse)
    incoming = fingerprint_deliveries(raw.delivered(days))
    pending = [day for day in incoming if incoming[day] not in loaded.get(day, [])]
    if quarantine:
        quarantine_rejected_rows(warehouse, raw.delivered(days), rules)
    if pending:
        with Scratch(warehouse.spark, "staged") as scratch:
            load_tables(
                warehouse,
                stage_feeds_for_load(warehouse, on_days(raw, pending), rules, scratch),
            )
    for day in pending:
        loaded.setdefault(day, []).append(incoming[day])
    if pending or quarantine:
        warehouse.publish()
    return pending


def quarantine_deliveries(
    warehouse: Warehouse, raw: Feeds, days: DeliveryDays, rules: Rules = DEFAULT_RULES
) -> None:
    """Quarantine the rejected rows in a date range without loading any data."""
    warehouse.refresh()
    warehouse.keep_to(rules)
    quarantine_rejected_rows(warehouse, raw.delivered(days), rules)
    warehouse.publish()


def append_logins(
    warehouse: Warehouse, staged_logins: DataFrame, scratch: Scratch
) -> DataFrame:
    """Append new logins to the fact table and add any new websites; takes effect on publish.

    Existing rows and their ids are unchanged, so deliveries may overlap or be replayed. Returns
    the deduplicated input logins, which are readable for the lifetime of ``scratch``.
    """
    return append_new_rows(
        warehouse, "logins", _resolve_login_keys(warehouse, staged_logins), scratch
    )


def backfill_logins(
    warehouse: Warehouse, staged_logins: DataFrame, months: Collection[int]
) -> None:
    """Overwrite the given months (``yyyymm``) of the login fact table; takes effect on publish.

    ``staged_logins`` must contain all rows for those months. Files for other months are untouched.
    """
    backfill_df = staged_logins.where(
        TABLES["logins"].period(by_day=False).isin(*months)
    )
    warehouse.write(
        "logins", _resolve_login_keys(warehouse, backfill_df), replacing=months
    )


def _resolve_login_keys(warehouse: Warehouse, staged_logins: DataFrame) -> DataFrame:
    warehouse.create(TABLES["websites"])
    warehouse.create(TABLES["logins"])
    names = website_names(Feeds(lambda _: staged_logins), [LOGINS])
    with Scratch(warehouse.spark) as scratch:
        add_names(warehouse, "websites", names, scratch)
    return resolve_event_keys(warehouse, staged_logins)
