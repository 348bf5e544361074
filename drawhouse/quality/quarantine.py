"""Quarantine invalid rows intact, with all failure reasons, instead of silently dropping them.

Each ``validate_`` function returns all raw rows of a feed with an added ``reasons`` column,
which is empty for valid rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from drawhouse.functions.parsing import matches
from drawhouse.functions.predicates import all_present, failure_reasons
from drawhouse.model.dimensions import TICKET_REQUIRED_COLUMNS
from drawhouse.model.facts import BOOKING_REQUIRED_COLUMNS
from drawhouse.model.staging import with_purchase_columns, stage
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import LOGINS, PURCHASE_FEEDS, REGISTRATIONS, Feed
from drawhouse.sources.store import TableStore


def validate_feed(
    feed: Feed, raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate any feed against the rules of its strictest downstream table."""
    if feed in PURCHASE_FEEDS:
        return validate_purchases(feed, raw, rules).select(*raw.columns, "reasons")
    return (
        validate_logins(raw, rules)
        if feed is LOGINS
        else validate_registrations(raw, rules)
    )


def validate_logins(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate that logins have a parseable timestamp, a site and a customer number."""
    required_columns = {
        "time": "timestamp",
        "site": "site",
        "customer": "customernumber",
    }
    failure_conditions = {
        reason: isnull(column) for reason, column in required_columns.items()
    }
    return _inspect(LOGINS, raw, rules, failure_conditions)


def validate_registrations(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate registrations against the rules of the customer dimension."""
    failure_conditions = {
        "missing_customernumber": isnull("raw.customernumber"),
        "bad_customernumber": isnull("customernumber")
        & isnotnull("raw.customernumber"),
        "missing_email": isnull("customeremail"),
        "bad_email": ~matches(col("customeremail"), rules.email_pattern),
        "missing_givennames": isnull("givennames"),
        "missing_familyname": isnull("familyname"),
        "missing_dateofbirth": isnull("dateofbirth"),
        "bad_timestamp": isnull("timestamp"),
    }
    return _inspect(REGISTRATIONS, raw, rules, failure_conditions)


def validate_purchases(
    feed: Feed, raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate purchases against the rules of the ticket dimension.

    Also adds ``ticket_id`` and ``bookable``. The booking fact table requires fewer columns than
    the ticket dimension, so a rejected row may still be bookable.
    """
    failure_conditions = {
        reason: isnull(column) for reason, column in TICKET_REQUIRED_COLUMNS.items()
    }
    is_bookable = all_present(BOOKING_REQUIRED_COLUMNS).alias("bookable")
    return _inspect(feed, raw, rules, failure_conditions, col("ticket_id"), is_bookable)


def validate_facts(
    feed: Feed, raw: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Validate that the columns required by the feed's fact table are non-null."""
    is_purchase = feed in PURCHASE_FEEDS
    required_columns = (
        BOOKING_REQUIRED_COLUMNS
        if is_purchase
        else ("customernumber", "site", "timestamp")
    )
    return _inspect(
        feed, raw, rules, {column: isnull(column) for column in required_columns}
    )


def write_accepted_and_quarantined(
    store: TableStore, feed: Feed, validated: DataFrame
) -> DataFrame:
    """Write validated rows to ``accepted_<feed>`` and ``quarantined_<feed>``; return the latter.

    Both tables keep the feed's raw columns, so corrected rows can be redelivered as is.
    Takes effect on publish.
    """
    tables = {
        f"accepted_{feed.name}": validated.where("reasons = ''").select(
            *feed.columns, "load_date"
        ),
        f"quarantined_{feed.name}": validated.where("reasons <> ''"),
    }
    list(
        map_concurrently(
            store.spark, lambda name: store.save(name, tables[name]), tables
        )
    )
    return store.table(f"quarantined_{feed.name}")


def _inspect(
    feed: Feed,
    raw: DataFrame,
    rules: Rules,
    failure_conditions: Mapping[str, Column],
    *extra_columns: Column,
) -> DataFrame:
    staged = stage(feed, raw.withColumn("raw", struct("*")), rules)
    if feed in PURCHASE_FEEDS:
        staged = with_purchase_columns(feed, staged, rules)
    return staged.select(
        "raw.*", failure_reasons(failure_conditions).alias("reasons"), *extra_columns
    )
