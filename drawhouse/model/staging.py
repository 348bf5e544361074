"""Staging parses the raw feeds' timestamps, customer numbers and amounts. No rows are dropped.

Unrecognized columns pass through unchanged, so callers can include their own.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    timestamp_seconds,
    when,
)

from drawhouse.functions import parsing
from drawhouse.functions.money import MONEY
from drawhouse.operators.rows import union_by_name
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import FEEDS, INSTANT, LOTTERY, PURCHASE_FEEDS, Feed, Feeds
from drawhouse.sources.scratch import Scratch

PURCHASE_COLUMNS = (
    "feed",
    "ticket_id",
    "ticket_source",
    "ticket_time",
    "order",
    "customernumber",
    "website",
    "timestamp",
    "product",
    "currency",
    "amount",
    "fee",
    "winnings",
    "betindex",
    "discount",
    "load_date",
)


class Staged(Feeds):
    """The staged feeds, along with the raw feeds and rules they were derived from."""

    def __init__(
        self,
        raw: Feeds,
        rules: Rules = DEFAULT_RULES,
        materialized: Mapping[Feed, DataFrame] | None = None,
    ):
        cache = materialized or {}
        super().__init__(
            lambda feed: cache[feed] if feed in cache else stage(feed, raw[feed], rules)
        )
        self.raw = raw
        self.rules = rules

    def kept_in(self, scratch: Scratch, feeds: Sequence[Feed] = FEEDS) -> "Staged":
        """Return a copy with ``feeds`` materialized, so each is read and parsed only once."""

        def materialize_feed(feed: Feed) -> DataFrame:
            return scratch.keep(self[feed].drop("datetime"), compact=True)

        materialized = map_concurrently(scratch.spark, materialize_feed, feeds)
        return Staged(self.raw, self.rules, dict(zip(feeds, materialized)))

    @cached_property
    def purchases(self) -> DataFrame:
        """The union of both purchase feeds, normalized by ``with_purchase_columns``."""
        return union_by_name(
            with_purchase_columns(feed, self[feed], self.rules).selectExpr(
                *PURCHASE_COLUMNS
            )
            for feed in PURCHASE_FEEDS
        )


def stage(feed: Feed, raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Stage one feed, replacing each raw column that needs parsing with its typed columns."""
    replacements = {
        "customernumber": {
            "customernumber": parsing.customer_number(col("customernumber"))
        }
    }
    replacements |= (
        _lottery_columns(rules) if feed is LOTTERY else _time_text_columns(rules)
    )
    if feed is INSTANT:
        replacements |= _instant_columns()
    typed_columns = {
        name: expr for exprs in replacements.values() for name, expr in exprs.items()
    }
    column_order = [
        name for column in raw.columns for name in replacements.get(column, [column])
    ]
    return raw.withColumns(typed_columns).selectExpr(
        *(f"`{name}`" for name in column_order)
    )


def with_purchase_columns(
    feed: Feed, staged_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the columns that give lottery tickets and instant plays a common schema.

    ``ticket_source`` disambiguates colliding ticket ids: it is the position of the separator in a
    play's composite id, or -1 for a lottery ticket. The ticket dimension requires ``ticket_time``
    and ``order``; instant plays are valid without a source timestamp or an order.
    """
    if feed is LOTTERY:
        feed_columns = {
            "ticket_id": col("ticketid"),
            "ticket_source": lit(-1),
            "ticket_time": when(col("timestampunix").isNotNull(), col("timestamp")),
            "order": col("orderidentifier"),
            "amount": col("amountineur"),
        }
    else:
        separator = lit(rules.ticket_separator)
        feed_columns = {
            "ticket_id": concat("ticketexternalid", separator, "aggregationkey"),
            "ticket_source": length("ticketexternalid"),
            "ticket_time": col("timestamp"),
            "order": lit(""),
            "amount": col("priceineur"),
        }
    common_columns = {
        "feed": lit(feed.name),
        "website": col(feed.site_column),
        "product": lower(feed.game_column),
        "fee": col("feeineur"),
        "winnings": col("winningsineur"),
    }
    return staged_df.withColumns(common_columns | feed_columns)


def _fill_missing_time(raw_time: Column, epoch: Column, rules: Rules) -> Column:
    return when(raw_time.isNull(), lit(rules.missing_time).cast("bigint")).otherwise(
        epoch
    )


def _time_text_columns(rules: Rules) -> dict[str, dict[str, Column]]:
    raw_time = col("timestamp")
    epoch = _fill_missing_time(raw_time, parsing.epoch_from_text(raw_time), rules)
    return {"timestamp": {"timestamp": epoch, "datetime": raw_time}}


def _lottery_columns(rules: Rules) -> dict[str, dict[str, Column]]:
    raw_time = col("timestampunix")
    epoch = _fill_missing_time(
        raw_time, parsing.epoch_from_digits(raw_time, rules.lottery_time_unit), rules
    )
    return {
        "timestampunix": {
            "timestampunix": raw_time,
            "timestamp": epoch,
            "datetime": timestamp_seconds(epoch),
        },
        "amountincents": {
            "amountineur": parsing.euros_from_cents(col("amountincents"))
        },
        "feeamountincents": {
            "feeineur": parsing.euros_from_cents(col("feeamountincents")),
            "winningsineur": lit(None).cast(MONEY),
        },
    }


def _instant_columns() -> dict[str, dict[str, Column]]:
    null_string = lit(None).cast("string")
    padded_columns = {
        "aggregationkey": col("aggregationkey"),
        "betindex": null_string,
        "discount": null_string,
    }
    amount_columns = ("priceineur", "feeineur", "winningsineur")
    return {
        **{name: {name: parsing.euros_from_text(col(name))} for name in amount_columns},
        "aggregationkey": padded_columns,
    }
