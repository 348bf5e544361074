"""Strict parsers for feed strings. Malformed values become null instead of raising errors.

Spark's casts accept whitespace, signs and exponents, so each parser validates the format first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, substring, when

from drawhouse.functions.money import MONEY

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_SECOND_DIGITS = 11
_FRACTION_DIGITS = {"s": 0, "ms": 3}


def matches(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches; unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def epoch_from_text(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` UTC timestamp into epoch seconds."""
    timestamp_ntz = substring(text, 1, 19).try_cast("timestamp_ntz")
    since_epoch = timestamp_ntz - lit("1970-01-01").cast("timestamp_ntz")
    return when(text.rlike(rf"\A{_DATE} {_TIME}"), since_epoch.cast("bigint"))


def epoch_from_digits(text: Column, unit: str) -> Column:
    """Parse up to 11 digits (unit ``"s"``) or 14 digits (``"ms"``) into whole epoch seconds."""
    scale = _FRACTION_DIGITS[unit]
    seconds = floor(text.try_cast("bigint") / 10**scale)
    return when(matches(text, f"[0-9]{{1,{_SECOND_DIGITS + scale}}}"), seconds)


def date_from_text(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd`` date."""
    return when(text.rlike(rf"\A{_DATE}"), date_part_of(text).try_cast("date"))


def date_part_of(text: Column) -> Column:
    """Return the date prefix of a timestamp string without validating it."""
    return substring(text, 1, len("yyyy-MM-dd"))


def customer_number(text: Column) -> Column:
    """Parse a customer number of 1 to 18 digits, dropping leading zeros."""
    return when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


def euros_from_cents(text: Column) -> Column:
    """Parse integer cents, which may be negative, into exact decimal euros."""
    euros = text.try_cast("decimal(12,0)") * lit("0.01").cast("decimal(2,2)")
    return when(matches(text, "-?[0-9]{1,12}"), euros.cast(MONEY))


def euros_from_text(text: Column) -> Column:
    """Parse an amount such as ``2``, ``2.5`` or ``-2.50`` into exact decimal euros."""
    return when(matches(text, r"-?[0-9]{1,10}(\.[0-9]{1,2})?"), text.try_cast(MONEY))
