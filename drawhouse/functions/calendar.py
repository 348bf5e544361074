"""Extract UTC calendar fields from epoch seconds.

Fields are derived from epoch days rather than timestamps, so they are independent of the session
time zone. Functions that take an epoch column default to ``timestamp``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    pmod,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Earlier dates are clamped to this one so a daily partition key is never read as a monthly one.
MIN_PARTITION_DATE = date(1600, 1, 1)


def time_bucket(seconds: int, epoch_col: str = "timestamp") -> Column:
    """Return the timestamp's bucket index, for buckets ``seconds`` wide from the Unix epoch."""
    return floor(col(epoch_col) / seconds)


def utc_date(epoch_col: str = "timestamp") -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket(DAY, epoch_col).cast("int"))


def utc_hour(epoch_col: str = "timestamp") -> Column:
    """Return the UTC hour, 0 to 23."""
    return pmod(time_bucket(HOUR, epoch_col), lit(24)).cast("int").alias("hour")


def utc_year(epoch_col: str = "timestamp") -> Column:
    """Return the UTC calendar year."""
    return F.year(utc_date(epoch_col)).alias("year")


def utc_month(epoch_col: str = "timestamp") -> Column:
    """Return the UTC month of the year, 1 to 12."""
    return F.month(utc_date(epoch_col)).alias("month")


def month_index() -> Column:
    """Return a sequential month index from the ``year`` and ``month`` columns."""
    return col("year") * 12 + col("month")


def year_month() -> Column:
    """Format the ``year`` and ``month`` columns as a label such as ``2018-3``."""
    year = col("year").cast("string")
    month = col("month").cast("string")
    return concat(year, lit("-"), month).alias("year_month")


def month_key(date_col: Column) -> Column:
    """Convert a date to a ``yyyymm`` integer key such as 201803."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key such as 20180331."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def midnight_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def age_on(as_of: Column, dob: Column) -> Column:
    """Return the age in whole years, or null before birth. Leap day birthdays roll to 1 March."""
    return when(
        dob <= as_of, floor((date_key(as_of) - date_key(dob)) / 10000).cast("int")
    )


@dataclass(frozen=True)
class EventDays:
    """An inclusive UTC date range from ``first`` to ``last``; ``None`` means unbounded."""

    first: date | None = None
    last: date | None = None

    def condition(self, epoch_col: str = "timestamp") -> Column:
        """Return a predicate for timestamps within this range."""
        lower_bound = (
            col(epoch_col) >= midnight_epoch(self.first) if self.first else lit(True)
        )
        return (
            lower_bound & (col(epoch_col) < midnight_epoch(self.last) + DAY)
            if self.last
            else lower_bound
        )

    def touches(self, partition_key: int) -> bool:
        """Return whether a ``yyyymm`` or ``yyyymmdd`` partition may overlap this range."""
        key_format = "%Y%m%d" if partition_key > 9999_12 else "%Y%m"
        bounds = self.first or date.min, self.last or date.max
        first, last = (
            int(max(day, MIN_PARTITION_DATE).strftime(key_format)) for day in bounds
        )
        return first <= partition_key <= last
