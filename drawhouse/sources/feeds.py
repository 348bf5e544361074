"""Schemas and Parquet readers for the four raw feeds."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cache
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Feed:
    """A feed definition. Columns are strings; tables add the delivery date as ``load_date``."""

    name: str
    table: str
    file_pattern: str
    columns: tuple[str, ...]
    site_column: str = "site"
    game_column: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            [*(f"{name} string" for name in self.columns), "load_date date"]
        )


# File names and headers as delivered by the suppliers.
LOGINS = Feed(
    name="logins",
    table="customer_logins",
    file_pattern="customerlogins.csv",
    columns=("timestamp", "site", "customernumber"),
)
REGISTRATIONS = Feed(
    name="registrations",
    table="customer_registrations",
    file_pattern="customerregistration_*.csv",
    columns=(
        "timestamp",
        "site",
        "customeremail",
        "dateofbirth",
        "familyname",
        "givennames",
        "primaryaddress_addressline",
        "primaryaddress_city",
        "primaryaddress_federalstate",
        "primaryaddress_postalcode",
        "primaryaddress_sovereignstate",
        "primaryaddress_street",
        "registrationdate",
        "customernumber",
    ),
)
LOTTERY = Feed(
    name="lottery",
    table="lottery_purchases",
    file_pattern="lotterygamespurchases.csv",
    columns=(
        "timestampunix",
        "site",
        "customernumber",
        "currency",
        "amountincents",
        "feeamountincents",
        "game",
        "orderidentifier",
        "paymentamountincents",
        "ticketid",
        "betindex",
        "discount",
    ),
    game_column="game",
)
INSTANT = Feed(
    name="instant",
    table="instant_purchases",
    file_pattern="instantgamespurchases.csv",
    columns=(
        "timestamp",
        "sitetid",
        "customernumber",
        "currency",
        "gamename",
        "priceineur",
        "feeineur",
        "winningsineur",
        "ticketexternalid",
        "aggregationkey",
    ),
    site_column="sitetid",
    game_column="gamename",
)
FEEDS = (LOGINS, REGISTRATIONS, LOTTERY, INSTANT)
PURCHASE_FEEDS = (LOTTERY, INSTANT)


@dataclass(frozen=True)
class DeliveryDays:
    """A half-open range of delivery dates, ``[start, end)``; ``None`` means unbounded."""

    start: date | None = None
    end: date | None = None

    def condition(self) -> Column:
        """Return a predicate for rows whose ``load_date`` is in this range."""
        load_date = col("load_date")
        start_filter = load_date >= self.start if self.start else lit(True)
        return start_filter & (load_date < self.end) if self.end else start_filter

    @classmethod
    def cut_at(cls, *boundaries: date) -> list["DeliveryDays"]:
        """Return contiguous ranges covering all dates, with a new one starting at each boundary."""
        return [cls(start, end) for start, end in pairwise([None, *boundaries, None])]


class Feeds:
    """One DataFrame per feed, loaded lazily so that a job needs only the feeds it reads."""

    def __init__(self, load_feed: Callable[[Feed], DataFrame]):
        self._open = cache(load_feed)

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open(feed)

    def where(self, condition: Column) -> "Feeds":
        """Filter every feed by a condition."""
        return Feeds(lambda feed: self[feed].where(condition))

    def delivered(self, date_range: DeliveryDays) -> "Feeds":
        """Filter every feed to the rows delivered in the given date range."""
        return self.where(date_range.condition())


def read_table(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the raw feeds from the Parquet tables in ``data_dir``."""
    return Feeds(lambda feed: read_table(spark, data_dir, feed.table, feed.schema))


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual corrections, each holding the original and corrected feed row as field arrays."""
    schema = (
        "correction_id bigint, feed string, corrected_on date,"
        " original array<string>, corrected array<string>"
    )
    return read_table(spark, data_dir, "feed_corrections", schema)


def read_stored_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the website dimension written by a previous load."""
    return read_table(spark, data_dir, "stored_websites", "id bigint, name string")


def read_stored_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product dimension written by a previous load."""
    return read_table(
        spark, data_dir, "stored_products", "id bigint, name string, type string"
    )
