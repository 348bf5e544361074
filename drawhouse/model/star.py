"""Read interface to the star schema, whether stored or derived from the feeds on the fly."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from drawhouse.functions.calendar import EventDays
from drawhouse.model import dimensions, facts
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import FACTS, Warehouse
from drawhouse.operators.joins import Lookup
from drawhouse.operators.rows import union_by_name
from drawhouse.rules import Rules
from drawhouse.sources.feeds import LOGINS, REGISTRATIONS, read_feeds


class Star(ABC):
    """Facts denormalized with website and product names, plus dimensions with further attributes.

    The time dimension covers every fact from ``calendar_start`` onward, and its fields are derived
    from the timestamp. Analyses therefore filter and compute on the timestamp instead of joining.
    """

    rules: Rules

    @abstractmethod
    def fact(self, name: str, repeats: bool = False) -> DataFrame:
        """Return all rows of ``registrations``, ``logins`` or ``bookings``.

        With ``repeats``, logins and registrations may contain duplicates. This saves a shuffle for
        analyses that only check whether or when an event occurred.
        """

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return one row per known ``customernumber`` with the customer's attributes."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return one row per ``product`` with its ``type``."""

    @abstractmethod
    def tickets(self) -> DataFrame:
        """Return one row per ``ticket_id`` with ``amount``, ``fee`` and ``winnings``."""

    def dated(self, name: str, repeats: bool = False) -> DataFrame:
        """Return the rows of a fact at or after ``calendar_start``."""
        return self.fact(name, repeats).where(
            col("timestamp") >= self.rules.calendar_start
        )

    def activity(self, *names: str, repeats: bool = False) -> DataFrame:
        """Union the ``dated`` rows of the named facts (default: all), labeled by ``fact``."""
        return union_by_name(
            self.dated(name, repeats).withColumn("fact", lit(name))
            for name in names or FACTS
        )

    def typed_bookings(self) -> DataFrame:
        """Return the ``dated`` bookings joined with their product ``type``."""
        product_types = Lookup(self.products())
        return product_types.join(
            self.dated("bookings"), ["product"], spread_by="ticket_id"
        )

    def of_known_customers(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose customer exists in the customer dimension.

        Aggregate per customer first, so that a very active account does not skew this join.
        """
        return df.join(self.customers(), "customernumber", "left_semi")


class FeedStar(Star):
    """A star schema derived lazily from staged feeds; only the tables in use are computed."""

    def __init__(self, staged: Staged):
        self.staged = staged
        self.rules = staged.rules

    def fact(self, name: str, repeats: bool = False) -> DataFrame:
        if name == "bookings":
            return facts.bookings(facts.booking_candidates(self.staged.purchases))
        staged_df = self.staged[
            {"registrations": REGISTRATIONS, "logins": LOGINS}[name]
        ]
        return facts.valid_events(staged_df) if repeats else facts.events(staged_df)

    def customers(self) -> DataFrame:
        customers_df = dimensions.customers(dimensions.customer_versions(self.staged))
        return customers_df.drop("timestamp").withColumnRenamed("id", "customernumber")

    def products(self) -> DataFrame:
        return dimensions.product_names(self.staged.raw).withColumnRenamed(
            "name", "product"
        )

    def tickets(self) -> DataFrame:
        tickets_df = dimensions.tickets(dimensions.ticket_versions(self.staged))
        return tickets_df.drop("timestamp").withColumnRenamed("id", "ticket_id")


class StoredStar(Star):
    """A star schema read from a loaded warehouse, with facts optionally limited to a date range."""

    def __init__(self, warehouse: Warehouse, date_range: EventDays = EventDays()):
        self.warehouse = warehouse
        self.rules = warehouse.rules
        self.days = date_range

    def fact(self, name: str, repeats: bool = False) -> DataFrame:
        return self.warehouse.named_fact(name, self.days).drop(
            "id", "website_id", "product_id"
        )

    def customers(self) -> DataFrame:
        return self.warehouse.table("customers").withColumnRenamed(
            "id", "customernumber"
        )

    def products(self) -> DataFrame:
        return self.warehouse.table("products").select(
            col("name").alias("product"), "type"
        )

    def tickets(self) -> DataFrame:
        return self.warehouse.table("tickets").withColumnRenamed("id", "ticket_id")


def read_staged(spark: SparkSession, data_dir: str) -> Staged:
    """Read the feed tables in ``data_dir`` and stage them with the default rules."""
    return Staged(read_feeds(spark, data_dir))


def read_star(spark: SparkSession, data_dir: str) -> FeedStar:
    """Return the star schema derived from the feed tables in ``data_dir``."""
    return FeedStar(read_staged(spark, data_dir))


StarSource = str | Star


def resolve_star(spark: SparkSession, source: StarSource) -> Star:
    """Return ``source`` if it is a ``Star``; otherwise read one from that folder of feed tables."""
    return source if isinstance(source, Star) else read_star(spark, source)
