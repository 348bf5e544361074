"""Jobs that apply the model's staging and transformations to the feed tables in a folder."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.money import money_as_double
from drawhouse.model.dimensions import customer_versions
from drawhouse.model.history import contact_history
from drawhouse.model.names import NameDimension
from drawhouse.model.star import read_staged, read_star
from drawhouse.operators.numbering import number_rows
from drawhouse.sources import feeds


def stage_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse login timestamps to epoch seconds and customer numbers to integers."""
    return read_staged(spark, data_dir)[feeds.LOGINS]


def stage_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registration timestamps to epoch seconds and customer numbers to integers."""
    return read_staged(spark, data_dir)[feeds.REGISTRATIONS]


def stage_lottery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lottery feed's milliseconds to seconds and its cents to euros."""
    return money_as_double(read_staged(spark, data_dir)[feeds.LOTTERY])


def stage_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the instant feed's timestamps and amounts, and add lottery-only columns as nulls."""
    return money_as_double(read_staged(spark, data_dir)[feeds.INSTANT])


def lookup_stored_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each purchase's website and product ids in the stored dimensions; null if missing."""
    df = read_staged(spark, data_dir).purchases
    df = NameDimension("website", feeds.read_stored_websites(spark, data_dir)).find_ids(
        df
    )
    df = NameDimension("product", feeds.read_stored_products(spark, data_dir)).find_ids(
        df
    )
    return money_as_double(df).select(
        "feed",
        "ticket_id",
        "website",
        "website_id",
        "product",
        "product_id",
        "amount",
        "betindex",
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each customer's email and address."""
    return contact_history(customer_versions(read_staged(spark, data_dir)))


def bookings_dense_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive keys to bookings in timestamp order, starting at 0."""
    sort_columns = ["timestamp", "ticket_id", "customernumber", "website"]
    return number_rows(
        read_star(spark, data_dir).fact("bookings").select(*sort_columns), sort_columns
    )
