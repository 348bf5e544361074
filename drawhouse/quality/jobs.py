"""Data quality jobs on a directory of feed tables. Stored outputs last until the application ends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, lit

from drawhouse.functions.money import money_as_double
from drawhouse.model.staging import Staged
from drawhouse.model.star import read_staged
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.rows import union_by_name
from drawhouse.plans.full_load import load_warehouse, load_temporary_warehouse
from drawhouse.plans.incremental import quarantine_deliveries
from drawhouse.quality import (
    acceptance,
    deliveries,
    profiles,
    quarantine,
    sampling,
    vocabulary,
)
from drawhouse.quality.differences import diff_warehouses
from drawhouse.quality.rejects import QUARANTINE
from drawhouse.session import map_concurrently
from drawhouse.sources import feeds
from drawhouse.sources.feeds import DeliveryDays, read_feeds
from drawhouse.sources.scratch import create_temp_folder

QUARANTINE_RUNS = (
    DeliveryDays(end=date(2019, 7, 1)),
    DeliveryDays(date(2019, 1, 1), date(2020, 1, 1)),
    DeliveryDays(start=date(2020, 1, 1)),
)
EARLIER_LOAD = DeliveryDays(end=date(2020, 1, 1))


def profile_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw login feed: size, nulls, numeric sites and non-numeric customer numbers."""
    return profiles.of_logins(read_feeds(spark, data_dir))


def profile_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw registration feed: size, nulls, invalid emails and duplicate customers."""
    return profiles.of_registrations(read_feeds(spark, data_dir))


def profile_lottery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw lottery feed: size, nulls and negative amounts."""
    return profiles.of_lottery(read_feeds(spark, data_dir))


def profile_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw instant game feed: size, nulls and negative amounts."""
    return profiles.of_instant(read_feeds(spark, data_dir))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw column's non-null count, maximum length and approximate distinct count."""
    return profiles.profile_cardinality(read_feeds(spark, data_dir))


def feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first ten rows of each raw feed."""
    return profiles.preview_feeds(read_feeds(spark, data_dir))


def quarantine_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine registrations that fail the customer dimension rules; return them with reasons."""
    store = Warehouse.temporary(spark)
    feed = feeds.REGISTRATIONS
    validated = quarantine.validate_registrations(read_feeds(spark, data_dir)[feed])
    rejected = quarantine.write_accepted_and_quarantined(store, feed, validated)
    store.publish()
    return rejected.select(
        "timestamp", "site", "customernumber", "customeremail", "load_date", "reasons"
    )


def quarantine_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine purchases that fail the ticket dimension rules; return them with reasons."""
    store = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)

    def quarantine_feed(feed: feeds.Feed) -> DataFrame:
        rejected = quarantine.write_accepted_and_quarantined(
            store, feed, quarantine.validate_purchases(feed, raw[feed])
        )
        return rejected.withColumn("feed", lit(feed.name))

    rejected = union_by_name(
        map_concurrently(spark, quarantine_feed, feeds.PURCHASE_FEEDS)
    )
    store.publish()
    return rejected.select(
        "feed", "ticket_id", "customernumber", "load_date", "reasons", "bookable"
    )


def quarantine_across_deliveries(
    spark: SparkSession, data_dir: str, runs: Sequence[DeliveryDays] = QUARANTINE_RUNS
) -> DataFrame:
    """Load the quarantine table incrementally and count its total and added rows after each run."""
    store = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)
    snapshots = []
    for run_number, delivery_days in enumerate(runs, start=1):
        quarantine_deliveries(store, raw, delivery_days)
        snapshots.append(
            store.table(QUARANTINE.name).withColumn("run", lit(run_number))
        )
    row_count = count("*")
    previous_count = lag(row_count, default=0).over(
        Window.partitionBy("feed", "reasons").orderBy("run")
    )
    return (
        union_by_name(snapshots)
        .groupBy("run", "feed", "reasons")
        .agg(
            row_count.alias("held_rows"),
            (row_count - previous_count).alias("added_rows"),
            F.min("load_date").alias("first_load"),
            F.max("load_date").alias("last_load"),
        )
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's duplicate keys, distinguishing exact duplicates from conflicting versions."""
    return deliveries.find_duplicate_keys(read_staged(spark, data_dir))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each event date's completeness by the next morning and the delay of its late rows."""
    return deliveries.summarize_delivery_delays(read_staged(spark, data_dir))


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days a website delivered no data and report whether their rows arrived later."""
    return deliveries.find_outages(read_staged(spark, data_dir))


def misdated_lottery_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the lottery sales that dated reports exclude because their timestamps are in seconds."""
    return money_as_double(
        deliveries.summarize_misdated_tickets(read_staged(spark, data_dir))
    )


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spelling variants that split a website, product or currency across report groups."""
    return vocabulary.find_spelling_variants(read_feeds(spark, data_dir))


def value_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feeds' websites, products and currencies with the reference data."""
    return vocabulary.compare_with_expected(
        read_feeds(spark, data_dir),
        feeds.read_stored_websites(spark, data_dir),
        feeds.read_stored_products(spark, data_dir),
    )


def load_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts with the rows rejected, dropped as duplicates or loaded."""
    return deliveries.reconcile_row_counts(read_staged(spark, data_dir))


def warehouse_acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and check its tables' row counts, key uniqueness, nulls and cardinality."""
    return acceptance.run_acceptance_checks(load_temporary_warehouse(spark, data_dir))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and count the fact rows with no matching dimension row."""
    return acceptance.count_orphans(load_temporary_warehouse(spark, data_dir))


def warehouse_diff(
    spark: SparkSession, data_dir: str, baseline_days: DeliveryDays = EARLIER_LOAD
) -> DataFrame:
    """Diff a warehouse loaded from the baseline deliveries against one loaded from all of them."""
    raw = read_feeds(spark, data_dir)

    def build_warehouse(delivery_days: DeliveryDays) -> Warehouse:
        warehouse = Warehouse.temporary(spark)
        load_warehouse(warehouse, raw.delivered(delivery_days))
        return warehouse

    return diff_warehouses(
        *map_concurrently(spark, build_warehouse, [baseline_days, DeliveryDays()])
    )


def sample_feeds_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds for a 10% sample of customers and count the sampled rows per customer."""
    raw = read_feeds(spark, data_dir)
    sample = sampling.write_customer_sample(raw, create_temp_folder(spark, "sample"))
    return sampling.count_rows_per_customer(Staged(sample))
