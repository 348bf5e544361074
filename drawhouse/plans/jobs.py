"""End-to-end jobs that run the load plans on the feed tables in a directory.

Each job loads a temporary warehouse and returns results read from it, so it is a dry run that
doesn't affect a real warehouse. To persist the tables, call the plan on your own ``Warehouse``. The
exception is the external database load, which overwrites the tables in the configured database.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, explode, lit, split

from drawhouse.functions.calendar import utc_date, utc_month, utc_year
from drawhouse.functions.money import money_as_double
from drawhouse.model import dimensions
from drawhouse.model.staging import Staged
from drawhouse.model.star import read_staged
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.rows import with_pushdown_barrier, union_by_name
from drawhouse.plans import latest
from drawhouse.plans.adoption import merge_existing_dimension
from drawhouse.plans.external import database_totals, load_database
from drawhouse.plans.full_load import (
    load_warehouse,
    load_warehouse_from_files,
    load_temporary_warehouse,
)
from drawhouse.plans.incremental import append_logins, backfill_logins, load_deliveries
from drawhouse.plans.readmission import readmit
from drawhouse.plans.tables import load_tables
from drawhouse.plans.trial_writes import run_trial_writes
from drawhouse.quality.rejects import QUARANTINE
from drawhouse.session import map_concurrently
from drawhouse.sources import feeds
from drawhouse.sources.delimited import read_archived_lines, restore_files
from drawhouse.sources.feeds import LOGINS, DeliveryDays, read_feeds
from drawhouse.sources.jdbc import configured_database
from drawhouse.sources.scratch import Scratch, materialize, create_temp_folder

SCHEDULED_RUNS = DeliveryDays.cut_at(date(2019, 7, 1), date(2020, 1, 1))
OVERLAPPING_RUNS = (
    DeliveryDays(end=date(2019, 7, 1)),
    DeliveryDays(start=date(2019, 1, 1)),
    DeliveryDays(),
)
BACKFILLED_MONTHS = range(201901, 201913)

_EVENT_COLUMNS = ("id", "customernumber", "website_id", "website", "timestamp")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's earliest complete registration with a well-formed email."""
    return _build_warehouse(spark, data_dir, "customers").table("customers")


def dim_websites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the website names from all four feeds, assigning ids in name order."""
    return _build_warehouse(spark, data_dir, "websites").table("websites")


def dim_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the amount, fee and winnings of each lottery ticket and instant play."""
    return money_as_double(
        _build_warehouse(spark, data_dir, "tickets").table("tickets")
    )


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the games and their types from both purchase feeds, assigning ids in name order."""
    return _build_warehouse(spark, data_dir, "products").table("products")


def dim_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the calendar attributes of each distinct event timestamp, at one-second grain."""
    return _build_warehouse(spark, data_dir, "times").table("times")


def fact_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one registration per customer, website and second, with a website foreign key."""
    warehouse = _build_warehouse(spark, data_dir, "websites", "registrations")
    return warehouse.named_fact("registrations").select(*_EVENT_COLUMNS)


def fact_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one login per customer, website and second, with a website foreign key."""
    warehouse = _build_warehouse(spark, data_dir, "websites", "logins")
    return warehouse.named_fact("logins").select(*_EVENT_COLUMNS)


def fact_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one booking per ticket in either feed, with website and product foreign keys."""
    warehouse = _build_warehouse(spark, data_dir, "websites", "products", "bookings")
    return money_as_double(warehouse.named_fact("bookings")).select(
        *_EVENT_COLUMNS, "ticket_id", "product_id", "product", "currency", "amount"
    )


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight tables from the feed tables and return their control totals."""
    return money_as_double(load_temporary_warehouse(spark, data_dir).totals())


def warehouse_load_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived feed files, build all eight tables from them and return the totals."""
    with Scratch(spark, "delivery") as scratch:
        input_dir = f"{scratch.uri}/files"
        restore_files(read_archived_lines(spark, data_dir), input_dir)
        warehouse = load_warehouse_from_files(
            spark, input_dir, create_temp_folder(spark, "warehouse")
        )
    return money_as_double(warehouse.totals())


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, runs: Sequence[DeliveryDays] = SCHEDULED_RUNS
) -> DataFrame:
    """Load deliveries incrementally into an empty warehouse and return totals after each run."""
    warehouse = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)
    warehouse.reset()
    warehouse.publish()
    totals = []
    for run, days in enumerate(runs, start=1):
        load_deliveries(warehouse, raw, days)
        totals.append(warehouse.totals().select(lit(run).alias("run"), "*"))
    return money_as_double(union_by_name(totals))


def warehouse_load_external_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight tables in the configured SQL database and return its control totals."""
    with configured_database(spark) as database:
        load_database(database, read_staged(spark, data_dir))
        return money_as_double(materialize(database_totals(database)))


def merge_dimensions_stable_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feeds' new websites and products into the dimensions, preserving existing ids."""
    warehouse = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)
    merge_args = [
        (
            "websites",
            feeds.read_stored_websites(spark, data_dir),
            dimensions.website_names(raw),
        ),
        (
            "products",
            feeds.read_stored_products(spark, data_dir),
            dimensions.product_names(raw),
        ),
    ]
    merged_df = union_by_name(
        map_concurrently(
            spark, lambda args: merge_existing_dimension(warehouse, *args), merge_args
        )
    )
    warehouse.publish()
    return merged_df.select("dimension", "name", "id", "stored_id", "type", "status")


def customers_upsert(
    spark: SparkSession, data_dir: str, runs: Sequence[DeliveryDays] = SCHEDULED_RUNS
) -> DataFrame:
    """Upsert each run's deliveries and return the latest valid details for each customer."""
    warehouse = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)
    for run, days in enumerate(runs, start=1):
        latest.upsert_customers(warehouse, Staged(raw.delivered(days)), run)
    return warehouse.table(latest.LATEST_CUSTOMERS.name)


def tickets_upsert(
    spark: SparkSession, data_dir: str, runs: Sequence[DeliveryDays] = SCHEDULED_RUNS
) -> DataFrame:
    """Upsert each run's deliveries and return the latest amounts and winnings for each ticket."""
    warehouse = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)
    for days in runs:
        latest.upsert_tickets(warehouse, Staged(raw.delivered(days)))
    return money_as_double(warehouse.table(latest.LATEST_TICKETS.name))


def logins_append_once(
    spark: SparkSession, data_dir: str, runs: Sequence[DeliveryDays] = OVERLAPPING_RUNS
) -> DataFrame:
    """Append overlapping login deliveries idempotently and return row counts for each run."""
    warehouse = Warehouse.temporary(spark)
    staged = read_staged(spark, data_dir)
    counts, stored_count = [], 0
    for run, days in enumerate(runs, start=1):
        with Scratch(spark) as scratch:
            input_count = append_logins(
                warehouse, staged.delivered(days)[LOGINS], scratch
            ).count()
        warehouse.publish()
        previous_count = stored_count
        stored_count = warehouse.table("logins").count()
        counts.append((run, input_count, stored_count - previous_count, stored_count))
    return spark.createDataFrame(
        counts, "run int, offered bigint, appended bigint, stored bigint"
    )


def logins_month_backfill(
    spark: SparkSession, data_dir: str, months: Sequence[int] = BACKFILLED_MONTHS
) -> DataFrame:
    """Load on-time logins, backfill ``months`` with late arrivals, and compare monthly counts."""
    warehouse = Warehouse.temporary(spark)
    staged = read_staged(spark, data_dir)
    logins = with_pushdown_barrier(staged[LOGINS], "timestamp")
    logins = logins.where(col("timestamp") >= staged.rules.calendar_start)

    with Scratch(spark) as scratch:
        append_logins(
            warehouse, logins.where(datediff("load_date", utc_date()) <= 1), scratch
        )
    warehouse.publish()
    before_df = warehouse.table("logins").withColumn("backfilled", lit(False))
    backfill_logins(warehouse, logins, months)
    warehouse.publish()
    after_df = warehouse.table("logins").withColumn("backfilled", lit(True))

    return (
        union_by_name([before_df, after_df])
        .groupBy(utc_year(), utc_month())
        .agg(
            count_if(~col("backfilled")).alias("rows_before"),
            count_if("backfilled").alias("rows_after"),
        )
    )


def warehouse_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try writing unvalidated rows to the fact tables and report NOT NULL violations by column."""
    return run_trial_writes(Warehouse.temporary(spark), read_staged(spark, data_dir))


def quarantine_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections to a loaded warehouse and compare its totals and quarantine counts."""
    warehouse = Warehouse.temporary(spark)
    raw = read_feeds(spark, data_dir)

    def compute_metrics(suffix: str) -> DataFrame:
        errors = warehouse.table(QUARANTINE.name).select(
            "feed", explode(split("reasons", ","))
        )
        errors = errors.groupBy(*errors.columns).agg(count("*"), lit(None))
        totals = warehouse.totals().select(lit("warehouse"), "*")
        return totals.union(errors).toDF(
            "scope", "item", f"rows_{suffix}", f"amount_{suffix}"
        )

    load_warehouse(warehouse, raw, quarantine=True)
    before_df = compute_metrics("before")
    readmit(warehouse, raw, feeds.read_corrections(spark, data_dir))
    comparison_df = before_df.join(
        compute_metrics("after"), ["scope", "item"], "left"
    ).fillna({"rows_after": 0})
    return money_as_double(comparison_df).select(
        "scope", "item", "rows_before", "rows_after", "amount_before", "amount_after"
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    load_tables(warehouse, read_staged(spark, data_dir), table_names)
    warehouse.publish()
    return warehouse
