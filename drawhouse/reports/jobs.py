"""Report jobs that read feed tables from a directory and cast money to double for charting.

Jobs that accept a ``StarSource`` need only the eight star schema tables, so they can also run
against a stored warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from drawhouse.functions.calendar import EventDays
from drawhouse.functions.money import money_as_double
from drawhouse.model.dimensions import customer_versions
from drawhouse.model.facts import valid_events
from drawhouse.model.history import contact_history
from drawhouse.model.star import (
    StarSource,
    StoredStar,
    read_staged,
    read_star,
    resolve_star,
)
from drawhouse.plans.full_load import load_temporary_warehouse
from drawhouse.reports import (
    billing,
    charts,
    customers,
    estimates,
    journeys,
    products,
    websites,
)
from drawhouse.reports.extract import build_denormalized_extract
from drawhouse.sources.feeds import LOGINS, LOTTERY, REGISTRATIONS, read_feeds
from drawhouse.sources.scratch import create_temp_folder
from drawhouse.sources.store import TableStore

# Output column name to website mappings for the two website charts.
LOGIN_CHART_WEBSITES = {
    "site_alder": "siteAlder",
    "site_birch": "siteBirch",
    "site_cedar": "siteCedar",
    "site_dogwood": "siteDogwood",
}
REGISTRATION_CHART_WEBSITES = {
    "site_elm": "siteElm",
    "site_fir": "siteFir",
    "site_ginkgo": "siteGinkgo",
    "site_hazel": "siteHazel",
}
EXTRACT_DAYS = EventDays(date(2018, 12, 15), date(2019, 2, 14))


def billing_by_year(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate billing for known customers by year."""
    return money_as_double(billing.by_year(resolve_star(spark, source)))


def billing_by_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate billing for known customers by month."""
    return money_as_double(billing.by_month(resolve_star(spark, source)))


def billing_monthly_diff(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the month-over-month change in billing, in chronological order."""
    return money_as_double(billing.monthly_difference(resolve_star(spark, source)))


def billing_cube(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate billing and buyers by year, website and product type, with all subtotals."""
    return money_as_double(billing.cube(resolve_star(spark, source)))


def billing_by_customer_age(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate billing by customer age on the purchase date, which exposes sales to minors."""
    return money_as_double(billing.by_customer_age(resolve_star(spark, source)))


def billing_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate billing by the customer's country and state as of the booking time."""
    star = read_star(spark, data_dir)
    history = contact_history(customer_versions(star.staged))
    return money_as_double(billing.by_residence(star, history))


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the booked amounts excluded from the billing reports, by reason."""
    star = read_star(spark, data_dir)
    return money_as_double(billing.reconcile_billing(star, star.staged[REGISTRATIONS]))


def items_sold_by_type_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count items sold per product type and month of the year."""
    return products.items_by_type_and_month(resolve_star(spark, source))


def billing_by_product_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute monthly sales per product, with monthly share and prior-year billing."""
    return money_as_double(products.monthly_sales(resolve_star(spark, source)))


def game_payout_ratio(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the ratio of winnings to settled stakes per game and year."""
    return money_as_double(products.payouts(resolve_star(spark, source)))


def product_affinity(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute lift for each pair of games with buyers in common."""
    return products.affinity(resolve_star(spark, source))


def discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lottery ticket discounts by game and discount type."""
    return money_as_double(products.discounts(read_feeds(spark, data_dir)[LOTTERY]))


def logins_by_website_month(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count logins per website and month."""
    return websites.logins_by_month(resolve_star(spark, source))


def registrations_by_website_weekday(
    spark: SparkSession, source: StarSource
) -> DataFrame:
    """Count registrations per website and weekday."""
    return websites.registrations_by_weekday(resolve_star(spark, source))


def website_daily_scorecard(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute daily registration, login and booking metrics per website."""
    return money_as_double(websites.daily_scorecard(resolve_star(spark, source)))


def website_activity_trend(spark: SparkSession, source: StarSource) -> DataFrame:
    """Segment each website's monthly visitors into new, retained and returning."""
    return websites.activity_trend(resolve_star(spark, source))


def rolling_active_customers(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count distinct visitors per website over rolling 1-, 7- and 30-day windows."""
    return websites.rolling_active_visitors(resolve_star(spark, source))


def customer_monthly_billing(spark: SparkSession, source: StarSource) -> DataFrame:
    """Aggregate billing by known customer, month and product type, with a running total."""
    return money_as_double(customers.monthly_billing(resolve_star(spark, source)))


def top_customers_per_website(spark: SparkSession, source: StarSource) -> DataFrame:
    """Rank the top ten known customers by billing per website and year."""
    return money_as_double(customers.top_per_website(resolve_star(spark, source)))


def rolling_customer_spend(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute rolling 7- and 30-day spend per customer, for spending limit checks."""
    return money_as_double(customers.rolling_spend(resolve_star(spark, source)))


def customer_summary(spark: SparkSession, source: StarSource) -> DataFrame:
    """Summarize lifetime activity in one row per known customer."""
    return money_as_double(customers.summary(resolve_star(spark, source)))


def registrations_by_location(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count registrations per month, country and state."""
    return customers.registrations_by_location(resolve_star(spark, source))


def login_sessions(spark: SparkSession, source: StarSource) -> DataFrame:
    """Sessionize logins using a 30-minute inactivity gap."""
    return journeys.sessions(resolve_star(spark, source))


def booking_login_attribution(spark: SparkSession, source: StarSource) -> DataFrame:
    """Attribute each booking to the customer's most recent login on the same website."""
    return journeys.login_before_booking(resolve_star(spark, source))


def website_switching(spark: SparkSession, source: StarSource) -> DataFrame:
    """Count website transitions between consecutive logins."""
    return journeys.website_transitions(resolve_star(spark, source))


def registration_funnel(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute the conversion funnel from registration to first login to first purchase."""
    return journeys.funnel(resolve_star(spark, source))


def cohort_retention(spark: SparkSession, source: StarSource) -> DataFrame:
    """Compute retention and spend over time for each monthly registration cohort."""
    return money_as_double(journeys.cohort_retention(resolve_star(spark, source)))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per website and month, with totals, in a single scan."""
    staged = read_staged(spark, data_dir)
    is_in_calendar = col("timestamp") >= staged.rules.calendar_start
    return estimates.active_customers(
        valid_events(staged[LOGINS]).where(is_in_calendar)
    )


def approx_spend_quantiles(spark: SparkSession, source: StarSource) -> DataFrame:
    """Estimate the median and upper percentiles of monthly customer spend."""
    return estimates.spend_quantiles(resolve_star(spark, source))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (bots and shared accounts) with at least 0.1% of all login rows."""
    return estimates.find_heavy_hitters(read_staged(spark, data_dir)[LOGINS])


def pivot_items_by_type(spark: SparkSession, source: StarSource) -> DataFrame:
    """Pivot items sold by month of the year into one column per product type."""
    return charts.items_by_type(resolve_star(spark, source))


def pivot_logins_by_website(spark: SparkSession, source: StarSource) -> DataFrame:
    """Pivot monthly logins into one column for each of four websites."""
    return charts.logins_by_website(resolve_star(spark, source), LOGIN_CHART_WEBSITES)


def pivot_registrations_by_website(
    spark: SparkSession, source: StarSource
) -> DataFrame:
    """Pivot registrations per weekday into one column for each of four websites."""
    return charts.registrations_by_website(
        resolve_star(spark, source), REGISTRATION_CHART_WEBSITES
    )


def warehouse_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, export the six standard reports, and return them as chart series."""
    report_store = TableStore(spark, create_temp_folder(spark, "reports"))
    charts.export_reports(
        StoredStar(load_temporary_warehouse(spark, data_dir)), report_store
    )
    return charts.read_chart_series(report_store)


def warehouse_period_query(
    spark: SparkSession, data_dir: str, date_range: EventDays = EXTRACT_DAYS
) -> DataFrame:
    """Load a warehouse and extract facts in a date range, pruning other months' partitions."""
    return money_as_double(
        build_denormalized_extract(
            load_temporary_warehouse(spark, data_dir), date_range
        )
    )
