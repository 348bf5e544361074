"""Chart-ready reports: pivoted to wide tables, or saved and read back as labelled series."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit

from drawhouse.functions.calendar import WEEKDAYS
from drawhouse.model.dimensions import INSTANT_GAME, LOTTERY_GAME
from drawhouse.model.star import Star
from drawhouse.operators.rows import union_by_name
from drawhouse.reports import billing, products, websites
from drawhouse.session import map_concurrently
from drawhouse.sources.store import TableStore


@dataclass(frozen=True)
class Chart:
    """A report and the columns that provide its chart's labels, values and series."""

    report: Callable[[Star], DataFrame]
    label: str
    value: str
    series: str | None = None


STANDARD_CHARTS = {
    "billing_by_year": Chart(billing.by_year, "year", "total_bill"),
    "billing_by_month": Chart(billing.by_month, "year_month", "total_bill"),
    "items_sold_by_type_month": Chart(
        products.items_by_type_and_month, "month", "items_sold", series="type"
    ),
    "logins_by_website_month": Chart(
        websites.logins_by_month, "year_month", "num_access", series="name"
    ),
    "registrations_by_website_weekday": Chart(
        websites.registrations_by_weekday, "weekday", "num_registrations", series="name"
    ),
    "billing_monthly_diff": Chart(
        billing.monthly_difference, "year_month", "monthly_diff"
    ),
}


def export_reports(star: Star, store: TableStore) -> None:
    """Save each standard report as a separate table and publish them together."""

    def save_report(name: str) -> None:
        store.save(name, STANDARD_CHARTS[name].report(star))

    list(map_concurrently(store.spark, save_report, STANDARD_CHARTS))
    store.publish()


def read_chart_series(store: TableStore) -> DataFrame:
    """Read the saved standard reports in long format: ``report``, ``series``, ``label``, ``value``."""
    return union_by_name(
        store.table(name).select(
            lit(name).alias("report"),
            (col(chart.series) if chart.series else lit("all")).alias("series"),
            col(chart.label).cast("string").alias("label"),
            col(chart.value).cast("double").alias("value"),
        )
        for name, chart in STANDARD_CHARTS.items()
    )


def items_by_type(star: Star) -> DataFrame:
    """Pivot items sold to one row per month of the year and one column per product type."""
    pivot_columns = {"instant_games": INSTANT_GAME, "lottery_games": LOTTERY_GAME}
    return _pivot_counts(
        products.items_by_type_and_month(star),
        "month",
        "type",
        "items_sold",
        pivot_columns,
    )


def logins_by_website(star: Star, pivot_columns: Mapping[str, str]) -> DataFrame:
    """Pivot logins to one row per month; ``pivot_columns`` maps output columns to websites."""
    return _pivot_counts(
        websites.logins_by_month(star),
        "year_month",
        "name",
        "num_access",
        pivot_columns,
    )


def registrations_by_website(star: Star, pivot_columns: Mapping[str, str]) -> DataFrame:
    """Pivot registrations to one row per weekday (all seven) and one column per selected website."""
    counts = websites.registrations_by_weekday(star).where(
        col("name").isin(*pivot_columns.values())
    )
    weekdays = counts.sparkSession.range(len(WEEKDAYS)).select(
        get(lit(list(WEEKDAYS)), col("id").cast("int")).alias("weekday"),
        (col("id") + 1).cast("int").alias("weekday_no"),
    )
    pivoted = _pivot_counts(
        counts, "weekday", "name", "num_registrations", pivot_columns
    )
    return weekdays.join(pivoted, "weekday", "left").fillna(0)


def _pivot_counts(
    counts: DataFrame,
    label_column: str,
    series_column: str,
    value_column: str,
    pivot_columns: Mapping[str, str],
) -> DataFrame:
    pivoted = (
        counts.groupBy(label_column)
        .pivot(series_column, list(pivot_columns.values()))
        .sum(value_column)
    )
    return pivoted.toDF(label_column, *pivot_columns).fillna(0, list(pivot_columns))
