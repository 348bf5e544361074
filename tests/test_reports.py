"""Tests comparing reports from feeds and a stored warehouse with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from drawhouse.functions.calendar import EventDays
from drawhouse.model.star import StoredStar
from drawhouse.plans.full_load import load_temporary_warehouse
from drawhouse.reports import jobs
from drawhouse.reports.extract import build_denormalized_extract
from tests.support import (
    epoch,
    login,
    instant_play,
    registration,
    collect_sorted_rows,
    ticket,
    write_tables,
)

SEPTEMBER = "2018-09-30 23:59:59"
OCTOBER = "2018-10-01 00:00:00"
JANUARY = "2019-01-15 10:00:00"


def make_registration_in_state(timestamp: str, state: str, **overrides) -> dict:
    address = {
        "primaryaddress_sovereignstate": "Pelland",
        "primaryaddress_federalstate": state,
    }
    return registration(timestamp, **address, **overrides)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        customer_registrations=[
            make_registration_in_state("2018-09-03 08:00:00", "Vale"),
            make_registration_in_state("2018-12-02 08:00:00", "Mark", site="south"),
        ],
        customer_logins=[
            login(SEPTEMBER),
            login(SEPTEMBER),
            login(OCTOBER),
            login(None),
        ],
        lottery_purchases=[
            ticket("1", SEPTEMBER),
            ticket("1", OCTOBER, amountincents="999"),
            ticket("2", OCTOBER, amountincents="1000"),
            ticket("3", OCTOBER, amountincents="400", customernumber="99"),
            ticket("4", None),
        ],
        instant_purchases=[
            instant_play(timestamp=OCTOBER),
            instant_play("Q", timestamp=JANUARY),
        ],
    )


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    return load_temporary_warehouse(spark, data_dir)


@pytest.fixture(params=["feeds", "warehouse"])
def source(request, data_dir, stored):
    return data_dir if request.param == "feeds" else StoredStar(stored)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (jobs.billing_by_year, [(2018, 14.0), (2019, 1.5)]),
        (jobs.billing_by_month, [("2018-10", 11.5), ("2018-9", 2.5), ("2019-1", 1.5)]),
        (
            jobs.items_sold_by_type_month,
            [
                ("instant_game", 1, 1),
                ("instant_game", 10, 1),
                ("lottery_game", 9, 1),
                ("lottery_game", 10, 2),
            ],
        ),
        (
            jobs.logins_by_website_month,
            [("north", "2018-10", 1), ("north", "2018-9", 1)],
        ),
        (
            jobs.registrations_by_website_weekday,
            [("north", "Mon", 1), ("south", "Sun", 1)],
        ),
    ],
)
def test_standard_reports(spark, source, job, expected):
    assert collect_sorted_rows(job(spark, source)) == expected


def test_monthly_diff_is_chronological_and_includes_unknown_customers(spark, source):
    rows = [tuple(row) for row in jobs.billing_monthly_diff(spark, source).collect()]
    assert [(row[0], row[-1]) for row in rows] == [
        ("2018-9", None),
        ("2018-10", 13),
        ("2019-1", -14),
    ]


def test_billing_by_residence_uses_point_in_time_address(spark, data_dir):
    billing_df = jobs.billing_by_residence(spark, data_dir)
    assert collect_sorted_rows(billing_df, "year", "federalstate", "total_bill") == [
        (2018, "Vale", 14),
        (2019, "Mark", 1.5),
    ]


def test_single_month_query_prunes_other_partitions(spark, stored):
    october = EventDays(date(2018, 10, 1), date(2018, 10, 31))
    stored.register_views(october)
    result_dfs = [
        build_denormalized_extract(stored, october),
        jobs.billing_by_month(spark, StoredStar(stored, october)),
        spark.sql("SELECT * FROM bookings JOIN logins USING (timestamp)"),
    ]
    for df in result_dfs:
        fact_files = [
            file
            for file in df.inputFiles()
            if "/bookings/" in file or "/logins/" in file
        ]
        assert fact_files and all("period=201810/" in file for file in fact_files)
    columns = "fact_table", "customernumber", "timestamp", "federalstate", "fee"
    assert collect_sorted_rows(result_dfs[0], *columns) == [
        ("bookings", 1, epoch(OCTOBER), "Vale", Decimal("0.10")),
        ("bookings", 1, epoch(OCTOBER), "Vale", Decimal("0.25")),
        ("bookings", 99, epoch(OCTOBER), None, Decimal("0.25")),
        ("logins", 1, epoch(OCTOBER), "Vale", None),
    ]


def test_union_of_adjacent_date_ranges_matches_full_extract(stored, as_if_large):
    date_ranges = EventDays(last=date(2018, 9, 30)), EventDays(first=date(2018, 10, 1))
    early_df, late_df = (
        build_denormalized_extract(stored, date_range) for date_range in date_ranges
    )
    assert collect_sorted_rows(early_df.union(late_df)) == collect_sorted_rows(
        build_denormalized_extract(stored)
    )
    assert (early_df.count(), late_df.count()) == (5, 6)
    assert build_denormalized_extract(
        stored, EventDays(first=date(2030, 1, 1))
    ).isEmpty()
