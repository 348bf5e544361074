"""Tests that invalid rows are quarantined intact and data quality checks detect bad data."""

from collections import Counter
from datetime import date
from decimal import Decimal

from drawhouse.model.staging import Staged
from drawhouse.quality.acceptance import run_acceptance_checks
from drawhouse.quality.deliveries import find_outages, summarize_misdated_tickets
from drawhouse.quality.quarantine import validate_feed, write_accepted_and_quarantined
from drawhouse.quality.vocabulary import find_spelling_variants
from drawhouse.sources.feeds import FEEDS, read_feeds
from tests.support import NOON, epoch, create_df, login, collect_sorted_rows, ticket


def test_input_splits_losslessly_into_accepted_and_quarantined_rows(
    spark, warehouse, messy_dir
):
    raw = read_feeds(spark, messy_dir)
    for feed in FEEDS:
        for _ in range(2):
            write_accepted_and_quarantined(
                warehouse, feed, validate_feed(feed, raw[feed])
            )
        accepted, quarantined = (
            Counter(
                collect_sorted_rows(
                    warehouse.table(f"{status}_{feed.name}"), *raw[feed].columns
                )
            )
            for status in ("accepted", "quarantined")
        )
        assert accepted and quarantined and not accepted & quarantined
        assert accepted + quarantined == Counter(collect_sorted_rows(raw[feed]))


def test_acceptance_checks_report_each_violation_type(spark, warehouse):
    warehouse.reset()
    websites = [(1, "north"), (1, "south"), (2, None)]
    warehouse.write("websites", create_df(spark, websites, "id bigint, name string"))
    invalid_df = create_df(spark, [(1, "no address")], "id bigint, email string")
    customers_df = warehouse.read("customers").unionByName(
        invalid_df, allowMissingColumns=True
    )
    warehouse.write("customers", customers_df)

    checks = {row[:2]: row[2:] for row in run_acceptance_checks(warehouse).collect()}
    assert len(checks) == 30
    assert checks["websites", "rows"] == (3, True)
    assert (
        checks["websites", "repeated_keys"]
        == checks["websites", "missing_values"]
        == (1, False)
    )
    assert (
        checks["customers", "bad_emails"]
        == checks["customers", "missing_values"]
        == (1, False)
    )
    assert checks["logins", "rows"] == checks["logins", "websites"] == (0, False)


def logins(count: int, site: str, event_day: int, load_day: int) -> list[dict]:
    timestamp = f"2019-03-{event_day} 12:00:00"
    return [login(timestamp, site=site, load_date=date(2019, 3, load_day))] * count


def test_outage_backlog_counts_as_recovered_regardless_of_arrival_date(feeds):
    rows = logins(1, "north", 10, 14)
    for event_day, load_day in {10: 11, 11: 12, 12: 16, 13: 16, 14: 15}.items():
        rows += logins(50, "north", event_day, load_day)
    # Only 1 of the 10 ways to choose 3 of 5 days excludes both outage days.
    assert collect_sorted_rows(find_outages(Staged(feeds(customer_logins=rows)))) == [
        ("logins", "north", date(2019, 3, 12), 2, False, 100.0, 100, 1.0)
    ]


def test_ongoing_outage_is_open_and_low_volume_gaps_score_low(feeds):
    active_days = {
        "north": range(10, 20),
        "south": range(10, 14),
        "tiny": [10, 13, 16, 19],
    }
    rows = [
        row
        for site in active_days
        for day in active_days[site]
        for row in logins(5, site, day, day + 1)
    ]
    outages_df = find_outages(Staged(feeds(customer_logins=rows))).drop("feed")
    assert collect_sorted_rows(outages_df) == [
        ("south", date(2019, 3, 14), 6, True, 20.0, 0, 2.32),
        *(("tiny", date(2019, 3, day), 2, False, 5.0, 0, 0.48) for day in (11, 14, 17)),
    ]


def test_tickets_with_epoch_second_timestamps_are_aggregated_by_corrected_month(feeds):
    epoch_seconds = str(epoch(NOON))
    raw = feeds(
        lottery_purchases=[
            ticket("1", timestampunix=epoch_seconds),
            ticket("1", timestampunix=epoch_seconds),
            ticket("2", timestampunix=epoch_seconds, amountincents="100"),
            ticket("sound"),
            ticket("after its delivery", timestampunix=str(epoch("2019-04-01"))),
            ticket("no customer", timestampunix=epoch_seconds, customernumber=None),
        ]
    )
    assert collect_sorted_rows(summarize_misdated_tickets(Staged(raw))) == [
        ("north", 2019, 3, 2, Decimal("3.5"))
    ]


def test_most_frequent_spelling_is_canonical(feeds):
    sites = ["north", "north", "NORTH", "north ", "south", None]
    assert collect_sorted_rows(
        find_spelling_variants(
            feeds(customer_logins=[login(site=site) for site in sites])
        )
    ) == [
        ("website", "NORTH", "north", 1, 0.25),
        ("website", "north ", "north", 1, 0.25),
    ]
