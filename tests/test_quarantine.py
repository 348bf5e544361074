"""Tests that quarantined rows persist across loads and are readmitted once corrected.

All invalid rows and corrections in this module are synthetic test data.
"""

from datetime import date

import pytest

from drawhouse.model.warehouse import Warehouse
from drawhouse.plans.deliveries import ChangedInputError
from drawhouse.plans.full_load import load_warehouse
from drawhouse.plans.incremental import quarantine_deliveries
from drawhouse.plans.readmission import readmit
from drawhouse.quality.differences import diff_warehouses
from drawhouse.sources.feeds import (
    LOGINS,
    LOTTERY,
    REGISTRATIONS,
    DeliveryDays,
    read_corrections,
    read_feeds,
)
from tests.support import (
    NEXT_DAY,
    NOON,
    correction,
    login,
    instant_play,
    registration,
    collect_sorted_rows,
    ticket,
    write_tables,
)

EARLIER = "2019-01-10 08:00:00"
LATER = date(2019, 4, 1)
GUEST = login(customernumber="guest")
NAMELESS = login(site=None, load_date=LATER)


def test_daily_quarantine_retains_earlier_rejects_and_is_idempotent(warehouse, feeds):
    for rows in ([GUEST, login()], [NAMELESS], [GUEST, NAMELESS], [GUEST, GUEST]):
        quarantine_deliveries(warehouse, feeds(customer_logins=rows), DeliveryDays())
    assert collect_sorted_rows(
        warehouse.table("quarantine"), "load_date", "feed", "fields", "reasons"
    ) == [
        *[(NEXT_DAY, "logins", [NOON, "north", "guest"], "customer")] * 2,
        (LATER, "logins", [NOON, None, "1"], "site"),
    ]


def test_readmission_matches_full_load_of_corrected_feeds(
    spark, warehouse, feeds, tmp_path, as_if_large
):
    duplicate_registration = registration(customeremail="none")
    mistyped_registration = registration(
        customeremail="none", customernumber="5", site="typo"
    )
    conflicting_ticket = ticket("7", EARLIER, game="WHEEL", feeamountincents="free")
    email_fix = {"customeremail": "ada@example.com"}
    changes = [
        (LOGINS, GUEST, {"customernumber": "2"}),
        (REGISTRATIONS, duplicate_registration, email_fix | {"customernumber": "4"}),
        (REGISTRATIONS, mistyped_registration, email_fix | {"site": "south"}),
        (
            LOTTERY,
            conflicting_ticket,
            {"ticketid": "8", "game": "KENO", "feeamountincents": "0"},
        ),
    ]

    def build_tables(
        guest_login, duplicate_registration, mistyped_registration, conflicting_ticket
    ) -> dict:
        return {
            "customer_logins": [
                login(),
                guest_login,
                guest_login | {"load_date": LATER},
                NAMELESS,
            ],
            "customer_registrations": [
                registration(),
                duplicate_registration,
                mistyped_registration,
            ],
            "lottery_purchases": [ticket("7"), conflicting_ticket],
            "instant_purchases": [instant_play()],
        }

    corrections = [
        correction(n, feed, row, **fix) for n, (feed, row, fix) in enumerate(changes, 1)
    ]
    corrections += [
        correction(0, LOGINS, GUEST, LATER, customernumber="3"),
        correction(5, LOGINS, login(), site="sound already"),
        correction(6, LOGINS, NAMELESS, timestamp="never"),
        correction(7, LOGINS, NAMELESS, site="north") | {"feed": "LOGINS"},
        correction(8, LOGINS, NAMELESS) | {"corrected": None},
    ]
    uncorrected_tables = build_tables(*(row for _, row, _ in changes))
    feeds_dir = write_tables(
        tmp_path / "feeds", **uncorrected_tables, feed_corrections=corrections
    )
    raw = read_feeds(spark, feeds_dir)
    corrections_df = read_corrections(spark, feeds_dir)
    load_warehouse(warehouse, raw, quarantine=True)
    initial_websites = collect_sorted_rows(warehouse.table("websites"))

    with pytest.raises(ChangedInputError):
        readmit(warehouse, raw.delivered(DeliveryDays(end=LATER)), corrections_df)
    readmit(warehouse, raw, corrections_df, before=LATER)
    for _ in range(2):
        readmit(warehouse, raw, corrections_df)

    assert set(initial_websites) < set(collect_sorted_rows(warehouse.table("websites")))
    assert collect_sorted_rows(warehouse.table("quarantine"), "reasons") == [("site",)]
    assert collect_sorted_rows(
        warehouse.table("correction_outcomes").drop("feed", "corrected_on")
    ) == [
        (0, "no_match", 0, None, None),
        (1, "applied", 2, "customer", None),
        (2, "applied", 1, "bad_email", None),
        (3, "applied", 1, "bad_email", None),
        (4, "applied", 1, "fee", None),
        (5, "no_match", 0, None, None),
        (6, "still_faulty", 0, None, "time,site"),
        (7, "unknown_feed", 0, None, None),
        (8, "malformed", 0, None, None),
    ]
    expected = Warehouse.temporary(spark)
    load_warehouse(
        expected, feeds(**build_tables(*(row | fix for _, row, fix in changes)))
    )
    diff_df = diff_warehouses(expected, warehouse)
    assert collect_sorted_rows(diff_df, "table_name", "website", "change") == [
        ("websites", "typo", "inserted")
    ]

    load_warehouse(warehouse, raw, quarantine=True)
    assert diff_warehouses(expected, warehouse).isEmpty()
    assert warehouse.table("quarantine").count() == 1
