"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from drawhouse.catalog import STREAMS
from drawhouse.definitions import definition
from drawhouse.functions.money import money_as_double
from drawhouse.model.facts import EVENT_KEY
from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import Warehouse
from drawhouse.plans.tables import load_tables
from drawhouse.streaming.billing import monthly_billing
from drawhouse.streaming.quality import reject_rates
from drawhouse.streaming.runner import drain, start
from tests.support import (
    NEXT_DAY,
    NOON,
    assert_matches_sql,
    epoch,
    login,
    instant_play,
    registration,
    collect_sorted_rows,
    ticket,
    write_table,
)

# Maps each stream to the job whose reference SQL it must match and a function to read its output.
STREAM_OUTPUTS = {
    "logins": (
        "stream_logins_fact",
        lambda warehouse: warehouse.named_fact("logins").select(*EVENT_KEY),
    ),
    "hourly_logins": (
        "stream_logins_hourly",
        lambda warehouse: warehouse.table("hourly_logins"),
    ),
    "sessions": (
        "stream_login_sessions",
        lambda warehouse: warehouse.table("sessions"),
    ),
    "customers": (
        "stream_customers_dimension",
        lambda warehouse: warehouse.table("customers"),
    ),
    "monthly_billing": (
        "stream_billing_by_month",
        lambda warehouse: money_as_double(monthly_billing(warehouse)),
    ),
    "plays_without_login": (
        "stream_plays_without_login",
        lambda warehouse: warehouse.table("plays_without_login"),
    ),
    "feed_quality": ("stream_feed_quality", reject_rates),
}


class Inbox:
    def __init__(self, folder: Path, stream_name: str, warehouse: Warehouse):
        self.folder = folder
        self.stream = STREAMS[stream_name]
        self.warehouse = warehouse
        self._deliveries = 0

    def put(self, **tables: list[dict]) -> "Inbox":
        self._deliveries += 1
        for table in (feed.table for feed in self.stream.feeds):
            path = self.folder / table / f"{self._deliveries}.parquet"
            write_table(path, table, tables.get(table, []))
        return self

    def drain(self, **overrides) -> None:
        drain(replace(self.stream, **overrides), self.warehouse, str(self.folder))

    @property
    def checkpoint(self) -> Path:
        return Path(self.warehouse.root, "_streams", self.stream.name)


@pytest.fixture
def inbox_of(tmp_path, warehouse):
    return lambda stream_name: Inbox(tmp_path / "inbox", stream_name, warehouse)


def test_failed_batch_is_counted_exactly_once_after_retry(warehouse, inbox_of):
    inbox = inbox_of("feed_quality").put(
        customer_logins=[login(), login(customernumber="guest")]
    )

    def apply_and_crash(*args) -> None:
        inbox.stream.apply(*args)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        inbox.drain(apply=apply_and_crash)
    inbox.drain()

    assert collect_sorted_rows(reject_rates(warehouse)) == [
        ("logins", NEXT_DAY, 2, 1, 0.5)
    ]
    raw_record = {"timestamp": NOON, "site": "north", "customernumber": "guest"}
    assert collect_sorted_rows(warehouse.table("rejected_rows"), "reasons", "raw") == [
        ("customernumber", raw_record)
    ]


def test_restart_raises_when_checkpoint_is_missing(inbox_of, tmp_path):
    inbox = inbox_of("customers").put(customer_registrations=[registration()])
    inbox.drain()
    inbox.checkpoint.rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        inbox.drain()


def test_late_login_merges_sessions_across_month_boundary(warehouse, inbox_of):
    first_ts = "2019-02-28 23:30:00"
    middle_ts = "2019-03-01 00:00:00"
    last_ts = "2019-03-01 00:30:00"
    inbox = inbox_of("sessions").put(customer_logins=[login(first_ts), login(last_ts)])
    inbox.drain()
    assert warehouse.table("sessions").count() == 2

    inbox.put(customer_logins=[login(middle_ts)]).put(customer_logins=[login(first_ts)])
    start(
        inbox.stream, warehouse, str(inbox.folder), files_per_batch=1
    ).awaitTermination()
    assert collect_sorted_rows(warehouse.table("sessions")) == [
        (1, "north", epoch(first_ts), epoch(last_ts), 3)
    ]


def test_late_login_matches_multi_day_session_with_partition_pruning(
    warehouse, inbox_of, as_if_large, monkeypatch
):
    session_logins = [
        login(f"2019-03-0{day} {hour:02d}:{minute_tens}0:00")
        for day in range(1, 6)
        for hour in range(24)
        for minute_tens in (0, 3)
    ]
    inbox = inbox_of("sessions").put(
        customer_logins=[*session_logins, login("2019-09-01 12:00:00")]
    )
    inbox.drain()

    read_dfs, original_read = [], warehouse.read
    monkeypatch.setattr(
        warehouse,
        "read",
        lambda *args: read_dfs.append(original_read(*args)) or read_dfs[-1],
    )
    inbox.put(customer_logins=[login("2019-03-01 00:10:00")]).drain()
    assert not any(
        "period=201909" in file for df in read_dfs for file in df.inputFiles()
    )
    assert collect_sorted_rows(warehouse.table("sessions"), "logins") == [
        (1,),
        (len(session_logins) + 1,),
    ]


def test_duplicate_batch_with_no_matched_plays_leaves_tables_unchanged(
    warehouse, inbox_of
):
    batch = {
        "instant_purchases": [instant_play(customernumber="2")],
        "customer_logins": [login()],
    }
    inbox = inbox_of("plays_without_login")
    snapshots = []
    for _ in range(2):
        inbox.put(**batch).drain()
        snapshots.append(
            {name: dict(warehouse.folders(name)) for name in warehouse.names()}
        )
    assert snapshots[0] == snapshots[1]


def test_login_matches_play_across_year_boundary_in_either_arrival_order(
    warehouse, inbox_of
):
    login_ts = "2019-12-31 23:45:00"
    play_ts = "2020-01-01 00:15:00"
    inbox = inbox_of("plays_without_login")
    for play_customer, login_customer, expected_unmatched in (
        ("1", "2", [(1,)]),
        ("2", "1", []),
    ):
        inbox.put(
            instant_purchases=[
                instant_play(timestamp=play_ts, customernumber=play_customer)
            ],
            customer_logins=[login(login_ts, customernumber=login_customer)],
        ).drain()
        assert (
            collect_sorted_rows(
                warehouse.table("plays_without_login"), "customernumber"
            )
            == expected_unmatched
        )


def test_replaced_booking_is_retracted_from_original_billing_month(
    warehouse, inbox_of, feeds
):
    load_tables(
        warehouse, Staged(feeds(customer_registrations=[registration()])), ["customers"]
    )
    warehouse.publish()
    inbox = inbox_of("monthly_billing")
    inbox.put(lottery_purchases=[ticket()]).drain()
    assert collect_sorted_rows(monthly_billing(warehouse)) == [("2019-3", 1, 2.5)]
    inbox.put(
        lottery_purchases=[ticket(time="2019-01-10 08:00:00", amountincents=None)]
    ).drain()
    assert collect_sorted_rows(monthly_billing(warehouse)) == [("2019-1", 1, None)]


def test_quarantines_future_and_late_logins_but_counts_delayed_files(
    warehouse, inbox_of
):
    future_ts = "2041-01-01 00:00:00"
    cutoff_date = date(2019, 3, 12)
    late_date = date(2019, 3, 13)
    inbox = inbox_of("hourly_logins")
    inbox.put(customer_logins=[login(), login(future_ts)]).drain()
    logins_at_cutoff = [
        login(customernumber=number, load_date=cutoff_date) for number in "122"
    ]
    inbox.put(
        customer_logins=[
            *logins_at_cutoff,
            login(customernumber="3", load_date=late_date),
        ]
    ).drain()

    assert collect_sorted_rows(warehouse.table("hourly_logins")) == [
        ("north", epoch(NOON), 2)
    ]
    quarantined = collect_sorted_rows(
        warehouse.table("untimely_logins"), "customernumber", "datetime"
    )
    assert quarantined == [(1, future_ts), (3, NOON)]

    january_ts = "2019-01-10 08:00:00"
    for _ in range(2):
        inbox.put(
            customer_logins=[login(january_ts, load_date=date(2019, 1, 11))]
        ).drain()
        counts = collect_sorted_rows(
            warehouse.table("hourly_logins"), "hour_start", "logins"
        )
        assert counts == [(epoch(january_ts), 1), (epoch(NOON), 2)]
