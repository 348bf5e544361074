"""Tests that repeated, interrupted, resumed and incremental loads store the same data."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from drawhouse.model import dimensions, facts
from drawhouse.model.staging import Staged
from drawhouse.model.star import FeedStar, StoredStar
from drawhouse.model.warehouse import FACTS, TABLES, Warehouse
from drawhouse.plans import latest
from drawhouse.plans.adoption import merge_existing_dimension
from drawhouse.plans.deliveries import ChangedInputError, fingerprint_deliveries
from drawhouse.plans.full_load import (
    get_completed_table_attempts,
    load_warehouse,
    resume_load,
    resume_load_from_files,
)
from drawhouse.plans.incremental import backfill_logins, load_deliveries
from drawhouse.plans.tables import load_tables
from drawhouse.rules import Rules
from drawhouse.sources.delimited import read_feed_files
from drawhouse.sources.feeds import LOGINS, DeliveryDays, read_feeds
from drawhouse.sources.jdbc import embedded_database
from drawhouse.sources.store import MissingTableError, RequiredColumnError
from tests.support import (
    NOON,
    epoch,
    create_df,
    login,
    instant_play,
    registration,
    collect_sorted_rows,
    ticket,
)

EARLIER = "2019-01-10 08:00:00"
LATER = date(2019, 4, 1)


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Return the sorted rows of each table, with surrogate keys replaced by names."""
    star = StoredStar(warehouse)
    tables = {name: warehouse.table(name) for name in ("customers", "tickets", "times")}
    tables |= {
        name: warehouse.table(name).drop("id") for name in ("websites", "products")
    }
    tables |= {name: star.fact(name) for name in FACTS}
    return {
        name: collect_sorted_rows(df, *sorted(df.columns))
        for name, df in tables.items()
    }


def folders(warehouse: Warehouse) -> dict[str, set[str]]:
    return {name: set(warehouse.folders(name)) for name in warehouse.names()}


def fail_at_logins(name, _):
    if name == "logins":
        raise InterruptedError


def fail(*_):
    raise InterruptedError


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return read_feeds(spark, messy_dir)


@pytest.fixture(scope="module")
def fully_loaded(spark, messy) -> dict[str, list[tuple]]:
    warehouse = Warehouse.temporary(spark)
    load_warehouse(warehouse, messy)
    return snapshot_warehouse(warehouse)


def test_interrupted_load_is_not_published_until_resumed(
    spark, warehouse, feeds, messy, fully_loaded
):
    load_tables(
        warehouse, Staged(feeds(customer_logins=[login()])), ["websites", "logins"]
    )
    warehouse.publish()
    published_folders = folders(warehouse)
    with pytest.raises(InterruptedError):
        load_warehouse(warehouse, messy, audit=fail_at_logins)
    interrupted_folders = folders(warehouse)

    resumed = Warehouse(spark, warehouse.root)
    assert folders(resumed) == published_folders
    resume_load(resumed, messy)

    reader = Warehouse(spark, warehouse.root)
    rewritten = {
        name for name in TABLES if folders(reader)[name] != interrupted_folders[name]
    }
    assert rewritten == {"logins", "bookings"}
    assert get_completed_table_attempts(reader) == {
        name: 1 + (name in rewritten) for name in TABLES
    }
    assert snapshot_warehouse(reader) == fully_loaded


def test_resume_from_files_keeps_load_date_and_rejects_changed_input(
    spark, warehouse, tmp_path
):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()

    def write_delivery(customer_number: int) -> None:
        csv_text = f"timestamp;site;customernumber\n{NOON};north;{customer_number}\n"
        (delivery_dir / "customerlogins.csv").write_text(csv_text)

    write_delivery(1)
    with pytest.raises(InterruptedError):
        load_warehouse(
            warehouse,
            read_feed_files(spark, str(delivery_dir), LATER),
            audit=fail_at_logins,
        )
    with pytest.raises(ChangedInputError, match="2019-04-01"):
        resume_load(
            warehouse, read_feed_files(spark, str(delivery_dir), date(2019, 4, 2))
        )
    write_delivery(2)
    with pytest.raises(ChangedInputError):
        resume_load_from_files(warehouse, str(delivery_dir))
    assert Warehouse(spark, warehouse.root).names() == []

    write_delivery(1)
    resume_load_from_files(warehouse, str(delivery_dir))
    assert snapshot_warehouse(Warehouse(spark, warehouse.root))["logins"] == [
        (1, epoch(NOON), "north")
    ]


def test_independent_tables_are_marked_complete_when_one_fails(
    warehouse, feeds, monkeypatch
):
    monkeypatch.setattr(dimensions, "customer_versions", fail)
    with pytest.raises(InterruptedError):
        load_warehouse(warehouse, feeds(customer_logins=[login()]))
    assert set(get_completed_table_attempts(warehouse)) == {
        "websites",
        "tickets",
        "products",
        "times",
    }


def test_load_fails_on_null_in_required_column(spark, warehouse, feeds, monkeypatch):
    monkeypatch.setattr(
        facts, "events", lambda df: df.withColumnRenamed("site", "website")
    )
    raw = feeds(customer_logins=[login(), login("never", customernumber="guest")])
    with pytest.raises(
        RequiredColumnError, match=r"logins.*customernumber \(1 rows\), timestamp"
    ):
        load_warehouse(warehouse, raw)
    assert (
        warehouse.table("logins").isEmpty()
        and Warehouse(spark, warehouse.root).names() == []
    )


def test_full_load_reads_each_row_once_for_fingerprinting_and_once_for_staging(
    spark, warehouse, feeds
):
    read_count = spark.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()
    raw = feeds(
        customer_logins=[login()],
        lottery_purchases=[ticket()],
        instant_purchases=[instant_play()],
    )
    load_warehouse(warehouse, raw.where(count_read_udf()))
    assert read_count.value == 2 * 3


def test_merges_new_delivery_of_same_size_and_skips_duplicate(warehouse, feeds):
    logins = feeds(customer_logins=[login(), login(site="south")])
    tickets = feeds(lottery_purchases=[ticket("1"), ticket("2")])
    merged = [
        load_deliveries(warehouse, raw, DeliveryDays())
        for raw in (logins, tickets, logins)
    ]
    assert merged == [["2019-03-06"], ["2019-03-06"], []]
    assert [warehouse.table(name).count() for name in ("logins", "bookings")] == [2, 2]


def test_fingerprint_ignores_row_order_but_not_null_position(feeds):
    row_a = login(site=None, customernumber="7")
    row_b = login(site="7", customernumber=None)
    original, reordered, duplicated = (
        fingerprint_deliveries(feeds(customer_logins=rows))
        for rows in ([row_a, row_b], [row_b, row_a], [row_a, row_a])
    )
    assert original == reordered != duplicated


def test_out_of_order_incremental_loads_match_full_load(
    warehouse, messy, fully_loaded, as_if_large
):
    late_days = DeliveryDays(start=LATER)
    early_days = DeliveryDays(end=LATER)
    load_deliveries(warehouse, messy, late_days)
    ids = {
        name: collect_sorted_rows(warehouse.table(name), "id", "name")
        for name in ("websites", "products")
    }
    load_deliveries(warehouse, messy, early_days)

    assert snapshot_warehouse(warehouse) == fully_loaded
    for name, before in ids.items():
        assert set(before) <= set(
            collect_sorted_rows(warehouse.table(name), "id", "name")
        )
    for name in ("websites", "products", *FACTS):
        assert warehouse.table(name).select("id").distinct().count() == len(
            fully_loaded[name]
        )

    before = folders(warehouse)
    assert load_deliveries(warehouse, messy, DeliveryDays()) == []
    assert folders(warehouse) == before
    with pytest.raises(ValueError, match="lottery_time_unit='ms'"):
        load_deliveries(warehouse, messy, DeliveryDays(), Rules(lottery_time_unit="s"))


def test_deduplicated_booking_is_restored_when_its_duplicate_is_superseded(
    warehouse, feeds
):
    def load_bookings(**tables) -> list[tuple]:
        load_tables(
            warehouse, Staged(feeds(**tables)), ["websites", "products", "bookings"]
        )
        return collect_sorted_rows(
            warehouse.named_fact("bookings"), "timestamp", "product"
        )

    duplicates = {
        "lottery_purchases": [ticket("12")],
        "instant_purchases": [instant_play("1", "2")],
    }
    assert load_bookings(**duplicates) == [(epoch(NOON), "pick_6")]
    correction = ticket("12", EARLIER, game="WHEEL")
    assert load_bookings(lottery_purchases=[correction]) == [
        (epoch(ts), "wheel") for ts in (EARLIER, NOON)
    ]
    assert collect_sorted_rows(warehouse.table("products")) == [
        (0, "pick_6", "lottery_game"),
        (1, "wheel", "lottery_game"),
    ]


def test_fact_load_fails_on_missing_or_stale_dimension(warehouse, feeds):
    staged = Staged(feeds(customer_logins=[login(site="south")]))
    for name in FACTS:
        with pytest.raises(MissingTableError, match="websites"):
            load_tables(warehouse, staged, [name])

    load_tables(warehouse, Staged(feeds(customer_logins=[login()])), ["websites"])
    with pytest.raises(MissingTableError, match="products"):
        load_tables(warehouse, staged, ["bookings"])
    with pytest.raises(PySparkException, match="the website dimension lacks south"):
        load_tables(warehouse, staged, ["logins"])


def test_reset_recreates_empty_tables_with_foreign_keys(spark, warehouse, feeds):
    load_tables(warehouse, Staged(feeds(customer_logins=[login()])), ["websites"])
    for _ in range(2):
        warehouse.reset()
        warehouse.publish()

    metadata_df = Warehouse(spark, warehouse.root).describe()
    assert set(collect_sorted_rows(metadata_df, "table_name", "row_count")) == {
        (name, 0) for name in TABLES
    }
    login_columns_df = metadata_df.where("table_name = 'logins'")
    assert collect_sorted_rows(
        login_columns_df, "position", "column_name", "kind", "is_key", "refers_to"
    ) == [
        (1, "id", "bigint", True, None),
        (2, "customernumber", "bigint", False, "customers"),
        (3, "website_id", "bigint", False, "websites"),
        (4, "timestamp", "bigint", False, "times"),
    ]


def test_backfill_is_idempotent_and_overwrites_only_target_partitions(warehouse, feeds):
    on_time = [login(EARLIER), login()]
    late = [row | {"customernumber": "2"} for row in on_time]
    load_tables(
        warehouse, Staged(feeds(customer_logins=on_time)), ["websites", "logins"]
    )
    january_files = warehouse.table("logins", [201901]).inputFiles()

    for _ in range(2):
        backfill_logins(
            warehouse, Staged(feeds(customer_logins=on_time + late))[LOGINS], [201903]
        )
        stored = collect_sorted_rows(
            warehouse.table("logins"), "timestamp", "customernumber"
        )
        assert stored == [(epoch(EARLIER), 1), (epoch(NOON), 1), (epoch(NOON), 2)]
    assert warehouse.table("logins", [201901]).inputFiles() == january_files


def test_dimension_merge_preserves_existing_ids_and_continues_from_max(
    spark, warehouse, feeds
):
    existing_df = create_df(
        spark, [(2**33, "north"), (4, "closed")], "id bigint, name string"
    )
    raw = feeds(
        customer_logins=[login(site=site) for site in ("west", "north", "east")]
    )
    for _ in range(2):
        merged_df = merge_existing_dimension(
            warehouse, "websites", existing_df, dimensions.website_names(raw)
        )
        assert collect_sorted_rows(merged_df, "id", "name", "status") == [
            (4, "closed", "unused"),
            (2**33, "north", "kept"),
            (2**33 + 1, "east", "new"),
            (2**33 + 2, "west", "new"),
        ]


def test_upserts_are_idempotent_and_stale_rows_do_not_overwrite_latest_values(
    warehouse, feeds
):
    newer = feeds(
        customer_registrations=[registration(familyname="Thorne")],
        instant_purchases=[instant_play(priceineur="2", load_date=LATER)],
    )
    older = feeds(
        customer_registrations=[registration(EARLIER)],
        instant_purchases=[instant_play(winningsineur="5")],
    )
    folders_by_run = []
    for run_id, raw in enumerate([newer, older, older], start=1):
        latest.upsert_customers(warehouse, Staged(raw), run_id)
        latest.upsert_tickets(warehouse, Staged(raw))
        folders_by_run.append(folders(warehouse))

    assert folders_by_run[1] == folders_by_run[2]
    customers_df = warehouse.table("latest_customers")
    tickets_df = warehouse.table("latest_tickets")
    assert collect_sorted_rows(customers_df, "familyname", "inserted_run") == [
        ("Thorne", 1)
    ]
    assert collect_sorted_rows(tickets_df, "amount", "winnings", "last_load") == [
        (Decimal(2), Decimal(5), LATER)
    ]


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (Rules(), [("7", epoch(NOON) // 1000), ("P1", 0)]),
        (Rules(missing_time=None), [("7", epoch(NOON) // 1000)]),
        (
            Rules(lottery_time_unit="s", ticket_separator="/"),
            [("7", epoch(NOON)), ("P/1", 0)],
        ),
    ],
)
def test_rules_control_timestamp_parsing_and_ticket_id_format(feeds, rules, expected):
    raw = feeds(
        lottery_purchases=[ticket(timestampunix=str(epoch(NOON)))],
        instant_purchases=[instant_play(timestamp=None)],
    )
    bookings_df = FeedStar(Staged(raw, rules)).fact("bookings")
    assert collect_sorted_rows(bookings_df, "ticket_id", "timestamp") == expected


@pytest.mark.parametrize("keys", [False, True])
def test_jdbc_table_is_reloaded_after_duplicate_task_commit(spark, keys):
    websites = [(0, "north"), (1, "süd ")]
    with embedded_database(spark) as database:
        database = replace(database, primary_keys=keys, foreign_keys=keys)
        for _ in range(2):
            database.recreate(TABLES)
        assert database.table_names() == set(TABLES)

        database.execute(["INSERT INTO websites VALUES (0, 'north')"])
        database.fill("websites", create_df(spark, websites, "id bigint, name string"))
        assert collect_sorted_rows(database.query("SELECT * FROM websites")) == websites
