"""End-to-end tests of the CLI commands, chained as a scheduler would run them."""

from pathlib import Path

import pandas as pd
import pytest

from drawhouse.catalog import all_jobs
from drawhouse.cli import main
from drawhouse.sources.feeds import FEEDS, LOGINS
from drawhouse.sources.jdbc import embedded_database
from tests.support import (
    correction,
    login,
    instant_play,
    registration,
    collect_sorted_rows,
    ticket,
    write_table,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")

TEXT_TYPE = "VARCHAR(100)"
BILLING_QUERY = """
    SELECT times.year, websites.name, products.type, double(sum(bookings.amount)) AS bill
    FROM bookings
    JOIN customers ON customers.id = customernumber
    JOIN websites ON websites.id = website_id
    JOIN products ON products.id = product_id
    JOIN times USING (timestamp)
    GROUP BY ALL
"""


@pytest.fixture
def answer(tmp_path_factory):
    """Run a command and return its exit code and sorted output rows."""

    def run_command(*args: str) -> tuple[int, list[list]]:
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        exit_code = main([*args, "--output", str(output_path)])
        return exit_code, sorted(pd.read_parquet(output_path).values.tolist())

    return run_command


@pytest.fixture
def delivery(tmp_path_factory):
    """Write one day's feed files from rows keyed by table name and return the CLI options."""

    def write_feed_files(delivery_date: str, **tables: list[dict]) -> list[str]:
        folder = tmp_path_factory.mktemp("delivery")
        for feed in FEEDS:
            pdf = pd.DataFrame(tables.get(feed.table), columns=feed.columns)
            pdf.to_csv(
                folder / feed.file_pattern.replace("*", "01"), sep=";", index=False
            )
        return ["--files", str(folder), "--delivered-on", delivery_date]

    return write_feed_files


def test_loads_both_same_day_deliveries_of_equal_size(
    tmp_path, delivery, answer, capsys
):
    warehouse = str(tmp_path / "warehouse")
    first = delivery(
        "2019-03-06",
        customer_registrations=[registration()],
        lottery_purchases=[ticket()] * 2,
    )
    second = delivery(
        "2019-03-06",
        lottery_purchases=[ticket()],
        instant_purchases=[instant_play(), instant_play(None)],
    )
    for command in (
        ["load", *first],
        ["merge", *second],
        ["quarantine", *second],
        ["compact"],
    ):
        assert main([*command, warehouse]) == 0
    assert f"{warehouse}/bookings/" in capsys.readouterr().out

    expected_bills = [
        [2019, "north", "instant_game", 1.5],
        [2019, "north", "lottery_game", 2.5],
    ]
    assert answer("sql", warehouse, BILLING_QUERY) == (0, expected_bills)
    assert answer("sql", warehouse, "SELECT reasons FROM quarantine") == (
        0,
        [["ticket"]],
    )
    assert ["billing_by_year", "all", "2019", 4.0] in answer("report", warehouse)[1]
    exit_code, checks = answer("check", warehouse)
    assert exit_code == 1 and ["logins", "rows", 0, False] in checks

    assert main(["reset", warehouse]) == 0
    assert answer("sql", warehouse, BILLING_QUERY) == (0, [])


def test_corrects_diffs_and_queries_stored_tables(tmp_path, answer):
    old = str(tmp_path / "old")
    new = str(tmp_path / "new")
    guest = login(customernumber="guest")
    data_dir = write_tables(
        tmp_path / "feeds",
        customer_logins=[login(), login("2019-04-01 00:00:00"), guest],
        feed_corrections=[correction(1, LOGINS, guest, customernumber="2")],
    )
    for command in (["load", old], ["merge", new, "--quarantine"], ["readmit", new]):
        assert main([*command, "--tables", data_dir]) == 0

    (change,) = answer("diff", old, new)[1]
    assert (change[0], change[1], change[-2]) == ("logins", 2, "inserted")
    march = ["--first-day", "2019-03-01", "--last-day", "2019-03-31"]
    assert [row[:2] for row in answer("query", new, *march)[1]] == [
        ["logins", 1],
        ["logins", 2],
    ]
    report = answer("query", new, *march, "--report", "logins_by_website_month")
    assert report == (0, [["north", "2019-3", 2]])
    assert answer("sql", new, *march, "SELECT count(*) FROM logins") == (0, [[2]])


def test_stream_ingests_files_from_source_directory(tmp_path, answer):
    warehouse = str(tmp_path / "warehouse")
    source = tmp_path / "inbox"
    write_table(
        source / "customer_logins/1.parquet", "customer_logins", [login(), login(None)]
    )
    options = ["--require-times", "--files-per-batch=1"]
    assert main(["stream", warehouse, "logins", str(source), *options]) == 0
    assert answer("sql", warehouse, "SELECT count(*) FROM logins") == (0, [[1]])


def test_export_requires_jdbc_url_and_populates_database(spark, tmp_path, configure):
    command = [
        "export",
        "--tables",
        write_tables(tmp_path, lottery_purchases=[ticket()]),
    ]
    with pytest.raises(SystemExit, match="jdbc.url"):
        main(command)

    with embedded_database(spark) as database:
        configure(
            {
                "spark.drawhouse.jdbc.url": database.url,
                "spark.drawhouse.jdbc.textType": TEXT_TYPE,
            }
        )
        assert main(command) == 0
        query = 'SELECT "ticket_id", "name" FROM bookings JOIN products p ON p."id" = "product_id"'
        assert collect_sorted_rows(database.query(query)) == [("7", "pick_6")]


def test_reports_missing_warehouse_without_stack_trace(tmp_path):
    with pytest.raises(SystemExit, match="there is no table"):
        main(["check", str(tmp_path)])


def test_jobs_are_listed_with_their_purpose_and_can_be_run(empty_dir, answer, capsys):
    assert main(["jobs"]) == 0
    for listing in (
        capsys.readouterr().out,
        (Path(__file__).parents[1] / "JOBS.md").read_text(),
    ):
        assert all(
            job.name in listing and job.purpose in listing
            for job in all_jobs().values()
        )
    assert answer("run", "profile_logins", empty_dir) == (0, [[0, 3, 0, 0, 0, 0, 0]])
