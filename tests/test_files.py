"""Tests for reading delimited files in the formats that suppliers deliver."""

from drawhouse.sources.delimited import read_feed_files, restore_files
from drawhouse.sources.feeds import INSTANT, LOGINS, LOTTERY, REGISTRATIONS
from tests.support import NEXT_DAY, create_df, collect_sorted_rows


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    files = {
        "customerregistration_01.csv": "\ufeffsite;customernumber\r\nnorth;1\r\n\r\nshort\r\n",
        "late/customerregistration_02.csv": '\ncustomernumber;channel;site\n2;app;"so;uth";more',
        "customerregistration_02.csv.bak": "site;customernumber\nstray;3\n",
        "lotterygamespurchases.csv": 'ticketid;discount\n007;{"type":"a","discountInMinor":1}\n',
        "customerlogins.csv": "timestamp;site;customernumber\n",
    }
    (tmp_path / "late").mkdir()
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())

    raw = read_feed_files(spark, str(tmp_path), NEXT_DAY)
    assert collect_sorted_rows(
        raw[REGISTRATIONS], "site", "customernumber", "familyname", "load_date"
    ) == [
        ("north", "1", None, NEXT_DAY),
        ("short", None, None, NEXT_DAY),
        ("so;uth", "2", None, NEXT_DAY),
    ]
    discounts = collect_sorted_rows(raw[LOTTERY], "ticketid", "discount")
    assert discounts == [("007", '{"type":"a","discountInMinor":1}')]
    assert raw[LOGINS].isEmpty() and raw[INSTANT].isEmpty()


def test_treats_repeated_header_line_as_data(spark, tmp_path):
    (tmp_path / "customerlogins.csv").write_text("site\nnorth\nsite\nsite\n")
    logins_df = read_feed_files(spark, str(tmp_path), NEXT_DAY)[LOGINS]
    assert collect_sorted_rows(logins_df, "site") == [("north",), ("site",), ("site",)]


def test_file_split_across_partitions_uses_single_header(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    numbers = [str(number) for number in range(600)]
    lines = [
        " " * 1500,
        "customernumber;site",
        *(f"{number};north" for number in numbers),
    ]
    (tmp_path / "customerlogins.csv").write_text("\n".join(lines))
    logins_df = read_feed_files(spark, str(tmp_path), NEXT_DAY)[LOGINS]
    assert collect_sorted_rows(logins_df, "customernumber", "site") == sorted(
        (n, "north") for n in numbers
    )


def test_restore_splits_large_archived_file_and_preserves_rows(spark, tmp_path):
    lines = [
        "",
        "site;customernumber\r",
        *(f"north;{number}\r" for number in range(25)),
    ]
    rows = [
        ("a/customerlogins.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = create_df(
        spark, rows[::-1], "file_path string, line_no bigint, line_text string"
    )

    restore_files(lines_df, str(tmp_path / "files"), lines_per_file=10)
    assert len(list(tmp_path.rglob("customerlogins.csv"))) == 3
    restored_df = read_feed_files(spark, str(tmp_path / "files"), NEXT_DAY)[LOGINS]
    assert collect_sorted_rows(restored_df, *LOGINS.columns) == sorted(
        (None, "north", str(n)) for n in range(25)
    )
