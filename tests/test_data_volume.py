"""Tests that loads, merges and diffs avoid unnecessary shuffles and writes."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import TABLES, Warehouse
from drawhouse.operators.merge import replace_rows
from drawhouse.plans.full_load import load_warehouse, resume_load
from drawhouse.plans.tables import load_tables
from drawhouse.quality.differences import prune_matching_buckets
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import Table
from tests.support import (
    NOON,
    epoch,
    login,
    get_query_plan,
    instant_play,
    registration,
    collect_sorted_rows,
    ticket,
)


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the last DataFrame written to each table."""
    dfs_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        dfs_by_table[Path(path).parent.name] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return dfs_by_table


def shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", get_query_plan(df), re.MULTILINE))


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame's plan and return the total number of shuffle records written."""

    def sum_records(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_records(node.plan())
        count = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return count + sum(
            sum_records(node.children().apply(i)) for i in range(node.children().size())
        )

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_records(execution.executedPlan())


def visits(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id", "sha2(string(id), 512) AS token", f"{epoch(NOON)} + id * 60 AS timestamp"
    )


@pytest.fixture
def history(spark, warehouse, configure):
    """Return a warehouse with several MB of visits, with automatic broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    visits_df = visits(spark, 0, 100_000)
    warehouse.create(Table("visits", dict(visits_df.dtypes), ["id"], "timestamp"))
    warehouse.write("visits", visits_df)
    return warehouse


def test_initial_load_shuffles_bookings_twice_and_times_only_by_minute(
    warehouse, feeds, written
):
    timestamps = [
        NOON,
        "2019-03-05 12:00:59",
        "2019-03-05 12:01:00",
        "2019-04-30 23:59:59",
    ]
    raw = feeds(
        customer_logins=[login(ts) for ts in timestamps * 2],
        lottery_purchases=[ticket("12"), ticket("13")],
        instant_purchases=[instant_play("1", "2")],
    )
    load_tables(warehouse, Staged(raw), ["websites", "products", "times", "bookings"])

    assert collect_sorted_rows(warehouse.table("bookings"), "ticket_id") == [
        ("12",),
        ("13",),
    ]
    assert collect_sorted_rows(warehouse.table("times"), "timestamp") == [
        (epoch(ts),) for ts in timestamps
    ]
    assert shuffles(written["bookings"]) == 2
    assert not re.search(
        r"partitioning\((timestamp|period)", get_query_plan(written["times"])
    )
    parquet_path = next(Path(warehouse.root).glob("bookings/**/*.parquet"))
    id_metadata = pq.read_metadata(parquet_path).row_group(0).column(0)
    assert (
        id_metadata.compression == "ZSTD"
        and "DELTA_BINARY_PACKED" in id_metadata.encodings
    )


def test_bucket_pruning_keeps_all_changed_rows_and_few_unchanged(spark):
    before = spark.range(20_000).selectExpr(
        "id", "id % 5 AS day", "'x' AS a", "string(NULL) AS b"
    )
    changed = spark.sql(
        "VALUES (1, 1, NULL, 'x'), (2, 3, 'x', NULL), (-1, 0, 'x', NULL)"
    )
    after = before.where(~col("id").isin(1, 2, 3)).union(changed)

    old_rows, new_rows = (
        set(collect_sorted_rows(df))
        for df in prune_matching_buckets(before, after, ["id"], "day")
    )
    assert old_rows - new_rows == {(key, key, "x", None) for key in (1, 2, 3)}
    assert new_rows - old_rows == set(collect_sorted_rows(changed))
    assert len(old_rows) < 1000


def test_correction_does_not_shuffle_unchanged_rows(spark, history, written):
    before = history.table("visits").where("id % 1000 = 0")
    with Scratch(spark) as scratch:
        replace_rows(
            history, "visits", before, before.withColumn("token", lit("new")), scratch
        )
        assert count_shuffled_rows(written["visits"]) < 5000

    token = expr("if(id % 1000 = 0, 'new', token)")
    expected = visits(spark, 0, 100_000).withColumn("token", token)
    actual = history.table("visits")
    assert actual.count() == 100_000 and expected.exceptAll(actual).isEmpty()


def test_merge_shuffles_inserted_rows_only_on_write(spark, history, written):
    before = visits(spark, 99_900, 100_000)
    after = visits(spark, 99_900, 120_000)
    with Scratch(spark) as scratch:
        changes = replace_rows(history, "visits", before, after, scratch)
        assert (changes.removed.count(), changes.added.count()) == (0, 20_000)
        assert 20_000 <= count_shuffled_rows(written["visits"]) < 22_000
    assert history.table("visits").count() == 120_000


def test_resumed_load_shuffles_bookings_twice(warehouse, feeds, written):
    def fail_on_logins(name, _):
        if name == "logins":
            raise InterruptedError

    raw = feeds(customer_logins=[login()], lottery_purchases=[ticket(), ticket()])
    with pytest.raises(InterruptedError):
        load_warehouse(warehouse, raw, audit=fail_on_logins)
    written.clear()
    resume_load(warehouse, raw)

    assert collect_sorted_rows(warehouse.table("bookings"), "ticket_id") == [("7",)]
    assert shuffles(written["bookings"]) == 2


@pytest.fixture
def one_of_each(feeds):
    return feeds(
        customer_logins=[login()],
        customer_registrations=[registration()],
        lottery_purchases=[ticket()],
        instant_purchases=[instant_play()],
    )


def load_until_interrupted(warehouse, raw, failing_table: str) -> None:
    def audit(name, _):
        if name == failing_table:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_warehouse(warehouse, raw, audit=audit)


@pytest.mark.parametrize("refused", ["websites", "logins"])
def test_load_builds_no_tables_after_audit_failure(warehouse, one_of_each, refused):
    load_until_interrupted(warehouse, one_of_each, refused)

    table_names = list(TABLES)
    started_tables = [
        name for name in table_names if Path(warehouse.root, name).exists()
    ]
    assert started_tables == table_names[: table_names.index(refused) + 1]


@pytest.mark.parametrize(("refused", "copies"), [("logins", 0), ("times", 4)])
def test_resume_materializes_only_feeds_shared_by_pending_tables(
    spark, warehouse, one_of_each, monkeypatch, refused, copies
):
    load_until_interrupted(warehouse, one_of_each, refused)
    materialized_dfs, original_keep = [], Scratch.keep

    def spy_keep(scratch, df, **options):
        materialized_dfs.append(df)
        return original_keep(scratch, df, **options)

    monkeypatch.setattr(Scratch, "keep", spy_keep)
    resume_load(Warehouse(spark, warehouse.root), one_of_each)

    assert len(materialized_dfs) == copies
    counts = dict(
        collect_sorted_rows(
            Warehouse(spark, warehouse.root).totals(), "table_name", "row_count"
        )
    )
    assert counts == dict.fromkeys(TABLES, 1) | {
        "tickets": 2,
        "products": 2,
        "bookings": 2,
    }
