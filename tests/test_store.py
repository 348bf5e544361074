"""Tests for atomic table commits and for merges that read and rewrite only the data they need."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from drawhouse.functions.calendar import DAY
from drawhouse.operators.merge import (
    accumulate,
    append_new_rows,
    compact,
    prefilter_by_keys,
    upsert,
)
from drawhouse.operators.rows import first_per_key
from drawhouse.sources import scratch as scratch_folders
from drawhouse.sources.folders import Folder
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import (
    MissingTableError,
    RequiredColumnError,
    Table,
    TableStore,
)
from tests.support import epoch, create_df, collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (epoch(f"2019-0{month}-15") for month in (1, 2, 3))
COLUMNS = {"id": "bigint", "name": "string", "timestamp": "bigint"}


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, str(tmp_path / "a store"))
    store.create(
        Table("visits", COLUMNS, ["name", "timestamp"], "timestamp", serial="id")
    )
    store.create(Table("firsts", COLUMNS, ["name"], "timestamp", serial="id"))
    store.publish()
    return store


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch:
        yield scratch


@pytest.fixture
def rows(spark):
    return lambda **timestamps: create_df(
        spark, timestamps.items(), "name string, timestamp bigint"
    )


def earliest(versions):
    return first_per_key(versions, ["name"], ["timestamp"])


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.root)


def get_partition_folders(store: TableStore, table_name: str, period: int) -> set[str]:
    return {
        folder
        for folder, partition in store.folders(table_name).items()
        if partition == period
    }


def test_readers_see_only_published_changes(store, rows):
    store.write("visits", rows(a=JANUARY))
    store.notes["progress"] = 1
    store.publish(draft=True)
    reader = reopen_store(store)
    assert (reader.table("visits").count(), reader.notes) == (0, {})

    store.publish()
    reader.refresh()
    assert (collect_sorted_rows(reader.table("visits"), "name"), reader.notes) == (
        [("a",)],
        {"progress": 1},
    )


def test_stale_writer_cannot_publish(store):
    reopen_store(store).publish()
    with pytest.raises(FileExistsError):
        store.publish()


def test_reading_unknown_table_raises(store):
    with pytest.raises(MissingTableError, match="nowhere"):
        store.table("nowhere")


def test_append_preserves_existing_rows_and_ids(store, rows, scratch):
    append_new_rows(store, "visits", rows(a=JANUARY, b=FEBRUARY), scratch)
    before = collect_sorted_rows(store.table("visits"))
    folders = set(store.folders("visits"))
    store.publish()

    store = reopen_store(store)
    append_new_rows(store, "visits", rows(a=JANUARY, b=MARCH, c=JANUARY), scratch)
    after = collect_sorted_rows(store.table("visits"))
    assert set(before) < set(after) and folders < set(store.folders("visits"))
    assert len({row[0] for row in after}) == len(after) == 4


def test_upsert_rewrites_only_monthly_partitions_with_removed_rows(
    store, rows, scratch
):
    upsert(
        store,
        "firsts",
        rows(a=JANUARY, b=FEBRUARY, c=MARCH, d=MARCH),
        earliest,
        scratch,
    )
    old_ids = dict(collect_sorted_rows(store.table("firsts"), "name", "id"))
    january, february, march = (
        get_partition_folders(store, "firsts", period)
        for period in (201901, 201902, 201903)
    )

    changes = upsert(store, "firsts", rows(b=MARCH, c=JANUARY), earliest, scratch)
    assert (
        collect_sorted_rows(changes.removed),
        collect_sorted_rows(changes.added),
    ) == ([("c", MARCH)], [("c", JANUARY)])
    assert january < get_partition_folders(store, "firsts", 201901)
    assert february == get_partition_folders(store, "firsts", 201902)
    assert not march & get_partition_folders(store, "firsts", 201903)
    new_ids = dict(collect_sorted_rows(store.table("firsts"), "name", "id"))
    assert new_ids | {"c": old_ids["c"]} == old_ids and new_ids["c"] > max(
        old_ids.values()
    )


def test_large_table_upsert_rewrites_only_daily_partitions_with_removed_rows(
    store, rows, scratch, as_if_large, monkeypatch
):
    upsert(
        store,
        "firsts",
        rows(a=MARCH, b=MARCH + DAY, c=MARCH + 2 * DAY),
        earliest,
        scratch,
    )
    before = dict(store.folders("firsts"))
    size_calls = []
    get_size = Folder.size
    monkeypatch.setattr(
        Folder,
        "size",
        lambda self, name: size_calls.append(name) or get_size(self, name),
    )

    upsert(store, "firsts", rows(b=MARCH, d=MARCH + 2 * DAY), earliest, scratch)
    after = store.folders("firsts")
    assert [day for folder, day in before.items() if folder not in after] == [20190316]
    assert sorted(after[folder] for folder in set(after) - set(before)) == [
        20190315,
        20190317,
    ]
    assert len(size_calls) == 1 and not any(
        folder.startswith(size_calls[0]) for folder in before
    )


def test_table_switches_to_daily_partitions_above_size_threshold(
    store, rows, scratch, configure
):
    upsert(store, "firsts", rows(a=JANUARY, b=MARCH, c=MARCH + DAY), earliest, scratch)
    configure({"spark.drawhouse.largeTableBytes": "100"})
    upsert(store, "firsts", rows(c=JANUARY + DAY), earliest, scratch)
    assert sorted(store.folders("firsts").values()) == [201901, 20190116, 20190315]
    assert collect_sorted_rows(store.table("firsts", [201901]), "name") == [
        ("a",),
        ("c",),
    ]
    assert collect_sorted_rows(store.table("firsts", [20190315]), "name") == [("b",)]


def test_prefilter_prunes_history_for_small_and_large_batches(
    spark, store, as_if_large
):
    history_df = spark.range(400_000).select(F.hex("id").alias("name"))
    for batch_size in (100, 2_000_000):
        keys_df = spark.range(399_990, 399_990 + batch_size).select(
            F.hex("id").alias("name")
        )
        assert (
            10 <= prefilter_by_keys(store, "firsts", history_df, keys_df).count() < 2000
        )


def test_not_null_violation_rejects_entire_write(store, rows):
    store.create(
        Table(
            "strict", COLUMNS, dated_by="timestamp", serial="id", not_null=["timestamp"]
        )
    )
    store.write("strict", rows(a=0))
    for write in (store.write, store.overwrite):
        with pytest.raises(RequiredColumnError) as exc_info:
            write("strict", rows(b=MARCH, c=None))
        assert (exc_info.value.table, exc_info.value.nulls) == (
            "strict",
            {"timestamp": 1},
        )
    store.publish()
    assert collect_sorted_rows(reopen_store(store).table("strict"), "name") == [("a",)]


def test_reopened_store_loads_latest_commit(store):
    for commit_number in range(12):
        store.notes["number"] = commit_number
        store.publish()
        assert reopen_store(store).notes == {"number": commit_number}


def test_accumulate_sums_by_key_across_batches(spark, store):
    store.create(Table("totals", {"name": "string", "n": "bigint"}, key=["name"]))
    for batch in ([("a", 1), ("a", 2)], [("a", -1), ("b", 5)]):
        accumulate(store, "totals", create_df(spark, batch, "name string, n bigint"))
    assert collect_sorted_rows(store.table("totals")) == [("a", 2), ("b", 5)]


def test_compaction_preserves_rows_and_leaves_small_folders_unreferenced(store, rows):
    store.write("visits", rows(a=JANUARY, b=FEBRUARY))
    store.write("visits", rows(c=JANUARY))
    store.publish()
    before = collect_sorted_rows(store.table("visits"))
    small_folders = get_partition_folders(store, "visits", 201901)
    assert store.unused_folders() == []

    compact(store, ["visits"])
    store.publish()
    assert collect_sorted_rows(store.table("visits")) == before
    assert sorted(store.folders("visits").values()) == [201901, 201902]
    assert store.unused_folders() == sorted(
        f"{store.root}/{folder}" for folder in small_folders
    )


def test_large_monthly_partition_is_written_by_multiple_tasks(spark, store, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    names_df = spark.range(20_000, numPartitions=8).select(F.hex("id").alias("name"))
    store.write("visits", names_df.withColumn("timestamp", lit(JANUARY)))
    stored_df = store.table("visits")
    assert len(stored_df.inputFiles()) > 2
    assert stored_df.select("id").distinct().count() == 20_000


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_file = checkpoint_dir / "kept.txt"
    unrelated_file.touch()
    with Scratch(spark) as scratch:
        scratch_dir = Path(urlparse(scratch.uri).path)
        assert (
            scratch.keep(spark.range(3)).count() == 3
            and scratch_dir.parent == checkpoint_dir
        )
    assert unrelated_file.exists() and not scratch_dir.exists()


def test_scratch_raises_on_cluster_without_shared_storage(spark, monkeypatch):
    monkeypatch.setattr(
        scratch_folders, "SHARED_FOLDER_SETTING", "spark.drawhouse.unset"
    )
    monkeypatch.setattr(scratch_folders, "runs_locally", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        Scratch(spark)
