"""Stream Parquet files from an inbox directory into warehouse tables with exactly-once semantics.

The inbox has one subdirectory per feed table. Each micro-batch's changes are committed together
with its batch ID, so a batch that Spark replays after a crash is detected and skipped.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.merge import compact
from drawhouse.operators.rows import union_by_name
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import DeliveryDays, Feed, Feeds
from drawhouse.sources.folders import Folder
from drawhouse.sources.scratch import Scratch
from drawhouse.sources.store import Table

_MAX_FOLDERS_PER_PERIOD = 200


@dataclass(frozen=True)
class Batch:
    """A micro-batch's rows, the rules used to read them, and a batch-scoped scratch directory."""

    rows: DataFrame
    rules: Rules
    scratch: Scratch


@dataclass(frozen=True)
class Stream:
    """A stream definition: its source feeds, target tables and processing logic.

    Attributes:
        rows: Builds the streaming DataFrame from the staged feeds.
        apply: Merges one micro-batch into the target tables, without committing.
    """

    name: str
    feeds: Sequence[Feed]
    tables: Sequence[Table]
    rows: Callable[[Staged], DataFrame]
    apply: Callable[[Warehouse, Batch], None]


def start(
    stream: Stream,
    warehouse: Warehouse,
    inbox: str,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start a stream, resuming from its checkpoint. It must be the only writer to ``warehouse``.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is omitted, the query
    processes all available files and then stops.
    """
    spark = warehouse.spark
    last_batch_key = f"last batch of {stream.name}"
    checkpoint = f"_streams/{stream.name}"

    def read_feed_stream(feed: Feed) -> DataFrame:
        reader = spark.readStream.schema(feed.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(f"{inbox}/{feed.table}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        if batch_id <= warehouse.notes.get(last_batch_key, -1):
            return
        with Scratch(spark, "batch") as scratch:
            materialized_df = scratch.keep(batch_df)
            if materialized_df.isEmpty():
                return
            stream.apply(warehouse, Batch(materialized_df, rules, scratch))
            compact(
                warehouse,
                [table.name for table in stream.tables],
                _MAX_FOLDERS_PER_PERIOD,
            )
            warehouse.notes[last_batch_key] = batch_id
            warehouse.publish()

    warehouse.refresh()
    if last_batch_key in warehouse.notes and not Folder(spark, warehouse.root).has(
        checkpoint
    ):
        # Batch IDs would restart at 0, so new batches would be skipped as already committed.
        raise FileNotFoundError(f"the checkpoint {warehouse.root}/{checkpoint} is gone")
    warehouse.keep_to(rules)
    for table in stream.tables:
        warehouse.create(table)
    warehouse.publish()
    return (
        stream.rows(Staged(Feeds(read_feed_stream), rules))
        .writeStream.option("checkpointLocation", f"{warehouse.root}/{checkpoint}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def drain(
    stream: Stream, warehouse: Warehouse, inbox: str, rules: Rules = DEFAULT_RULES
) -> None:
    """Process all new files in the inbox, then stop."""
    start(stream, warehouse, inbox, rules).awaitTermination()


def replay(
    stream: Stream,
    warehouse: Warehouse,
    raw_feeds: Feeds,
    inbox: str,
    rules: Rules = DEFAULT_RULES,
    num_ranges: int = 3,
) -> None:
    """Backfill a new stream from archived feeds, split into ``num_ranges`` load date ranges.

    Each range is written to the inbox and processed in turn, so the stream restarts from its
    checkpoint each time and no micro-batch has to hold the full history.
    """
    load_dates = union_by_name(
        raw_feeds[feed].select("load_date") for feed in stream.feeds
    )
    min_date, max_date = load_dates.agg(F.min("load_date"), F.max("load_date")).first()
    num_days = (max_date - min_date).days + 1 if min_date else 0
    offsets = sorted({num_days * i // num_ranges for i in range(num_ranges)} - {0})
    for date_range in DeliveryDays.cut_at(
        *(min_date + timedelta(offset) for offset in offsets)
    ):
        write_to_inbox(raw_feeds.delivered(date_range), stream.feeds, inbox)
        drain(stream, warehouse, inbox, rules)


def write_to_inbox(raw_feeds: Feeds, feeds: Sequence[Feed], inbox: str) -> None:
    """Append the rows of the given feeds to the inbox as new Parquet files."""

    def write_feed(feed: Feed) -> None:
        raw_feeds[feed].write.mode("append").parquet(f"{inbox}/{feed.table}")

    list(map_concurrently(raw_feeds[feeds[0]].sparkSession, write_feed, feeds))
