"""Streaming validation of all four feeds, with a quarantine table and daily reject counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    when,
)

from drawhouse.model.staging import Staged
from drawhouse.model.warehouse import Warehouse
from drawhouse.operators.merge import accumulate
from drawhouse.operators.rows import union_by_name
from drawhouse.quality.quarantine import validate_facts
from drawhouse.sources.feeds import FEEDS, Feed
from drawhouse.sources.store import Table
from drawhouse.streaming.runner import Batch, Stream

REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "feed": "string",
        "load_date": "date",
        "reasons": "string",
        "raw": "map<string,string>",
    },
    dated_by="load_date",
)
DELIVERY_COUNTS = Table(
    "delivery_counts",
    {
        "feed": "string",
        "load_date": "date",
        "row_count": "bigint",
        "rejected_rows": "bigint",
    },
    key=["feed", "load_date"],
)


def reject_rates(warehouse: Warehouse) -> DataFrame:
    """Return the fraction of rejected rows per feed and load date, as of the latest batch."""
    rate = col("rejected_rows") / col("row_count")
    return warehouse.table(DELIVERY_COUNTS.name).withColumn("reject_rate", rate)


def _validate_rows(staged: Staged) -> DataFrame:
    """Return one validation result per feed row, populating ``raw`` only for rejected rows."""

    def validate_feed(feed: Feed) -> DataFrame:
        raw = map_from_arrays(lit(list(feed.columns)), array(*feed.columns))
        return validate_facts(feed, staged.raw[feed], staged.rules).select(
            lit(feed.name).alias("feed"),
            "load_date",
            "reasons",
            when(col("reasons") != "", raw).alias("raw"),
        )

    return union_by_name(validate_feed(feed) for feed in FEEDS)


def _write_quality_batch(warehouse: Warehouse, batch: Batch) -> None:
    is_rejected = col("reasons") != ""
    warehouse.write(REJECTED_ROWS.name, batch.rows.where(is_rejected))
    counts = batch.rows.groupBy("feed", "load_date").agg(
        count("*").alias("row_count"), count_if(is_rejected).alias("rejected_rows")
    )
    accumulate(warehouse, DELIVERY_COUNTS.name, counts)


FEED_QUALITY = Stream(
    "feed_quality",
    FEEDS,
    [REJECTED_ROWS, DELIVERY_COUNTS],
    _validate_rows,
    _write_quality_batch,
)
