"""Small, referentially consistent samples of the feeds for testing changes on realistic data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from drawhouse.functions.parsing import customer_number
from drawhouse.model.staging import Staged
from drawhouse.operators.rows import union_by_name
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import FEEDS, LOGINS, Feed, Feeds, read_feeds

_NUM_HASH_BUCKETS = 1_000_000


def write_customer_sample(raw: Feeds, sample_dir: str, fraction: float = 0.1) -> Feeds:
    """Write all raw rows for a fraction of the customers as feed tables in a new directory.

    Sampling hashes the customer number, so the same customers are selected in every feed and run,
    and a larger sample is a superset of every smaller one. Returns the feeds that were written.
    """
    spark = raw[LOGINS].sparkSession
    customer_id = customer_number(col("customernumber"))
    sampled = raw.where(
        customer_id.isNotNull()
        & (
            pmod(xxhash64(customer_id), _NUM_HASH_BUCKETS)
            < fraction * _NUM_HASH_BUCKETS
        )
    )

    def write_feed(feed: Feed) -> None:
        sampled[feed].write.parquet(f"{sample_dir}/{feed.table}.parquet")

    list(map_concurrently(spark, write_feed, FEEDS))
    return read_feeds(spark, sample_dir)


def count_rows_per_customer(staged: Staged) -> DataFrame:
    """Count the rows per customer number in each feed."""
    count_columns = ("login_rows", "registration_rows", "lottery_rows", "instant_rows")
    indicators = union_by_name(
        staged[feed].select("customernumber", lit(1).alias(name))
        for feed, name in zip(FEEDS, count_columns)
    )
    return indicators.groupBy("customernumber").agg(
        *(count(name).alias(name) for name in count_columns)
    )
