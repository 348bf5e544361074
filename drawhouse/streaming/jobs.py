"""Jobs that replay a data directory's feed tables through a stream into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.functions.money import money_as_double
from drawhouse.model.facts import EVENT_KEY
from drawhouse.model.star import read_staged
from drawhouse.model.warehouse import Warehouse
from drawhouse.plans.tables import load_tables
from drawhouse.sources.feeds import read_feeds
from drawhouse.sources.scratch import Scratch
from drawhouse.streaming import billing, customers, logins, plays, quality
from drawhouse.streaming.runner import Stream, replay


def stream_logins_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream logins into the login fact table, writing each login exactly once."""
    warehouse = _replay_stream(logins.LOGIN_FACT, Warehouse.temporary(spark), data_dir)
    return warehouse.named_fact("logins").select(*EVENT_KEY)


def stream_logins_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins per website and hour, quarantining rows over a week late or future-dated."""
    warehouse = _replay_stream(
        logins.HOURLY_COUNTS, Warehouse.temporary(spark), data_dir
    )
    return warehouse.table(logins.HOURLY_LOGINS.name)


def stream_login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize customer logins, extending or merging sessions as late logins arrive."""
    warehouse = _replay_stream(
        logins.LOGIN_SESSIONS, Warehouse.temporary(spark), data_dir
    )
    return warehouse.table(logins.SESSIONS.name)


def stream_customers_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registration feed into the customer dimension."""
    warehouse = _replay_stream(
        customers.CUSTOMER_DIMENSION, Warehouse.temporary(spark), data_dir
    )
    return warehouse.table("customers")


def stream_billing_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly billing totals for known customers, retracting superseded bookings."""
    warehouse = Warehouse.temporary(spark)
    load_tables(warehouse, read_staged(spark, data_dir), ["customers"])
    warehouse.publish()
    _replay_stream(billing.MONTHLY_BILLING, warehouse, data_dir)
    return money_as_double(billing.monthly_billing(warehouse))


def stream_plays_without_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track instant plays that have no login in the preceding 30 minutes."""
    warehouse = _replay_stream(
        plays.PLAYS_WITHOUT_LOGIN, Warehouse.temporary(spark), data_dir
    )
    return warehouse.table(plays.UNCOVERED_PLAYS.name)


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows that fail fact validation and track reject rates per feed and load date."""
    warehouse = _replay_stream(
        quality.FEED_QUALITY, Warehouse.temporary(spark), data_dir
    )
    return quality.reject_rates(warehouse)


def _replay_stream(stream: Stream, warehouse: Warehouse, data_dir: str) -> Warehouse:
    with Scratch(warehouse.spark, "inbox") as landing_dir:
        replay(
            stream, warehouse, read_feeds(warehouse.spark, data_dir), landing_dir.uri
        )
    return warehouse
