"""Transformations that build the five dimension tables.

Rows are validated before deduplication, so an invalid duplicate never displaces a valid row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    dayname,
    dayofmonth,
    explode,
    expr,
    lit,
    lower,
    month,
    sequence,
    weekofyear,
    when,
    year,
)

from drawhouse.functions.calendar import MINUTE, time_bucket, utc_date, utc_hour
from drawhouse.functions.parsing import matches
from drawhouse.functions.predicates import all_present
from drawhouse.model.staging import Staged
from drawhouse.operators.rows import with_pushdown_barrier, first_per_key, union_by_name
from drawhouse.sources.feeds import (
    FEEDS,
    LOTTERY,
    PURCHASE_FEEDS,
    REGISTRATIONS,
    Feed,
    Feeds,
)

LOTTERY_GAME = "lottery_game"
INSTANT_GAME = "instant_game"

# Maps each customer attribute to its source registration column, in tie-breaking order.
CUSTOMER_DETAILS = {
    "email": "customeremail",
    "dateofbirth": "dateofbirth",
    "familyname": "familyname",
    "givennames": "givennames",
    "address": "primaryaddress_addressline",
    "city": "primaryaddress_city",
    "federalstate": "primaryaddress_federalstate",
    "postalcode": "primaryaddress_postalcode",
    "sovereignstate": "primaryaddress_sovereignstate",
    "street": "primaryaddress_street",
}
CUSTOMER_REQUIRED_COLUMNS = ("id", "email", "dateofbirth", "familyname", "givennames")

# Maps each required ticket field to its source purchase column.
TICKET_REQUIRED_COLUMNS = {
    "ticket": "ticket_id",
    "time": "ticket_time",
    "site": "website",
    "customer": "customernumber",
    "game": "product",
    "amount": "amount",
    "fee": "fee",
    "order": "order",
}


def customer_versions(staged: Staged) -> DataFrame:
    """Return ``id``, ``timestamp`` and the customer attributes of every valid registration."""
    versions = with_pushdown_barrier(
        staged[REGISTRATIONS], "customernumber", "timestamp"
    ).selectExpr(
        "customernumber AS id",
        "timestamp",
        *(f"{source} AS {target}" for target, source in CUSTOMER_DETAILS.items()),
    )
    is_complete = all_present([*CUSTOMER_REQUIRED_COLUMNS, "timestamp"])
    return versions.where(
        is_complete & matches(col("email"), staged.rules.email_pattern)
    )


def customers(versions: DataFrame) -> DataFrame:
    """Return the earliest version of each customer."""
    return first_per_key(versions, ["id"], ["timestamp", *CUSTOMER_DETAILS])


def ticket_versions(staged: Staged) -> DataFrame:
    """Return every purchase that is a valid ticket, with its timestamp, amounts and load date."""
    purchases = with_pushdown_barrier(
        staged.purchases, "ticket_time", "customernumber", "amount", "fee"
    )
    return purchases.where(all_present(TICKET_REQUIRED_COLUMNS.values())).selectExpr(
        "ticket_id AS id",
        "ticket_time AS timestamp",
        "amount",
        "fee",
        "winnings",
        "load_date",
    )


def tickets(versions: DataFrame) -> DataFrame:
    """Return the earliest version of each ticket."""
    return first_per_key(versions, ["id"], ["timestamp", "amount", "fee", "winnings"])


def website_names(feed_dfs: Feeds, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Return the distinct website names in raw or staged feeds, without normalization."""
    names = union_by_name(
        feed_dfs[feed].select(col(feed.site_column).alias("name")) for feed in feeds
    )
    return names.where(col("name").isNotNull()).distinct()


def product_names(feed_dfs: Feeds) -> DataFrame:
    """Return distinct lowercased games with their type; a game in both feeds is a lottery game."""
    games = union_by_name(
        feed_dfs[feed]
        .select(feed.game_column, lit(feed is LOTTERY))
        .toDF("game", "drawn")
        for feed in PURCHASE_FEEDS
    )
    return (
        games.where(col("game").isNotNull())
        .groupBy(lower("game").alias("name"))
        .agg(when(F.max("drawn"), LOTTERY_GAME).otherwise(INSTANT_GAME).alias("type"))
    )


def times(staged: Staged, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Build the time dimension: one row per distinct event second from ``calendar_start`` onward.

    The week is the ISO week but the year is the calendar year: 2018-12-31 is week 1 of 2018.
    Each minute's seconds are shuffled as one bitmask, and the result is range-partitioned by time.
    """
    timestamps = with_pushdown_barrier(
        union_by_name(staged[feed].select("timestamp") for feed in feeds), "timestamp"
    )
    minute_bitmasks = (
        timestamps.where(col("timestamp") >= staged.rules.calendar_start)
        .groupBy(time_bucket(MINUTE).alias("minute"))
        .agg(expr(f"bit_or(shiftleft(1L, int(pmod(timestamp, {MINUTE})))) AS seconds"))
    )
    event_date = utc_date()
    return (
        minute_bitmasks.repartitionByRange("minute")
        .sortWithinPartitions("minute")
        .withColumn("second", explode(sequence(lit(0), lit(MINUTE - 1))))
        .where(bit_get("seconds", "second") == 1)
        .select((col("minute") * MINUTE + col("second")).alias("timestamp"))
        .select(
            "timestamp",
            utc_hour(),
            dayofmonth(event_date).alias("day"),
            weekofyear(event_date).alias("week"),
            month(event_date).alias("month"),
            year(event_date).alias("year"),
            dayname(event_date).alias("weekday"),
        )
    )
