"""Data profiling for the raw feeds. Each profile computes all its metrics in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    inline,
    isnull,
    length,
    lit,
    row_number,
    struct,
    when,
)

from drawhouse.functions.fields import SEPARATOR
from drawhouse.functions.parsing import euros_from_cents, euros_from_text, matches
from drawhouse.functions.sketches import distinct_sketch
from drawhouse.operators.rows import union_by_name
from drawhouse.rules import DEFAULT_RULES, Rules
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import (
    FEEDS,
    INSTANT,
    LOGINS,
    LOTTERY,
    REGISTRATIONS,
    Feed,
    Feeds,
)

# The columns of each feed for which null counts are reported.
_EXPECTED_NON_NULL_COLUMNS = {
    LOGINS: ("timestamp", "site", "customernumber"),
    REGISTRATIONS: (
        "timestamp",
        "site",
        "customeremail",
        "familyname",
        "givennames",
        "customernumber",
        "dateofbirth",
    ),
    LOTTERY: (
        "timestampunix",
        "site",
        "customernumber",
        "amountincents",
        "feeamountincents",
        "game",
        "orderidentifier",
        "ticketid",
    ),
    INSTANT: (
        "timestamp",
        "sitetid",
        "customernumber",
        "gamename",
        "priceineur",
        "feeineur",
        "ticketexternalid",
    ),
}


def of_logins(raw: Feeds) -> DataFrame:
    """Profile logins: size, nulls, and distinct numeric sites and non-numeric customer numbers."""
    site = col("site")
    customer_id = col("customernumber")
    numeric_site = when(matches(site, "[0-9]*"), site)
    non_numeric_customer_id = when(~matches(customer_id, "[0-9]*"), customer_id)
    return _profile_feed(
        raw,
        LOGINS,
        count_distinct(numeric_site).alias("digit_sites"),
        count_distinct(non_numeric_customer_id).alias("nondigit_customernumbers"),
    )


def of_registrations(raw: Feeds, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Profile registrations: size, nulls, invalid emails and duplicate customer numbers.

    Null customer numbers count as duplicates of each other.
    """
    is_invalid_email = ~matches(col("customeremail"), rules.email_pattern)
    distinct_count = count_distinct(
        coalesce(concat(lit("#"), "customernumber"), lit(""))
    )
    return _profile_feed(
        raw,
        REGISTRATIONS,
        count_if(is_invalid_email).alias("invalid_emails"),
        (count("*") - distinct_count).alias("duplicate_customernumbers"),
    )


def of_lottery(raw: Feeds) -> DataFrame:
    """Profile lottery purchases: size, nulls and negative amounts."""
    amount_columns = ("amountincents", "feeamountincents", "paymentamountincents")
    return _profile_feed(
        raw, LOTTERY, *_count_negatives(amount_columns, euros_from_cents)
    )


def of_instant(raw: Feeds) -> DataFrame:
    """Profile instant game purchases: size, nulls and negative amounts."""
    amount_columns = ("priceineur", "feeineur", "winningsineur")
    return _profile_feed(
        raw, INSTANT, *_count_negatives(amount_columns, euros_from_text)
    )


def profile_cardinality(raw: Feeds) -> DataFrame:
    """Return the non-null count, maximum length and approximate distinct count per feed column."""

    def build_column_metrics(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("filled_rows"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_values"),
        )

    return union_by_name(
        raw[feed]
        .agg(array(*map(build_column_metrics, feed.columns)).alias("columns"))
        .select(lit(feed.name).alias("feed"), inline("columns"))
        for feed in FEEDS
    )


def preview_feeds(raw: Feeds, num_rows: int = 10) -> DataFrame:
    """Return each feed's first rows as delimited lines, ranked by load date and then by text.

    A scan of ``load_date`` alone finds the cutoff date, so only the earliest deliveries are read.
    """

    def preview_feed(feed: Feed) -> DataFrame:
        load_date = col("load_date")
        cutoff_date = (
            raw[feed]
            .select(load_date)
            .orderBy(load_date)
            .limit(num_rows)
            .agg(F.max(load_date))
            .first()[0]
        )
        line = array_join(array(*feed.columns), SEPARATOR, null_replacement="")
        lines = (
            raw[feed]
            .where(load_date <= cutoff_date)
            .select(load_date, line.alias("line"))
        )
        return (
            lines.orderBy(load_date, "line")
            .limit(num_rows)
            .withColumn("feed", lit(feed.name))
        )

    position = row_number().over(
        Window.partitionBy("feed").orderBy("load_date", "line")
    )
    lines = union_by_name(
        map_concurrently(raw[LOGINS].sparkSession, preview_feed, FEEDS)
    )
    return lines.select("feed", position.alias("position"), "load_date", "line")


def _profile_feed(raw: Feeds, feed: Feed, *metrics: Column) -> DataFrame:
    null_counts = [
        count_if(isnull(name)).alias(f"null_{name}")
        for name in _EXPECTED_NON_NULL_COLUMNS[feed]
    ]
    shape = [
        count("*").alias("row_count"),
        lit(len(feed.columns)).alias("column_count"),
    ]
    return raw[feed].agg(*shape, *null_counts, *metrics)


def _count_negatives(
    amount_columns: Sequence[str], parse: Callable[[Column], Column]
) -> list[Column]:
    return [
        count_if(col(name).startswith("-") & (parse(col(name)) < 0)).alias(
            f"negative_{name}"
        )
        for name in amount_columns
    ]
