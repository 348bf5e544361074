"""Value domain checks for the website, product and currency names in the feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from drawhouse.operators.rows import first_per_key, union_by_name
from drawhouse.sources.feeds import FEEDS, PURCHASE_FEEDS, Feed, Feeds
from drawhouse.sources.scratch import materialize

CURRENCIES = ("eur",)


def count_domain_values(raw: Feeds) -> DataFrame:
    """Count rows per ``domain`` and ``value`` as ``feed_rows``; product names are lowercased."""

    def count_feed_values(feed: Feed) -> DataFrame:
        site = col(feed.site_column)
        if feed not in PURCHASE_FEEDS:
            return _unpivot(raw[feed].groupBy(site).count(), website=site)
        game = col(feed.game_column)
        currency = col("currency")
        counts = raw[feed].groupBy(site, game, currency).count()
        return _unpivot(counts, website=site, product=lower(game), currency=currency)

    value_counts = union_by_name(count_feed_values(feed) for feed in FEEDS)
    return value_counts.groupBy("domain", "value").agg(
        F.sum("count").alias("feed_rows")
    )


def compare_with_expected(
    raw: Feeds, websites: DataFrame, products: DataFrame
) -> DataFrame:
    """Classify every observed or expected value as ``ok``, ``unexpected`` or ``unseen``."""
    currencies = websites.sparkSession.range(1).select(explode(lit(list(CURRENCIES))))
    reference_tables = {
        "website": websites,
        "product": products,
        "currency": currencies.toDF("name"),
    }
    expected = union_by_name(
        df.select(lit(domain), "name", lit(True)).toDF("domain", "value", "expected")
        for domain, df in reference_tables.items()
    )
    status = when(isnull("feed_rows"), "unseen").when(col("expected"), "ok")
    joined = count_domain_values(raw).join(
        expected.distinct(), ["domain", "value"], "full"
    )
    return joined.select(
        "domain",
        "value",
        coalesce("feed_rows", lit(0)).alias("feed_rows"),
        status.otherwise("unexpected").alias("status"),
    )


def find_spelling_variants(raw: Feeds) -> DataFrame:
    """Find values that differ from a more frequent one only in case or surrounding spaces.

    The warehouse matches names exactly, so each variant splits a website's or product's metrics.
    """
    group_keys = ["domain", "plain"]
    value_counts = materialize(
        count_domain_values(raw).withColumn("plain", lower(trim("value")))
    )
    candidates = value_counts.withColumns(
        {"rarity": -col("feed_rows"), "usual_value": col("value")}
    )
    most_frequent = first_per_key(
        candidates, group_keys, ["rarity", "usual_value"], all_rows=F.sum("feed_rows")
    )
    share = (col("feed_rows") / col("all_rows")).alias("share")
    return (
        value_counts.join(most_frequent, group_keys)
        .where("value <> usual_value")
        .select("domain", "value", "usual_value", "feed_rows", share)
    )


def _unpivot(counts: DataFrame, **domains: Column) -> DataFrame:
    value_columns = [column.alias(domain) for domain, column in domains.items()]
    return counts.unpivot("count", value_columns, "domain", "value").where(
        isnotnull("value")
    )
