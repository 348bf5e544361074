"""Identity resolution jobs that run on a directory of feed tables."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.identity.accounts import group_linked_accounts, find_near_duplicates
from drawhouse.model.star import StarSource, read_staged, resolve_star
from drawhouse.sources.feeds import REGISTRATIONS


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared e-mail address, or a shared name and date of birth."""
    return group_linked_accounts(read_staged(spark, data_dir)[REGISTRATIONS])


def near_duplicate_customers(spark: SparkSession, source: StarSource) -> DataFrame:
    """Find pairs of likely duplicate customers by fuzzy name matching."""
    return find_near_duplicates(resolve_star(spark, source).customers())
