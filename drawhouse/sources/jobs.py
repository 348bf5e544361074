"""Jobs that read the raw feed files archived in a data directory's ``feed_lines`` table."""

from pyspark.sql import DataFrame, SparkSession

from drawhouse.sources.delimited import audit_files, parse_feed, read_archived_lines
from drawhouse.sources.feeds import LOTTERY, REGISTRATIONS


def read_registration_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all registration files as one feed, parsing each file with its own header."""
    return parse_feed(read_archived_lines(spark, data_dir), REGISTRATIONS)


def read_lottery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lottery purchase files, preserving embedded JSON and leading zeros."""
    return parse_feed(read_archived_lines(spark, data_dir), LOTTERY)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect unrecognized files, header changes and field count mismatches before loading."""
    return audit_files(read_archived_lines(spark, data_dir))
