"""Read feeds from semicolon-delimited files whose headers may differ.

Spark's CSV reader applies one file's column order to all files, so columns are silently swapped if
a supplier reorders a header. This module represents files as a table of lines (``file_path``,
``line_no``, ``line_text``) and parses each line using its own file's header.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    floor,
    get,
    greatest,
    left,
    length,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    nullif,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from drawhouse.functions.fields import split_fields
from drawhouse.operators.joins import Lookup
from drawhouse.session import map_concurrently
from drawhouse.sources.feeds import FEEDS, Feed, Feeds, read_table
from drawhouse.sources.folders import Folder
from drawhouse.sources.scratch import materialize

LINES_PER_FILE = 2_000_000


def read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived source file lines from the ``feed_lines`` table."""
    schema = "file_path string, line_no bigint, line_text string"
    return read_table(spark, data_dir, "feed_lines", schema)


def read_feed_files(spark: SparkSession, folder: str, load_date: date) -> Feeds:
    """Read the four feeds recursively from a folder, using the same rules as ``parse_feed``.

    Each feed's files are scanned for their headers, then parsed and materialized once.
    """

    def read_feed(feed: Feed) -> DataFrame:
        # Line numbers are not stable across scans, so identify the header by its text. Any
        # additional identical lines in the same file are treated as data.
        lines = _with_header_layout(_scan_lines(spark, folder, feed.file_pattern), feed)
        header_file = when(col("line_text") == col("header_text"), col("file_path"))
        parsed = materialize(
            lines.select(*_extract_feed_columns(feed), header_file.alias("header_of"))
        )
        headers = parsed.where("header_of IS NOT NULL")
        data_rows = parsed.where("header_of IS NULL")
        duplicate_headers = headers.exceptAll(headers.distinct())
        if not duplicate_headers.isEmpty():
            data_rows = data_rows.union(materialize(duplicate_headers))
        return data_rows.select(*feed.columns, lit(load_date).alias("load_date"))

    return Feeds(dict(zip(FEEDS, map_concurrently(spark, read_feed, FEEDS))).get)


def parse_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each data line of a feed's files into ``file_path`` and the feed's string columns.

    Empty fields and columns missing from the header or a short line become null. Extra fields are
    ignored. Malformed lines are never dropped.
    """
    data_lines = _with_header_layout(lines, feed).where(
        col("line_no") != col("header_no")
    )
    return data_lines.select("file_path", *_extract_feed_columns(feed))


def audit_files(lines: DataFrame) -> DataFrame:
    """Return one row per file with its feed (if any), header status and malformed line counts."""
    by_width = lines.groupBy(
        "file_path", when(~_is_blank(), size(_parse_fields())).alias("width")
    )
    counts = by_width.count().join(
        _extract_headers(lines.where(~_is_blank())), "file_path", "left"
    )

    feed_name = coalesce(*(when(_is_file_of(feed), feed.name) for feed in FEEDS))
    expected = coalesce(
        *(when(_is_file_of(feed), lit(list(feed.columns))) for feed in FEEDS)
    )
    status = (
        when(col("names") == expected, "ok")
        .when(sort_array("names") == sort_array(expected), "reordered")
        .when(expected.isNotNull(), "different")
    )

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    field_count = col("width")
    return counts.groupBy(
        "file_path", feed_name.alias("feed"), status.alias("header_status")
    ).agg(
        greatest(count_lines_if(field_count.isNotNull()) - 1, lit(0)).alias(
            "data_lines"
        ),
        count_lines_if(field_count.isNull()).alias("blank_lines"),
        count_lines_if(field_count < size("names")).alias("short_lines"),
        count_lines_if(field_count > size("names")).alias("long_lines"),
    )


def restore_files(
    lines: DataFrame, folder: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Restore archived lines to files with their original names under a new folder.

    Large files are split into chunks, each in its own subfolder with a copy of the header, so that
    no single task has to write the whole file.
    """
    lines = lines.withColumn("piece", floor(col("line_no") / lines_per_file))
    repeated_headers = (
        lines.select("file_path", "piece")
        .distinct()
        .join(_extract_headers(lines.where(~_is_blank())), "file_path")
        .where(col("piece") * lines_per_file > col("header_no"))
        .select("file_path", col("header_no").alias("line_no"), "line_text", "piece")
    )
    (
        lines.unionByName(repeated_headers)
        .withColumns({"source": md5("file_path"), "name": _file_name()})
        .repartition("source", "piece")
        .sortWithinPartitions("source", "piece", "name", "line_no")
        .select("source", "piece", "name", "line_text")
        .write.partitionBy("source", "piece", "name")
        .options(maxRecordsPerFile=0, compression="none")
        .text(folder)
    )
    output_folder = Folder(lines.sparkSession, folder)

    def rename_part_file(part_file: str) -> None:
        parent = part_file.rpartition("/")[0]
        output_folder.rename(part_file, f"{parent}/{parent.partition('/name=')[2]}")

    list(
        map_concurrently(
            lines.sparkSession,
            rename_part_file,
            output_folder.find("source=*/piece=*/name=*/part-*"),
        )
    )


def _scan_lines(spark: SparkSession, folder: str, file_pattern: str) -> DataFrame:
    """Recursively read the lines of all matching files in a folder.

    Large files are read as parallel splits, so ``line_no`` is a sort key that preserves file order
    rather than a sequential line number.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=file_pattern)
    sort_key = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    return reader.text(folder, lineSep="\n").select(
        col("_metadata.file_path").alias("file_path", metadata={}),
        sort_key.alias("line_no"),
        col("value").alias("line_text"),
    )


def _with_header_layout(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's non-blank lines with their ``fields``, file header and column positions."""
    lines = lines.where(_is_file_of(feed) & ~_is_blank())
    positions = [
        array_position("names", name).cast("int").alias(name) for name in feed.columns
    ]
    header_cols = ["file_path", "header_no", col("line_text").alias("header_text")]
    layouts = Lookup(
        materialize(_extract_headers(lines).select(*header_cols, *positions))
    )
    return layouts.join(lines, ["file_path"], spread_by="line_text").withColumn(
        "fields", _parse_fields()
    )


def _extract_feed_columns(feed: Feed) -> list[Column]:
    return [
        nullif(get("fields", col(name) - 1), lit("")).alias(name)
        for name in feed.columns
    ]


def _file_name() -> Column:
    return substring_index("file_path", "/", -1)


def _is_file_of(feed: Feed) -> Column:
    """Return a predicate that matches the feed's file name pattern.

    The suffix check is redundant, but unlike the pattern it can be pushed down to a Parquet scan.
    """
    suffix = feed.file_pattern.rpartition("*")[2]
    pattern = feed.file_pattern.replace("_", r"\_").replace("*", "%")
    return col("file_path").endswith(suffix) & _file_name().like(pattern)


def _is_blank() -> Column:
    return col("line_text").rlike(r"\A *\r?\z")


def _parse_fields() -> Column:
    text = col("line_text")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return split_fields(line)


def _extract_headers(non_blank_lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_no``, ``line_text`` and parsed column ``names``."""
    headers = non_blank_lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        min_by("line_text", "line_no").alias("line_text"),
    )
    return headers.withColumn("names", _parse_fields())
