"""WARC 1.1 archives as seekable Zstandard bundles, with an index for random access to records.

An archive is a folder. ``bundles`` holds the ``.warc.zst`` files, which the tasks write and read
through PyArrow. ``index`` is a Parquet table mapping each record id to its bundle, frame and offset
in the frame. Spark commits the index, so orphaned bundles from failed tasks are never read.
"""

import hashlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from drawhouse.llm.columns import named, text_or_empty
from drawhouse.llm.seekable import SeekableReader, SeekableWriter
from drawhouse.llm.workers import file_system, prepare_workers
from drawhouse.operators.joins import Lookup, shuffle_partitions
from drawhouse.sources.folders import Folder
from drawhouse.sources.scratch import Scratch

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# The standard WARC revisit profile for a payload that is already archived.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Punctuation that does not need percent-encoding in a URI.
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_NO_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_FRAMES_PER_READ = 4


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    frame_bytes: int = 2**18,
    bundle_bytes: int = 2**30,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to a new archive, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``revisit_bytes`` bytes are deduplicated: the page with the largest id gets
    a ``response`` record, and the others get a ``revisit`` that refers to it. Payloads are compared
    by SHA-256, because SHA-1 is vulnerable to collision attacks.

    * Null HTML is an empty payload. A page longer than ``frame_bytes`` gets its own frame.
    * A null or empty URL is written as ``about:blank``; characters that are invalid in a URI are
      percent-encoded. Null ids sort lowest, and the record id breaks ties.
    * Rows with the same id, URL and payload are all written and share one record id.
    * An empty input produces an empty archive. Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    folder = Folder(spark, folder).uri
    payload = text_or_empty(html_column).cast("binary")
    records = pages.select(
        named(id_column).cast("bigint").alias("page_id"),
        named(url_column).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    ).withColumn("record_id", _record_id())
    write_partition = partial(
        _write_bundles,
        folder=f"{folder}/bundles",
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        frame_bytes=frame_bytes,
        bundle_bytes=bundle_bytes,
    )
    with Scratch(spark) as scratch:
        revisit_targets = Lookup(
            scratch.keep(_find_revisit_targets(records, revisit_bytes))
        )
        records = revisit_targets.join(
            records, ["content"], spread_by="record_id", how="left"
        )
        records.mapInArrow(
            write_partition, from_arrow_schema(INDEX_SCHEMA)
        ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive's index of record locations, with schema ``INDEX_SCHEMA``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, ids_df: DataFrame | None = None
) -> DataFrame:
    """Read an archive's records, with schema ``RECORD_SCHEMA``.

    ``ids_df`` has a ``record_id`` or ``page_id`` column; if it is given, only the frames containing
    those records are read. ``payload_digest`` is the SHA-1 from the record header, in hex. A
    revisit has a null payload, and its response's record id in ``refers_to``.
    """
    prepare_workers(spark)
    folder = Folder(spark, folder).uri
    index_df = read_index(spark, folder)
    if ids_df is not None:
        index_df = index_df.join(ids_df, ids_df.columns, "left_semi")
    # Each small index row expands to a full record, so Spark must not coalesce these partitions.
    frame_group = floor(col("frame") / _FRAMES_PER_READ)
    index_df = index_df.repartition(shuffle_partitions(index_df), "bundle", frame_group)
    read_partition = partial(_read_bundles, folder=f"{folder}/bundles")
    sorted_df = index_df.sortWithinPartitions("bundle", "frame", "offset")
    return sorted_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _record_id() -> Column:
    """Derive a deterministic version 8 UUID from the page, so it is stable across task retries."""
    digest = sha2(to_json(struct("page_id", "url", "content")), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _find_revisit_targets(records: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return the record that stores each duplicated payload of at least ``revisit_bytes`` bytes."""
    large_records = records.where(octet_length("payload") >= revisit_bytes)
    payload_groups = large_records.groupBy("content").agg(
        F.max(struct("page_id", "record_id", "url")).alias("last"),
        count("*").alias("copies"),
    )
    return payload_groups.where("copies > 1").selectExpr(
        "content", "last.record_id AS original_id", "last.url AS original_url"
    )


def _write_bundles(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to new bundles and yield their index rows."""
    filesystem, path = file_system(folder)
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first_page in pages:
        bundle, index_rows = f"{uuid4().hex}.warc.zst", []
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/.{bundle}", compression=None
        ) as sink:
            writer = SeekableWriter(sink, frame_bytes)
            for page in chain([first_page], pages):
                record = _encode(page, date)
                location = bundle, *writer.add(record), len(record)
                index_rows.append((page["record_id"], page["page_id"], *location))
                if sink.tell() >= bundle_bytes:
                    break
            writer.finish()
        filesystem.move(f"{path}/.{bundle}", f"{path}/{bundle}")
        yield pa.record_batch(list(zip(*index_rows)), schema=INDEX_SCHEMA)


def _read_bundles(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Yield the records for the given index rows, which must be sorted by bundle and frame."""
    filesystem, path = file_system(folder)
    index_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for bundle, bundle_rows in groupby(index_rows, itemgetter("bundle")):
        with filesystem.open_input_file(f"{path}/{bundle}") as source:
            reader = SeekableReader(source, source.size())
            for frame_number, frame_rows in groupby(bundle_rows, itemgetter("frame")):
                frame = reader.frame(frame_number)
                records = (
                    frame[row["offset"] : row["offset"] + row["length"]]
                    for row in frame_rows
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_decode, records)), schema=RECORD_SCHEMA
                )


def _encode(page: dict, date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original_id"] not in (None, page["record_id"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (len(payload), b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": page["original_id"],
            "WARC-Refers-To-Target-URI": _uri(page["original_url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _decode(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"{fields.get('WARC-Record-ID')} is not a whole WARC record")
    page_id = fields.get("WARC-Page-ID")
    is_response = fields["WARC-Type"] == "response"
    return {
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "page_id": None if page_id is None else int(page_id),
        "url": fields["WARC-Target-URI"],
        "refers_to": fields.get("WARC-Refers-To"),
        "payload_digest": b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        "payload": body[:length].partition(_BLANK_LINE)[2] if is_response else None,
    }


def _uri(url: str | None) -> str:
    return quote(url or _NO_URL, safe=_URI_PUNCTUATION)
