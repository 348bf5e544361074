"""All pages and URLs in these tests are synthetic."""

import hashlib
import io
import random
import re
import struct
from datetime import UTC, datetime
from uuid import UUID

import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from drawhouse.llm import jobs
from drawhouse.llm.definitions import ARCHIVED_PAYLOADS_SQL
from drawhouse.llm.seekable import SeekableReader, SeekableWriter
from drawhouse.llm.warc import read_archive, read_index, write_archive
from tests.llm.corpus import assert_matches_sql, random_text, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

PAGES = "page_id bigint, url string, html string"


def edge_case_pages() -> list[tuple]:
    rng = random.Random(1)
    bodies = [
        None,
        "",
        "é" * 500,
        "x" * 999,
        "\r\n\r\nWARC/1.1\r\n" * 90,
        random_text(rng, 90_000),
    ]
    bodies = (
        bodies * 3 + [random_text(rng, 300) for _ in range(40)] + ["hot " * 300] * 40
    )
    return [(i - 5, f"https://example.org/{i}", body) for i, body in enumerate(bodies)]


@given(st.lists(st.binary(min_size=1, max_size=40)), st.integers(1, 60))
def test_records_are_readable_by_frame_and_offset(records, frame_bytes):
    buffer = io.BytesIO()
    writer = SeekableWriter(buffer, frame_bytes)
    locations = [writer.add(record) for record in records]
    writer.finish()

    reader = SeekableReader(buffer, buffer.tell())
    for record, (frame, offset) in zip(records, locations):
        assert reader.frame(frame)[offset : offset + len(record)] == record
    assert struct.unpack("<IBI", buffer.getvalue()[-9:]) == (len(reader), 0, 0x8F92EAB1)


def test_reader_rejects_file_without_seek_table():
    compressed = zstandard.compress(bytes(range(100)))
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(io.BytesIO(compressed), len(compressed))


def test_job_matches_sql_on_sample_data(spark, sample_dir):
    result = jobs.warc_round_trip(spark, sample_dir)
    assert_matches_sql(result, sample_dir, "pages", ARCHIVED_PAYLOADS_SQL)


def test_job_matches_sql_on_edge_case_pages(spark, tmp_path, either_plan):
    pq.write_table(
        create_df(spark, edge_case_pages(), PAGES).toArrow(), tmp_path / "pages.parquet"
    )
    result = jobs.warc_round_trip(spark, str(tmp_path))
    assert_matches_sql(result, str(tmp_path), "pages", ARCHIVED_PAYLOADS_SQL)


def test_bundles_are_valid_zstandard_streams_of_warc_records(spark, tmp_path):
    pages = edge_case_pages()
    archive_dir = tmp_path / "an archive"
    captured_at = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    df = create_df(spark, pages, PAGES).coalesce(1)
    write_archive(
        df,
        str(archive_dir),
        frame_bytes=4000,
        bundle_bytes=9000,
        captured_at=captured_at,
    )

    bundles = list((archive_dir / "bundles").iterdir())
    page_ids = []
    for bundle in bundles:
        stream = zstandard.ZstdDecompressor().stream_reader(
            bundle.read_bytes(), read_across_frames=True
        )
        remaining = stream.read()
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"\r\n(.+?): ([^\r]*)", header.decode()))
            assert (
                header.startswith(b"WARC/1.1")
                and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
            )
            assert UUID(fields["WARC-Record-ID"].strip("<>")).version == 8
            page_ids.append(int(fields["WARC-Page-ID"]))
            remaining = remaining[int(fields["Content-Length"]) + 4 :]
    assert len(bundles) > 3 and sorted(page_ids) == [page[0] for page in pages]


def test_lookup_reads_only_the_frame_containing_the_record(spark, tmp_path):
    rng = random.Random(2)
    pages = [
        (page_id, "https://example.org/", random_text(rng, 200))
        for page_id in range(30)
    ]
    write_archive(
        create_df(spark, pages, PAGES).coalesce(1), str(tmp_path), frame_bytes=4000
    )
    (bundle,) = (tmp_path / "bundles").iterdir()
    # Corrupt the first frame so that any attempt to read it fails.
    bundle.write_bytes(bundle.read_bytes()[:40] + bytes(20) + bundle.read_bytes()[60:])

    record_ids = (
        read_index(spark, str(tmp_path)).where("page_id = 29").select("record_id")
    )
    (record,) = read_archive(spark, str(tmp_path), record_ids).collect()
    assert record.payload == pages[29][2].encode()
    assert record.payload_digest == hashlib.sha1(record.payload).hexdigest()
    with pytest.raises(Exception, match="ZstdError"):
        read_archive(spark, str(tmp_path)).collect()


def test_handles_null_ids_malformed_urls_duplicates_and_extra_columns(spark, tmp_path):
    body = "b" * 1000
    pages = [
        (None, None, body),
        (1, "https://example.org/é\r\nWARC-Type: forged", body),
        (2, "https://example.org/?a=%20", body),
        (2, "https://example.org/?a=%20", body),
    ]
    write_archive(with_clashing_columns(create_df(spark, pages, PAGES)), str(tmp_path))
    records = read_archive(spark, str(tmp_path))
    assert collect_sorted_rows(records, "page_id", "url", "record_type", "payload") == [
        (1, "https://example.org/%C3%A9%0D%0AWARC-Type:%20forged", "revisit", None),
        *[(2, "https://example.org/?a=%20", "response", body.encode())] * 2,
        (None, "about:blank", "revisit", None),
    ]
    assert records.selectExpr("coalesce(refers_to, record_id)").distinct().count() == 1


def test_empty_archive_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_archive(create_df(spark, [], PAGES), str(tmp_path))
    assert read_archive(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archive(create_df(spark, [], PAGES), str(tmp_path))
