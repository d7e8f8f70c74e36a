"""Test the WARC file format, indexing and lossless round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoprec.llm import queries, warc, warc_records
from shoprec.llm.tables import SCHEMAS
from shoprec.session import create_local_df
from tests.llm.support import (
    MANY_PARTITIONS_SETTINGS,
    EDGE_CASE_TEXTS,
    generate_text,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples

FAKE_RECORD_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (100 - i, f"http://example.org/{i}", html)
    for i, html in enumerate(
        [
            *EDGE_CASE_TEXTS,
            FAKE_RECORD_HEADER,
            "one",
            generate_text(0, 90),
            generate_text(0, 90),
        ]
    )
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    min_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads, reverse=True)
    }
    return sorted(
        (
            (
                page_id,
                len(payload),
                digest(payload),
                "revisit",
                min_id_by_payload[payload],
            )
            if min_id_by_payload[payload] != page_id
            and len(payload) >= min_revisit_bytes
            else (page_id, len(payload), digest(payload), "response", None)
        )
        for page_id, payload in payloads
    )


def summary(records_df):
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return sorted(collect_sorted_tuples(records_df.select(*columns)))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("crawl") / "with space"


@pytest.fixture(scope="module")
def index(spark, folder):
    pages_df = with_conflicting_columns(create_local_df(spark, PAGES, SCHEMAS["pages"]))
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    return warc.write_archives(
        pages_df, str(folder), captured=captured_at, archive_bytes=1000
    )


def test_pages_round_trip_with_duplicates_stored_as_revisits(index):
    records_df = warc.read_records(index)
    assert summary(records_df) == expected_records(PAGES)
    resolved_df = warc.resolve_revisit_payloads(records_df, index).select(
        "page_id", "url", "payload"
    )
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    assert sorted(collect_sorted_tuples(resolved_df)) == sorted(expected)


def test_index_entries_point_to_valid_warc_records(index):
    entries = index.collect()
    record_ids = set()
    referenced_ids = set()
    assert len({entry.archive for entry in entries}) > 2
    for entry in entries:
        archive = Path(entry.archive.removeprefix("file:")).read_bytes()
        compressed = archive[entry.offset : entry.offset + entry.length]
        raw_headers, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
        headers = dict(re.findall(r"\n([\w-]+): ([^\r]*)", raw_headers.decode()))
        assert raw_headers.startswith(b"WARC/1.1\r\n")
        assert body[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        assert headers["WARC-Date"] == "2024-05-06T00:00:00Z"
        assert headers["WARC-Target-URI"] == entry.url
        assert headers["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"
        record_ids.add(headers["WARC-Record-ID"])
        referenced_ids.add(headers.get("WARC-Refers-To"))
    assert (
        len(record_ids) == len(PAGES)
        and referenced_ids - record_ids == {None}
        and len(referenced_ids) == 4
    )


def test_scanning_archives_rebuilds_index(spark, folder, index):
    rebuilt_index = warc.index_archives(spark, str(folder / "archives"))
    assert collect_sorted_tuples(
        rebuilt_index.drop("archive")
    ) == collect_sorted_tuples(index.drop("archive"))
    assert summary(warc.read_records(rebuilt_index)) == expected_records(PAGES)


def test_reads_only_selected_records(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}", generate_text(i, 50)) for i in range(6)]
    pages_df = create_local_df(spark, pages, SCHEMAS["pages"]).coalesce(1)
    index = warc.write_archives(pages_df, str(tmp_path))
    corrupt_entry = index.filter("page_id = 2").first()
    with open(corrupt_entry.archive.removeprefix("file:"), "r+b") as archive:
        archive.seek(corrupt_entry.offset)
        archive.write(bytes(corrupt_entry.length))
    filtered_index = index.filter(~F.col("url").endswith("/2"))
    for max_gap_bytes in (0, 10_000):
        records_df = warc.read_records(filtered_index, max_gap_bytes)
        assert summary(records_df) == expected_records(pages[:2] + pages[3:])
    with pytest.raises(Exception, match="gzip"):
        warc.read_records(index).collect()


def test_coalesce_ranges_respects_max_gap_and_max_bytes():
    byte_ranges = [(0, 10), (10, 10), (25, 10), (41, 10), (51, 200), (251, 1)]
    groups = list(warc.coalesce_ranges(byte_ranges, max_gap=5, max_bytes=100))
    assert groups == [
        byte_ranges[:3],
        byte_ranges[3:4],
        byte_ranges[4:5],
        byte_ranges[5:],
    ]


def test_corrupt_records_raise_error():
    page = {
        "page_id": 1,
        "url": "http://example.org/",
        "payload": b"true",
        "refers_to": None,
    }
    compressed = warc_records.format_record(
        page, digest(b"true"), "2024-05-06T00:00:00Z"
    )
    record = gzip.decompress(compressed)
    for corrupt_record in (record.replace(b"true", b"fake"), record[:-5], record[1:]):
        with pytest.raises(warc_records.CorruptRecordError):
            warc_records.parse_record(corrupt_record)
    with pytest.raises(warc_records.CorruptRecordError):
        list(warc_records.members(io.BytesIO(compressed + compressed[:-1])))


def test_skewed_duplicates_span_archives_and_small_payloads_are_not_deduplicated(
    spark, tmp_path, tiny_limits
):
    pages = [(i, None, "the same page" if i % 8 else "tiny") for i in range(400)]
    pages_df = create_local_df(spark, pages, SCHEMAS["pages"])
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        index = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=5)
    assert summary(warc.read_records(index)) == expected_records(pages, 5)
    assert index.groupBy("archive").count().agg(F.max("count")).first()[0] < 150


def test_archives_pages_with_edge_case_ids_and_urls(spark, tmp_path):
    pages = [
        (None, "", "a"),
        (-1, "x\r\nPage-ID: é", "a"),
        (-1, None, "a"),
        (2, "u", "a"),
    ]
    index = warc.write_archives(
        create_local_df(spark, pages, SCHEMAS["pages"]), str(tmp_path)
    )
    assert set(
        collect_sorted_tuples(
            warc.read_records(index).select("page_id", "url", "refers_to")
        )
    ) == {
        (None, "about:blank", None),
        (-1, "x%0D%0APage-ID:%20%C3%A9", None),
        (-1, "about:blank", None),
        (2, "u", -1),
    }


def test_archived_pages_query_round_trips_full_table(spark, shop):
    pages = [tuple(row.values()) for row in read_input_rows(shop, "pages")]
    assert summary(queries.archived_pages(spark, shop)) == expected_records(pages)
