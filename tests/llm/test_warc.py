"""Tests for exact WARC round trips and format compatibility with other tools."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
import zstandard
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, sort_rows, collect_sorted_tuples
from tests.llm.corpora import generate_text, with_conflicting_columns
from tokenloom.llm import queries, warc
from tokenloom.llm.seekable import SeekableReader, SeekableWriter
from tokenloom.llm.warc import (
    ArchiveSettings,
    fetch_records,
    read_archive,
    write_archive,
)
from tokenloom.sources.tables import create_literal_df

SMALL_SETTINGS = ArchiveSettings(frame_bytes=3_000, bundle_bytes=4_000)
URL = "https://example.org/a?b=%20"
PAGES = [
    *((page_id, URL, generate_text(page_id % 40, 150)) for page_id in range(100, 200)),
    *((page_id, URL, "é" * 50) for page_id in (2, 1, 3, 3, None)),
    *((page_id, URL, "x" * 99) for page_id in (4, 5)),
    (0, None, None),
    (7, "", ""),
    # Synthetic URL and payload that mimic WARC syntax, to test for header injection.
    (
        8,
        "http://é.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (9, URL, generate_text("long", 300_000)),
]


def pages_table(spark, pages):
    rows = [dict(zip(("page_id", "url", "html"), page, strict=True)) for page in pages]
    return create_literal_df(spark, rows, "page_id bigint, url string, html string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    return folder, write_archive(
        with_conflicting_columns(pages_table(spark, PAGES), "digest", "payload"),
        str(folder),
        SMALL_SETTINGS,
    )


def test_round_trip_with_edge_case_rows(spark, archive):
    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_html in PAGES
            if other_id is not None and (other_html or "") == (html or "")
        )
        record_fields = ("response", None, payload)
        if len(payload) >= 100 and page_id is not None and original_id < page_id:
            record_fields = ("revisit", original_id, None)
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    records = read_archive(spark, str(archive[0])).toArrow()
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert collect_sorted_tuples(records.select(columns)) == sort_rows(
        build_expected_record(*page) for page in PAGES
    )
    by_page = {record["page_id"]: record for record in records.to_pylist()}
    escaped_url = "http://%C3%A9.org/a%20b%0D%0AWARC-Type:%20revisit"
    assert [by_page[page_id]["url"] for page_id in (0, 7, 8, 9)] == [
        "about:blank",
        "about:blank",
        escaped_url,
        URL,
    ]
    assert by_page[2]["refers_to_record"] == by_page[1]["record_id"]


def test_fetches_records_by_id(spark, archive):
    folder, index_df = archive
    predicate = F.col("page_id").isin(0, 2, 8, 9, 120, 199)
    fetched = collect_sorted_tuples(
        fetch_records(index_df.where(predicate), str(folder))
    )
    assert len(fetched) == 6 and fetched == collect_sorted_tuples(
        read_archive(spark, str(folder)).where(predicate)
    )


def test_bundles_are_valid_zstandard_with_multiple_records_per_frame(archive):
    folder, index_df = archive
    entries = index_df.collect()
    frames = {(entry.bundle, entry.frame) for entry in entries}
    assert len(dict(frames)) < len(frames) < len(entries)
    for path in folder.glob("bundles/*"):
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(path.read_bytes(), read_across_frames=True)
            .read()
        )
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        ) and content.endswith(b"\r\n\r\n")
        assert content.count(b"WARC-Record-ID") == 1 + sum(
            entry.bundle == path.name for entry in entries
        )


def test_rejects_truncated_file():
    stream = pa.BufferOutputStream()
    writer = SeekableWriter(stream, frame_bytes=5, level=1)
    assert [writer.add(record) for record in (b"ab", b"cde", b"fghijk", b"l")] == [
        (0, 0),
        (0, 2),
        (1, 0),
        (2, 0),
    ]
    writer.finish()
    content = stream.getvalue()
    assert SeekableReader(pa.BufferReader(content)).frame(1) == b"fghijk"
    for truncated in (content[:-1], content[1:], content[:3]):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(pa.BufferReader(truncated))


def test_task_retry_does_not_duplicate_records(spark, tmp_path, monkeypatch):
    write_bundles = warc._write_bundles

    def fail_after_writing(pages, **kwargs):
        yield from write_bundles(pages, **kwargs)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost after writing its bundles")

    monkeypatch.setattr(warc, "_write_bundles", fail_after_writing)
    index_df = write_archive(pages_table(spark, PAGES[:50]), str(tmp_path))
    assert (
        len(list(tmp_path.glob("bundles/*")))
        > index_df.select("bundle").distinct().count()
    )
    assert collect_sorted_tuples(
        read_archive(spark, str(tmp_path)).select("page_id")
    ) == [(page_id,) for page_id in range(100, 150)]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(pages_table(spark, []), str(tmp_path)).collect() == []
    assert read_archive(spark, str(tmp_path)).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        queries.warc_round_trip(spark, data_dir), queries.WARC_ROUND_TRIP_SQL, data_dir
    )
