"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

```
archive/bundles/<name>.warc.zst   records in independent frames, followed by the seek table
archive/index/                    Parquet: each record's id with its bundle, frame, offset in the frame and length
```

Every task attempt writes uniquely named bundles, and Spark commits the index rows of only one attempt.
The index is written last and determines which bundles are valid, so task retries never duplicate records.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenloom.functions.arithmetic import as_long
from tokenloom.llm.repeated_rows import split_likely_matches
from tokenloom.llm.seekable import SeekableReader, SeekableWriter
from tokenloom.llm.tasks import (
    CHUNK_BYTES,
    arrow_schema,
    iter_chunk_slices,
    configure_executors,
    sanitize_text,
)
from tokenloom.operators.joins import join_skewed_groups, row_count
from tokenloom.scratch import stage
from tokenloom.session import parallelism
from tokenloom.settings import require_positive
from tokenloom.sources import filesystem
from tokenloom.sources.tables import write_table

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
    "refers_to bigint, refers_to_record string, payload binary"
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAYLOAD_TYPE = "text/html; charset=utf-8"
MISSING_URL = "about:blank"

_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class ArchiveSettings:
    """Storage settings for a WARC archive.

    Attributes:
        min_revisit_bytes: minimum payload size to deduplicate; smaller payloads are always stored in full.
        frame_bytes: uncompressed frame size, which is how much must be decompressed to read one record.
        bundle_bytes: compressed size at which a task rolls over to a new bundle.
        level: Zstandard compression level.
    """

    min_revisit_bytes: int = 100
    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    level: int = 3

    def __post_init__(self) -> None:
        require_positive(frame_bytes=self.frame_bytes, bundle_bytes=self.bundle_bytes)


def write_archive(
    pages: DataFrame,
    folder: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and its duplicates become revisit records. A page with a null id is always a response. Null html is stored
    as an empty payload, and a large payload gets its own frame. A null or empty URL is stored as ``about:blank``, and
    characters that are invalid in a URI are percent-encoded. Record ids are derived from the page id and payload, so
    duplicate rows produce identical records. Empty input produces an empty index, and other columns are ignored.
    ``captured_at`` defaults to the current time.
    """
    spark = pages.sparkSession
    folder = filesystem.qualify_path(spark, folder)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        as_long("page_id").alias("page_id"),
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = stage(
        hashed_pages.groupBy("digest")
        .agg(F.min("page_id").alias("original"), row_count())
        .where("n_rows > 1")
    )
    is_revisit = (F.col("original") < F.col("page_id")) & (
        F.length("payload") >= settings.min_revisit_bytes
    )
    records = hashed_pages.withColumn("refers_to", as_long(None))
    if (
        not duplicate_digests.isEmpty()
    ):  # Shuffle only the payloads that may be duplicates.
        candidates, unique_pages = split_likely_matches(
            records,
            F.xxhash64("digest"),
            duplicate_digests.select(F.xxhash64("digest").alias("key")),
        )
        joined = join_skewed_groups(
            candidates, duplicate_digests, ["digest"], ["page_id"], "left"
        )
        records = unique_pages.union(
            joined.select(*hashed_pages.columns, F.when(is_revisit, F.col("original")))
        )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_bundles, folder=folder, date=date, settings=settings
    )
    return write_table(
        _map_rows(records, write_partition, INDEX_SCHEMA, sized_by="payload"),
        f"{folder}/index",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which holds the location of every record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read all page records from the archive's bundles. A payload digest mismatch fails the job.

    A revisit record has the size and digest of the full payload, but a null ``payload``. The payload is stored in
    record ``refers_to_record``, which belongs to page ``refers_to``.
    """
    folder = filesystem.qualify_path(spark, folder)

    def scan_bundles(bundles: Iterable[dict]) -> Iterator[dict]:
        for row in bundles:
            with filesystem.open_file(f"{folder}/bundles/{row['bundle']}") as file:
                reader = SeekableReader(file)
                for record in chain.from_iterable(
                    _parse_page_records(reader.frame(frame_idx))
                    for frame_idx in range(len(reader))
                ):
                    yield record if with_payloads else record | {"payload": None}

    bundles = (
        read_index(spark, folder)
        .select("bundle")
        .distinct()
        .repartition(parallelism(spark))
    )
    return _map_rows(bundles, scan_bundles, RECORD_SCHEMA, sized_by="bundle")


def fetch_records(
    wanted: DataFrame, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Look up records by ``record_id``, in the ``read_archive`` format. Only their frames are read, once each."""
    spark = wanted.sparkSession
    folder = filesystem.qualify_path(spark, folder)

    def fetch_partition(locations: Iterable[dict]) -> Iterator[dict]:
        for bundle, bundle_locations in groupby(locations, itemgetter("bundle")):
            with filesystem.open_file(f"{folder}/bundles/{bundle}") as file:
                reader = SeekableReader(file)
                for frame_idx, frame_locations in groupby(
                    bundle_locations, itemgetter("frame")
                ):
                    frame = reader.frame(frame_idx)
                    for location in frame_locations:
                        (record,) = _parse_page_records(
                            frame[
                                location["offset"] : location["offset"]
                                + location["length"]
                            ]
                        )
                        yield record if with_payloads else record | {"payload": None}

    record_ids = wanted.select("record_id").distinct().hint("merge")
    locations = read_index(spark, folder).join(record_ids, "record_id", "left_semi")[
        "bundle", "frame", "offset", "length"
    ]
    sorted_locations = locations.repartition(
        parallelism(spark), "bundle", "frame"
    ).sortWithinPartitions("bundle", "frame")
    return _map_rows(
        sorted_locations, fetch_partition, RECORD_SCHEMA, sized_by="bundle"
    )


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterator[dict]], Iterator[dict]],
    output_schema: str,
    sized_by: str,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts, buffering about one chunk each of input and output."""
    configure_executors(df.sparkSession)
    schema = arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in iter_chunk_slices(batch[sized_by])
        )
        results, n_bytes = [], 0
        for result in func(chain.from_iterable(chunks)):
            results.append(result)
            n_bytes += 256 + len(result.get("payload") or b"")
            if n_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(results, schema)
                results, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(results, schema)

    return df.mapInArrow(map_batches, output_schema)


def _write_bundles(
    pages: Iterator[dict], folder: str, date: str, settings: ArchiveSettings
) -> Iterator[dict]:
    for first_page in pages:
        bundle_id = uuid.uuid4()
        bundle = f"{bundle_id.hex}.warc.zst"
        with filesystem.publish(f"{folder}/bundles/{bundle}") as stream:
            writer = SeekableWriter(stream, settings.frame_bytes, settings.level)
            warcinfo_fields = {
                "WARC-Filename": bundle,
                "Content-Type": "application/warc-fields",
            }
            writer.add(
                _build_record(
                    "warcinfo",
                    bundle_id.urn,
                    date,
                    warcinfo_fields,
                    b"format: WARC File Format 1.1\r\n",
                )
            )
            for page in chain([first_page], pages):
                record_id = _record_id(page["page_id"], page["digest"])
                record = _build_page_record(page, record_id, date)
                frame, offset = writer.add(record)
                location = {
                    "bundle": bundle,
                    "frame": frame,
                    "offset": offset,
                    "length": len(record),
                }
                yield {"record_id": record_id, "page_id": page["page_id"], **location}
                if stream.tell() >= settings.bundle_bytes:
                    break
            writer.finish()


def _record_id(page_id: int | None, digest: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_OID, f"{page_id}:{digest}").urn


def _build_page_record(page: dict, record_id: str, date: str) -> bytes:
    fields = {
        "WARC-Target-URI": quote(page["url"], _URL_PUNCTUATION) or MISSING_URL,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": PAYLOAD_TYPE, "Content-Length": len(page["payload"])},
    )
    if page["refers_to"] is None:
        return _build_record(
            "response", record_id, date, fields, http_header + page["payload"]
        )
    fields["WARC-Profile"] = REVISIT_PROFILE
    fields["WARC-Refers-To"] = f"<{_record_id(page['refers_to'], page['digest'])}>"
    fields["Refers-To-Page-ID"] = page["refers_to"]
    return _build_record("revisit", record_id, date, fields, http_header)


def _build_record(
    record_type: str, record_id: str, date: str, fields: dict, block: bytes
) -> bytes:
    required_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
    }
    return (
        _build_header(
            "WARC/1.1", {**required_fields, **fields, "Content-Length": len(block)}
        )
        + block
        + _BLANK_LINE
    )


def _build_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _parse_header(content: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the header at ``start`` and return its fields and the offset of the body."""
    end = content.index(_BLANK_LINE, start)
    return dict(
        line.split(": ", 1) for line in content[start:end].decode().split("\r\n")[1:]
    ), end + len(_BLANK_LINE)


def _parse_page_records(content: bytes) -> Iterator[dict]:
    """Parse a buffer of complete, concatenated WARC records, skipping ``warcinfo`` records."""
    start = 0
    while start < len(content):
        fields, block_start = _parse_header(content, start)
        end = block_start + int(fields["Content-Length"])
        start = end + len(_BLANK_LINE)
        if fields["WARC-Type"] == "warcinfo":
            continue
        http_fields, body_start = _parse_header(content, block_start)
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        payload = content[body_start:end] if fields["WARC-Type"] == "response" else None
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"the payload of record {fields['WARC-Record-ID']} does not fit its digest"
            )
        page_id, refers_to = (
            fields.get(name) and int(fields[name])
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "record_id": fields["WARC-Record-ID"].strip("<>"),
            "page_id": page_id,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload_bytes": int(http_fields["Content-Length"]),
            "payload_digest": digest,
            "refers_to": refers_to,
            "refers_to_record": fields.get("WARC-Refers-To", "").strip("<>") or None,
            "payload": payload,
        }
