"""Read and write web pages as WARC 1.1 archives, with payload deduplication and a URL index."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.filesystem import to_arrow_uri, list_child_names, qualify_path
from tillroll.llm.batches import map_rows, sanitize_text
from tillroll.llm.capture_index import LINES_PER_BLOCK, lookup_entries, write_index
from tillroll.llm.members import MemberReader, MemberWriter
from tillroll.operators.joins import skew_safe_join, spread
from tillroll.workspace import materialise

# Smaller payloads are not deduplicated, because a revisit record would take more space.
MIN_REVISIT_BYTES = 100
BYTES_PER_FILE = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS_PER_FILE = 100_000
# Records in the same byte range of a file are read by one task, in offset order.
_BYTES_PER_RANGE = 1 << 20
_LOCATION_TYPE = "struct<file: string, offset: bigint, length: bigint>"
_WRITTEN_COLUMNS = f"page_id bigint, url string, record_type string, digest string, record {_LOCATION_TYPE}"
CAPTURE_COLUMNS = f"{_WRITTEN_COLUMNS}, original {_LOCATION_TYPE}"
_PAGE_COLUMNS = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    bytes_per_file: int = BYTES_PER_FILE,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and index them by URL.

    Executors write ``folder/warc/*.warc.gz``, compressing each record separately, and then
    ``folder/index``. Payloads of at least ``MIN_REVISIT_BYTES`` are deduplicated: the page with the
    smallest id becomes a ``response`` and the others become ``revisit`` records that refer to it.

    Null HTML is archived as an empty payload, and a null URL as ``about:blank``. Null ids sort last
    and ties are broken by the smallest URL; exact duplicates of the selected row are all written as
    responses. Other columns are ignored, and empty input produces an empty index. ``folder`` must
    be new or empty. The index is written last and only references files from successful tasks.
    """
    spark = pages.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"Not writing archives to {folder}: it is not empty")
    folder = qualify_path(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = sanitize_text("html").cast("binary")
    rows = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    original = F.min(
        F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    )
    duplicate_digests = materialise(
        rows.filter(F.length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(original.alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    archive_uri = to_arrow_uri(f"{folder}/warc")
    write_partition = partial(
        _write_files, folder=archive_uri, date=date, limit=bytes_per_file
    )
    with_originals = skew_safe_join(rows, duplicate_digests, ["digest"], "left")
    captures = materialise(map_rows(with_originals, write_partition, _WRITTEN_COLUMNS))
    write_index(_with_original_locations(captures), f"{folder}/index", lines_per_block)


def find_captures(requests: DataFrame, folder: str, match: str = "exact") -> DataFrame:
    """Look up captures by ``url``, as ``CAPTURE_COLUMNS``; see ``capture_index.lookup_entries``.

    Requests are deduplicated, unknown URLs return no rows, and null matches pages without a URL.
    """
    index_path = f"{qualify_path(requests.sparkSession, folder)}/index"
    return lookup_entries(requests, index_path, CAPTURE_COLUMNS, match)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """Read ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` by byte range.

    A revisit takes its payload and ``refers_to`` page id from the original response. The read fails
    if a payload does not match its record's digest.
    """
    archive_uri = to_arrow_uri(f"{qualify_path(captures.sparkSession, folder)}/warc")
    range_key = F.struct("record.file", F.expr(f"record.offset div {_BYTES_PER_RANGE}"))
    locations = captures.select("url", "record", "original", range_key.alias("stretch"))
    sorted_locations = (
        spread(locations, "stretch").sortWithinPartitions("record").drop("stretch")
    )
    return map_rows(
        sorted_locations, partial(_read_pages, folder=archive_uri), _PAGE_COLUMNS
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields and HTTP response body."""
    header, _, content = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("Not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, content[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _with_original_locations(captures: DataFrame) -> DataFrame:
    """Add the original response's location to each revisit, to avoid a second lookup on read."""
    responses, revisits = (
        captures.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.groupBy("digest").agg(F.min("record").alias("original"))
    return skew_safe_join(revisits, originals, ["digest"]).unionByName(
        responses, allowMissingColumns=True
    )


def _write_files(
    rows: Iterator[tuple], folder: str, date: str, limit: int
) -> Iterator[tuple]:
    indexed_rows = enumerate(rows)
    partition_id = TaskContext.get().partitionId()
    for first_row in indexed_rows:
        writer, captures = MemberWriter(folder), []
        for row_index, row in islice(
            chain([first_row], indexed_rows), _RECORDS_PER_FILE
        ):
            page_id, url, payload, digest, original = row
            is_revisit = original is not None and (
                original["page_id"],
                original["url"],
            ) != (page_id, url)
            record_key = f"{folder}/{partition_id}/{row_index}/{page_id}"
            fields = {
                "WARC-Type": "revisit" if is_revisit else "response",
                "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
                "WARC-Date": date,
                "WARC-Target-URI": _as_uri(url),
                "WARC-Payload-Digest": f"sha256:{digest.hex()}",
                "Page-ID": page_id,
            }
            if is_revisit:
                fields["WARC-Profile"] = REVISIT_PROFILE
                fields["WARC-Refers-To-Target-URI"] = _as_uri(original["url"])
                fields["WARC-Refers-To-Date"] = date
            byte_range = writer.append(
                _build_record(fields, payload, with_body=not is_revisit)
            )
            captures.append(
                (page_id, url, fields["WARC-Type"], digest.hex(), byte_range)
            )
            if writer.size >= limit:
                break
        file = writer.finish(".warc.gz")
        yield from (
            (*capture, (file, *byte_range)) for *capture, byte_range in captures
        )


def _build_record(fields: dict, payload: bytes, with_body: bool) -> bytes:
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_headers("HTTP/1.1 200 OK", http_fields) + (
        payload if with_body else b""
    )
    content_fields = {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _encode_headers("WARC/1.1", fields | content_fields) + block + b"\r\n\r\n"


def _encode_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _as_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _read_pages(captures: Iterator[tuple], folder: str) -> Iterator[tuple]:
    record_reader = MemberReader(folder)
    original_reader = MemberReader(folder)
    for url, location, original_location in captures:
        fields, payload = parse_record(record_reader.read(*location.values()))
        original_fields = {}
        if fields["WARC-Type"] == "revisit":
            original_fields, payload = parse_record(
                original_reader.read(*original_location.values())
            )
        if (
            fields["WARC-Payload-Digest"]
            != f"sha256:{hashlib.sha256(payload).hexdigest()}"
        ):
            raise ValueError(
                f"The payload of the record at {location} has another digest"
            )
        yield _parse_page_id(fields), url, fields["WARC-Type"], _parse_page_id(
            original_fields
        ), payload


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["Page-ID"]) if "Page-ID" in fields else None
