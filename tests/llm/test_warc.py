"""Round-trip tests that write synthetic pages to WARC files and read them via the index."""

import gzip
import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.llm.support import make_df, generate_text, with_conflicting_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    data_dir,
    in_any_order,
    settings,
)
from tillroll.llm import queries, warc
from tillroll.llm.tables import SCHEMAS

COPIED, TOO_SMALL = "é" * 50, "x" * 99
PAGES = [
    *(
        (n, f"https://example.com/news/{n}", generate_text(n, 40))
        for n in range(100, 140)
    ),
    *((n, "http://www.example.com/hot", COPIED) for n in range(60, 20, -1)),
    (1, "http://blog.example.com/", TOO_SMALL),
    (2, "http://example.community/", TOO_SMALL),
    (3, None, None),
    (4, "", ""),
    (5, "http://odd.example/a b\r\nWARC-Type: x/😀", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "http://odd.example/" + "long/" * 400, generate_text(6, 150_000)),
    (7, "http://odd.example/twice", "y" * 100),
    (7, "http://odd.example/twice", "y" * 100),
    (None, "http://odd.example/unnamed", COPIED),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("crawl") / "with space"
    pages_df = with_conflicting_columns(make_df(spark, PAGES, SCHEMAS["pages"]))
    with settings(spark, LARGE_DATA_CONF):
        warc.write_archives(
            pages_df, str(path), datetime(2024, 5, 6, tzinfo=UTC), 5000, 4
        )
    return path


def lookup_captures(spark, folder, *urls, match="exact"):
    return warc.find_captures(
        make_df(spark, zip(urls), "url string"), str(folder), match
    )


def test_pages_round_trip_and_duplicates_reference_smallest_id(spark, folder):
    captures_df = lookup_captures(spark, folder, *(url for _, url, _ in PAGES))
    expected = []
    for page_id, url, html in PAGES:
        record = (
            ("revisit", 21) if html == COPIED and page_id != 21 else ("response", None)
        )
        expected.append((page_id, url, *record, (html or "").encode()))
    actual = warc.read_captures(captures_df, str(folder)).collect()
    assert in_any_order(actual) == in_any_order(expected)


@pytest.mark.parametrize(
    ("urls", "match", "page_ids"),
    [
        (
            ["http://EXAMPLE.com/news/107#top", "http://example.com/news/10", "z.zz"],
            "exact",
            [107],
        ),
        (["example.com/hot"], "exact", range(21, 61)),
        (["example.com/news/11"], "prefix", range(110, 120)),
        (["example.com"], "domain", [1, *range(21, 61), *range(100, 140)]),
    ],
)
def test_lookup_by_exact_url_prefix_or_domain(spark, folder, urls, match, page_ids):
    captures = lookup_captures(spark, folder, *urls, match=match).collect()
    assert sorted(row.page_id for row in captures) == list(page_ids)


def test_archives_are_sequentially_readable_as_standard_warc(folder):
    files = list((folder / "warc").iterdir())
    records = []
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(line.decode().rstrip().split(": ", 1) for line in lines)
                block = stream.read(int(headers["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
                records.append((headers, block))
    assert len(files) > 3 and len(
        {headers["WARC-Record-ID"] for headers, _ in records}
    ) == len(PAGES)
    assert {headers["WARC-Date"] for headers, _ in records} == {"2024-05-06T00:00:00Z"}
    assert sum(COPIED.encode() in block for _, block in records) == 1


def test_sparse_index_points_to_sorted_blocks(folder):
    keys = []
    manifest = pq.read_table(folder / "index" / "files").to_pylist()
    for entry in sorted(manifest, key=lambda entry: (entry["first"], entry["last"])):
        content = (folder / "index" / entry["file"]).read_bytes()
        for first_key, last_key, offset, length in json.loads(
            gzip.decompress(content[entry["offset"] :])
        ):
            lines = (
                gzip.decompress(content[offset : offset + length]).decode().splitlines()
            )
            assert (
                len(lines) <= 4
                and lines[0].startswith(first_key)
                and lines[-1].startswith(last_key)
            )
            keys += [line.split(" ")[0] for line in lines]
    assert len(manifest) > 1 and len(keys) == len(PAGES) and keys == sorted(keys)


def test_revisit_with_digest_mismatch_raises(spark, folder):
    revisits_df = lookup_captures(spark, folder, "odd.example/unnamed").withColumn(
        "original", F.col("record")
    )
    with pytest.raises(PythonException, match="another digest"):
        warc.read_captures(revisits_df, str(folder)).collect()


def test_write_raises_if_output_exists(spark, folder):
    with pytest.raises(FileExistsError):
        warc.write_archives(make_df(spark, [], SCHEMAS["pages"]), str(folder))


@pytest.mark.parametrize("pages", [None, PAGES, []], ids=["sample", "odd", "empty"])
def test_round_trip_matches_reference_sql(spark, tmp_path, pages):
    tables_dir = data_dir("sf0.01") if pages is None else str(tmp_path)
    if pages is not None:
        pq.write_table(
            make_df(spark, pages, SCHEMAS["pages"]).toArrow(),
            tmp_path / "pages.parquet",
        )
    assert_matches_sql(
        queries.warc_round_trip(spark, tables_dir),
        queries.WARC_ROUND_TRIP_SQL,
        tables_dir,
    )
