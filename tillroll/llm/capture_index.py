"""A two-level index from URLs to the locations of their captures.

Each entry is a line with a reversed-host key and a JSON payload. Entries are sorted into compressed
blocks, and each index file ends in a sparse block index with the first and last key of each block.
A lookup binary-searches the block index and reads only the byte ranges of blocks that can match.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.filesystem import to_arrow_uri
from tillroll.llm.batches import map_rows
from tillroll.llm.members import MemberReader, MemberWriter
from tillroll.llm.urls import reversed_host, sort_key
from tillroll.operators.joins import spread

LINES_PER_BLOCK = 500
# Keys are truncated to bound the block index size. URLs with the same truncated key count as equal.
MAX_KEY_LENGTH = 1000

_EXTENT_COLUMNS = "first string, last string, file string, offset bigint, length bigint"
_READ_COLUMNS = "low string, high string, file string, offset bigint, length bigint"


class _Extent(NamedTuple):
    """The byte range of a block or block index, and the first and last key that it covers."""

    first: str
    last: str
    file: str
    offset: int
    length: int


def write_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index keyed by ``url`` to a new ``folder``, storing all columns in each entry.

    Range partitioning uses the whole line, so even one URL's captures can span several files. The
    manifest of those files, at most one per shuffle partition, is written last.
    """
    line = F.concat(_index_key(F.col("url")), F.lit(" "), F.to_json(F.struct("*")))
    lines = captures.select(line.alias("line")).repartitionByRange("line")
    write_partition = partial(
        _write_file, folder=to_arrow_uri(folder), lines_per_block=lines_per_block
    )
    files = map_rows(
        lines.sortWithinPartitions("line"), write_partition, _EXTENT_COLUMNS
    )
    files.write.parquet(f"{folder}/files")


def lookup_entries(
    requests: DataFrame, folder: str, schema: str, match: str = "exact"
) -> DataFrame:
    """Return the entries for each distinct ``url`` key in ``requests``, parsed with ``schema``.

    ``match`` is ``exact``, ``prefix`` for every URL with that prefix, or ``domain`` for the host
    and its subdomains. Requests are sorted and then grouped by block, so each block index is read
    by few tasks, each block is read once, and a request with many matches is spread across tasks.
    """
    manifest = requests.sparkSession.read.schema(_EXTENT_COLUMNS).parquet(
        f"{folder}/files"
    )
    files = sorted(_Extent(*row) for row in manifest.collect())
    uri = to_arrow_uri(folder)
    ranges = requests.select(*_key_range(F.col("url"), match)).distinct()
    sorted_ranges = ranges.repartitionByRange("low").sortWithinPartitions("low")
    reads = map_rows(
        sorted_ranges, partial(_plan_reads, folder=uri, files=files), _READ_COLUMNS
    )
    reads_by_block = spread(reads, "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    entries = map_rows(
        reads_by_block, partial(_read_entries, folder=uri), "entry string"
    )
    return entries.select(F.inline(F.array(F.from_json("entry", schema))))


def _index_key(url: Column) -> Column:
    return F.substring(sort_key(url), 1, MAX_KEY_LENGTH)


def _key_range(url: Column, match: str) -> list[Column]:
    """Return the half-open range ``[low, high)`` of index lines that match a request."""
    bounds = {
        "exact": (_index_key(url), " ", "!"),
        "prefix": (_index_key(url), "", "\U0010ffff"),
        "domain": (reversed_host(url), ")", "-"),
    }
    if match not in bounds:
        raise ValueError(f"A match is one of {', '.join(bounds)}")
    prefix, low, high = bounds[match]
    return [
        F.concat(prefix, F.lit(low)).alias("low"),
        F.concat(prefix, F.lit(high)).alias("high"),
    ]


def _write_file(
    rows: Iterator[tuple], folder: str, lines_per_block: int
) -> Iterator[_Extent]:
    writer, block_index = None, []
    while block := [line for (line,) in islice(rows, lines_per_block)]:
        writer = writer or MemberWriter(folder)
        first, last = (line[: line.index(" ") + 1] for line in (block[0], block[-1]))
        block_index.append(
            (first, last, *writer.append("\n".join([*block, ""]).encode()))
        )
    if writer:
        location = writer.append(json.dumps(block_index).encode())
        yield _Extent(
            block_index[0][0], block_index[-1][1], writer.finish(".cdxj.gz"), *location
        )


def _find_overlapping_extents(
    extents: Sequence[_Extent], low: str, high: str
) -> Sequence[_Extent]:
    start = bisect_left(extents, low, key=lambda extent: extent.last)
    return extents[
        start : bisect_left(extents, high, start, key=lambda extent: extent.first)
    ]


def _plan_reads(
    ranges: Iterator[tuple], folder: str, files: list[_Extent]
) -> Iterator[tuple]:
    reader = MemberReader(folder)

    @lru_cache(maxsize=4)
    def read_block_index(extent: _Extent) -> list[_Extent]:
        blocks = json.loads(reader.read(extent.file, extent.offset, extent.length))
        return [
            _Extent(first, last, extent.file, *location)
            for first, last, *location in blocks
        ]

    for low, high in ranges:
        for file in _find_overlapping_extents(files, low, high):
            for block in _find_overlapping_extents(read_block_index(file), low, high):
                yield low, high, block.file, block.offset, block.length


def _read_entries(reads: Iterator[tuple], folder: str) -> Iterator[tuple[str]]:
    reader = MemberReader(folder)

    @lru_cache(maxsize=1)
    def read_block(*location) -> list[str]:
        return reader.read(*location).decode().split("\n")[:-1]

    for low, high, *location in reads:
        lines = read_block(*location)
        for line in lines[bisect_left(lines, low) : bisect_left(lines, high)]:
            yield (line.partition(" ")[2],)
