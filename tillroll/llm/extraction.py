"""Extract the main text of web pages by diffing each against the nearest page on the same host."""

from functools import partial
from os.path import commonprefix

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import apply_scalar_udf, sanitize_text, unused_name
from tillroll.llm.markup import extract_text_lines
from tillroll.llm.subsequence import lcs_positions
from tillroll.llm.urls import reversed_host, sort_key
from tillroll.workspace import materialise

# A neighbour that shares at least this fraction of a page's text is treated as a duplicate.
DUPLICATE_THRESHOLD = 0.9

_OUTLINE_TYPE = "hashes array<bigint>, sizes array<int>, deletable array<int>"


def extract_main_text(pages: DataFrame, trust_markup: bool = True) -> DataFrame:
    """Add or replace ``text`` with the space-joined article blocks of each full ``html`` page.

    Pages are sorted by ``url`` path within each host. Each page's lines are aligned, by longest
    common subsequence, with those of the neighbour with the longest common path prefix, and shared
    lines are removed as boilerplate. If that neighbour is a duplicate, the other one is used.

    Diffing misses menus and adverts that vary between pages, and would remove a sentence that two
    articles happen to share. With ``trust_markup``, elements marked up as boilerplate are also
    removed and paragraphs in a marked article are preserved; see ``markup.extract_text_lines``.

    Only line hashes are sorted, in balanced range partitions, so large hosts do not cause skew.
    Diffing removes nothing from a page without a host or neighbour, and never removes every line.
    Null or empty HTML yields empty text. Ties on URL are broken by HTML hash. Duplicate rows count
    as one page and all receive its text. Other columns are preserved, and empty input yields empty
    output.
    """
    page_id = F.struct(F.xxhash64("url").alias("url"), F.xxhash64("html").alias("html"))
    html = sanitize_text("html")
    outline = apply_scalar_udf(
        partial(_build_outline, trust_markup=trust_markup), html, _OUTLINE_TYPE
    )
    page = F.struct(
        reversed_host(F.col("url")).alias("host"),
        sort_key(F.col("url")).alias("key"),
        page_id.alias("identity"),
        outline.alias("outline"),
    )
    outlines = (
        pages.filter(reversed_host(F.col("url")) != "")
        .select(page.alias("page"))
        .distinct()
    )

    join_key, lines_col, shared_col = map(unused_name, ("key", "lines", "shared"))
    boilerplate = apply_scalar_udf(
        _find_boilerplate_lines, F.struct("page", "neighbours"), "array<int>"
    )
    diffs = materialise(
        _with_neighbours(outlines).select(
            F.col("page.identity").alias(join_key), boilerplate.alias(shared_col)
        )
    )
    deletions = materialise(diffs.filter(F.size(shared_col) > 0))

    line_texts = apply_scalar_udf(
        partial(_line_texts, trust_markup=trust_markup), html, "array<string>"
    )
    joined = pages.withColumns({join_key: page_id, lines_col: line_texts}).join(
        deletions, join_key, "left"
    )
    content_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), shared_col
    )
    content_lines = F.coalesce(
        F.transform(content_indices, lambda i: F.get(lines_col, i)), lines_col
    )
    return joined.withColumn("text", F.array_join(content_lines, " ")).drop(
        join_key, lines_col, shared_col
    )


def _with_neighbours(outlines: DataFrame) -> DataFrame:
    """Add ``neighbours``, the previous and next ``page`` in global sort order.

    The first and last page of each partition are replicated to the adjacent partition.
    """
    sort_cols = ["page.host", "page.key", "page.identity"]
    # Range boundaries are sampled, so materialise to give every consumer the same partitions.
    repartitioned = outlines.repartitionByRange(*sort_cols)
    materialised = materialise(
        repartitioned.withColumn("slice", F.spark_partition_id())
    )
    boundary_exprs = [
        F.struct(agg_fn("page").alias("page"), (F.col("slice") + offset).alias("slice"))
        for agg_fn, offset in ((F.min, -1), (F.max, 1))
    ]
    boundary_pages = materialised.groupBy("slice").agg(
        F.array(*boundary_exprs).alias("visits")
    )
    replicas = boundary_pages.select(F.inline("visits"), F.lit(False).alias("at_home"))
    window = Window.partitionBy("slice").orderBy(*sort_cols)
    neighbours = F.array(F.lag("page").over(window), F.lead("page").over(window))
    return (
        materialised.withColumn("at_home", F.lit(True))
        .unionByName(replicas)
        .withColumn("neighbours", neighbours)
        .filter("at_home")
    )


def _build_outline(
    html: str, trust_markup: bool
) -> tuple[list[int], list[int], list[int]]:
    lines = extract_text_lines(html, trust_markup)
    return (
        [xxh64_intdigest(line.text.encode()) >> 1 for line in lines],
        [len(line.text) for line in lines],
        [i for i, line in enumerate(lines) if not line.is_article_prose],
    )


def _find_boilerplate_lines(row: dict) -> list[int]:
    """Return the indices of the boilerplate lines to remove from a page."""
    page = row["page"]
    hashes, sizes, deletable = page["outline"].values()
    neighbours = [
        other for other in row["neighbours"] if other and other["host"] == page["host"]
    ]
    neighbours.sort(key=lambda other: -len(commonprefix([page["key"], other["key"]])))

    boilerplate_indices, min_overlap = [], sum(sizes)
    for neighbour in neighbours:
        shared_indices = lcs_positions(hashes, neighbour["outline"]["hashes"])
        overlap = sum(sizes[i] for i in shared_indices)
        if overlap < min_overlap:
            boilerplate_indices = shared_indices
            min_overlap = overlap
        if overlap < DUPLICATE_THRESHOLD * sum(sizes):
            break
    return sorted(set(boilerplate_indices).intersection(deletable))


def _line_texts(html: str, trust_markup: bool) -> list[str]:
    return [line.text for line in extract_text_lines(html, trust_markup)]
