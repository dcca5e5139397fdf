"""Test that shards are balanced, deterministic and stratified by source, with contiguous slots."""

import re
import zlib
from collections import Counter, defaultdict

from tests.llm.support import (
    assert_columns_preserved,
    document,
    documents,
    make_edge_case_documents,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import (
    LARGE_DATA_CONF,
    data_dir,
    get_final_plan,
    in_any_order,
    settings,
)
from tillroll.llm.queries import stratified_shards
from tillroll.llm.sharding import assign_shards, write_shards


def assert_balanced_and_stratified(rows, num_shards: int) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    sizes = [len(rows_by_shard[shard]) for shard in range(num_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    source_totals = Counter(row.source for row in rows)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        counts = Counter(row.source for row in shard_rows)
        for source, total in source_totals.items():
            fraction = total / len(rows)
            assert abs(
                counts[source] - fraction * len(shard_rows)
            ) <= 1 + fraction * len(source_totals)


def test_assigns_each_sample_document_once_without_python_udfs(spark):
    result_df = stratified_shards(spark, data_dir("sf0.01"))
    assert not re.search("Python|Pandas|Arrow", get_final_plan(result_df))
    rows = result_df.collect()
    assert_balanced_and_stratified(rows, 40)
    texts = (
        (row["doc_id"], row["text"].encode()) for row in load_sample_rows("documents")
    )
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(expected)


def test_assignment_depends_only_on_rows_and_seed_with_skewed_data(spark):
    sources = ["hot"] * 600 + ["b"] * 200 + [None] * 97 + ["c", "d", "e"]
    rows = [document(n, "x", source=s) for n, s in enumerate(sources)] + [
        document(0, "y")
    ] * 450
    with settings(spark, LARGE_DATA_CONF):
        baseline = assign_shards(documents(spark, rows), 7).collect()
    assert_balanced_and_stratified(baseline, 7)
    reordered = assign_shards(documents(spark, rows[::-1]), 7).collect()
    reseeded = assign_shards(documents(spark, rows), 7, seed=1).collect()
    assert in_any_order(baseline) == in_any_order(reordered) != in_any_order(reseeded)


def test_writes_edge_case_documents_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    write_shards(
        docs.selectExpr("*", "map('lang', lang) AS details"), f"{tmp_path}/out", 5
    )
    rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert in_any_order(row[:5] for row in rows) == in_any_order(
        make_edge_case_documents()
    )
    assert_balanced_and_stratified(rows, 5)
    assert [row.slot for row in rows if row.shard == 0] == [0, 1, 2]
    assert_columns_preserved(rows[0], ["shard", "slot"])


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []
