"""End-to-end tests for the corpus pipeline stages. All texts and addresses are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    assert_columns_preserved,
    document,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import in_any_order
from tillroll.llm.bpe import Tokenizer
from tillroll.llm.tables import SCHEMAS
from tillroll.workspace import materialise

EDGE_CASE_DOCS = make_edge_case_documents()
BENCHMARK_ITEM = generate_text(900, 40)
CLEAN_DOCS = [document(n, generate_text(n, 120)) for n in range(30)]
PII_DOC = document(43, f"{generate_text(43, 120)} ann@example.com")
DROPPED_BY_STAGE = {
    "quality_rules": [
        document(40, generate_text(40, 120).upper()),
        *EDGE_CASE_DOCS[:3],
        *EDGE_CASE_DOCS[-2:],
    ],
    "near_duplicates": [
        document(41, generate_text(3, 120).replace(". ", ".\n")),
        EDGE_CASE_DOCS[6],
    ],
    "decontamination": [document(42, f"{generate_text(42, 120)} {BENCHMARK_ITEM}")],
    "personal_data": [],
    "bpe_encoding": [],
}
RETAINED_DOCS = [*CLEAN_DOCS, PII_DOC, *EDGE_CASE_DOCS[3:6], *EDGE_CASE_DOCS[7:10]]


@pytest.fixture
def tables(spark, tmp_path):
    for name, rows in {"benchmark": [(0, BENCHMARK_ITEM)], "documents": []}.items():
        pq.write_table(
            make_df(spark, rows, SCHEMAS[name]).toArrow(), tmp_path / f"{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, tables):
    remaining_rows = RETAINED_DOCS + sum(DROPPED_BY_STAGE.values(), [])
    docs = with_conflicting_columns(documents(spark, remaining_rows))
    input_columns = docs.columns
    assert [name for name, _ in corpus_pipeline.STAGES] == list(DROPPED_BY_STAGE)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialise(stage(spark, docs, tables))
        for row in DROPPED_BY_STAGE[name]:
            remaining_rows.remove(row)
        ids = in_any_order(docs.select("doc_id").collect())
        assert ids == in_any_order(row[:1] for row in remaining_rows), name

    rows = docs.collect()
    ids = pa.array([row.token_ids for row in rows], pa.list_(pa.int32()))
    expected = sorted(
        text.replace("ann@example.com", "[EMAIL]") for _, text, *_ in RETAINED_DOCS
    )
    assert sorted(Tokenizer.from_file().decode_batch(ids)) == expected
    assert all(
        (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))
        for row in rows
    )
    assert_columns_preserved(rows[0], ["token_ids"])


def test_handles_empty_corpus(spark, tables):
    result_df = corpus_pipeline.run(spark, tables)
    assert result_df.columns[-2:] == ["token_ids", "n_tokens"] and result_df.isEmpty()
