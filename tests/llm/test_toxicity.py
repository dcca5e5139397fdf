"""Tests for the ordinal toxicity model on synthetic data and held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    assert_columns_preserved,
    document,
    documents,
    make_df,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import data_dir
from tillroll.llm import ordinal
from tillroll.llm.queries import toxicity_severity
from tillroll.llm.tables import read_table
from tillroll.llm.terms import hash_terms_and_stems
from tillroll.llm.toxicity import fit_severity, score_toxicity

# Placeholder words representing abusive language at each severity grade.
TOXIC_WORDS_BY_GRADE = {0: [], 1: ["zonk", "zilch"], 3: ["grawlix", "quimp"]}
LABEL_COLUMNS = "doc_id bigint, toxic int"


def make_text_with_toxicity(seed: int, grade: int) -> str:
    return " ".join(
        [
            generate_text(seed, 60),
            *random.Random(seed).choices(TOXIC_WORDS_BY_GRADE[grade] or [""], k=3),
        ]
    )


def test_ordinal_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5000, 3))
    levels = np.digitize(features @ [2, -1, 0] + rng.logistic(size=5000), [-1, 0.5, 2])
    sparse_features = ordinal.SparseFeatures(
        *np.indices(features.shape).reshape(2, -1), features.ravel(), 3
    )
    weights, thresholds = ordinal.fit(sparse_features, levels, penalty=0.3)
    assert weights == pytest.approx([2, -1, 0], abs=0.12)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.12)


def test_fit_and_score_handle_edge_case_labels_and_documents(spark):
    grades = {doc_id: list(TOXIC_WORDS_BY_GRADE)[doc_id % 3] for doc_id in range(300)}
    rows = [
        document(doc_id, make_text_with_toxicity(doc_id, grade))
        for doc_id, grade in grades.items()
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_documents())
    )
    edge_case_labels = [
        (None, 3),
        (1, None),
        (2, 0),
        (5000, 7),
        (1001, 0),
        (1007, 0),
        (1008, 0),
    ]
    labels_df = make_df(
        spark, list(grades.items())[:210] + edge_case_labels, LABEL_COLUMNS
    )
    model = fit_severity(docs_df, labels_df, max_examples=200)
    assert (
        model.grades.tolist() == [0, 1, 3] and model.thresholds[0] < model.thresholds[1]
    )

    scored = score_toxicity(docs_df, model).collect()
    assert len(scored) == len(rows) + len(make_edge_case_documents())
    held_out = [row for row in scored if row.doc_id in range(210, 300)]
    assert np.mean([row.grade == grades[row.doc_id] for row in held_out]) >= 0.95
    assert (
        np.mean([abs(row.expected_severity - grades[row.doc_id]) for row in held_out])
        < 0.15
    )
    assert not any(row.toxic for row in scored if row.doc_id not in grades)
    assert all(sum(row.grade_probabilities) == pytest.approx(1) for row in scored)
    assert_columns_preserved(scored[0], ["grade", "toxic"])


def test_toxic_duplicates_do_not_bias_benign_terms(spark):
    texts = [make_text_with_toxicity(n, n % 2) for n in range(120)] + [
        make_text_with_toxicity(999, 1)
    ] * 200
    labels_df = make_df(
        spark, [(n, int(n % 2 or n >= 120)) for n in range(320)], LABEL_COLUMNS
    )
    model = fit_severity(make_documents_df(spark, texts), labels_df, max_entries=2000)
    test_df = make_documents_df(
        spark, [make_text_with_toxicity(999, 0), make_text_with_toxicity(500, 1)]
    )
    assert [row.toxic for row in sorted(score_toxicity(test_df, model).collect())] == [
        False,
        True,
    ]


def test_stem_hashes_match_iff_prefixes_match():
    texts = pa.array(["Zonk, zonked!", "", "zon 漢字漢字 zone", "ZONKEDLY"])
    terms, stems_4, stems_6 = hash_terms_and_stems(texts, (4, 6))
    assert (stems_4.lengths.tolist(), stems_6.lengths.tolist()) == (
        [2, 0, 1, 1],
        [1, 0, 0, 1],
    )
    assert (stems_4.values == stems_4.values[0]).tolist() == [True, True, False, True]
    assert stems_6.values[0] == stems_6.values[1]
    assert not set(terms.values) & {*stems_4.values, *stems_6.values}


def test_unseen_inflection_of_toxic_word_is_flagged(spark):
    def make_text(seed: int, word: str) -> str:
        return " ".join([generate_text(seed, 60), *[word] * 3])

    texts = [make_text(n, f"grawlix{n}" * (n % 2)) for n in range(120)]
    labels_df = make_df(spark, [(n, n % 2) for n in range(120)], LABEL_COLUMNS)
    model = fit_severity(make_documents_df(spark, texts), labels_df)
    test_df = make_documents_df(
        spark, [make_text(500, "gravel"), make_text(501, "grawlixing")]
    )
    assert [row.toxic for row in sorted(score_toxicity(test_df, model).collect())] == [
        False,
        True,
    ]


def test_recall_and_false_positive_rate_on_held_out_labels(spark):
    docs_df, labels_df = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    model = fit_severity(docs_df, labels_df.filter(~is_held_out))
    assert model.grades.tolist() == [0, 1, 2]
    test_df = docs_df.join(
        labels_df.filter(is_held_out).withColumnRenamed("toxic", "label"), "doc_id"
    )
    label, flagged = np.array(
        score_toxicity(test_df, model).select("label", "toxic").collect()
    ).T
    assert flagged[label == 1].mean() >= 0.85 and flagged[label == 0].mean() <= 0.01


def test_every_sample_document_is_scored(spark):
    rows = toxicity_severity(spark, data_dir("sf0.001")).collect()
    expected = sorted(row["doc_id"] for row in load_sample_rows("documents", "sf0.001"))
    assert sorted(row.doc_id for row in rows) == expected
    assert all(0 <= row.toxic_probability <= row.expected_severity <= 2 for row in rows)


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 2)], 2)])
def test_predicts_constant_with_fewer_than_two_grades(spark, caplog, labels, grade):
    docs_df = documents(spark, [document(1, "a"), document(2, None)])
    model = fit_severity(docs_df, make_df(spark, labels, LABEL_COLUMNS))
    assert [
        row.expected_severity for row in score_toxicity(docs_df, model).collect()
    ] == [grade] * 2
    assert "fewer than two grades" in caplog.text
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_predicts_base_rate_without_informative_terms(spark):
    docs_df = documents(spark, [document(n, None) for n in range(4)])
    model = fit_severity(
        docs_df, make_df(spark, [(n, int(n == 0)) for n in range(4)], LABEL_COLUMNS)
    )
    assert score_toxicity(docs_df, model).first().toxic_probability == pytest.approx(
        0.25, abs=0.01
    )
