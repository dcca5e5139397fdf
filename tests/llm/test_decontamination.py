"""Test that injected benchmark leaks are flagged and clean text is not. All test data is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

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
from tests.support import data_dir, in_any_order
from tillroll.llm import latent
from tillroll.llm.decontamination import drop_contaminated, find_leaks
from tillroll.llm.queries import benchmark_leaks
from tillroll.llm.terms import hash_terms

ITEM_COLUMNS = "item_id bigint, text string, answer string"
BENCHMARK_ITEMS = [
    (item_id, generate_text(500 + item_id, 16 + item_id), None) for item_id in range(60)
]
QUESTION = (
    "A ferry leaves Quillhaven harbour at dawn carrying ninety crates of pickled samphire, and"
    " unloads one third of them at Marrowgate. How many crates remain aboard afterwards?"
)
PARAPHRASED_QUESTION = (
    "One ferry departs Quillhaven around dawn with ninety crates full of pickled samphire, then"
    " drops a third off in Marrowgate. What number remain?"
)


def make_contaminated_text(passage: str, seed: int) -> str:
    return (
        f"{generate_text(seed, seed % 97)} {passage} {generate_text(seed + 10_000, 60)}"
    )


def edited(text: str, seed: int) -> str:
    """Replace a fifth of the words and change the case and punctuation."""
    words = text.upper().replace(".", ";").split()
    rng = random.Random(seed)
    for index in rng.sample(range(len(words)), len(words) // 5):
        words[index] = generate_text(seed + index, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def leaks(spark) -> dict:
    """Map each case to its detected (item_id, kind) pairs, splitting the benchmark into blocks."""
    texts = {
        **{
            ("copy", n): make_contaminated_text(text, n)
            for n, text, _ in BENCHMARK_ITEMS
        },
        **{
            ("edited", n): make_contaminated_text(edited(text, n), 100 + n)
            for n, text, _ in BENCHMARK_ITEMS
        },
        **{("clean", n): generate_text(2000 + n, 400) for n in range(200)},
        "excerpt": make_contaminated_text(
            " ".join(BENCHMARK_ITEMS[40][1].split()[:22]), 1
        ),
        "shuffled": make_contaminated_text(
            " ".join(sorted(BENCHMARK_ITEMS[40][1].split())), 2
        ),
        "answered": make_contaminated_text(f"{PARAPHRASED_QUESTION} Exactly sixty.", 3),
        "unanswered": make_contaminated_text(PARAPHRASED_QUESTION, 4),
        "two": make_contaminated_text(
            f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[59][1]} {BENCHMARK_ITEMS[1][1]}",
            5,
        ),
    }
    benchmark_df = make_df(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[1], (99, QUESTION, "sixty")],
        ITEM_COLUMNS,
    )
    leaks_df = find_leaks(
        make_documents_df(spark, texts.values()), benchmark_df, block_characters=9000
    )
    return {
        list(texts)[row.doc_id]: [(leak.item_id, leak.kind) for leak in row.leaks]
        for row in leaks_df.collect()
    }


def test_detects_copies_edited_copies_and_excerpts(leaks):
    assert all(leaks["copy", n] == [(n, "copy")] for n, *_ in BENCHMARK_ITEMS)
    assert (
        np.mean([leaks["edited", n] == [(n, "copy")] for n, *_ in BENCHMARK_ITEMS])
        >= 0.95
    )
    assert leaks["two"] == [(1, "copy"), (59, "copy")]
    assert leaks["excerpt"] == [(40, "excerpt")]


def test_flags_paraphrase_only_when_answer_is_present(leaks):
    assert (leaks["answered"], leaks["unanswered"]) == ([(99, "paraphrase")], [])


def test_does_not_flag_clean_or_reordered_text(leaks):
    assert not leaks["shuffled"] and not any(leaks["clean", n] for n in range(200))


@pytest.mark.parametrize("copies", [0, 300])
def test_detects_leaks_in_small_or_heavily_duplicated_corpus(spark, copies):
    texts = [make_contaminated_text(text, n) for n, text, _ in BENCHMARK_ITEMS[:12]]
    texts += [
        f"{generate_text(1, 8)} {BENCHMARK_ITEMS[0][1]} {generate_text(2, 8)}"
    ] * copies
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_df(spark, BENCHMARK_ITEMS[:12], ITEM_COLUMNS),
    )
    assert [row.contaminated for row in leaks_df.collect()] == [True] * len(texts)


def test_sample_leaks_include_all_brute_force_matches(spark):
    items = load_sample_rows("benchmark", "sf0.1")
    expected = {
        (doc["doc_id"], item["item_id"])
        for doc in load_sample_rows("documents", "sf0.1")
        for item in items
        if item["text"] in doc["text"]
    }
    rows = benchmark_leaks(spark, data_dir("sf0.1")).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert len(rows) == 10_000 and expected and expected <= actual
    assert len(actual) <= 1.03 * len(expected)


def test_distributed_svd_matches_dense_svd_with_sufficient_rank(spark):
    corpus = [generate_text(n, 70) for n in range(12)]
    queries = [generate_text(50 + n, 20) for n in range(4)]
    dfs = (make_df(spark, zip(texts), "text string") for texts in (corpus, queries))
    space = latent.fit_space(*dfs, rank=64)

    def compute_mean_gram(texts):
        (passages,) = latent.split_passages(hash_terms(pa.array(texts)))
        (rows, columns, values), _ = space.weigh(passages)
        dense = np.zeros((len(passages.text), len(space.basis)))
        dense[rows, columns] = values
        return dense.T @ dense / len(dense)

    gram = compute_mean_gram(corpus) + compute_mean_gram(queries)
    top_vectors = space.basis[:, :10]
    eigenvalues = np.linalg.eigvalsh(gram)[::-1][:10]
    assert top_vectors.T @ top_vectors == pytest.approx(np.eye(10), abs=1e-3)
    assert top_vectors.T @ gram @ top_vectors / eigenvalues == pytest.approx(
        np.eye(10), abs=1e-3
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    trailing_leak_doc = document(
        7, f"{generate_text(7, 150_000)} {BENCHMARK_ITEMS[9][1]}"
    )
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), trailing_leak_doc])
    )
    items = [
        (None, BENCHMARK_ITEMS[9][1], ""),
        (1, None, None),
        (2, "", "x"),
        (3, "th er", None),
    ]
    clean_rows = drop_contaminated(docs, make_df(spark, items, ITEM_COLUMNS)).collect()
    assert in_any_order(row[:5] for row in clean_rows) == in_any_order(
        make_edge_case_documents()
    )
    assert_columns_preserved(clean_rows[0])


def test_handles_empty_corpus_or_benchmark(spark):
    docs = with_conflicting_columns(make_documents_df(spark, [generate_text(1, 50)]))
    (row,) = find_leaks(docs, make_df(spark, [], ITEM_COLUMNS)).collect()
    assert (row.leaks, row.contaminated) == ([], False)
    assert_columns_preserved(row, ["leaks", "contaminated"])
    assert (
        find_leaks(
            docs.limit(0), make_df(spark, BENCHMARK_ITEMS, ITEM_COLUMNS)
        ).collect()
        == []
    )
