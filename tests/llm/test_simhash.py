"""Test SimHash fingerprints and near-duplicate groups against brute-force implementations."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64

from tests import support
from tests.llm.support import (
    assert_columns_preserved,
    document,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tillroll.llm import bitslice, simhash
from tillroll.llm.queries import simhash_groups
from tillroll.workspace import materialise


def reference_fingerprint(text: str | None) -> int:
    lowercase_text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^ \t-\r]+", lowercase_text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_columns = zip(*(f"{shingle_hash:064b}" for shingle_hash in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def brute_force_near_pairs(fingerprints, radius: int):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def make_clustered_fingerprints(count: int, varying_bits: int = 64) -> list[int]:
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        bits_to_flip = rng.sample(range(64 - varying_bits, 64), rng.randrange(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    return fingerprints


@settings(deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30])
@pytest.mark.parametrize("count", [3, 64, 65, 200])
def test_bitslice_finds_pairs_within_hamming_radius_per_bucket(count, radius):
    fingerprints = [*make_clustered_fingerprints(count - 1)[: count - 1], 0]
    fingerprints[-1] = fingerprints[-2]
    bucket_ends = np.minimum((np.arange(count) // 150 + 1) * 150, count)
    batches = bitslice.find_near_pairs(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(count)
        for j in range(i + 1, bucket_ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = {
        value - 2**63 for value in make_clustered_fingerprints(400, varying_bits=12)
    }
    with support.settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = simhash.find_near_duplicate_edges(
            make_df(spark, zip(fingerprints), "fingerprint bigint"), 2, 30
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    )


def test_sample_groups_match_brute_force(spark):
    fingerprint_by_id = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in load_sample_rows("documents")
    }
    fingerprints = set(fingerprint_by_id.values())
    expected = []
    for component in reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, 2)
    ):
        ids = [
            doc_id for doc_id, value in fingerprint_by_id.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprint_by_id[doc_id]:016x}", min(ids)) for doc_id in ids
        ]
    actual = support.collect_rows(simhash_groups(spark, support.data_dir("sf0.01")))
    assert sorted(actual) == sorted(expected)


def test_assigns_groups_to_edge_case_documents(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    groups = (
        simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    )
    expected_blank = [(1001, 1001), (1002, 1001), (1003, 1001), (None, 1001)]
    expected_nonblank = [
        (doc_id, doc_id) for doc_id in (None, 1005, 1006, 1007, 1007, 1008, 1008, -1)
    ]
    assert support.in_any_order(groups) == support.in_any_order(
        expected_blank + expected_nonblank
    )


def test_deduplication_keeps_one_row_per_group(spark):
    edge_case_rows = make_edge_case_documents()
    near_duplicate = document(2000, generate_text(1006, 150_000) + " One more.")
    docs = with_conflicting_columns(documents(spark, [near_duplicate, *edge_case_rows]))
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    expected = [edge_case_rows[index] for index in (0, 3, 4, 5, 6, 8, 9, 10)]
    assert support.in_any_order(
        row[:5] for row in deduplicated
    ) == support.in_any_order(expected)
    assert_columns_preserved(deduplicated[0])


def test_deduplication_shuffles_text_only_once(spark):
    docs = materialise(
        documents(spark, [document(n, generate_text(n % 2, 9)) for n in range(4)])
    )
    with support.settings(spark, support.LARGE_DATA_CONF):
        plan = support.get_final_plan(simhash.drop_near_duplicates(docs))
    plan_above_scan = plan[: plan.index("FileScan")]
    assert "SortMergeJoin" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
