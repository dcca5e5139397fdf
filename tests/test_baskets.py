"""Tests for overlapping pairs, frequent itemsets and graph metrics against brute-force results."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import LARGE_DATA_CONF, line, collect_rows, make_sales_df, settings
from tillroll.operators import baskets, graph, joins, overlap


def make_skewed_groups(seed: int) -> list[set[str]]:
    """Generate groups with skewed sizes and item frequencies."""
    rng = random.Random(seed)
    items = [f"i{n}" for n in range(60)]
    weights = [1 / (1 + n % 20) for n in range(60)]
    sample_sizes = [400, 400, 150, 60, 40, 40, *[20] * 6, *[6] * 30, *[2] * 20]
    return [set(rng.choices(items, weights, k=size)) for size in sample_sizes]


def make_group_items_df(spark, groups):
    rows = [
        (str(group_id), item) for group_id, group in enumerate(groups) for item in group
    ]
    return spark.createDataFrame(rows, "group string, item string")


def make_basket_sales_df(spark, groups):
    rows = [
        line(invoice_no=str(n), stock_code=c)
        for n, group in enumerate(groups)
        for c in group
    ]
    edge_case_rows = [
        line(invoice_no=None),
        line(stock_code=None, invoice_no="x"),
        line(quantity=-1),
    ]
    return make_sales_df(spark, rows + rows[::7] + edge_case_rows)


@pytest.mark.parametrize(
    "min_shared, min_jaccard, min_size",
    [(6, 0, 1), (1, Fraction(2, 5), 8), (4, Fraction(1, 5), 1), (1, Fraction(1), 1)],
)
def test_pairs_are_exact_when_groups_are_deferred_and_split(
    spark, monkeypatch, min_shared, min_jaccard, min_size
):
    monkeypatch.setattr(overlap, "NARROW_GROUP", 3)
    monkeypatch.setattr(overlap, "STRIP_WIDTH", 8)
    monkeypatch.setattr(overlap, "GROUPS_PER_OWNER", 15)
    groups = make_skewed_groups(min_shared)
    item_counts = Counter(item for group in groups for item in group)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
        and min(item_counts[a], item_counts[b]) >= min_size
        and Fraction(n, item_counts[a] + item_counts[b] - n) >= min_jaccard
    ]
    with settings(spark, LARGE_DATA_CONF):
        group_items_df = make_group_items_df(spark, groups)
        pairs_df = overlap.overlapping_pairs(
            group_items_df, min_shared, float(min_jaccard), min_size
        )
        assert expected and sorted(collect_rows(pairs_df)) == sorted(expected)


def test_full_catalogue_baskets_are_counted_without_pair_explosion(spark):
    """Enumerating all pairs in the two full-catalogue baskets would produce 3.6 billion rows."""
    codes = [f"{n:05}" for n in range(60_000)]
    code_pairs = list(zip(codes[::2], codes[1::2]))
    pairs_df = overlap.overlapping_pairs(
        make_group_items_df(spark, [codes, codes, *code_pairs]), min_shared=3
    )
    assert sorted(collect_rows(pairs_df)) == [(a, b, 3, 3, 3) for a, b in code_pairs]


def test_finds_frequent_itemsets_of_every_size(spark):
    rng = random.Random(7)
    groups = [set(rng.sample("abcdefghij", rng.randrange(1, 8))) for _ in range(80)]
    groups += [set("abcdef")] * 9 + [{"z"}] * 11
    counts = Counter(
        codes
        for group in groups
        for size in range(2, len(group) + 1)
        for codes in combinations(sorted(group), size)
    )
    expected = [
        (list(codes), len(codes), n, n / 100) for codes, n in counts.items() if n >= 7
    ]
    itemsets_df = baskets.frequent_product_sets(
        make_basket_sales_df(spark, groups), 2, 0.07
    )
    assert sorted(collect_rows(itemsets_df)) == sorted(expected)


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = [f"c{n}" for n in range(1500)]
    star = [("hub", f"s{n}") for n in range(500)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, ("x", "y")], "a string, b string"
    )
    components = defaultdict(set)
    for node, component in collect_rows(graph.connected_components(edges_df)):
        components[component].add(node)
    expected = [{"x", "y"}, {node for edge in star for node in edge}, set(chain)]
    assert sorted(components.values(), key=len) == expected


def exact_page_rank(weights: dict) -> dict[str, float]:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = weight
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(nodes, np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes))))
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_page_rank_converges_on_slow_mixing_graph(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    weights = {
        edge: 1 + n**3 for n, edge in enumerate(pairwise(f"c{n}" for n in range(40)))
    }
    weights |= {("hub", f"s{n}"): 5 for n in range(200)} | {("x", "y"): 10**6}
    edges_df = spark.createDataFrame(
        [(*edge, w) for edge, w in weights.items()], ["a", "b", "weight"]
    )
    scores = {row.node: row.score for row in graph.page_rank(edges_df).collect()}
    assert scores == pytest.approx(exact_page_rank(weights), rel=1e-3)


def test_anchor_scores_match_co_purchase_page_rank(spark):
    groups = make_skewed_groups(8)
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    edge_weights = {pair: n for pair, n in pair_counts.items() if n >= 5}
    anchors = baskets.anchor_products(make_basket_sales_df(spark, groups)).collect()
    degrees = Counter(code for pair in edge_weights for code in pair)
    assert {row.stock_code: row.neighbours for row in anchors} == degrees
    scores = {row.stock_code: row.score for row in anchors}
    assert scores == pytest.approx(exact_page_rank(edge_weights), rel=1e-3)


def test_anchor_products_is_empty_without_edges(spark):
    anchors_df = baskets.anchor_products(make_basket_sales_df(spark, [{"a", "b"}]))
    assert (
        anchors_df.columns == ["stock_code", "neighbours", "score"]
        and anchors_df.isEmpty()
    )
