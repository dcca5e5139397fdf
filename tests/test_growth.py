"""Scalability tests: shuffle and task sizes must stay small as the input grows."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import LARGE_DATA_CONF, in_any_order, line, settings, write_table
from tillroll.operators.tallies import sum_pair_weights
from tillroll.plans.catalogue import all_queries


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng = random.Random(3)
    rows = [
        line(
            invoice_no=str(n // 6),
            customer_id=str(n // 6 % 50),
            stock_code=f"p{int(60 * rng.random() ** 2)}",
            quantity=rng.choice([-2, *range(1, 10)]),
            invoice_ts=line()["invoice_ts"].replace(month=1 + n // 102),
        )
        for n in range(1200)
    ]
    return write_table(tmp_path_factory.mktemp("trade"), "invoice_lines", rows)


def run(spark, query_name: str, folder: str) -> tuple[list[tuple], str]:
    """Run a query with ``LARGE_DATA_CONF`` and return its rows and each step's physical plan."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def capture_plan_and_write(writer, path):
        original_write(capture_plan(writer._df).write, path)

    with pytest.MonkeyPatch.context() as patch, settings(spark, LARGE_DATA_CONF):
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        rows = capture_plan(all_queries()[query_name](spark, folder)).collect()
    return in_any_order(rows), re.sub(r"#\d+L?", "", "\n".join(plans))


@pytest.mark.parametrize("piece", [7, 10_000])
def test_pair_weight_sums_are_exact_for_any_chunk_size(spark, monkeypatch, piece):
    monkeypatch.setattr("tillroll.operators.tallies.PARTNERS_PER_PIECE", piece)
    rng = random.Random(4)
    rows = [
        (n % 30, 0, 12, 1 + n % 7, rng.sample(range(20), n % 11)) for n in range(400)
    ]
    expected_sums = Counter()
    for item, _, _, weight, partners in rows:
        expected_sums.update({(item, partner): weight for partner in partners})
    schema = "item int, salt int, least int, weight int, partners array<int>"
    actual = sum_pair_weights(spark.createDataFrame(rows, schema), len(rows)).collect()
    assert sorted(actual) == sorted(
        (*pair, n) for pair, n in expected_sums.items() if n >= 12
    )


def test_candidate_ranking_avoids_shuffle_and_is_partition_invariant(
    spark, monkeypatch, folder
):
    recommendations, plans = run(spark, "product_recommendations", folder)
    assert "hashpartitioning(customer_id, position" not in plans
    monkeypatch.setattr("tillroll.models.recommendations._CODES_PER_PART", 4)
    monkeypatch.setattr("tillroll.models.recommendations.GROUPS_PER_OWNER", 10)
    assert (
        len(recommendations) == 500
        and run(spark, "product_recommendations", folder)[0] == recommendations
    )


def test_lines_are_prefiltered_before_joining_to_returns(spark, monkeypatch, folder):
    sales, plans = run(spark, "sales_net_of_returns", folder)
    assert not re.search("SortMergeJoin .*Left(Anti|Semi)", plans)
    assert re.search(
        r"Exchange .*\n.*Project .*\n.*Filter .*\n.*BroadcastHashJoin", plans
    )
    # A single-word Bloom filter is saturated, so every line passes it.
    monkeypatch.setattr("tillroll.operators.screening.FILTER_WORDS", 1)
    assert run(spark, "sales_net_of_returns", folder)[0] == sales


def test_pair_partitions_scale_and_page_rank_does_not_reshuffle_edges(
    spark, monkeypatch, folder
):
    monkeypatch.setattr("tillroll.operators.joins.ROWS_PER_TASK", 90)
    _, plans = run(spark, "anchor_products", folder)
    assert re.search(r"hashpartitioning\(item, salt, 1\d\)", plans)
    assert re.search(
        r"Join \[part\].*\n(.*- (Project|Filter) .*\n)*.*InMemoryTableScan", plans
    )


def test_demand_aggregation_partitions_scale_with_history_size(
    spark, monkeypatch, folder
):
    monkeypatch.setattr("tillroll.operators.joins.ROWS_PER_TASK", 40)
    _, plans = run(spark, "product_demand_forecast", folder)
    assert re.search(r"hashpartitioning\(stock_code, 1\d\)", plans)
    assert "hashpartitioning(stock_code, origin" not in plans


def test_repeated_lines_scales_partitions_and_skips_map_side_aggregation(
    spark, monkeypatch, folder
):
    monkeypatch.setattr("tillroll.operators.joins.ROWS_PER_TASK", 90)
    _, plans = run(spark, "repeated_lines", folder)
    _, map_side_plan = plans.split("Exchange")
    assert (
        re.search(r"country, 1\d\)", map_side_plan) and "Aggregate" not in map_side_plan
    )


def test_product_baselines_use_single_shuffled_hash_join(spark, folder):
    _, plans = run(spark, "unusual_invoices", folder)
    assert re.findall(r"(\w+Join) \[coalesce\(stock_code", plans) == [
        "ShuffledHashJoin"
    ]
    assert not re.search(r"hashpartitioning\(.*unit_price", plans)
