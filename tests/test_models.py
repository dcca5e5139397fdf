"""Tests that models beat baselines on held-out data, avoid data leakage and handle edge cases."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import make_edge_case_lines
from tests.support import (
    assert_same_rows,
    data_dir,
    in_any_order,
    line,
    make_lines_df,
    collect_rows,
    run_sql,
    make_sales_df,
)
from tillroll.models import recommendations
from tillroll.models.demand import price_elasticity, product_demand_forecast
from tillroll.models.outliers import unusual_invoices
from tillroll.models.purchases import customer_spend_forecast, repeat_purchase_scores
from tillroll.models.recommendations import product_recommendations
from tillroll.models.segments import customer_segments
from tillroll.plans.common import WITH_LINES_SQL, read_sales

DAYS_90 = pd.Timedelta(days=90)
WEEK = pd.Timedelta(days=7)


@pytest.fixture(scope="module")
def sales(spark):
    return read_sales(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def facts():
    """Load sample sales with non-null dates into pandas, independently of Spark."""
    query = """SELECT customer_id, invoice_no, stock_code, quantity, pence / 100 AS revenue,
        sale_date::TIMESTAMP AS day, date_trunc('week', sale_date)::TIMESTAMP AS week
        FROM sales WHERE sale_date IS NOT NULL"""
    return run_sql(f"{WITH_LINES_SQL} {query}", data_dir("sf0.01")).to_pandas()


def split(facts):
    is_train = facts.day <= facts.day.max() - DAYS_90
    return facts[is_train], facts[~is_train]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    rank_sum = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return rank_sum / positives / (len(labels) - positives)


def test_segments_are_compact_and_ordered_by_spend(sales, facts):
    customers = customer_segments(sales).toPandas()
    assert sorted(customers.customer_id) == sorted(set(facts.customer_id))
    log_features = np.log1p(
        customers[["recency_days", "invoices", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    centroids = scaled_features.groupby(customers.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.revenue.is_monotonic_increasing
    )
    distances = ((scaled_features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.97
    assigned_distances = distances[np.arange(len(scaled_features)), customers.segment]
    assert assigned_distances.sum() <= 0.3 * (scaled_features.values**2).sum()


def test_repeat_purchase_scores_beat_recency_and_constant_baselines(sales, facts):
    train, held_out = split(facts)
    scores = (
        repeat_purchase_scores(sales).toPandas().set_index("customer_id").sort_index()
    )
    by_customer = train.groupby("customer_id")
    assert scores.prior_invoices.to_dict() == by_customer.invoice_no.nunique().to_dict()
    labels = scores.bought_again
    assert list(labels) == list(scores.index.isin(held_out.customer_id))
    recency_auc = area_under_roc(by_customer.day.max(), labels)
    assert area_under_roc(scores.probability, labels) > recency_auc
    assert ((scores.probability - labels) ** 2).mean() < 0.8 * labels.var(ddof=0)


def test_spend_forecast_beats_mean_baseline_and_approximates_total(sales, facts):
    train, held_out = split(facts)
    forecast = (
        customer_spend_forecast(sales).toPandas().set_index("customer_id").astype(float)
    )
    assert set(forecast.index) == set(train.customer_id)
    prior_period = train[train.day > facts.day.max() - 2 * DAYS_90]
    for column, period in [
        ("prior_revenue", prior_period),
        ("actual_revenue", held_out),
    ]:
        revenue = (
            period.groupby("customer_id")
            .revenue.sum()
            .reindex(forecast.index, fill_value=0)
        )
        assert list(forecast[column]) == pytest.approx(list(revenue))
    actual = forecast.actual_revenue
    predicted = forecast.predicted_revenue
    baseline_mae = (forecast.prior_revenue.mean() - actual).abs().mean()
    assert (predicted - actual).abs().mean() < 0.7 * baseline_mae
    assert 0.7 < predicted.sum() / actual.sum() < 1.4


def test_demand_forecast_beats_naive_last_week_baseline(sales, facts):
    weekly = facts.pivot_table("quantity", "stock_code", "week", "sum", fill_value=0)
    origin = weekly.columns.max() - 4 * WEEK
    weekly = weekly[weekly.loc[:, : origin - WEEK].sum(axis=1) > 0]
    held_out = weekly.loc[:, origin : origin + 3 * WEEK]
    rows = product_demand_forecast(sales).toPandas()
    forecast = rows.pivot(index="stock_code", columns="week_start")
    assert list(forecast.actual_units.columns) == list(held_out.columns.date)
    assert np.array_equal(forecast.actual_units, held_out)
    predicted = forecast.predicted_units.values
    naive_error = held_out.sub(weekly[origin - WEEK], axis=0).abs().values.sum()
    assert np.abs(predicted - held_out.values).sum() < naive_error
    assert (
        0.5
        < predicted.sum()
        / weekly.loc[:, origin - 4 * WEEK : origin - WEEK].values.sum()
        < 2
    )


def brute_force_links(basket_matrix: np.ndarray) -> np.ndarray:
    pair_weights = basket_matrix.T @ (
        basket_matrix / np.maximum(basket_matrix.sum(axis=1, keepdims=True) - 1, 1)
    )
    np.fill_diagonal(pair_weights, 0)
    scores = pair_weights / (
        basket_matrix.sum(axis=0)[:, None] + recommendations.SHRINKAGE_BASKETS
    )
    return scores * (scores.round(12) > recommendations.MIN_LINK_EVIDENCE)


def test_wholesale_orders_add_weight_without_associating_all_items(spark):
    basket_matrix = np.zeros((5, 2000))
    basket_matrix[:3], basket_matrix[3, :2], basket_matrix[4, 1:6] = 1, 1, 1
    group_items_df = spark.createDataFrame(
        np.argwhere(basket_matrix).tolist(), "group int, item int"
    )
    actual = {
        (a, b): float(value)
        for a, b, value in recommendations.build_item_associations(
            group_items_df
        ).collect()
    }
    expected = brute_force_links(basket_matrix)
    assert actual == pytest.approx(
        {(a, b): expected[a, b] for a, b in np.argwhere(expected)}
    )
    assert len(actual) == 22 and actual[0, 1] == pytest.approx((1 + 3 / 1999) / 9)


def test_recommendations_are_top_unpurchased_items_and_beat_popularity_baseline(
    sales, facts
):
    train, held_out = (part.dropna(subset="stock_code") for part in split(facts))
    purchased = pd.crosstab(train.customer_id, train.stock_code) > 0
    basket_matrix = pd.crosstab(train.invoice_no, train.stock_code) > 0
    basket_matrix = basket_matrix.reindex(
        columns=purchased.columns, fill_value=False
    ).values.astype(float)
    affinity = purchased.values @ brute_force_links(basket_matrix)
    buyer_counts = purchased.values.sum(axis=0)
    scores = np.where(
        purchased,
        -1,
        (affinity + recommendations.BASE_EVIDENCE) * np.sqrt(buyer_counts),
    )

    recs = product_recommendations(sales).toPandas()
    actual_scores = recs.pivot(
        index="customer_id", columns="list_position", values="score"
    )
    assert list(actual_scores.index) == list(purchased.index) and list(
        actual_scores.columns
    ) == list(range(1, 11))
    assert np.allclose(actual_scores, -np.sort(-scores)[:, :10], rtol=1e-4)
    recommended = set(zip(recs.customer_id, recs.stock_code))
    assert len(recommended) == len(recs) and not any(
        purchased.at[pair] for pair in recommended
    )

    held_out_purchases = set(zip(held_out.customer_id, held_out.stock_code))
    most_popular = np.argsort(-np.where(purchased, -1, buyer_counts), kind="stable")[
        :, :10
    ]
    baseline = {
        (c, purchased.columns[i])
        for c, row in zip(purchased.index, most_popular)
        for i in row
    }
    assert len(recommended & held_out_purchases) > 1.2 * len(
        baseline & held_out_purchases
    )


def test_fewer_recommendations_only_when_candidates_are_exhausted(spark):
    codes = [f"{n:04}" for n in range(2100)]
    purchases = {"all": codes, "most": codes[:-3], "one": codes[:1]}
    rows = [
        line(customer_id=c, stock_code=code)
        for c, purchased in purchases.items()
        for code in purchased
    ]
    recs_df = product_recommendations(make_sales_df(spark, rows), held_out_days=0)
    actual = sorted(
        collect_rows(recs_df.select("customer_id", "list_position", "stock_code"))
    )
    expected = [("most", codes[-3:]), ("one", codes[1:11])]
    assert actual == [
        (c, n, code)
        for c, new_codes in expected
        for n, code in enumerate(new_codes, start=1)
    ]


@pytest.mark.parametrize(
    "model, outcomes, hidden_days",
    [
        (repeat_purchase_scores, ["bought_again"], 90),
        (customer_spend_forecast, ["actual_revenue"], 90),
        (product_recommendations, [], 90),
        (product_demand_forecast, ["actual_units"], 29),
    ],
)
def test_held_out_data_does_not_leak_into_predictions(
    sales, facts, model, outcomes, hidden_days
):
    held_out_start = facts.day.max().date() - timedelta(days=hidden_days - 1)
    is_held_out = F.col("invoice_ts").cast("date") >= held_out_start
    overrides = {
        "customer_id": "someone else",
        "stock_code": "something else",
        "quantity": 999,
    }
    perturbed_df = sales.withColumns(
        {
            name: F.when(is_held_out, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    before, after = (
        in_any_order(model(df).drop(*outcomes).collect())
        for df in (sales, perturbed_df)
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "model, outcome",
    [
        (repeat_purchase_scores, "bought_again"),
        (customer_spend_forecast, "actual_revenue"),
        (product_demand_forecast, "actual_units"),
    ],
)
def test_disabling_hold_out_omits_actuals_and_forecasts_more_rows(
    sales, model, outcome
):
    forecast_df = model(sales, hold_out=False)
    assert (
        outcome not in forecast_df.columns
        and forecast_df.count() > model(sales).count()
    )


@pytest.mark.parametrize(
    "model", [repeat_purchase_scores, customer_spend_forecast, product_demand_forecast]
)
def test_training_includes_earliest_history(spark, model):
    def make_purchases(name, days):
        timestamps = (datetime(2019, 1, 1) + timedelta(days=day) for day in days)
        return [
            line(customer_id=name, stock_code=name, invoice_ts=ts) for ts in timestamps
        ]

    rng = random.Random(3)
    base_rows = [
        row
        for n in range(6)
        for row in make_purchases(str(n), rng.sample(range(1800), 25))
    ]

    def predict(early_days):
        rows = model(
            make_sales_df(spark, base_rows + make_purchases("long gone", early_days))
        ).collect()
        return in_any_order(row for row in rows if row[0] != "long gone")

    # First day, last day and count match, so predictions differ only if training uses year one.
    assert predict([0, 7, 14, 21, 300]) != predict([0, 90, 180, 270, 300])


def test_heuristic_fallback_is_logged_only_when_no_model_fits(spark, caplog):
    days = {"a": [1, 15, 25], "b": [2]}
    rows = [
        line(customer_id=c, invoice_ts=datetime(2023, 1, d))
        for c in days
        for d in days[c]
    ]
    repeat_purchase_scores(make_sales_df(spark, rows), horizon=10, hold_out=False)
    assert "model fits" not in caplog.text
    repeat_purchase_scores(make_sales_df(spark, rows), horizon=90, hold_out=False)
    assert "No binomial model fits 0 examples" in caplog.text


SPARSE_INPUTS = {
    "empty": [],
    "two sales": [line(), line(invoice_ts=datetime(2024, 1, 1)), line(invoice_ts=None)],
    "awkward": make_edge_case_lines(),
    "separable": [
        line(customer_id=str(c), invoice_ts=datetime(2022, 1, 1) + timedelta(days=day))
        for c in range(40)
        for day in range(0, 700 if c % 2 else 1, 10)
    ],
}


@pytest.mark.parametrize("lines", SPARSE_INPUTS)
@pytest.mark.parametrize(
    "model, most",
    [
        (customer_segments, 4),
        (repeat_purchase_scores, 1),
        (customer_spend_forecast, 1e18),
        (product_demand_forecast, 1e18),
        (product_recommendations, 1e18),
    ],
)
def test_predictions_stay_in_range_on_sparse_or_edge_case_input(
    spark, model, most, lines
):
    for row in model(make_sales_df(spark, SPARSE_INPUTS[lines])).collect():
        assert 0 <= row[-1] <= most


def test_elasticity_recovers_known_demand_curve(spark):
    prices = [1.0, 2.0, 4.0] * 4
    rows = [
        line(
            invoice_ts=datetime(2023, 1, 2) + n * WEEK,
            unit_price=p,
            quantity=int(64 / p**2),
        )
        for n, p in enumerate(prices)
    ]
    elasticity_df = price_elasticity(make_sales_df(spark, rows))
    assert collect_rows(elasticity_df) == [("A", 12, -2, round(math.log(64), 9))]


def test_flags_injected_anomalies_but_not_normal_invoices(spark):
    rng = random.Random(10)
    normal_rows = [
        line(
            invoice_no=str(n // 3),
            customer_id=str(n // 3 % 10),
            stock_code=f"p{rng.randrange(300)}",
            quantity=rng.choice([2, 4, 6, 12]),
            unit_price=rng.choice([2.1, 2.5]),
        )
        for n in range(6000)
    ]
    defaults = {
        "customer_id": "1",
        "stock_code": "p1",
        "quantity": 4,
        "unit_price": 2.5,
    }
    # Synthetic anomalies: quantity typo, misplaced decimal, inflated refund and oversized invoice.
    anomalous_rows = [
        *[
            line(
                **defaults
                | {"invoice_no": "slip", "quantity": 44_444, "customer_id": "new"}
            )
        ]
        * 2,
        line(**defaults | {"invoice_no": "point", "unit_price": 0.025}),
        line(
            invoice_no="refund",
            customer_id="1",
            stock_code="p2",
            quantity=-1,
            unit_price=250.0,
        ),
        *(
            line(**defaults | {"invoice_no": "spree", "stock_code": f"p{n}"})
            for n in range(300)
        ),
    ]
    edge_case_rows = [
        line(invoice_no=None),
        line(unit_price=math.nan),
        line(stock_code=None, unit_price=1e-3),
    ]
    flagged_df = unusual_invoices(
        make_lines_df(spark, normal_rows + anomalous_rows + edge_case_rows)
    )
    assert sorted(
        collect_rows(
            flagged_df.select("invoice_no", "is_refund", "reason", "stock_code")
        )
    ) == [
        ("point", False, "unit_price", "p1"),
        ("refund", True, "unit_price", "p2"),
        ("slip", False, "units", "p1"),
        ("spree", False, "amount", None),
    ]


def test_flags_sample_quantity_outliers_with_low_flag_rate(sales, facts):
    flagged = {row.invoice_no for row in unusual_invoices(sales).collect()}
    outliers = set(facts[facts.quantity > 5000].invoice_no)
    assert outliers and outliers <= flagged
    assert len(flagged) < 0.01 * facts.invoice_no.nunique()
