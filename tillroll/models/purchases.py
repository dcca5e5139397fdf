"""Predict each customer's repeat purchase probability and future spend.

Both models train on point-in-time snapshots taken every ``horizon`` days across the full history.
Each snapshot holds a customer's features as of that day, labelled with their purchases in the
following ``horizon`` days.

With ``hold_out``, the last ``horizon`` days are excluded from training and their actuals are
returned with the predictions as a backtest. Otherwise, predictions start after the latest sale.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_epoch_day
from tillroll.functions.money import line_revenue, rollup_revenue
from tillroll.models.fitting import fit_linear_predictor
from tillroll.operators.cleaning import filter_with_timestamp
from tillroll.workspace import materialise

# Cap mean spend at this multiple of the median, so one mistyped order cannot permanently skew it.
MEAN_TO_MEDIAN_LIMIT = 3

_FEATURES = ["silence", "tenure", "days_ever", "days_last_year", "days_lately"]


class _Snapshots(NamedTuple):
    orders_so_far: DataFrame
    training: DataFrame
    current: DataFrame


def repeat_purchase_scores(
    sales: DataFrame, horizon: int = 90, hold_out: bool = True
) -> DataFrame:
    """Predict each customer's ``probability`` of buying within ``horizon`` days.

    Uses logistic regression, falling back to the customer's smoothed historical rate of purchase
    days if no model can be fitted.
    """
    orders, training, current = _build_snapshots(sales, horizon, hold_out)
    bought_again = F.col("days_ahead") > 0
    log_odds = fit_linear_predictor(training, _FEATURES, bought_again, "binomial")
    if log_odds is None:
        probability = 1 - F.exp(-F.col("usual_days"))
    else:
        probability = 1 / (1 + F.exp(-log_odds))
    invoice_counts = orders.groupBy("customer_id").agg(
        F.count_distinct("invoice_no").alias("prior_invoices")
    )
    return current.join(invoice_counts, "customer_id").select(
        "customer_id",
        "prior_invoices",
        *([bought_again.alias("bought_again")] if hold_out else []),
        F.round(probability, 6).alias("probability"),
    )


def customer_spend_forecast(
    sales: DataFrame, horizon: int = 90, hold_out: bool = True
) -> DataFrame:
    """Return each customer's ``predicted_revenue`` for ``horizon`` days and prior-period revenue.

    The forecast is the expected number of purchase days, from Poisson regression, times the typical
    spend per purchase day. If no model can be fitted, the customer's historical rate is used.
    """
    _, training, current = _build_snapshots(sales, horizon, hold_out)
    log_days = fit_linear_predictor(training, _FEATURES, F.col("days_ahead"), "poisson")
    expected_days = (
        F.col("usual_days")
        if log_days is None
        else F.least(F.exp(log_days), F.lit(horizon))
    )
    return current.select(
        "customer_id",
        "prior_revenue",
        *(["actual_revenue"] if hold_out else []),
        F.round(expected_days * F.col("typical_spend"), 2).alias("predicted_revenue"),
    )


def _build_snapshots(sales: DataFrame, horizon: int, hold_out: bool) -> _Snapshots:
    orders = materialise(
        filter_with_timestamp(sales)
        .groupBy("customer_id", "invoice_no", invoice_epoch_day().alias("day"))
        .agg(line_revenue())
    )
    earliest, latest = orders.agg(
        F.zeroifnull(F.min("day")), F.zeroifnull(F.max("day"))
    ).first()
    cutoff = latest - horizon if hold_out else latest
    history = orders.filter(F.col("day") <= cutoff)
    training = _customers_as_of(
        history, range(cutoff - horizon, earliest - 1, -horizon), horizon
    )
    return _Snapshots(history, training, _customers_as_of(orders, [cutoff], horizon))


def _customers_as_of(
    orders: DataFrame, as_of_days: Sequence[int], horizon: int
) -> DataFrame:
    """Compute features and labels for each as-of day and each customer who had ordered by then."""
    # At most one row per customer and calendar day, which bounds the cost of the exact median below.
    purchase_days = (
        orders.groupBy("customer_id", "day")
        .agg(rollup_revenue())
        .withColumn("as_of", F.explode(F.lit(list(as_of_days)).cast("array<int>")))
    )
    days_ago = F.col("as_of") - F.col("day")
    is_past = days_ago >= 0
    is_recent = days_ago.between(0, horizon - 1)
    in_horizon = days_ago.between(-horizon, -1)
    past_spend = F.when(is_past, F.col("revenue").cast("double"))

    def sum_revenue(in_period: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(in_period, F.col("revenue"))))

    mean_spend = F.try_divide(sum_revenue(is_past).cast("double"), F.count_if(is_past))
    return (
        purchase_days.groupBy("customer_id", "as_of")
        .agg(
            F.log1p(F.min(F.when(is_past, days_ago))).alias("silence"),
            F.log1p(F.max(F.when(is_past, days_ago))).alias("tenure"),
            F.log1p(F.count_if(is_past)).alias("days_ever"),
            F.log1p(F.count_if(days_ago.between(0, 364))).alias("days_last_year"),
            F.log1p(F.count_if(is_recent)).alias("days_lately"),
            (
                F.count_if(is_past)
                * horizon
                / (F.max(F.when(is_past, days_ago)) + horizon)
            ).alias("usual_days"),
            F.least(mean_spend, MEAN_TO_MEDIAN_LIMIT * F.median(past_spend)).alias(
                "typical_spend"
            ),
            sum_revenue(is_recent).alias("prior_revenue"),
            F.count_if(in_horizon).alias("days_ahead"),
            sum_revenue(in_horizon).alias("actual_revenue"),
        )
        .filter(F.col("silence").isNotNull())
    )
