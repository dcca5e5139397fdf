"""Weekly demand forecasts and price elasticity per stock code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.money import line_revenue
from tillroll.models.fitting import fit_linear_predictor
from tillroll.operators.cleaning import filter_with_stock_code, filter_with_timestamp
from tillroll.operators.joins import repartition_by_row_count
from tillroll.workspace import materialise

# Window lengths, in weeks, of the trailing demand averages used as forecast features.
_TRAILING_WEEKS = {"last_month": 4, "last_quarter": 13, "last_year": 52}


def weekly_sales(sales: DataFrame) -> DataFrame:
    """Aggregate units and revenue by stock code and week. Weeks start on Monday."""
    grouped = filter_with_timestamp(filter_with_stock_code(sales)).groupBy(
        "stock_code", week_start()
    )
    return grouped.agg(F.sum("quantity").alias("units"), line_revenue())


def product_demand_forecast(
    sales: DataFrame, weeks: int = 4, hold_out: bool = True
) -> DataFrame:
    """Forecast weekly ``predicted_units`` over the next ``weeks`` for each stock code sold so far.

    The week of the latest sale is incomplete and always excluded. With ``hold_out``, the preceding
    ``weeks`` are also excluded from training, then forecast and returned with ``actual_units``.

    A single regression over all stock codes and all earlier periods of ``weeks`` learns the weights
    of the trailing averages. Units are square-root transformed so that one bulk order does not
    dominate later forecasts. The forecast therefore represents a typical week and somewhat
    underestimates total demand. If no model can be fitted, the last month's average is used.
    """
    weekly = materialise(weekly_sales(sales).drop("revenue"))
    start_day = F.unix_date("week_start")
    earliest, latest = weekly.agg(
        F.zeroifnull(F.min(start_day)), F.zeroifnull(F.max(start_day))
    ).first()
    origin = latest - 7 * weeks if hold_out else latest
    # Partition by stock code so each is aggregated in one task rather than partially in every task.
    history = repartition_by_row_count(
        weekly.filter(start_day < origin), weekly.count(), "stock_code"
    )

    # A week only matters to an origin if it falls in that origin's feature or label window.
    snapshots = _history_as_of_origins(
        history, range(origin - 7 * weeks, earliest, -7 * weeks)
    )
    in_window = F.col("weeks_ago").between(1 - weeks, max(_TRAILING_WEEKS.values()))
    training = _compute_demand_levels(snapshots.filter(in_window), weeks)
    prediction = fit_linear_predictor(
        training, [*_TRAILING_WEEKS], F.col("ahead"), "gaussian", intercept=False
    )
    if prediction is None:
        prediction = F.col("last_month")

    forecast_weeks = F.sequence(
        F.lit(origin), F.lit(origin + 7 * (weeks - 1)), F.lit(7)
    )
    forecasts = _compute_demand_levels(
        _history_as_of_origins(history, [origin]), weeks
    ).select(
        "stock_code",
        F.explode(F.transform(forecast_weeks, F.date_from_unix_date)).alias(
            "week_start"
        ),
        F.round(F.greatest(prediction, F.lit(0.0)) ** 2, 4).alias("predicted_units"),
    )
    if not hold_out:
        return forecasts
    held_out = weekly.filter(start_day >= origin)
    return forecasts.join(held_out, ["stock_code", "week_start"], "left").select(
        "stock_code",
        "week_start",
        F.zeroifnull("units").alias("actual_units"),
        "predicted_units",
    )


def _history_as_of_origins(history: DataFrame, origins: Sequence[int]) -> DataFrame:
    snapshots = history.withColumn(
        "origin", F.explode(F.lit(list(origins)).cast("array<int>"))
    )
    return snapshots.withColumn(
        "weeks_ago", (F.col("origin") - F.unix_date("week_start")) / 7
    )


def _compute_demand_levels(snapshots: DataFrame, weeks: int) -> DataFrame:
    """Compute trailing averages and the ``ahead`` label per origin and previously sold product."""
    weeks_ago = F.col("weeks_ago")
    trailing_averages = [
        (
            F.sum(F.when(weeks_ago.between(1, span), F.sqrt("units")).otherwise(0))
            / span
        ).alias(name)
        for name, span in _TRAILING_WEEKS.items()
    ]
    future_units = F.sum(
        F.when(weeks_ago.between(1 - weeks, 0), F.col("units")).otherwise(0)
    )
    return (
        snapshots.groupBy("stock_code", "origin")
        .agg(
            *trailing_averages,
            F.sqrt(future_units / weeks).alias("ahead"),
            F.max(weeks_ago).alias("age")
        )
        .filter(F.col("age") >= 1)
    )


def price_elasticity(
    sales: DataFrame, min_weeks: int = 10, min_stddev: float = 0.01
) -> DataFrame:
    """Regress log weekly units on log mean weekly price for each stock code, by least squares.

    The slope is the ``elasticity``: the percentage change in units for a one percent price
    increase. A stock code needs at least ``min_weeks`` weeks with revenue and a log-price standard
    deviation above ``min_stddev``. All regressions are fitted in a single aggregation.
    """
    observations = (
        weekly_sales(sales)
        .filter(F.col("revenue") > 0)
        .select(
            "stock_code",
            F.log(F.col("revenue").cast("double") / F.col("units")).alias("x"),
            F.log("units").alias("y"),
        )
    )
    return (
        observations.groupBy("stock_code")
        .agg(
            F.count("*").alias("selling_weeks"),
            F.round(F.regr_slope("y", "x"), 9).alias("elasticity"),
            F.round(F.regr_intercept("y", "x"), 9).alias("intercept"),
            F.stddev_pop("x").alias("spread"),
        )
        .filter((F.col("selling_weeks") >= min_weeks) & (F.col("spread") > min_stddev))
        .drop("spread")
    )
