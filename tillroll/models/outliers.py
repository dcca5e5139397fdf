"""Detect invoices that suggest data entry errors or abuse, using product and customer baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_pence, sum_in_pounds
from tillroll.functions.rules import is_returned_line, is_sale
from tillroll.operators.cleaning import filter_with_stock_code
from tillroll.operators.joins import skew_safe_join, repartition_by_row_count
from tillroll.workspace import materialise

# Prior log-scale standard deviations, which dominate while a product or customer has little data.
PRIOR_STDDEV = {"units": 1.0, "unit_price": 0.3, "amount": 1.0}
# The prior's weight in pseudo-observations, and the minimum sample size for a usable baseline.
PRIOR_WEIGHT = 5
MIN_OBSERVATIONS = 3
# Floor on the standard deviation; without it, any discount on a fixed price would be flagged.
MIN_STDDEV = 0.2

_INVOICE_KEYS = ["invoice_no", "customer_id", "is_refund"]
# Measures that are flagged when too low as well as too high.
_TWO_SIDED_MEASURES = {"unit_price"}


def unusual_invoices(raw: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Return sales and refunds at least ``min_score`` standard deviations from their baseline.

    Three measures are checked on a log scale: a product's ``units`` on the invoice (too high), its
    ``unit_price`` (too high or too low), and the invoice ``amount`` for that customer (too high).
    Baselines are computed from sales, leaving out the invoice being scored so that an extreme
    value cannot mask itself. Refunds are scored against the same baselines.

    The result has one row per invoice number, customer and ``is_refund``, with the highest-scoring
    outlier: its ``reason``, the ``stock_code`` if any, and the ``observed`` and ``typical`` values.
    """
    lines = (
        raw.filter((is_sale() | is_returned_line()) & F.col("invoice_no").isNotNull())
        .withColumn("is_refund", F.col("quantity") < 0)
        .select(*_INVOICE_KEYS, "stock_code", "unit_price", "quantity")
    )
    # Partial aggregation would merge few rows, and partitioning by invoice makes the totals cheap.
    line_items = materialise(
        repartition_by_row_count(lines, lines.count(), *_INVOICE_KEYS)
        .groupBy(*_INVOICE_KEYS, "stock_code", "unit_price")
        .agg(
            F.abs(F.sum("quantity")).alias("units"),
            F.abs(sum_in_pounds(line_pence())).alias("amount"),
        )
    )
    invoices = materialise(
        line_items.groupBy(*_INVOICE_KEYS).agg(F.sum("amount").alias("amount"))
    )
    products = filter_with_stock_code(line_items)
    product_baselines = materialise(
        _compute_baseline_stats(products, "stock_code", "units", "unit_price")
    )
    # Use a shuffle hash join; a sort-merge join would sort every line item just for this lookup.
    by_product = skew_safe_join(
        products, product_baselines.hint("shuffle_hash"), ["stock_code"]
    )
    by_customer = skew_safe_join(
        invoices,
        _compute_baseline_stats(invoices, "customer_id", "amount"),
        ["customer_id"],
    )
    product_outliers = _find_outliers(by_product, min_score, "units", "unit_price")
    customer_outliers = _find_outliers(
        by_customer.withColumn("stock_code", F.lit(None)), min_score, "amount"
    )
    per_invoice = product_outliers.union(customer_outliers).groupBy(*_INVOICE_KEYS)
    top_outliers = per_invoice.agg(F.max("finding").alias("worst"))
    return invoices.join(top_outliers, _INVOICE_KEYS).select(
        *_INVOICE_KEYS, "amount", "worst.*"
    )


def _compute_baseline_stats(df: DataFrame, key: str, *measures: str) -> DataFrame:
    """Compute the count, sum and sum of squares of each log measure per key, excluding refunds."""

    def compute_moments(measure: str) -> Column:
        log = F.log(measure)
        stats = (
            F.count(log).alias("n"),
            F.sum(log).alias("sum"),
            F.sum(log * log).alias("squares"),
        )
        return F.struct(*stats).alias(f"{measure}_norm")

    return (
        df.filter(~F.col("is_refund")).groupBy(key).agg(*map(compute_moments, measures))
    )


def _find_outliers(df: DataFrame, min_score: float, *measures: str) -> DataFrame:
    """Emit a ``finding`` struct per outlying measure in one pass. Findings order by score first."""

    def build_finding(measure: str) -> Column:
        score = F.col(f"{measure}_score")
        mean = F.col(f"{measure}_mean")
        details = F.struct(
            F.round(score, 2).alias("score"),
            F.lit(measure).alias("reason"),
            "stock_code",
            F.col(measure).cast("double").alias("observed"),
            F.round(F.exp(mean), 2).alias("typical"),
        )
        return F.when(score >= min_score, details)

    return (
        df.select(
            "*",
            *(column for measure in measures for column in _score_and_mean(measure)),
        )
        .select(
            *_INVOICE_KEYS,
            F.explode(F.array(*map(build_finding, measures))).alias("finding"),
        )
        .filter(F.col("finding").isNotNull())
    )


def _score_and_mean(measure: str) -> tuple[Column, Column]:
    """Return the leave-one-out z-score and baseline mean of ``measure``, both on a log scale."""
    baseline = F.col(f"{measure}_norm")
    log = F.log(measure)
    self_weight = (~F.col("is_refund")).cast("int")
    n_others = F.when(
        baseline["n"] - self_weight >= MIN_OBSERVATIONS, baseline["n"] - self_weight
    )
    mean = (baseline["sum"] - self_weight * log) / n_others
    sum_sq_dev = baseline["squares"] - self_weight * log * log - n_others * mean * mean
    variance = (sum_sq_dev + PRIOR_WEIGHT * PRIOR_STDDEV[measure] ** 2) / (
        n_others - 1 + PRIOR_WEIGHT
    )
    z_score = (log - mean) / F.greatest(F.sqrt(variance), F.lit(MIN_STDDEV))
    score = F.abs(z_score) if measure in _TWO_SIDED_MEASURES else z_score
    return score.alias(f"{measure}_score"), mean.alias(f"{measure}_mean")
