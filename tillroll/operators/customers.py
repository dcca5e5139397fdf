"""Customer behaviour over time. Sales without a timestamp are excluded.

Lines are aggregated by day or month first, which bounds the size of each customer's window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_epoch_day, month_start
from tillroll.functions.money import MONEY_TYPE, line_revenue, rollup_revenue
from tillroll.operators.cleaning import filter_with_timestamp
from tillroll.operators.ordering import with_running_total
from tillroll.workspace import materialise


def _with_recency_days(customers: DataFrame, output_col: str) -> DataFrame:
    """Replace ``last_day`` with the number of days from it to the overall latest ``last_day``."""
    customers = materialise(customers)
    (latest_day,) = customers.agg(F.max("last_day")).first()
    recency_days = F.lit(latest_day).cast("int") - F.col("last_day")
    return customers.withColumn(output_col, recency_days).drop("last_day")


def customer_activity(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days``, distinct non-null ``invoices`` and ``revenue`` per customer."""
    customers = (
        filter_with_timestamp(sales)
        .groupBy("customer_id")
        .agg(
            F.max(invoice_epoch_day()).alias("last_day"),
            F.count_distinct("invoice_no").alias("invoices"),
            line_revenue(),
        )
    )
    columns = ["customer_id", "recency_days", "invoices", "revenue"]
    return _with_recency_days(customers, "recency_days").select(*columns)


def customer_rfm(sales: DataFrame, levels: int = 5) -> DataFrame:
    """Score every customer from 1 to ``levels`` on recency, frequency and monetary value (RFM).

    A score is ``1 + floor(levels * p)``, where ``p`` is the fraction of customers who rank strictly
    lower, so ties get the same score. Exact score thresholds are computed from a histogram of the
    distinct values, and each customer is then compared against those few thresholds.
    """
    customers = customer_activity(sales)
    metrics = {
        "recency_score": (-F.col("recency_days")).cast(MONEY_TYPE),
        "frequency_score": F.col("invoices").cast(MONEY_TYPE),
        "monetary_score": F.col("revenue"),
    }
    histogram = (
        customers.select(*(metric.alias(name) for name, metric in metrics.items()))
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .agg(F.count("*").alias("holders"))
    )
    thresholds = (
        with_running_total(histogram, ["measure"], ["merit"], F.col("holders"))
        .groupBy(
            "measure",
            F.expr(f"1 + {levels} * (running - holders) DIV total").alias("score"),
        )
        .agg(F.min("merit").alias("least"))
    )
    scores: dict[str, Column] = {name: F.lit(1) for name in metrics}
    # Safe to collect: at most ``levels`` rows per metric.
    for name, score, threshold in sorted(thresholds.collect()):
        scores[name] = F.when(metrics[name] >= threshold, score).otherwise(scores[name])
    return customers.withColumns(scores)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, defined by the month of first purchase."""
    monthly = (
        filter_with_timestamp(sales)
        .groupBy("customer_id", month_start())
        .agg(line_revenue())
    )
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = F.months_between("month_start", "cohort_month").cast("int")
    cohort_activity = (
        monthly.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), rollup_revenue())
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def repeat_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Compute each customer's median and maximum gap between purchase days, and their recency."""
    days = (
        filter_with_timestamp(sales)
        .select("customer_id", invoice_epoch_day().alias("day"))
        .distinct()
    )
    prev_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    customers = (
        days.withColumn("gap", F.col("day") - prev_day)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("day").alias("last_day"),
        )
    )
    return _with_recency_days(customers, "silent_days")


def customer_movements(sales: DataFrame) -> DataFrame:
    """Aggregate customer counts and revenue by calendar month and lifecycle status.

    ``movement`` is ``new`` in a customer's first month, ``retained`` if they also bought in the
    previous month, and ``won_back`` after a longer gap.
    """
    monthly = (
        filter_with_timestamp(sales)
        .groupBy("customer_id", month_start())
        .agg(line_revenue())
    )
    prev_month = F.lag("month_start").over(
        Window.partitionBy("customer_id").orderBy("month_start")
    )
    movement = (
        F.when(prev_month.isNull(), "new")
        .when(F.add_months(prev_month, 1) == F.col("month_start"), "retained")
        .otherwise("won_back")
    )
    return (
        monthly.withColumn("movement", movement)
        .groupBy("month_start", "movement")
        .agg(F.count("*").alias("customers"), rollup_revenue())
    )
