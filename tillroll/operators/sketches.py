"""Approximate aggregations using mergeable sketches, for when exact ones would shuffle too much."""

from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date
from tillroll.functions.money import line_revenue
from tillroll.operators.cleaning import filter_with_stock_code, filter_with_timestamp

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values first to make sure they are counted.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def approx_country_reach(sales: DataFrame) -> DataFrame:
    """Compute exact revenue and estimate distinct customers, invoices and products per country."""
    metrics = {
        "customers": "customer_id",
        "invoices": "invoice_no",
        "products": "stock_code",
    }
    estimates = [
        F.hll_sketch_estimate(_distinct_sketch(c)).alias(n) for n, c in metrics.items()
    ]
    return sales.groupBy("country").agg(line_revenue(), *estimates)


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the ``line_count`` and a HyperLogLog sketch of ``customers`` for each date."""
    return (
        filter_with_timestamp(sales)
        .groupBy(invoice_date().alias("sale_date"))
        .agg(
            F.count("*").alias("line_count"),
            _distinct_sketch("customer_id").alias("customers"),
        )
    )


def _estimate_customers_where(condition: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(F.when(condition, F.col("customers"))))


def approx_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct ``customers`` in an inclusive date range by merging daily sketches."""
    in_period = F.col("sale_date").between(start_date, end_date)
    return sketches.agg(_estimate_customers_where(in_period).alias("customers"))


def approx_rolling_customers(
    sketches: DataFrame, periods: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows of ``periods`` days, per sketch date."""
    lag = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))
    )
    return (
        exploded.groupBy(F.date_add("sale_date", lag).alias("sale_date"))
        .agg(
            F.sum(F.when(lag == 0, F.col("line_count"))).alias("line_count"),
            *(
                _estimate_customers_where(lag < days).alias(f"customers_{days}d")
                for days in periods
            ),
        )
        .filter(F.col("line_count").isNotNull())
    )


def approx_ticket_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the invoice count and approximate percentiles of invoice value per country."""
    invoices = sales.groupBy("country", "invoice_no").agg(line_revenue())
    probabilities = [pct / 100 for pct in percentiles]
    quantiles = F.percentile_approx(
        F.col("revenue").cast("double"), probabilities, QUANTILE_ACCURACY
    )
    return invoices.groupBy("country").agg(
        F.count("*").alias("tickets"),
        *(quantiles[index].alias(f"p{pct}") for index, pct in enumerate(percentiles)),
    )


def approx_best_sellers(
    sales: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find every stock code with at least ``share`` of all units, and none below ``share - error``.

    Each task keeps a weighted Misra-Gries heavy-hitters summary of ``1 / error`` codes, so the
    shuffle does not grow with the catalogue. ``units`` is underestimated by at most
    ``error * total_units``.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    max_counters = int(1 / error)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        state, total_units = [], 0
        for batch in batches:
            total_units += pc.sum(batch["units"], min_count=0).as_py()
            grouped = pa.Table.from_batches([*state, batch]).group_by(
                "stock_code", use_threads=False
            )
            sums = grouped.aggregate([("units", "sum")]).sort_by(
                [("units_sum", "descending")]
            )
            units = sums["units_sum"]
            if len(sums) > max_counters:
                units = pc.subtract(units, units[max_counters])
            summary = pa.table([sums["stock_code"], units], schema=batch.schema)
            state = summary.slice(0, max_counters).to_batches()
        yield from state
        # Emit the partition's exact total in a sentinel row with a null stock code.
        yield pa.record_batch(
            {"stock_code": pa.nulls(1, pa.string()), "units": [total_units]}
        )

    lines = filter_with_stock_code(sales).select(
        "stock_code", F.col("quantity").cast("long").alias("units")
    )
    # The limit covers every code that can reach the threshold, plus the total, which sorts first.
    candidates = (
        lines.mapInArrow(summarise_partition, "stock_code string, units bigint")
        .groupBy("stock_code")
        .agg(F.sum("units").alias("units"))
        .orderBy(F.desc("units"), "stock_code")
        .limit(int(1 / (share - error)) + 2)
        .agg(
            F.collect_list(F.struct("*")).alias("codes"),
            F.max("units").alias("total_units"),
        )
    )
    estimates = filter_with_stock_code(
        candidates.select(F.inline("codes"), "total_units")
    )
    return estimates.filter(F.col("units") >= F.col("total_units") * (share - error))
