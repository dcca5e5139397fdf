"""Revenue time series. Sales without a timestamp are excluded.

Lines are aggregated per period first, so all later steps work at daily or monthly grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date, month_start
from tillroll.functions.money import MONEY_TYPE, line_revenue, rollup_revenue
from tillroll.operators.cleaning import filter_with_timestamp


def monthly_growth(sales: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios for each calendar month.

    Months without sales are included. A ratio is null if the prior month had no revenue.
    """
    totals = filter_with_timestamp(sales).groupBy(month_start()).agg(line_revenue())
    month_range = F.sequence(
        F.min("month_start"), F.max("month_start"), F.expr("INTERVAL 1 MONTH")
    )
    by_month = F.map_from_entries(F.collect_list(F.struct("month_start", "revenue")))
    months = totals.select(
        F.explode(month_range).alias("month_start"), by_month.alias("by_month")
    )
    for name, months_back in [("revenue", 0), ("month_before", 1), ("year_before", 12)]:
        lookup_month = F.add_months("month_start", -months_back)
        months = months.withColumn(name, F.try_element_at("by_month", lookup_month))
    current_revenue = F.zeroifnull("revenue")
    return months.select(
        "month_start",
        current_revenue.alias("revenue"),
        F.try_divide(current_revenue.cast("double"), "month_before").alias(
            "month_ratio"
        ),
        F.try_divide(current_revenue.cast("double"), "year_before").alias("year_ratio"),
    )


def daily_revenue_trend(
    sales: DataFrame, trailing_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute each country's daily and rolling revenue, zero-filled from first to last sale."""
    totals = (
        filter_with_timestamp(sales)
        .groupBy("country", invoice_date().alias("sale_date"))
        .agg(line_revenue())
    )
    country_window = Window.partitionBy("country").orderBy("sale_date")
    gap_days = F.zeroifnull(
        F.datediff(F.lead("sale_date").over(country_window), "sale_date") - 1
    )
    daily = (
        totals.withColumn("quiet_days", gap_days)
        .withColumn("later", F.explode(F.sequence(F.lit(0), "quiet_days")))
        .select(
            "country",
            F.date_add("sale_date", "later").alias("sale_date"),
            F.when(F.col("later") == 0, F.col("revenue")).otherwise(0).alias("revenue"),
        )
    )

    def sum_revenue(frame_start: int) -> Column:
        return F.sum("revenue").over(
            country_window.rowsBetween(frame_start, Window.currentRow)
        )

    trailing = {f"revenue_{days}d": sum_revenue(1 - days) for days in trailing_days}
    return daily.withColumns(
        {**trailing, "running_revenue": sum_revenue(Window.unboundedPreceding)}
    )


def price_volume_effects(sales: DataFrame, months_back: int = 12) -> DataFrame:
    """Decompose each month's revenue change against ``months_back`` earlier, if both had sales.

    For a stock code sold in both months, ``volume_effect`` is its change in units at the prior
    average price, and ``price_effect`` is the remainder. ``new_products`` and ``lost_products``
    cover codes sold in only one of the months. The four effects sum exactly to the revenue change.
    """
    totals = sales.groupBy("stock_code", month_start()).agg(
        F.sum("quantity").alias("units"), line_revenue()
    )
    is_current = F.col("shift") == 0

    def sum_period(name: str, in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.col(name)).otherwise(0))

    comparison = (
        totals.filter(F.col("month_start").isNotNull())
        .withColumn("shift", F.explode(F.lit([0, months_back])))
        .groupBy(
            "stock_code", F.add_months("month_start", "shift").alias("month_start")
        )
        .agg(
            *(
                sum_period(name, is_current).alias(name)
                for name in ("units", "revenue")
            ),
            *(
                sum_period(name, ~is_current).alias(f"earlier_{name}")
                for name in ("units", "revenue")
            ),
        )
    )
    units = F.col("units")
    earlier_units = F.col("earlier_units")
    revenue_change = F.col("revenue") - F.col("earlier_revenue")
    sold_in_both = (units > 0) & (earlier_units > 0)
    earlier_pence = (F.col("earlier_revenue") * 100).cast("double")
    volume_pence = F.try_divide(earlier_pence * (units - earlier_units), earlier_units)
    volume_effect = (F.round(volume_pence).cast("long").cast(MONEY_TYPE) / 100).cast(
        MONEY_TYPE
    )

    def sum_if(amount: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0))

    return (
        comparison.groupBy("month_start")
        .agg(
            F.sum("earlier_revenue").alias("earlier_revenue"),
            sum_if(volume_effect, sold_in_both).alias("volume_effect"),
            sum_if(revenue_change - volume_effect, sold_in_both).alias("price_effect"),
            sum_if(revenue_change, earlier_units == 0).alias("new_products"),
            sum_if(revenue_change, units == 0).alias("lost_products"),
            rollup_revenue(),
            F.least(F.max(units), F.max(earlier_units)).alias("least_units"),
        )
        .filter(F.col("least_units") > 0)
        .drop("least_units")
    )
