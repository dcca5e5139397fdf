"""Product catalogue, price history and ABC classification derived from sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date
from tillroll.functions.money import line_revenue
from tillroll.operators.cleaning import filter_with_stock_code, filter_with_timestamp
from tillroll.operators.ordering import with_running_total


def product_catalogue(sales: DataFrame) -> DataFrame:
    """Build one record per stock code with its description, price range and first and last sale.

    The most frequent non-empty description is used, with ties going to the first in sort order.
    """
    variants = (
        filter_with_stock_code(sales)
        .groupBy("stock_code", "description")
        .agg(
            F.count("*").alias("lines"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
            F.min("invoice_ts").alias("first_sold"),
            F.max("invoice_ts").alias("last_sold"),
        )
    )
    has_description = F.col("description") != ""
    most_frequent = F.min(
        F.when(has_description, F.struct(-F.col("lines"), "description"))
    )
    return variants.groupBy("stock_code").agg(
        most_frequent["description"].alias("description"),
        F.count_if(has_description).alias("descriptions"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
    )


def price_history(sales: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history for each stock code.

    Periods are contiguous and non-overlapping, and the last is open-ended. The daily price is the
    most frequent one that day, with ties going to the lowest. Days without a sale do not end a
    period. The windows process at most one row per stock code and day.
    """
    most_frequent = F.min(F.struct(-F.col("lines"), "unit_price"))
    daily = (
        filter_with_timestamp(filter_with_stock_code(sales))
        .groupBy("stock_code", invoice_date().alias("day"), "unit_price")
        .agg(F.count("*").alias("lines"))
        .groupBy("stock_code", "day")
        .agg(most_frequent["unit_price"].alias("unit_price"))
    )
    by_product = Window.partitionBy("stock_code")
    by_day = by_product.orderBy("day")
    periods = (
        daily.withColumn(
            "changed", F.col("unit_price") != F.lag("unit_price").over(by_day)
        )
        .withColumn("period", F.count_if("changed").over(by_day))
        .groupBy("stock_code", "period")
        .agg(
            F.min("day").alias("valid_from"),
            F.min("unit_price").alias("unit_price"),
            F.count("*").alias("selling_days"),
        )
    )
    valid_to = (
        F.lead("valid_from").over(by_product.orderBy("valid_from")).alias("valid_to")
    )
    return periods.select(
        "stock_code", "valid_from", valid_to, "unit_price", "selling_days"
    )


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign an ABC class to each product with positive revenue.

    A product is ``A`` if the cumulative revenue share of higher-ranked products is below
    ``a_percent``, ``B`` if it is below ``b_percent``, and ``C`` otherwise.
    """
    product_revenue = (
        filter_with_stock_code(sales)
        .groupBy("stock_code")
        .agg(line_revenue())
        .filter(F.col("revenue") > 0)
    )
    order_by = [F.desc("revenue"), "stock_code"]
    ranked = with_running_total(product_revenue, [], order_by, F.col("revenue"))
    running, total = F.col("running"), F.col("total")
    preceding_revenue_x100 = (running - F.col("revenue")) * 100
    return ranked.select(
        "stock_code",
        "revenue",
        F.col("position").alias("revenue_position"),
        (running.cast("double") / total.cast("double")).alias("cumulative_share"),
        F.when(preceding_revenue_x100 < total * a_percent, "A")
        .when(preceding_revenue_x100 < total * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
