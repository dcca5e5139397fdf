"""Product tables derived from sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.operators import products
from tillroll.plans.common import WITH_LINES_SQL, read_sales


def product_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's most frequent description, price range and selling period."""
    return products.product_catalogue(read_sales(spark, data_dir))


PRODUCT_CATALOGUE_SQL = f"""{WITH_LINES_SQL},
usual AS (
    SELECT stock_code, description AS usual FROM sales WHERE description <> ''
    GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1)
SELECT stock_code, any_value(usual) AS description,
       count(DISTINCT nullif(sales.description, '')) AS descriptions,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       min(invoice_ts) AS first_sold, max(invoice_ts) AS last_sold
FROM sales LEFT JOIN usual USING (stock_code) WHERE stock_code IS NOT NULL GROUP BY stock_code"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stock code's price history as validity intervals (SCD Type 2)."""
    return products.price_history(read_sales(spark, data_dir))


PRICE_HISTORY_SQL = f"""{WITH_LINES_SQL},
days AS (
    SELECT stock_code, sale_date, unit_price FROM sales
    WHERE stock_code IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY stock_code, sale_date
                               ORDER BY count(*) DESC, unit_price) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY sale_date)
            - row_number() OVER (PARTITION BY stock_code, unit_price ORDER BY sale_date) AS run
    FROM days)
SELECT stock_code, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY stock_code ORDER BY min(sale_date)) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs GROUP BY stock_code, unit_price, run"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stock codes as A, B or C by cumulative share of revenue."""
    return money_as_double(products.product_abc_classes(read_sales(spark, data_dir)))


PRODUCT_ABC_CLASSES_SQL = f"""{WITH_LINES_SQL},
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_position,
           sum(own) OVER best_first AS running, sum(own) OVER () AS total
    FROM (SELECT stock_code, sum(pence) AS own FROM sales WHERE stock_code IS NOT NULL GROUP BY 1)
    WHERE own > 0 WINDOW best_first AS (ORDER BY own DESC, stock_code))
SELECT stock_code, own / 100 AS revenue, revenue_position, running / total AS cumulative_share,
       CASE WHEN 100 * (running - own) < 80 * total THEN 'A'
            WHEN 100 * (running - own) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
