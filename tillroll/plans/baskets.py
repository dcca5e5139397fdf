"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets
from tillroll.plans.common import WITH_LINES_SQL, read_sales


def _with_overlaps_sql(group_key: str) -> str:
    return f"""{WITH_LINES_SQL},
members AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS size
    FROM (SELECT DISTINCT {group_key} AS holder, stock_code AS code FROM sales
          WHERE {group_key} IS NOT NULL AND stock_code IS NOT NULL)),
holders AS (SELECT count(DISTINCT holder) FROM members),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, a.size AS size_a, b.size AS size_b,
           count(*) AS shared
    FROM members a JOIN members b ON a.holder = b.holder AND a.code < b.code GROUP BY 1, 2, 3, 4)"""


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock code pairs that co-occur in at least ten baskets, with confidence and lift."""
    return baskets.product_pairs(read_sales(spark, data_dir))


PRODUCT_PAIRS_SQL = f"""{_with_overlaps_sql("invoice_no")}
SELECT code_a, code_b, shared AS baskets, shared / size_a AS confidence_ab,
       shared / size_b AS confidence_ba, shared * (FROM holders) / (size_a * size_b) AS lift
FROM pairs WHERE shared >= 10"""


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock code pairs whose customer sets have high Jaccard similarity."""
    return baskets.similar_products(read_sales(spark, data_dir))


SIMILAR_PRODUCTS_SQL = f"""{_with_overlaps_sql("customer_id")}
SELECT code_a, code_b, shared AS shared_buyers, shared / (size_a + size_b - shared) AS jaccard
FROM pairs WHERE least(size_a, size_b) >= 10 AND 5 * shared >= 2 * (size_a + size_b - shared)"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of stock codes across invoices, as candidates for bundles."""
    return baskets.frequent_product_sets(read_sales(spark, data_dir))


FREQUENT_PRODUCT_SETS_SQL = f"""{_with_overlaps_sql("invoice_no")},
needed AS (SELECT greatest(10, ((FROM holders) + 199) // 200)),
frequent AS (SELECT * FROM members WHERE size >= (FROM needed)),
grown AS (
    SELECT holder, [code] AS stock_codes FROM frequent
    UNION ALL
    SELECT holder, stock_codes || [code] FROM grown JOIN frequent USING (holder)
    WHERE code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, code) >= (FROM needed))
SELECT stock_codes, len(stock_codes)::INT AS set_size, count(*) AS baskets,
       count(*) / (FROM holders) AS support
FROM grown WHERE len(stock_codes) > 1 GROUP BY stock_codes"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's family: its connected component over strong co-purchase edges."""
    return baskets.product_families(read_sales(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""{_with_overlaps_sql("invoice_no")},
links AS (
    SELECT unnest([code_a, code_b]) AS here, unnest([code_b, code_a]) AS there
    FROM pairs WHERE shared >= 5 AND 5 * shared >= size_a + size_b - shared),
reached AS (
    SELECT DISTINCT code AS stock_code, code AS here FROM members
    UNION
    SELECT stock_code, there FROM reached JOIN links USING (here))
SELECT stock_code, min(here) AS family, count(*) AS family_size FROM reached GROUP BY stock_code"""


def anchor_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock code's centrality in the co-purchase graph."""
    return baskets.anchor_products(read_sales(spark, data_dir))
