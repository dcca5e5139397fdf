"""Data quality checks on invoice lines, to run before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import money_as_double
from tillroll.operators import quality
from tillroll.plans.common import LINE_COLUMNS_SQL, WITH_LINES_SQL, read_sales
from tillroll.schema import LINE_COLUMNS
from tillroll.sources.tables import invoice_lines


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw lines for missing values, distinct values and skew."""
    return quality.column_profile(invoice_lines(spark, data_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_rows,
       count(*) FILTER ({name}::VARCHAR = '') AS empty_rows,
       count(DISTINCT {name}) AS distinct_values,
       (SELECT coalesce(max(n), 0)
        FROM (SELECT count({name}) AS n FROM invoice_lines GROUP BY {name})) AS top_value_rows
FROM invoice_lines""" for name in LINE_COLUMNS)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales lines and the excess revenue they add."""
    return money_as_double(quality.repeated_lines(read_sales(spark, data_dir)))


REPEATED_LINES_SQL = f"""{WITH_LINES_SQL}
SELECT {LINE_COLUMNS_SQL}, count(*) AS copies, (sum(pence) - min(pence)) / 100 AS excess_revenue
FROM sales GROUP BY ALL HAVING count(*) > 1"""


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with conflicting customers, countries, dates or quantity signs."""
    return quality.invoice_conflicts(invoice_lines(spark, data_dir))


INVOICE_CONFLICTS_SQL = """
SELECT invoice_no, count(*) AS line_count,
       count(DISTINCT nullif(customer_id, '')) AS customers,
       count(DISTINCT nullif(country, '')) AS countries,
       count(DISTINCT invoice_ts::DATE) AS invoice_days,
       count(*) FILTER (if(invoice_no LIKE 'C%', quantity > 0, quantity < 0)) AS sign_conflicts
FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING customers > 1 OR countries > 1 OR invoice_days > 1 OR sign_conflicts > 0"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile gross revenue to net revenue for each calendar month."""
    return money_as_double(quality.revenue_bridge(invoice_lines(spark, data_dir)))


REVENUE_BRIDGE_SQL = f"""{WITH_LINES_SQL}
SELECT month_start,
       sum(if(quantity > 0 AND unit_price > 0 AND is_known, pence, 0)) / 100 AS gross_revenue,
       sum(if(quantity > 0 AND unit_price > 0 AND NOT is_known, pence, 0)) / 100
           AS anonymous_revenue,
       sum(if(quantity < 0 AND unit_price > 0, pence, 0)) / 100 AS returns_value,
       sum(if(quantity = 0 OR unit_price <= 0, pence, 0)) / 100 AS adjustments,
       sum(pence) / 100 AS net_revenue
FROM (SELECT *, coalesce(customer_id, '') <> '' AS is_known FROM lines)
WHERE quantity IS NOT NULL AND isfinite(unit_price) GROUP BY month_start"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock codes, customer IDs and countries that are variants of a more frequent value."""
    return quality.spelling_variants(invoice_lines(spark, data_dir))


SPELLING_VARIANTS_SQL = r"""
WITH spellings AS (
    SELECT column_name, value, count(*) AS line_count,
           regexp_replace(trim(regexp_replace(lower(nfc_normalize(value)), '\s+', ' ', 'g'), ' '),
                          '^(\d+)\.0$', '\1') AS likeness
    FROM invoice_lines UNPIVOT (value FOR column_name IN (stock_code, customer_id, country))
    GROUP BY column_name, value)
SELECT column_name, value,
       first(value) OVER (PARTITION BY column_name, likeness ORDER BY line_count DESC, value)
           AS usual_value,
       line_count
FROM spellings QUALIFY value <> usual_value"""


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the invoice number sequence, with the timestamps before and after each."""
    return quality.invoice_number_gaps(invoice_lines(spark, data_dir))


INVOICE_NUMBER_GAPS_SQL = """
WITH serials AS (
    SELECT regexp_extract(invoice_no, '[0-9]+')::BIGINT AS serial,
           min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
    FROM invoice_lines WHERE regexp_full_match(trim(invoice_no, ' '), '[A-Za-z]?[0-9]{1,18}')
    GROUP BY ALL)
SELECT serial + 1 AS first_missing, lead(serial) OVER rising - 1 AS last_missing,
       last_missing - serial AS missing_numbers, last_ts AS previous_ts,
       lead(first_ts) OVER rising AS next_ts
FROM serials WINDOW rising AS (ORDER BY serial) QUALIFY missing_numbers > 0"""
