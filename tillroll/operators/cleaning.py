"""Parse raw text rows into typed invoice lines and filter them to valid sales."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_pence, pence_to_pounds
from tillroll.functions.parsing import (
    parse_decimal_number,
    parse_time,
    parse_whole_number,
)
from tillroll.functions.rules import has_customer, has_price, is_finite, is_sale
from tillroll.schema import FILE_COLUMNS, HOME_COUNTRY


def select_lines(
    df: DataFrame,
    keep: Sequence[str] = (),
    column_mapping: Mapping[str, str] = FILE_COLUMNS,
) -> DataFrame:
    """Select the columns in ``keep`` followed by the invoice-line schema, dropping all others.

    Input columns may use the raw schema names or the headers that ``column_mapping`` maps to them.
    Numbers and timestamps are trimmed and parsed, and become null if invalid. Other strings are
    unchanged. Columns that are already typed are cast to string first.
    """

    def as_string(name: str) -> Column:
        return F.col(name).cast("string")

    def parse_column(name: str, parser: Callable[[Column], Column]) -> Column:
        return parser(F.trim(as_string(name)))

    return df.withColumnsRenamed(dict(column_mapping)).select(
        *keep,
        as_string("invoice_no"),
        as_string("stock_code"),
        as_string("description"),
        parse_column("quantity", parse_whole_number).alias("quantity"),
        parse_column("invoice_date", parse_time).alias("invoice_ts"),
        parse_column("unit_price", parse_decimal_number).alias("unit_price"),
        as_string("customer_id"),
        as_string("country"),
    )


def valid_lines(raw: DataFrame) -> DataFrame:
    """Filter to valid sales. Returns are dropped rather than netted, and duplicates are kept."""
    return raw.filter(is_sale())


def with_line_total(lines: DataFrame) -> DataFrame:
    """Add ``line_total``: quantity times price, rounded to pence."""
    return lines.withColumn("line_total", pence_to_pounds(line_pence()))


def with_invoice_month(lines: DataFrame) -> DataFrame:
    """Add ``invoice_month``: the month of the year, 1 to 12, or null if the timestamp is null."""
    return lines.withColumn("invoice_month", F.month("invoice_ts"))


def clean_sales(raw: DataFrame) -> DataFrame:
    """Build the sales table used by the reports. Supports batch and streaming DataFrames."""
    return (
        raw.transform(valid_lines)
        .transform(with_line_total)
        .transform(with_invoice_month)
    )


def filter_with_timestamp(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``invoice_ts``."""
    return lines.filter(F.col("invoice_ts").isNotNull())


def filter_with_stock_code(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null ``stock_code``."""
    return lines.filter(F.col("stock_code").isNotNull())


def exclude_country(sales: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Return export sales by dropping rows whose country is null or exactly ``country``."""
    return sales.filter(F.col("country") != country)


def audit_counts() -> list[Column]:
    """Return aggregate expressions for the raw, clean and removed row counts."""
    n_raw = F.count("*")
    n_clean = F.count_if(is_sale())
    return [
        n_raw.alias("raw_rows"),
        n_clean.alias("clean_rows"),
        (n_raw - n_clean).alias("removed_rows"),
    ]


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Compute ``audit_counts`` in a single pass, returning one row."""
    return raw.agg(*audit_counts())


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the first invalid column as ``reason``.

    NaN and infinite prices are replaced with null so that the lines can be summed safely.
    """

    def violates(rule: Column) -> Column:
        return ~rule.eqNullSafe(True)

    reason = (
        F.when(violates(F.col("quantity") > 0), "quantity")
        .when(violates(has_price()), "unit_price")
        .when(violates(has_customer()), "customer_id")
    )
    price = F.col("unit_price")
    return raw.filter(violates(is_sale())).withColumns(
        {"reason": reason, "unit_price": F.when(is_finite(price), price)}
    )
