"""Predicates that classify invoice lines as sales or returns.

The predicates are simple comparisons, so they can be pushed down to the Parquet scan. A null
input makes a predicate null, which filters and ``when`` treat as false.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import RETURN_PREFIX


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither infinite nor NaN, which Spark orders above infinity."""
    return (value > -math.inf) & (value < math.inf)


def has_price() -> Column:
    """Check that the unit price is positive and finite."""
    return (F.col("unit_price") > 0) & (F.col("unit_price") < math.inf)


def has_customer() -> Column:
    """Check that the customer ID is neither null nor empty. Whitespace is not trimmed."""
    return F.col("customer_id") != ""


def is_sale() -> Column:
    """Check for a positive quantity with a valid price and customer, ignoring ``invoice_no``."""
    return (F.col("quantity") > 0) & has_price() & has_customer()


def is_returned_line() -> Column:
    """Check for a negative quantity with a valid price and customer, ignoring ``invoice_no``."""
    return (F.col("quantity") < 0) & has_price() & has_customer()


def is_return_invoice(prefix: str = RETURN_PREFIX) -> Column:
    """Check that the invoice number starts with ``prefix`` (case-sensitive); false if null."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))
