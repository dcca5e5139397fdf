"""Exact monetary arithmetic: each line is rounded to pence once, and sums are never rounded.

Lines are summed as whole pence in 64-bit integers, which is several times faster than summing
decimals and, unlike summing doubles, is deterministic regardless of partitioning.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

LINE_MONEY_TYPE = DecimalType(18, 2)
MONEY_TYPE = DecimalType(24, 2)

# ``line_revenue`` or ``rollup_revenue``, for operators that accept line-level or rolled-up input.
Revenue = Callable[[], Column]

_PENNY = Decimal("0.01")
_LOW_BITS = 20


def line_pence(quantity_col: str = "quantity") -> Column:
    """Return quantity times ``unit_price`` in whole pence; null if non-finite or >= 10^16 pounds.

    The product is a double whose shortest decimal representation is rounded half away from zero,
    so 1 x 1.005 is 101 pence and 3 x 0.415 is 124. Casting a double to decimal goes through slow
    string formatting, so it is only done for amounts near a half-penny boundary or too large to
    round reliably as doubles.
    """
    amount = F.col(quantity_col) * F.col("unit_price")
    scaled = amount * 100
    rounded = F.rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.49) & (F.abs(amount) < 1e11)
    decimal_pence = amount.try_cast(LINE_MONEY_TYPE) * 100
    return F.when(use_fast_path, rounded.cast("long")).otherwise(
        decimal_pence.cast("long")
    )


def pence_to_pounds(pence: Column) -> Column:
    """Convert a line amount from pence to decimal pounds."""
    return (pence * F.lit(_PENNY)).cast(LINE_MONEY_TYPE)


def sum_in_pounds(pence: Column) -> Column:
    """Sum pence into decimal pounds, adding high and low bits separately to avoid overflow."""
    high_sum = F.sum(F.shiftright(pence, _LOW_BITS)).cast("decimal(19,0)")
    low_sum = F.sum(pence.bitwiseAND(2**_LOW_BITS - 1))
    return ((high_sum * 2**_LOW_BITS + low_sum) * F.lit(_PENNY)).cast(MONEY_TYPE)


def line_revenue() -> Column:
    """Aggregate ``revenue`` from the quantities and prices of sale lines."""
    return sum_in_pounds(line_pence()).alias("revenue")


def rollup_revenue() -> Column:
    """Sum the existing ``revenue`` column of pre-aggregated rows."""
    return F.sum("revenue").cast(MONEY_TYPE).alias("revenue")


def rounded_ratio(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a decimal rounded half up to two places; null if count is 0."""
    return F.round(F.try_divide(total.cast(MONEY_TYPE), count), 2)


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns of a final result to double."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
