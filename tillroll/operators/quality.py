"""Checks that show what is wrong with the lines, and what that does to the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import invoice_date, month_start
from tillroll.functions.money import (
    MONEY_TYPE,
    line_pence,
    pence_to_pounds,
    sum_in_pounds,
)
from tillroll.functions.rules import (
    has_customer,
    has_price,
    is_finite,
    is_return_invoice,
)
from tillroll.operators.joins import repartition_by_row_count
from tillroll.operators.ordering import with_position
from tillroll.schema import LINE_COLUMNS, RETURN_PREFIX

_SERIAL_PATTERN = r"\A *[A-Za-z]?([0-9]{1,18}) *\z"
_SERIALS_PER_BLOCK = 4096


def column_profile(rows: DataFrame) -> DataFrame:
    """Missing values, exact distinct values and the size of the hottest value, per column.

    One scan counts the values of all columns side by side, each in its own type.
    """
    names = rows.columns
    texts = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    # Within one grouping set, every column but the counted one is null.
    values = rows.groupingSets([[name] for name in names], *names).agg(
        F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in names)).alias(
            "column_name"
        ),
        F.array_contains(F.array(*map(F.isnotnull, names)), True).alias("is_value"),
        (F.coalesce(*texts, F.lit(None)) == "").alias("is_empty"),
        F.count("*").alias("held_by"),
    )
    every_column = rows.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(names)).alias("column_name")
    )
    is_value = F.col("is_value")
    held_by = F.col("held_by")
    return (
        values.unionByName(every_column, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(held_by).alias("total_rows"),
            F.sum(F.when(~is_value, held_by)).alias("null_rows"),
            F.sum(F.when(F.col("is_empty"), held_by)).alias("empty_rows"),
            F.count_if(is_value).alias("distinct_values"),
            F.max(F.when(is_value, held_by)).alias("top_value_rows"),
        )
        .fillna(0)
    )


def repeated_lines(sales: DataFrame) -> DataFrame:
    """Sales that are equal in all eight columns, and the revenue of all their copies but one.

    Nearly all lines differ, so they are first counted, which runs a job, and dealt out to as many
    tasks as they need.
    """
    excess = pence_to_pounds(line_pence()) * (F.col("copies") - 1)
    # Grouping normalises doubles, so dealing by the price as well would cost a second shuffle.
    keys = [name for name in LINE_COLUMNS if name != "unit_price"]
    return (
        repartition_by_row_count(sales.select(*LINE_COLUMNS), sales.count(), *keys)
        .groupBy(*LINE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("excess_revenue", excess.cast(MONEY_TYPE))
    )


def invoice_conflicts(raw: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Invoices with several customers, countries or days, or with quantities of the wrong sign.

    A return should have no positive quantity and any other invoice no negative one. Missing and
    empty values conflict with nothing.
    """
    quantity = F.col("quantity")
    wrong_sign = F.when(is_return_invoice(prefix), quantity > 0).otherwise(quantity < 0)
    # Most invoices shrink to one row here, before the three distinct counts multiply their input.
    variants = (
        raw.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no", "customer_id", "country", invoice_date().alias("day"))
        .agg(F.count("*").alias("lines"), F.count_if(wrong_sign).alias("wrong_signs"))
        .replace("", None, subset=["customer_id", "country"])
    )
    invoices = variants.groupBy("invoice_no").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("day").alias("invoice_days"),
        F.sum("wrong_signs").alias("sign_conflicts"),
    )
    disagrees = F.greatest("customers", "countries", "invoice_days") > 1
    return invoices.filter(disagrees | (F.col("sign_conflicts") > 0))


def revenue_bridge(raw: DataFrame) -> DataFrame:
    """Per calendar month, the steps from reported gross revenue to the net value of all lines.

    The steps are sales to unknown customers, returns at a real price, and ``adjustments``: all
    other lines with a quantity and a finite price.
    """
    sold = has_price() & (F.col("quantity") > 0)
    step = (
        F.when(sold & has_customer(), "gross_revenue")
        .when(sold, "anonymous_revenue")
        .when(has_price() & (F.col("quantity") < 0), "returns_value")
        .otherwise("adjustments")
    )
    amounts = (
        raw.filter(F.col("quantity").isNotNull() & is_finite(F.col("unit_price")))
        .groupBy(month_start(), step.alias("step"))
        .agg(sum_in_pounds(line_pence()).alias("amount"))
    )

    def total_of(name: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("step") == name, F.col("amount")))
        ).alias(name)

    return amounts.groupBy("month_start").agg(
        *map(
            total_of,
            ["gross_revenue", "anonymous_revenue", "returns_value", "adjustments"],
        ),
        F.zeroifnull(F.sum("amount")).alias("net_revenue"),
    )


def invoice_number_gaps(raw: DataFrame) -> DataFrame:
    """The runs of numbers that are missing from the invoice sequence, as lost deliveries leave.

    Sales and returns share one sequence: the digits of numbers that have at most one letter before
    them. ``previous_ts`` and ``next_ts`` are the nearest times on either side of a run. Unbroken
    stretches are discarded block by block, so only the serials beside a gap are put in order.
    """
    serial = F.col("serial")
    digits = F.regexp_extract("invoice_no", _SERIAL_PATTERN, 1).try_cast("bigint")
    serials = (
        raw.groupBy(digits.alias("serial"))
        .agg(
            F.max("invoice_ts").alias("previous_ts"),
            F.min("invoice_ts").alias("next_ts"),
        )
        .filter(serial.isNotNull())
    )
    block = Window.partitionBy(F.expr(f"serial div {_SERIALS_PER_BLOCK}")).orderBy(
        "serial"
    )
    neighbours = {
        "follows_on": F.lag("serial").over(block).eqNullSafe(serial - 1),
        "goes_on": F.lead("serial").over(block).eqNullSafe(serial + 1),
    }
    edges = serials.withColumns(neighbours).filter(
        ~(F.col("follows_on") & F.col("goes_on"))
    )

    # An edge is the upper side of the stretch before it and the lower side of the next.
    stretches = (
        with_position(edges, [], [serial])
        .withColumn("is_lower", F.explode(F.lit([False, True])))
        .groupBy((F.col("position") + F.col("is_lower").cast("int")).alias("stretch"))
        .agg(
            (F.min("serial") + 1).alias("first_missing"),
            (F.max("serial") - 1).alias("last_missing"),
            (F.max("serial") - F.min("serial") - 1).alias("missing_numbers"),
            F.min_by("previous_ts", "serial").alias("previous_ts"),
            F.max_by("next_ts", "serial").alias("next_ts"),
            F.min_by("goes_on", "serial").alias("is_filled"),
        )
    )
    gaps = stretches.filter((F.col("missing_numbers") > 0) & ~F.col("is_filled"))
    return gaps.drop("stretch", "is_filled")


def spelling_variants(
    raw: DataFrame, columns: Sequence[str] = ("stock_code", "customer_id", "country")
) -> DataFrame:
    """Keys that look like another spelling of a commoner one, which is given as ``usual_value``.

    The reports compare text exactly, so such variants split one customer, product or market into
    several. Spellings are alike if they differ only in case, spacing, Unicode form, or the ``.0``
    that a spreadsheet adds to a number.
    """
    spaced = F.trim(F.regexp_replace("value", r"\s+", " "))
    likeness = F.collate(F.regexp_replace(spaced, r"\A(\d+)\.0\z", "$1"), "UNICODE_CI")
    alike = Window.partitionBy("column_name", likeness).orderBy(
        F.desc("line_count"), "value"
    )
    return (
        raw.unpivot([], list(columns), "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("line_count"))
        .withColumn("usual_value", F.first("value").over(alike))
        .filter(F.col("value") != F.col("usual_value"))
        .select("column_name", "value", "usual_value", "line_count")
    )
