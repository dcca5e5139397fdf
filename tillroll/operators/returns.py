"""Returns analysis at invoice level and line level. The two definitions may disagree.

A return *invoice* has a number with the return prefix. A returned *line* has a negative quantity.
Both are read from raw lines, because cleaning drops returns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_date, invoice_epoch_day, month_start
from tillroll.functions.money import line_pence, pence_to_pounds, rounded_ratio
from tillroll.functions.rules import is_return_invoice, is_returned_line, is_sale
from tillroll.operators.cleaning import filter_with_stock_code, filter_with_timestamp
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ordering import with_running_peak, with_running_total
from tillroll.operators.screening import with_may_match
from tillroll.schema import LINE_COLUMNS, RETURN_PREFIX
from tillroll.workspace import materialise

# Sales and returns are matched per customer-product pair.
_CUSTOMER_PRODUCT_KEYS = ["customer_id", "stock_code"]


def distinct_invoices(raw: DataFrame) -> DataFrame:
    """Select the distinct invoice numbers, including null."""
    return raw.select("invoice_no").distinct()


def flag_returns(invoices: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Add ``is_return``: 1 for a return invoice, else 0."""
    return invoices.withColumn("is_return", is_return_invoice(prefix).cast("int"))


def returned_invoices(raw: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Select the distinct return invoice numbers. The prefix filter is pushed down to the scan."""
    return distinct_invoices(raw.filter(F.col("invoice_no").startswith(prefix)))


def return_aggregates(
    prefix: str = RETURN_PREFIX, counted: Column | bool = True
) -> list[Column]:
    """Build aggregates over distinct invoices: total count, return count and return percentage."""
    invoice_count = F.count_if(F.lit(counted))
    return_count = F.count_if(is_return_invoice(prefix) & counted)
    return [
        invoice_count.alias("raw_invoices"),
        return_count.alias("returned_invoices"),
        rounded_ratio(return_count * 100, invoice_count).alias("return_pct"),
    ]


def return_rate(raw: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Compute the percentage of all invoices that are returns."""
    return distinct_invoices(raw).agg(*return_aggregates(prefix))


def return_rate_by_market(raw: DataFrame, prefix: str = RETURN_PREFIX) -> DataFrame:
    """Compute return rates per country and calendar month; invoices count wherever they appear."""
    invoices = raw.select("country", month_start(), "invoice_no").distinct()
    return invoices.groupBy("country", "month_start").agg(*return_aggregates(prefix))


def _sale_and_return_lines(raw: DataFrame) -> DataFrame:
    """Filter to sales and returned lines that have a stock code."""
    return filter_with_stock_code(raw).filter(is_sale() | is_returned_line())


def _units_sold() -> Column:
    return F.sum(F.greatest(F.col("quantity"), F.lit(0)))


def _units_returned() -> Column:
    return -F.sum(F.least(F.col("quantity"), F.lit(0)))


def product_return_rates(raw: DataFrame) -> DataFrame:
    """Sum units sold and returned per stock code, to identify frequently returned best sellers."""
    sold = F.col("units_sold")
    returned = F.col("units_returned")
    return (
        _sale_and_return_lines(raw)
        .groupBy("stock_code")
        .agg(
            _units_sold().alias("units_sold"), _units_returned().alias("units_returned")
        )
        .withColumns(
            {"net_units": sold - returned, "return_share": F.try_divide(returned, sold)}
        )
    )


def _customer_products_with_returns(raw: DataFrame) -> DataFrame:
    """Materialise the small set of customer-product pairs that have a timestamped return."""
    return materialise(
        filter_with_timestamp(filter_with_stock_code(raw))
        .filter(is_returned_line())
        .select(*_CUSTOMER_PRODUCT_KEYS)
        .distinct()
    )


def _aggregate_return_timelines(raw: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``invoice_ts`` for each customer-product pair with a return."""
    matched_lines = skew_safe_join(
        filter_with_timestamp(_sale_and_return_lines(raw)),
        _customer_products_with_returns(raw),
        _CUSTOMER_PRODUCT_KEYS,
        "left_semi",
    )
    return matched_lines.groupBy(*_CUSTOMER_PRODUCT_KEYS, "invoice_ts").agg(*aggregates)


def returns_matched_to_sales(raw: DataFrame) -> DataFrame:
    """As-of join each returned line to the customer's latest purchase of that product.

    The purchase must be at or before the return; ties go to the highest invoice number. Returns
    with no stock code, timestamp or prior sale are kept unmatched. A running purchase count per
    customer-product pair is part of the join key, which avoids fan-out to all earlier purchases.
    """
    is_purchase = F.col("quantity") > 0
    events = _aggregate_return_timelines(
        raw,
        F.bool_or(is_purchase).alias("has_sale"),
        F.bool_or(~is_purchase).alias("has_return"),
        F.max(F.when(is_purchase, F.col("invoice_no"))).alias("sale_invoice_no"),
    )
    sequenced = with_running_total(
        events, _CUSTOMER_PRODUCT_KEYS, ["invoice_ts"], F.col("has_sale").cast("int")
    )
    purchase_keys = [*_CUSTOMER_PRODUCT_KEYS, "running"]
    purchases = sequenced.filter("has_sale").select(
        *purchase_keys, "sale_invoice_no", F.col("invoice_ts").alias("sale_ts")
    )
    return_events = sequenced.filter("has_return").select(*purchase_keys, "invoice_ts")
    matches = skew_safe_join(return_events, purchases, purchase_keys)
    return skew_safe_join(
        raw.filter(is_returned_line()),
        matches,
        [*_CUSTOMER_PRODUCT_KEYS, "invoice_ts"],
        "left",
    ).select(
        F.col("invoice_no").alias("return_invoice_no"),
        *_CUSTOMER_PRODUCT_KEYS,
        F.col("invoice_ts").alias("return_ts"),
        (-F.col("quantity").cast("long")).alias("units_returned"),
        "sale_invoice_no",
        "sale_ts",
        F.datediff(invoice_date(), F.col("sale_ts").cast("date")).alias(
            "days_to_return"
        ),
    )


def excess_returns(raw: DataFrame) -> DataFrame:
    """Compute units returned in excess of units held, per customer-product pair with a return.

    The balance follows timestamped lines in order, sales first on ties, and is floored at zero.
    The excess equals the largest deficit of the unfloored running balance, so no row-by-row
    processing is needed.
    """
    net_change = F.col("bought") - F.col("returned")
    events = _aggregate_return_timelines(
        raw, _units_sold().alias("bought"), _units_returned().alias("returned")
    )
    balances = with_running_total(
        events, _CUSTOMER_PRODUCT_KEYS, ["invoice_ts"], net_change
    )
    excess = F.greatest(-F.min("running"), F.lit(0))
    return balances.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        F.sum("bought").alias("units_bought"),
        F.sum("returned").alias("units_returned"),
        excess.alias("excess_units"),
        (F.sum(net_change) + excess).alias("units_kept"),
    )


def sales_net_of_returns(raw: DataFrame) -> DataFrame:
    """Net returns against each sale, adding ``units_returned``, ``units_kept`` and ``net_total``.

    Each return is allocated last in, first out (LIFO) to its customer-product pair's sales up to
    its timestamp; any excess is dropped. Lines without a stock code or timestamp never match.
    In reverse time order, ``units_kept`` is the amount by which a sale raises the running balance
    above its previous maximum. This avoids row-by-row processing and lets a long history be
    distributed across tasks. Most sales have no return and are never shuffled.
    """
    lines = raw.select(*LINE_COLUMNS)
    returned_pairs = _customer_products_with_returns(raw)
    movements = with_may_match(
        lines.filter(is_sale() | is_returned_line()),
        returned_pairs,
        _CUSTOMER_PRODUCT_KEYS,
    )
    may_match = F.col("may_match") & F.col("invoice_ts").isNotNull()
    return_flags = returned_pairs.withColumn("has_return", F.lit(True))

    quantity = F.col("quantity").cast("long")
    tie_breakers = [
        "invoice_no",
        "unit_price",
        "quantity",
        "description",
        "country",
        "copy",
    ]
    latest_first = [F.desc("invoice_ts"), quantity > 0, *map(F.desc, tie_breakers)]
    candidates = skew_safe_join(
        movements.filter(may_match).drop("may_match"),
        return_flags,
        _CUSTOMER_PRODUCT_KEYS,
        "left",
    )
    candidates_with_id = materialise(
        candidates.withColumn("copy", F.monotonically_increasing_id())
    )
    matched = candidates_with_id.filter("has_return").drop("has_return")
    netted = with_running_peak(
        matched, _CUSTOMER_PRODUCT_KEYS, latest_first, quantity
    ).select(
        *LINE_COLUMNS,
        F.greatest(F.col("running") - F.col("peak"), F.lit(0)).alias("units_kept"),
    )
    false_positives = candidates_with_id.filter(F.col("has_return").isNull()).select(
        *LINE_COLUMNS
    )
    unmatched = (
        movements.filter(~may_match).select(*LINE_COLUMNS).union(false_positives)
    )
    return (
        netted.unionByName(unmatched.withColumn("units_kept", quantity))
        .filter(quantity > 0)
        .select(
            *LINE_COLUMNS,
            (quantity - F.col("units_kept")).alias("units_returned"),
            "units_kept",
            pence_to_pounds(line_pence("units_kept")).alias("net_total"),
        )
    )


def to_sales_lines(net_sales: DataFrame) -> DataFrame:
    """Convert ``sales_net_of_returns`` output to sales lines, keeping only unreturned units."""
    retained = net_sales.filter(F.col("units_kept") > 0)
    return retained.withColumn("quantity", F.col("units_kept").cast("int")).select(
        *LINE_COLUMNS
    )


def quick_cancellations(
    sales: DataFrame, returns: DataFrame, num_salts: int = 8
) -> DataFrame:
    """Join each sale to every return that reverses it in full, 0 to 24 hours later.

    Both inputs need a ``line_id`` and may be streaming. A return joins only to sales from the same
    or previous calendar day, which avoids a quadratic join over a repeat customer's history.
    Sales are also salted into ``num_salts`` buckets; the far rarer returns are replicated to each.
    """
    join_keys = [*_CUSTOMER_PRODUCT_KEYS, "quantity", "day", "salt"]
    salted_sales = sales.select(
        *_CUSTOMER_PRODUCT_KEYS,
        "quantity",
        invoice_epoch_day().alias("day"),
        F.pmod(F.hash("line_id"), F.lit(num_salts)).alias("salt"),
        F.col("line_id").alias("sale_line_id"),
        F.col("invoice_ts").alias("sale_ts"),
    )
    salted_returns = returns.withColumn(
        "salt", F.explode(F.lit(list(range(num_salts))))
    ).select(
        *_CUSTOMER_PRODUCT_KEYS,
        F.try_subtract(F.lit(0), "quantity").alias("quantity"),
        F.explode(F.array(invoice_epoch_day(), invoice_epoch_day() - 1)).alias("day"),
        "salt",
        F.col("line_id").alias("return_line_id"),
        F.col("invoice_ts").alias("return_ts"),
    )
    within_24h = F.col("return_ts").between(
        F.col("sale_ts"), F.expr("sale_ts + INTERVAL 24 HOURS")
    )
    return (
        salted_sales.join(salted_returns, join_keys)
        .filter(within_24h)
        .select(
            "sale_line_id",
            "return_line_id",
            *_CUSTOMER_PRODUCT_KEYS,
            "quantity",
            "sale_ts",
            "return_ts",
        )
    )
