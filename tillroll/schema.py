"""Column names, schemas and business defaults for invoice lines."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HOME_COUNTRY = "United Kingdom"
RETURN_PREFIX = "C"

# Headers required in every source file, mapped to their target string columns.
FILE_COLUMNS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

TEXT_COLUMNS = list(FILE_COLUMNS.values())
TEXT_SCHEMA = StructType([StructField(name, StringType()) for name in TEXT_COLUMNS])

LINE_SCHEMA = StructType(
    [
        StructField("invoice_no", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoice_ts", TimestampNTZType()),
        StructField("unit_price", DoubleType()),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
    ]
)
LINE_COLUMNS = LINE_SCHEMA.fieldNames()

# Invoice lines from the order system. Delivery is at-least-once, and duplicates are identical.
FEED_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("posted_at", TimestampNTZType()),
        *LINE_SCHEMA,
    ]
)

# Corrections to feed lines, with the same delivery guarantees. For a given line, the highest
# correction_id is the latest.
CORRECTION_SCHEMA = StructType(
    [
        StructField("correction_id", LongType()),
        StructField("action", StringType()),
        *FEED_SCHEMA,
    ]
)
