"""Date expressions on ``invoice_ts``. Timestamps are wall-clock, so no time zone is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def invoice_date() -> Column:
    """Return the invoice date."""
    return F.col("invoice_ts").cast("date")


def invoice_epoch_day() -> Column:
    """Return the invoice date as days since the Unix epoch, for date arithmetic."""
    return F.unix_date(invoice_date())


def week_start() -> Column:
    """Truncate the invoice date to the start of the week (Monday)."""
    return F.trunc(invoice_date(), "week").alias("week_start")


def month_start() -> Column:
    """Truncate the invoice date to the first day of the month."""
    return F.trunc(invoice_date(), "month").alias("month_start")
