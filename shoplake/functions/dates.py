"""Calendar arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would apply a local time zone conversion."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def months_before(day: date, months: int) -> Column:
    """Return midnight ``months`` calendar months before ``day``, clamped to the last day of a shorter month."""
    return F.add_months(F.lit(day), -months).cast("timestamp_ntz")


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0. It is cheap to group by, and differences are in calendar months."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def month_label(month_index: Column) -> Column:
    """Format a ``month_number`` as ``YYYY-MM``."""
    return F.date_format(
        F.make_date(F.floor(month_index / 12), month_index % 12 + 1, F.lit(1)),
        "yyyy-MM",
    )
