"""Sum and mean aggregations. Monetary amounts stay decimal until a mean is computed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(20,2)"


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def exact_mean(amount: Column | str) -> Column:
    """Return the unrounded mean of a decimal column; ``avg`` would round to six decimal places."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < float("inf")
