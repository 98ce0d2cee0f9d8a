"""Null-safe sums and ratios shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

from subtally.functions.columns import as_column

MONEY_TOTAL_TYPE = DecimalType(28, 2)


def fill_zero(column: Column | str) -> Column:
    """Replace nulls in ``column`` with 0."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 for empty or all-null input."""
    return fill_zero(F.sum(column))


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount`` exactly as ``decimal(28,2)``, returning 0 for empty or all-null input."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return try_divide(as_column(numerator).cast("double"), denominator)
