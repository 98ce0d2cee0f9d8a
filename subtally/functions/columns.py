"""Helpers for referencing and transforming columns."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructField

# Placeholder dimension value for a missing region, traffic source or plan.
UNKNOWN = "unknown"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact ``name``, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def fill_unknown(column: Column | str) -> Column:
    """Replace nulls in ``column`` with ``unknown``."""
    return coalesce(column, lit(UNKNOWN))


def nan_to_null(field: StructField) -> Column:
    """Return the column for ``field`` with NaN replaced by null."""
    column = named(field.name)
    return when(~isnan(column), column) if _is_floating(field) else column


def non_finite_to_null(field: StructField) -> Column:
    """Return the column for ``field`` with NaN and infinite values replaced by null."""
    column = named(field.name)
    return when(F.abs(column) < math.inf, column) if _is_floating(field) else column


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, FloatType | DoubleType)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed date
    would be parsed again for every predicate on it. Filters on a generator's output are not pushed down.
    """
    return explode(array(column))
