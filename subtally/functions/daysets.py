"""Sets of days within a month, encoded as integer bitmasks.

Aggregating activity into one bitmask per user and month preserves exact active dates in up to 31 times fewer
rows, and allows partial aggregation with a plain hash aggregate before the shuffle.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    date_add,
    datediff,
    dayofmonth,
    lit,
    when,
)

from subtally.functions.columns import as_column


def day_to_bitmask(day: Column | str) -> Column:
    """Return a bitmask with only ``day`` set. Combine masks with ``bit_or`` and count days with ``bit_count``."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def has_day(mask: Column | str, day: Column | str) -> Column:
    """Check whether ``day`` is set in ``mask``, which must be a bitmask for the same month."""
    return as_column(mask).bitwiseAND(day_to_bitmask(day)) != 0


def first_day_on_or_after(
    mask_col: str, month_col: str, min_date: Column | str
) -> Column:
    """Return the first date set in the month's bitmask on or after ``min_date``, or null if there is none."""
    offset = datediff(min_date, month_col)
    range_mask = when(offset <= 0, -1).when(
        offset < 31, call_function("shiftleft", lit(-1), offset)
    )
    remaining_bits = col(mask_col).bitwiseAND(range_mask)
    trailing_zeros = bit_count(remaining_bits.bitwiseXOR(remaining_bits - 1)) - 1
    return when(remaining_bits != 0, date_add(month_col, trailing_zeros))
