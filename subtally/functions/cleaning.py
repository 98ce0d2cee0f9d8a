"""Parse raw export strings into dates, amounts and labels. These expressions never raise on malformed input."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    instr,
    lit,
    to_timestamp_ntz,
    try_to_timestamp,
    upper,
    when,
    year,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    TimestampNTZType,
    TimestampType,
)

# Accepted integer and decimal formats. \s matches ASCII whitespace only.
INTEGER_PATTERN = r"\A\s*+[+-]?[0-9]++\s*+\z"
NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)

# Unicode whitespace, whose highest code point is the ideographic space U+3000, plus the separators U+001C-U+001F.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Placeholder for a missing status or event name.
MISSING_LABEL = "UNKNOWN"

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def parse_date(text: Column) -> Column:
    """Parse ``text`` strictly as a ``yyyy-M-d`` date, returning null if it does not match.

    A plain cast also accepts padding, longer years, ``2025`` alone and any suffix after a space or ``T``. These
    are rejected without pattern matching, which would double the cost of scanning events. Instead, a ``T`` is
    appended, which the cast only accepts directly after the day of the month.
    """
    starts_with_year = text.between("0001", "9999~") & (instr(text, "-") == 5)
    has_time = text.contains(" ") | text.contains("T")
    return when(starts_with_year & ~has_time, concat(text, lit("T")).try_cast("date"))


def coerce_timestamp(
    column: Column,
    data_type: DataType,
    extra_formats: Sequence[str] = (),
    date_only: bool = False,
) -> Column:
    """Convert ``column`` to ``timestamp_ntz``, or to ``date`` if ``date_only``. Unparseable values become null.

    Date and timestamp columns are cast directly. Strings are parsed with :func:`parse_date`, falling back to
    each Spark datetime pattern in ``extra_formats``. Formats are never inferred from the data, so the
    result does not depend on row order.
    """
    target_type = "date" if date_only else "timestamp_ntz"
    if isinstance(data_type, TEMPORAL_TYPES):
        return column.cast(target_type)
    text = column.cast("string")
    fallbacks = (
        when(
            year(try_to_timestamp(text, pattern)).between(1, 9999),
            to_timestamp_ntz(text, pattern),
        )
        for pattern in map(lit, extra_formats)
    )
    return coalesce(
        *(parsed.cast(target_type) for parsed in (parse_date(text), *fallbacks))
    )


def coerce_numeric(column: Column, precision: int = 18, scale: int = 2) -> Column:
    """Cast ``column`` to decimal, rounding half away from zero. Non-numeric or overflowing values become null."""
    text = column.cast("string")
    # Even try_cast raises on extreme exponents such as 1e-999999999, so handle underflow and overflow first.
    magnitude = F.abs(text.try_cast("double"))
    bounded = when(magnitude < 10.0 ** -(scale + 1), "0").when(
        magnitude < 10.0 ** (precision + 1), text
    )
    return when(
        text.rlike(NUMBER_PATTERN), bounded.try_cast(DecimalType(precision, scale))
    )


def normalize_label(column: Column) -> Column:
    """Trim and uppercase ``column``, replacing null with ``UNKNOWN``."""
    text = column.cast("string")
    # Trimming with the full whitespace set is slow, and most labels start and end with a visible ASCII character.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    trimmed = when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))
    return coalesce(upper(trimmed), lit(MISSING_LABEL))


def value_type(column: Column) -> Column:
    """Classify each value by its format as ``null``, ``integer``, ``decimal`` or ``text``."""
    text = column.cast("string")
    return (
        when(text.isNull(), "null")
        .when(text.rlike(INTEGER_PATTERN), "integer")
        .when(text.rlike(NUMBER_PATTERN), "decimal")
        .otherwise("text")
    )
