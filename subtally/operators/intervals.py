"""Operations on date intervals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
)

# Days are numbered from 0001-01-01; 2 ** 22 days extend past the year 9999.
_DAY_BITS = 22


def resolve_overlapping_intervals(
    intervals: DataFrame, key: str, start: str, end: str, rank: Column
) -> DataFrame:
    """Resolve each key's overlapping intervals into consecutive, disjoint segments with the highest rank of each.

    An interval covers ``start <= day < end`` and is open-ended if ``end`` is null. The result has ``key``,
    ``from_day``, ``until_day`` (exclusive, null for the last segment) and ``winner``, the maximum ``rank``
    among the intervals covering the segment, or null if there are none.

    To avoid a self-join, each interval is split into aligned blocks of 1, 2, 4, ... days, as in a segment tree. The
    maximum rank is aggregated per block, and every start or end date is joined to the one block of each size that
    contains it. The cost is linear in the number of intervals, regardless of key skew.
    """
    intervals = intervals.filter(isnotnull(key) & isnotnull(start)).filter(
        isnull(end) | (col(end) > col(start))
    )
    levels = explode(sequence(lit(0), lit(_DAY_BITS))).alias("level")

    def to_day_number(date_col: str) -> Column:
        return datediff(date_col, expr("date '0001-01-01'"))

    blocks = (
        intervals.select(
            key,
            rank.alias("rank"),
            to_day_number(start).alias("lo"),
            coalesce(to_day_number(end), lit(1 << _DAY_BITS)).alias("hi"),
        )
        .select("*", levels)
        .withColumns(
            {
                "first_block": expr("shiftright(lo - 1, level) + 1"),
                "last_block": expr("shiftright(hi, level) - 1"),
            }
        )
        .filter("first_block <= last_block")
        # Only the first or last block can lack the sibling needed to merge into a parent block.
        .withColumn(
            "block",
            expr(
                "stack(2, if(first_block & 1 = 1, first_block, null), if(last_block & 1 = 0, last_block, null))"
            ),
        )
        .filter("block is not null")
        .groupBy(key, "level", "block")
        .agg(F.max("rank").alias("rank"))
    )
    boundary_dates = (
        intervals.select(key, explode(array(start, end)).alias("from_day"))
        .dropna()
        .distinct()
    )
    return (
        boundary_dates.select("*", to_day_number("from_day").alias("day_no"), levels)
        .withColumn("block", expr("shiftright(day_no, level)"))
        .join(blocks, [key, "level", "block"], "left")
        .groupBy(key, "from_day")
        .agg(F.max("rank").alias("winner"))
        .withColumn(
            "until_day",
            lead("from_day").over(Window.partitionBy(key).orderBy("from_day")),
        )
    )


def merge_intervals(
    intervals: DataFrame, key: str, max_gap: int, weight_col: str
) -> DataFrame:
    """Merge each key's ``first_day..last_day`` intervals that overlap or are at most ``max_gap`` days apart.

    ``weight_col`` is summed over the merged intervals. Intervals are pre-aggregated by start date, so the window
    processes at most one row per key and calendar day.
    """
    window = Window.partitionBy(key).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = (
        F.max("last_day").alias("last_day"),
        F.sum(weight_col).alias(weight_col),
    )
    return (
        intervals.groupBy(key, "first_day")
        .agg(*aggregates)
        .withColumn("_follows_gap", datediff("first_day", prev_max_end) > max_gap)
        .withColumn("_run", count_if("_follows_gap").over(window))
        .groupBy(key, "_run")
        .agg(F.min("first_day").alias("first_day"), *aggregates)
        .drop("_run")
    )
