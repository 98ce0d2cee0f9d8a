"""Deduplicate by key, keeping one complete row for each."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``. Null keys form one group.

    Unlike ``dropDuplicates``, this defines which row is kept. Spark plans the rank filter as a window group limit on
    both sides of the shuffle, so each map task emits one row per key however many duplicates it read.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
