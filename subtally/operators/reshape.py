"""Assemble long-format reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from subtally.functions.columns import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union ``dfs``, with each DataFrame's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator expression with one row per record. A record maps column names to columns or literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def unpivot_as_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value`` (cast to string), retaining the ``keep`` columns."""
    unpivoted = explode_records(
        {"column_name": name, "value": named(name).cast("string")} for name in columns
    )
    return df.select(*keep, unpivoted)


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving its name and type."""
    sums = (
        F.sum(f.name).cast(f.dataType).alias(f.name)
        for f in df.schema
        if f.name not in keys
    )
    return df.groupBy(*keys).agg(*sums)
