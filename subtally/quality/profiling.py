"""Generic table profiling. Each profile scans all columns in one pass; exact distinct counts need extra passes."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    least,
    lit,
    row_number,
    spark_partition_id,
    to_date,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from subtally.functions.cleaning import coerce_numeric, coerce_timestamp, value_type
from subtally.functions.columns import named, nan_to_null
from subtally.functions.numbers import sum_money, sum_or_zero
from subtally.operators.reshape import explode_records, unpivot_as_text, union_all
from subtally.sources.schemas import LOADED_AT, export_order

# Columns treated as dates in any table that contains them.
KNOWN_DATE_COLUMNS = (
    "signup_date",
    "session_date",
    "start_date",
    "period_start",
    "period_end",
    "invoice_date",
    "event_date",
)

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14

# Target number of column values per task when computing exact distinct counts.
VALUES_PER_TASK = 1_000_000


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_cols``."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_cols"))


def column_profile(
    df: DataFrame, count_distinct: bool = False, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Return one row per column with its position, data type, missing-value statistics and the table's shape.

    Null and NaN count as missing; empty or invalid strings do not. ``count_distinct`` adds an exact ``n_distinct``,
    at the cost of shuffling every distinct value; see :func:`approx_cardinality`. Columns whose estimated cardinality
    exceeds ``values_per_task`` are counted eagerly, each in a separate pass. This does not affect the result.
    """
    n_rows = count("*")
    estimates = (
        {row.column_name: row for row in approx_cardinality(df).collect()}
        if count_distinct
        else {}
    )

    def build_distinct_count(field: StructField) -> Column:
        estimate = estimates[field.name]
        column = nan_to_null(field)
        if estimate.n_distinct is None or estimate.n_distinct <= values_per_task:
            return F.count_distinct(column)
        return lit(
            _distinct_values(
                df, column, math.ceil(estimate.n_values / values_per_task)
            ).count()
        ).cast("long")

    def build_metrics(position: int, field: StructField) -> dict[str, object]:
        metrics = {
            "column_no": position,
            "data_type": field.dataType.simpleString(),
            "n_rows": n_rows,
            "n_cols": len(df.columns),
            "n_nulls": n_rows - count(nan_to_null(field)),
        }
        if count_distinct:
            metrics["n_distinct"] = build_distinct_count(field)
        return metrics

    profile_df = _aggregate_per_column(
        df,
        {
            field.name: build_metrics(n, field)
            for n, field in enumerate(df.schema, start=1)
        },
    )
    null_pct = try_divide(col("n_nulls").cast("decimal(20,0)") * 100, "n_rows")
    return profile_df.withColumn("null_pct", null_pct.cast("decimal(4,1)"))


def _distinct_values(df: DataFrame, column: Column, n_partitions: int) -> DataFrame:
    """Return the distinct non-null values of ``column``, distributed evenly over ``n_partitions``.

    Values are shuffled before aggregation, since a plain ``distinct`` first buffers all distinct values of an
    input split in one task. The first shuffle is salted with the input partition ID to avoid skew on frequent values.
    """
    values_df = df.select(
        column.alias("value"), spark_partition_id().alias("split")
    ).filter("value is not null")
    per_split_df = values_df.repartition(n_partitions, "value", "split").distinct()
    return per_split_df.select("value").repartition(n_partitions, "value").distinct()


def missing_values(df: DataFrame) -> DataFrame:
    """Return the count and percentage of missing values for each column that has any."""
    return (
        column_profile(df)
        .filter("n_nulls > 0")
        .select("column_name", "n_nulls", "null_pct")
    )


def approx_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count, without shuffling input rows."""

    def build_metrics(column: Column) -> dict[str, Column]:
        # Hash first so the sketch accepts any data type and counts empty strings, which it would otherwise skip.
        sketch = hll_sketch_agg(
            when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS
        )
        return {
            "n_values": count(column),
            "n_distinct": least(hll_sketch_estimate(sketch), count(column)),
        }

    return _aggregate_per_column(
        df, {field.name: build_metrics(nan_to_null(field)) for field in df.schema}
    )


def value_types(df: DataFrame, column_name: str) -> DataFrame:
    """Count rows and negative values by inferred value type, for a column expected to be numeric."""
    return df.groupBy(value_type(named(column_name)).alias("value_type")).agg(
        count("*").alias("n_rows"), count_negative(column_name).alias("n_negative")
    )


def count_negative(column_name: str) -> Column:
    """Return an aggregate that counts the column's negative values after coercion to monetary amounts."""
    return count_if(coerce_numeric(named(column_name)) < 0)


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows in export order, numbered by ``row_no``. Each task keeps only its top ``n``."""
    sort_columns = export_order(df)
    return (
        df.orderBy(*sort_columns)
        .limit(n)
        .withColumn("row_no", row_number().over(Window.orderBy(*sort_columns)))
    )


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Unpivot the first ``n`` rows to strings, excluding the load timestamp, so that previews can be unioned."""
    return unpivot_as_text(
        first_rows(df, n),
        [name for name in df.columns if name != LOADED_AT],
        keep=["row_no"],
    )


def date_column_profile(
    df: DataFrame, columns: Sequence[str], n_samples: int = 3
) -> DataFrame:
    """Return the data type, first raw values, and count and range of valid dates for each of ``columns``."""
    data_types = {name: df.schema[name].dataType for name in columns}
    dates_df = df.select(
        *(
            to_date(coerce_timestamp(named(name), data_types[name])).alias(name)
            for name in columns
        )
    )
    ranges_df = _aggregate_per_column(
        dates_df,
        {
            name: {
                "data_type": data_types[name].simpleString(),
                "n_valid": count(named(name)),
                "min_date": F.min(named(name)),
                "max_date": F.max(named(name)),
            }
            for name in columns
        },
    )
    sample_exprs = {
        f"sample_{i}": when(col("row_no") == i, col("value"))
        for i in range(1, n_samples + 1)
    }
    samples_df = unpivot_as_text(
        first_rows(df, n_samples), columns, keep=["row_no"]
    ).withColumns(sample_exprs)
    metric_names = ["data_type", *sample_exprs, "n_valid", "min_date", "max_date"]
    return (
        union_all([ranges_df, samples_df])
        .groupBy("column_name")
        .agg(*(F.max(name).alias(name) for name in metric_names))
    )


def _aggregate_per_column(
    df: DataFrame, column_metrics: Mapping[str, Mapping[str, object]]
) -> DataFrame:
    """Return one row of aggregates and constants per column name, computed in a single aggregation."""
    return df.agg(
        explode_records(
            {"column_name": name, **metrics} for name, metrics in column_metrics.items()
        )
    )


def summarise_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row, null and exact distinct counts, and monetary total, even for an empty table."""
    column_metadata = explode_records(
        {"column_name": name, "column_no": position, "data_type": data_type}
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    value_counts_df = (
        unpivot_as_text(df, df.columns)
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"))
    )
    is_money = col("column_name").isin("amount", "monthly_price")
    subtotal = when(is_money, coerce_numeric(col("value")) * col("n"))
    return (
        union_all([df.sparkSession.range(1).select(column_metadata), value_counts_df])
        .groupBy("column_name")
        .agg(
            F.max("column_no").alias("column_no"),
            F.max("data_type").alias("data_type"),
            sum_or_zero("n").alias("n_rows"),
            sum_or_zero(when(isnull("value"), col("n"))).alias("n_nulls"),
            count("value").alias("n_distinct"),
            when(is_money, sum_money(subtotal)).alias("total"),
        )
    )
