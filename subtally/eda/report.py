"""Build an exploratory data analysis (EDA) report for any set of tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, split
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from subtally.concurrency import for_each_table
from subtally.eda import distributions
from subtally.eda.relationships import compute_correlations
from subtally.functions.cleaning import TEMPORAL_TYPES
from subtally.functions.columns import named
from subtally.functions.dates import month_start
from subtally.operators.quantiles import exact_quantiles
from subtally.operators.reshape import explode_records, union_all, union_labelled
from subtally.quality import profiling
from subtally.sources.schemas import INGEST_SEQ
from subtally.sources.scratch import materialize
from subtally.sources.stores import TableStore

# Section name -> (optional key that distinguishes rows for the same source column, statistic columns).
SECTIONS = {
    "overview": ("data_type", ("n_rows", "n_nulls", "null_pct")),
    "outliers": (None, ("low_fence", "high_fence", "n_low", "n_high")),
    "numeric_summary": (
        None,
        ("n", "mean", "stddev", "min_value", "q1", "median", "q3", "max_value"),
    ),
    "categories": ("value", ("value_rank", "n_rows", "share")),
    "histograms": ("bin", ("bin_start", "bin_end", "n_rows")),
    "timelines": ("value", ("n_rows",)),
    "correlations": ("other_column", ("n", "correlation")),
}

# Separates the table name from the column name in a variable name.
_SEPARATOR = "/"


def write_report_sections(
    tables: Mapping[str, DataFrame], target: TableStore
) -> dict[str, DataFrame]:
    """Write an ``eda_<section>`` table for each applicable entry in :data:`SECTIONS` and return the written tables.

    Columns are profiled by type: non-id numerics are measures, strings and booleans are categories, and dates
    get monthly row counts. Each table is scanned several times, so materialize expensive inputs first.
    """
    sections = {
        "overview": union_labelled(
            {name: profiling.column_profile(df) for name, df in tables.items()}
        )
    }

    measures = _value_counts(tables, _is_measure, lambda column: column.cast("double"))
    if measures is not None:
        measures = materialize(measures)
        quartiles = materialize(exact_quantiles(measures, distributions.QUARTILES))
        sections["outliers"] = _split_variable_name(
            distributions.detect_outliers(measures, quartiles)
        )
        sections["numeric_summary"] = _split_variable_name(
            distributions.numeric_summary(measures, quartiles)
        )
        sections["histograms"] = _split_variable_name(
            distributions.compute_histogram(measures)
        )

    categories = _value_counts(
        tables, _is_categorical, lambda column: column.cast("string")
    )
    if categories is not None:
        sections["categories"] = _split_variable_name(
            distributions.get_top_values(categories)
        )

    monthly_counts = _value_counts(
        tables, lambda field: isinstance(field.dataType, TEMPORAL_TYPES), month_start
    )
    if monthly_counts is not None:
        sections["timelines"] = _split_variable_name(
            monthly_counts.filter("n_rows > 0")
        )

    correlations = {
        name: compute_correlations(df, columns)
        for name, df in tables.items()
        if len(columns := [field.name for field in df.schema if _is_measure(field)]) > 1
    }
    if correlations:
        renames = {"variable_a": "column_name", "variable_b": "other_column"}
        sections["correlations"] = union_labelled(correlations).withColumnsRenamed(
            renames
        )

    return for_each_table(
        target.spark,
        sections,
        lambda name: target.write(f"eda_{name}", sections[name]),
        "write",
    )


def combine_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union sections as rows of ``section``, ``table_name``, ``column_name``, ``item``, ``statistic`` and ``value``."""

    def unpivot_section(section: str) -> DataFrame:
        item_col, stat_cols = SECTIONS[section]
        return sections[section].select(
            "table_name",
            "column_name",
            (col(item_col) if item_col else lit(None)).cast("string").alias("item"),
            explode_records(
                {"statistic": name, "value": col(name).cast("double")}
                for name in stat_cols
            ),
        )

    return union_labelled(
        {section: unpivot_section(section) for section in sections}, "section"
    )


def _is_measure(field: StructField) -> bool:
    is_identifier = field.name in ("id", INGEST_SEQ) or field.name.endswith("_id")
    return isinstance(field.dataType, NumericType) and not is_identifier


def _is_categorical(field: StructField) -> bool:
    return isinstance(field.dataType, StringType | BooleanType)


def _value_counts(
    tables: Mapping[str, DataFrame],
    predicate: Callable[[StructField], bool],
    transform: Callable[[Column], Column],
) -> DataFrame | None:
    """Return value counts across all tables for columns matching ``predicate``, or None if no column matches."""
    counts = []
    for name, df in tables.items():
        columns = {
            f"{name}{_SEPARATOR}{f.name}": transform(named(f.name))
            for f in df.schema
            if predicate(f)
        }
        if columns:
            variables = df.select(
                *(value.alias(variable) for variable, value in columns.items())
            )
            counts.append(distributions.value_counts(variables, list(columns)))
    return union_all(counts) if counts else None


def _split_variable_name(section: DataFrame) -> DataFrame:
    parts = split("variable", _SEPARATOR, 2)
    return section.select(
        parts[0].alias("table_name"), parts[1].alias("column_name"), "*"
    ).drop("variable")
