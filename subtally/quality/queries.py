"""Warehouse profiling and audit queries. Each takes a Spark session and a source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from subtally.layers.marts import MART_LAYER
from subtally.layers.staging import INVOICES, STAGING_LAYER
from subtally.layers.warehouse import Source, open_warehouse
from subtally.operators.reshape import union_labelled
from subtally.quality import audits, profiling

_STAGED_SOURCES = [table.source.name for table in STAGING_LAYER.values()]
_UNIQUE_KEYS = {
    table.source.name: table.unique_key
    for table in STAGING_LAYER.values()
    if table.unique_key
}


def load_and_profile_raw(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each raw table's shape, types and missing values. Raises a single error listing all invalid tables."""
    raw_tables = open_warehouse(spark, source).raw_layer()
    return union_labelled(
        {name: profiling.column_profile(df) for name, df in raw_tables.items()}
    )


def load_raw_layer(spark: SparkSession, source: Source) -> DataFrame:
    """Return row and column counts per raw table, as a cheap check that the source data is present and complete."""
    raw_tables = open_warehouse(spark, source).raw_layer()
    return union_labelled(
        {name: profiling.shape(df) for name, df in raw_tables.items()}
    )


def profile_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Return row and column counts for each staging table."""
    return union_labelled(
        {
            name: profiling.shape(df)
            for name, df in _get_staging_tables(spark, source).items()
        }
    )


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the data type and missing values of every staging column."""
    return union_labelled(
        {
            name: profiling.column_profile(df)
            for name, df in _get_staging_tables(spark, source).items()
        }
    )


def profile_nulls(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and percentage of missing values for each staging column that has any."""
    return union_labelled(
        {
            name: profiling.missing_values(df)
            for name, df in _get_staging_tables(spark, source).items()
        }
    )


def approx_column_cardinality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the cardinality of every raw column, to distinguish keys from categorical columns."""
    raw_tables = open_warehouse(spark, source).raw_layer()
    return union_labelled(
        {name: profiling.approx_cardinality(df) for name, df in raw_tables.items()}
    )


def preview_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first five rows of each raw table, unpivoted to one row per cell."""
    raw_tables = open_warehouse(spark, source).raw_layer()
    return union_labelled(
        {name: profiling.preview(df) for name, df in raw_tables.items()}
    )


def profile_date_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data type, first three values and range of each known date column in the raw tables."""
    profiles = {}
    for name, df in open_warehouse(spark, source).raw_layer(_STAGED_SOURCES).items():
        date_columns = [
            column for column in df.columns if column in profiling.KNOWN_DATE_COLUMNS
        ]
        profiles[name] = profiling.date_column_profile(df, date_columns)
    return union_labelled(profiles)


def profile_amount_types(spark: SparkSession, source: Source) -> DataFrame:
    """Count raw invoice amounts by inferred value type, including how many are negative."""
    return profiling.value_types(
        open_warehouse(spark, source).table("raw_invoices"), "amount"
    )


def count_negative_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the raw invoice rows with a negative amount."""
    invoices_df = open_warehouse(spark, source).table("raw_invoices")
    return invoices_df.agg(
        count("*").alias("n_rows"),
        profiling.count_negative("amount").alias("n_negative"),
    )


def distinct_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct subscription statuses, including null, before and after cleaning."""
    tables = open_warehouse(spark, source).tables(
        ["raw_subscriptions", "stg_subscriptions"]
    )
    return union_labelled(
        {name: df.select("status") for name, df in tables.items()}
    ).distinct()


def label_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw status or event name with its cleaned value and frequency."""
    warehouse = open_warehouse(spark, source)
    variants = {
        column: audits.label_variants(raw_df, column)
        for table in STAGING_LAYER.values()
        for column in table.labels
        if column in (raw_df := warehouse.table(table.source.name)).columns
    }
    return union_labelled(variants, "column_name")


def date_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw date value with the timestamp it is parsed to in staging."""
    warehouse = open_warehouse(spark, source)
    raw_tables = warehouse.raw_layer(_STAGED_SOURCES)
    parsed_by_column = {
        column: audits.parse_distinct_values(
            raw_tables[table.source.name], table, column, warehouse.date_formats
        )
        for table in STAGING_LAYER.values()
        for column in table.dates
        if column in raw_tables[table.source.name].columns
    }
    return union_labelled(parsed_by_column, "column_name")


def amount_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct raw invoice amount with the monetary value it is parsed to in staging."""
    return audits.parse_distinct_values(
        open_warehouse(spark, source).table("raw_invoices"), INVOICES, "amount"
    )


def staging_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the effects of cleaning and the remaining data quality issues for each staging table."""
    warehouse = open_warehouse(spark, source)
    warehouse.raw_layer(_STAGED_SOURCES)
    return audits.staging_audit(warehouse)


def coercion_failures(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date and amount strings that staging coerces to null, so they can be fixed upstream."""
    warehouse = open_warehouse(spark, source)
    return audits.coercion_failures(
        warehouse.raw_layer(_STAGED_SOURCES), warehouse.date_formats
    )


def count_duplicates_removed(spark: SparkSession, source: Source) -> DataFrame:
    """Count the user and session rows removed by deduplication in staging."""
    raw_tables = open_warehouse(spark, source).raw_layer(_UNIQUE_KEYS)
    return union_labelled(
        {
            name: audits.count_duplicate_rows(raw_tables[name], key)
            for name, key in _UNIQUE_KEYS.items()
        }
    )


def duplicate_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate user and session IDs, whether their rows conflict, and which row is retained."""
    raw_tables = open_warehouse(spark, source).raw_layer(_UNIQUE_KEYS)
    return union_labelled(
        {
            name: audits.duplicate_keys(raw_tables[name], key)
            for name, key in _UNIQUE_KEYS.items()
        }
    )


def check_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Check referential integrity between staging tables: missing keys, orphan rows and duplicate parent keys."""
    warehouse = open_warehouse(spark, source)
    warehouse.raw_layer()
    return audits.check_relationships(warehouse)


def reconcile_layers(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile row counts and paid amounts across layers. Registers all tables as SQL views for follow-up queries."""
    warehouse = open_warehouse(spark, source)
    warehouse.create_views([*warehouse.raw_layer(), *STAGING_LAYER, *MART_LAYER])
    return audits.reconcile_layers(warehouse)


def billing_period_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find unbilled and double-billed service periods."""
    return audits.billing_period_audit(open_warehouse(spark, source).current_invoices)


def _get_staging_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    warehouse = open_warehouse(spark, source)
    warehouse.raw_layer(_STAGED_SOURCES)
    return warehouse.tables(STAGING_LAYER)
