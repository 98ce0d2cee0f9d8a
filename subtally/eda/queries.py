"""Exploratory queries on the warehouse. Each takes a Spark session and a source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from subtally.concurrency import for_each_table
from subtally.eda import anomalies, distributions, report
from subtally.eda.distributions import value_counts
from subtally.eda.relationships import compute_correlations
from subtally.layers.staging import STAGING_LAYER
from subtally.layers.warehouse import Source, open_warehouse
from subtally.operators.reshape import union_all
from subtally.sources.scratch import materialize, store_or_scratch
from subtally.sources.stores import TableStore

USER_MEASURES = ("n_sessions", "n_events", "active_days", "revenue", "days_to_pay")
CATEGORICAL_COLUMNS = {
    "stg_users": ["region"],
    "stg_sessions": ["utm_source", "utm_medium", "utm_campaign"],
    "stg_subscriptions": ["status"],
    "stg_events": ["event_name"],
}
PERCENTILES = (1, 25, 50, 75, 95, 99)


def eda_report(
    spark: SparkSession, source: Source, target: TableStore | None = None
) -> DataFrame:
    """Build the full EDA report for the staging tables, plans and user summary, and write it to ``target``."""
    warehouse = open_warehouse(spark, source)
    warehouse.raw_layer()
    unpublished = STAGING_LAYER.keys() - warehouse.stored.keys()
    staged = for_each_table(
        spark, unpublished, lambda name: materialize(warehouse.table(name)), "stage"
    )
    warehouse = warehouse.using(staged)
    tables = warehouse.tables([*STAGING_LAYER, "dim_plans"]) | {
        "user_summary": materialize(warehouse.user_summary)
    }
    return report.combine_sections(
        report.write_report_sections(tables, store_or_scratch(spark, target))
    )


def eda_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Count outliers in invoice amounts and events per user using the IQR rule."""
    warehouse = open_warehouse(spark, source)
    events = warehouse.stg_events.filter("user_id is not null")
    activity = events.groupBy("user_id").agg(count("*").alias("events_per_user"))
    counts = union_all(
        [
            value_counts(warehouse.stg_invoices, ["amount"]),
            value_counts(activity, ["events_per_user"]),
        ]
    )
    return distributions.detect_outliers(materialize(counts))


def eda_numeric_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute summary statistics for the per-user session, activity and payment measures."""
    counts = value_counts(open_warehouse(spark, source).user_summary, USER_MEASURES)
    return distributions.numeric_summary(materialize(counts))


def eda_category_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten most frequent values of each categorical column in the staging layer."""
    counts = union_all(
        value_counts(df, columns)
        for name, df in open_warehouse(spark, source)
        .tables(CATEGORICAL_COLUMNS)
        .items()
        if (
            columns := [
                column for column in CATEGORICAL_COLUMNS[name] if column in df.columns
            ]
        )
    )
    return distributions.get_top_values(counts).withColumnRenamed(
        "variable", "column_name"
    )


def eda_histogram(spark: SparkSession, source: Source) -> DataFrame:
    """Compute histograms of invoice amounts and of days from signup to each session."""
    warehouse = open_warehouse(spark, source)
    counts = union_all(
        [
            value_counts(warehouse.stg_invoices, ["amount"]),
            value_counts(warehouse.fact_sessions, ["days_since_signup"]),
        ]
    )
    bin_edges = {
        name: col(name).cast("decimal(20,4)") for name in ("bin_start", "bin_end")
    }
    return distributions.compute_histogram(materialize(counts)).withColumns(bin_edges)


def eda_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations between users' sessions, activity, revenue and time to first payment."""
    return compute_correlations(
        open_warehouse(spark, source).user_summary, USER_MEASURES
    )


def daily_volume_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Flag days whose event volume is far from the baseline for that weekday."""
    warehouse = open_warehouse(spark, source)
    return anomalies.detect_daily_volume_anomalies(
        warehouse.stg_events, warehouse.dim_date
    )


def approx_numeric_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of invoice amounts and of event ingestion delay in hours."""
    warehouse = open_warehouse(spark, source)
    delay_seconds = (
        (col("loaded_at") - col("event_date")).cast("decimal(18,6)").cast("double")
    )
    delays = warehouse.stg_events.select((delay_seconds / 3600).alias("delay_hours"))
    amount_quantiles = distributions.approx_quantiles(
        warehouse.stg_invoices, "amount", PERCENTILES
    )
    return amount_quantiles.unionByName(
        distributions.approx_quantiles(delays, "delay_hours", PERCENTILES)
    )


def approx_heavy_users(spark: SparkSession, source: Source) -> DataFrame:
    """Find users who generate a disproportionate share of each month's events."""
    return anomalies.find_heavy_users(open_warehouse(spark, source).dated_events)
