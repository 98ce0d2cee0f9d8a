"""Audits of cleaning results, remaining data quality issues, and consistency across layers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    least,
    lit,
    when,
)

from subtally.functions.cleaning import MISSING_LABEL, coerce_numeric, normalize_label
from subtally.functions.columns import with_pushdown_barrier, named
from subtally.functions.numbers import (
    MONEY_TOTAL_TYPE,
    sum_money,
    safe_divide,
    sum_or_zero,
)
from subtally.layers.staging import STAGING_LAYER, StagedTable
from subtally.layers.warehouse import Warehouse
from subtally.operators.reshape import explode_records, union_all, union_labelled
from subtally.operators.sequences import ChunkedWindow, preceding_max
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT


class ForeignKey(NamedTuple):
    """A foreign key. The key column has the same name in both tables."""

    child_table: str
    key_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("stg_sessions", "user_id", "stg_users"),
    ForeignKey("stg_subscriptions", "user_id", "stg_users"),
    ForeignKey("stg_events", "user_id", "stg_users"),
    ForeignKey("stg_subscriptions", "plan_id", "raw_plans"),
    ForeignKey("stg_invoices", "subscription_id", "stg_subscriptions"),
)

# Row-level predicates for the data quality issues that may remain in each staging table.
STAGING_CHECKS = {
    "stg_users": {"null_region": "region is null"},
    "stg_sessions": {
        "null_utm_source": "utm_source is null",
        "null_utm_medium": "utm_medium is null",
    },
    "stg_subscriptions": {
        "null_status": "status is null",
        "unknown_status": f"status = '{MISSING_LABEL}'",
    },
    "stg_invoices": {"negative_amount": "amount < 0", "null_amount": "amount is null"},
    "stg_events": {"null_user_id": "user_id is null"},
}

# The target mart for each entity.
_MART_BY_ENTITY = {
    "users": "dim_users",
    "sessions": "fact_sessions",
    "subscriptions": "fact_subscriptions",
    "invoices": "fact_invoices",
    "events": "fact_user_activity",
}


def staging_audit(warehouse: Warehouse) -> DataFrame:
    """Return a count ``n`` per staging table and check: total rows, removed duplicates and remaining quality issues."""

    def audit_table(table: StagedTable) -> DataFrame:
        n_rows = count("*")
        checks = {"rows": n_rows}
        checks |= {
            name: count_if(expr(condition))
            for name, condition in STAGING_CHECKS[table.name].items()
        }
        results_df = warehouse.table(table.name).agg(
            explode_records({"check_name": k, "n": n} for k, n in checks.items())
        )
        if table.unique_key is None:
            return results_df
        duplicate_count_df = count_duplicate_rows(
            warehouse.table(table.source.name), table.unique_key
        )
        return results_df.unionByName(
            duplicate_count_df.selectExpr(
                "'duplicates_removed' as check_name", "n_removed as n"
            )
        )

    return union_labelled(
        {name: audit_table(table) for name, table in STAGING_LAYER.items()}
    )


def count_duplicate_rows(raw_df: DataFrame, key: str) -> DataFrame:
    """Return one row with ``n_removed``, the rows dropped by deduplicating on ``key``. Null keys form one group."""
    return (
        raw_df.groupBy(key)
        .count()
        .agg(sum_or_zero(col("count") - 1).alias("n_removed"))
    )


def duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicated ``key`` with its removed row count, distinct version count and retained ``ingest_seq``."""
    data_columns = [
        named(name) for name in raw_df.columns if name not in (INGEST_SEQ, LOADED_AT)
    ]
    return (
        raw_df.groupBy(*data_columns)
        .agg(count("*").alias("_n_rows"), F.min(INGEST_SEQ).alias(INGEST_SEQ))
        .groupBy(col(key).alias("key_value"))
        .agg(
            (F.sum("_n_rows") - 1).alias("n_removed"),
            count("*").alias("n_versions"),
            F.min(INGEST_SEQ).alias("kept_seq"),
        )
        .filter("n_removed > 0")
    )


def parse_distinct_values(
    raw_df: DataFrame, table: StagedTable, column: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct ``raw_value`` of a date or amount column, with its row count and parsed staging value.

    Values are aggregated first, so each distinct value is parsed only once.
    """
    counts_df = raw_df.groupBy(column).agg(count("*").alias("n_rows"))
    parsed = with_pushdown_barrier(table.coercions(counts_df, date_formats)[column])
    return counts_df.select(
        col(column).cast("string").alias("raw_value"),
        parsed.alias("clean_value"),
        "n_rows",
    )


def coercion_failures(
    raw_layer: Mapping[str, DataFrame], date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct date and amount strings that staging coerces to null.

    ``share`` is the fraction of the column's non-null values that each string accounts for.
    """
    distinct_values_df = union_all(
        parse_distinct_values(raw_df, table, column, date_formats)
        .withColumns({"table_name": lit(table.source.name), "column_name": lit(column)})
        .withColumn("has_failed", isnull("clean_value"))
        .drop("clean_value")
        for table in STAGING_LAYER.values()
        for column in table.dates + table.amounts
        if column in (raw_df := raw_layer[table.source.name]).columns
    ).filter("raw_value is not null")
    group_keys = ["table_name", "column_name"]
    column_totals_df = distinct_values_df.groupBy(*group_keys).agg(
        F.sum("n_rows").alias("n_values")
    )
    return (
        distinct_values_df.filter("has_failed")
        .join(broadcast(column_totals_df), group_keys)
        .select(
            *group_keys,
            "raw_value",
            "n_rows",
            safe_divide("n_rows", "n_values").alias("share"),
        )
    )


def label_variants(raw_df: DataFrame, column: str) -> DataFrame:
    """Return each distinct raw label in ``column`` with its normalized value, and the row counts of both."""
    return (
        raw_df.groupBy(col(column).alias("raw_value"))
        .agg(count("*").alias("n_rows"))
        .select(
            "raw_value",
            normalize_label(col("raw_value")).alias("clean_value"),
            "n_rows",
        )
        .withColumn(
            "n_clean_rows", F.sum("n_rows").over(Window.partitionBy("clean_value"))
        )
    )


def check_relationships(
    warehouse: Warehouse, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Check referential integrity: count child rows, null keys, orphans and duplicate parent keys per foreign key.

    Both sides are unioned and counted per key in one aggregation instead of being joined, so neither skewed keys nor
    duplicate parent keys add any cost.
    """

    def check_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        key = col(foreign_key.key_column)
        child_df = warehouse.table(foreign_key.child_table).select(
            key, lit(True).alias("is_child")
        )
        parent_df = warehouse.table(foreign_key.parent_table).select(
            key, lit(False).alias("is_child")
        )
        n_children = col("n_children")
        n_parents = col("n_parents")
        return (
            child_df.unionByName(parent_df)
            .groupBy(key)
            .agg(
                count_if("is_child").alias("n_children"),
                count_if(~col("is_child")).alias("n_parents"),
            )
            .agg(
                *(
                    lit(value).alias(name)
                    for name, value in foreign_key._asdict().items()
                ),
                sum_or_zero(n_children).alias("n_child"),
                sum_or_zero(when(key.isNull(), n_children)).alias("n_null_keys"),
                sum_or_zero(when(key.isNotNull() & (n_parents == 0), n_children)).alias(
                    "n_orphans"
                ),
                count_if(key.isNotNull() & (n_parents > 1)).alias(
                    "n_repeated_parent_keys"
                ),
            )
        )

    return union_all(map(check_foreign_key, foreign_keys))


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Compare row counts and paid revenue across the raw, staging and mart layers, with the raw-to-mart difference."""
    n_rows, is_paid = count("*"), col("is_paid")
    measures = {}
    for entity, mart in _MART_BY_ENTITY.items():
        measures["raw", f"raw_{entity}"] = {entity: n_rows}
        measures["staging", f"stg_{entity}"] = {entity: n_rows}
        measures["mart", mart] = {
            entity: F.sum("n_events") if entity == "events" else n_rows
        }
    measures["raw", "raw_invoices"]["revenue"] = F.sum(
        when(is_paid, coerce_numeric(col("amount")))
    )
    measures["staging", "stg_invoices"]["revenue"] = F.sum(when(is_paid, col("amount")))
    measures["mart", "fact_invoices"]["revenue"] = F.sum("revenue")

    measures_df = union_all(
        warehouse.table(table).agg(
            explode_records(
                {"measure": name, "layer": layer, "value": agg.cast(MONEY_TOTAL_TYPE)}
                for name, agg in aggs.items()
            )
        )
        for (layer, table), aggs in measures.items()
    )
    layer_totals = (
        sum_money(when(col("layer") == layer, col("value"))).alias(f"{layer}_value")
        for layer in ("raw", "staging", "mart")
    )
    difference = (col("raw_value") - col("mart_value")).cast(MONEY_TOTAL_TYPE)
    return (
        measures_df.groupBy("measure")
        .agg(*layer_totals)
        .withColumn("difference", difference)
    )


def billing_period_audit(invoices: DataFrame) -> DataFrame:
    """Return current invoices that have a ``gap`` or ``overlap`` with their subscription's earlier billing periods.

    Refunds and invoices without a valid period are excluded because they do not bill for service.
    """
    periods_df = invoices.filter(
        "subscription_id is not null and period_end > period_start and (amount is null or amount >= 0)"
    ).select("invoice_id", "subscription_id", "period_start", "period_end")
    subscription_window = ChunkedWindow(
        periods_df, "subscription_id", ["period_start", "invoice_id"]
    )
    is_gap = col("period_start") > col("covered_until")
    return (
        subscription_window.scan(periods_df, covered_until=preceding_max("period_end"))
        .filter("period_start != covered_until")
        .select(
            "invoice_id",
            "subscription_id",
            "period_start",
            "covered_until",
            when(is_gap, "gap").otherwise("overlap").alias("finding"),
            F.abs(datediff(least("covered_until", "period_end"), "period_start")).alias(
                "n_days"
            ),
        )
    )
