"""Subscription history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct

from subtally.functions.dates import as_date
from subtally.layers.marts import with_end_date
from subtally.operators.sequences import ChunkedWindow, preceding_sum, lead, lag
from subtally.sources.schemas import INGEST_SEQ, LOADED_AT


def build_subscription_history(stg_subscriptions: DataFrame) -> DataFrame:
    """Build one row per subscription version, valid over a range of ``ingest_seq``.

    A new version starts whenever the plan, status or end date differs from the previously exported record.
    Consecutive duplicates do not create a version, but reverting to an earlier state does.
    """
    states = (
        with_end_date(stg_subscriptions)
        .filter("subscription_id is not null")
        .select(
            "subscription_id",
            INGEST_SEQ,
            LOADED_AT,
            struct("plan_id", "status", as_date("end_date")).alias("state"),
        )
    )
    window = ChunkedWindow(states, "subscription_id", [INGEST_SEQ])
    changes = window.scan(states, state_before=lag("state")).filter(
        "not (state <=> state_before)"
    )
    return window.scan(
        changes, n_earlier=preceding_sum(lit(1)), valid_to_seq=lead(INGEST_SEQ)
    ).select(
        "subscription_id",
        (col("n_earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        col(INGEST_SEQ).alias("valid_from_seq"),
        "valid_to_seq",
        LOADED_AT,
        isnull("valid_to_seq").alias("is_current"),
    )
