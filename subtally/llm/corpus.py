"""Normalise input tables for the corpus operators and filter out the documents they reject."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from subtally.llm.execution import settle
from subtally.operators.joins import has_at_most

_log = logging.getLogger(__name__)

_MAX_BROADCAST_IDS = 1_000_000


def deduplicate_by_id(
    rows: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop null ids and deduplicate by id, keeping all columns of the row whose text sorts first.

    Only the id column is scanned to find duplicates. Up to a million duplicate ids are broadcast so that only their
    rows are shuffled; above that threshold, all rows are shuffled.
    """
    id_counts_df = rows.groupBy(col(id_column).alias("id")).count()
    is_duplicate = isnotnull("id") & (col("count") > 1)
    n_null_ids, n_duplicate_ids = id_counts_df.agg(
        F.sum(when(isnull("id"), col("count"))), count_if(is_duplicate)
    ).first()
    if n_null_ids or n_duplicate_ids:
        _log.warning(
            "%d rows have no %s, and %d values of it repeat",
            n_null_ids or 0,
            id_column,
            n_duplicate_ids,
        )
    rows = rows.filter(isnotnull(id_column))
    if not n_duplicate_ids:
        return rows
    if n_duplicate_ids > _MAX_BROADCAST_IDS:
        return _keep_min_text_per_id(rows, id_column, text_column)
    duplicate_ids_df = broadcast(settle(id_counts_df.filter(is_duplicate).select("id")))
    unique_df, duplicates_df = (
        rows.join(duplicate_ids_df, rows[id_column] == duplicate_ids_df["id"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.union(_keep_min_text_per_id(duplicates_df, id_column, text_column))


def _keep_min_text_per_id(
    rows: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    struct_df = rows.select(struct("*").alias("row"))
    min_row = min_by("row", struct(col("row")[text_column], to_json("row")))
    return (
        struct_df.groupBy(col("row")[id_column].alias("id"))
        .agg(min_row.alias("row"))
        .select("row.*")
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Return a non-null ``doc_id`` and ``text`` for each document, deduplicated by id."""
    return deduplicate_by_id(docs_df.select("doc_id", "text")).select(
        col("doc_id").cast("long"), utf8_or_empty("text")
    )


def utf8_or_empty(name: str) -> Column:
    """Convert the column ``name`` to valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return all columns of the deduplicated documents whose ``doc_id`` is not in ``rejected_df``.

    Up to a million rejected ids are broadcast to avoid shuffling the texts; larger sets use a shuffle join.
    """
    rejected_ids_df = settle(rejected_df.select("doc_id"))
    rejected_ids_df = (
        broadcast(rejected_ids_df)
        if has_at_most(rejected_ids_df, _MAX_BROADCAST_IDS)
        else rejected_ids_df
    )
    docs_df = deduplicate_by_id(docs_df)
    return docs_df.join(
        rejected_ids_df, docs_df["doc_id"] == rejected_ids_df["doc_id"], "left_anti"
    )


def bounded_sample(rows: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``keys``, so the result is independent of partitioning."""
    unit_hash = xxhash64(lit("sample"), *keys) / 2.0**64 + 0.5
    oversample_fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.filter(unit_hash <= oversample_fraction)
        .orderBy(unit_hash, *keys)
        .limit(max_rows)
    )
