"""Join helpers that avoid row explosion and handle skewed keys."""

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    lit,
    log2,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from subtally.operators.sequences import chunk_rows

# For salting, rows are counted in _KEY_BUCKETS hash buckets. A bucket is hot at _SKEW_FACTOR times the target size.
_KEY_BUCKETS = 1 << 16
_SKEW_FACTOR = 8

# Above this many shuffle partitions, Spark reports only average block sizes by default.
_MAX_EXACTLY_SIZED_PARTITIONS = 2000

_MAX_BROADCAST_KEYS = 2_000_000


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    *keys: str,
    how: str = "left",
    condition: Column | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``facts``, in which any key may be hot, to a ``dimension`` with a bounded number of rows per key.

    By default Spark broadcasts the dimension only while it is under the broadcast threshold. Above that, adaptive
    query execution (AQE) splits skewed partitions of the facts, but only for a join that reads directly from two
    shuffles and whose partitioning nothing downstream relies on. Deduplicating the dimension by the join key just
    before, or grouping by it afterwards, would silently disable that optimization. Also joining on whether the key
    is null does not change the result, but gives the join its own partitioning.

    If AQE cannot handle skew in this session, hot keys are salted instead, which costs an extra pass over the facts.

    The threshold is compared with compressed file sizes, so a dimension can be under it and still take hundreds of
    megabytes to broadcast. With ``may_broadcast=False``, each task holds only its own partition of the dimension.
    """
    if not _aqe_handles_skew(facts.sparkSession):
        facts, dimension = _salt_skewed_keys(facts, dimension, keys[0])
        keys = (*keys, "_salt")
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = expr(
        " and ".join(
            f"{a} = {b} and isnull({a}) = isnull({b})" for a, b in key_aliases.items()
        )
    )
    if condition is not None:
        join_condition &= condition
    if not may_broadcast:
        dimension = dimension.hint("shuffle_hash")
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_condition, how
    ).drop("_salt", *key_aliases.values())


def _aqe_handles_skew(spark: SparkSession) -> bool:
    get_conf = spark.conf.get
    aqe_flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    is_enabled = all(get_conf(flag).lower() == "true" for flag in aqe_flags)
    has_accurate_sizes = (
        int(get_conf("spark.sql.shuffle.partitions")) <= _MAX_EXACTLY_SIZED_PARTITIONS
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return is_enabled and has_accurate_sizes


def _salt_skewed_keys(
    facts: DataFrame, dimension: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides. For hot keys, salt facts by partition ID and replicate dimension rows per salt.

    A hot bucket gets salts in proportion to its row count. Every hot key is therefore split however many there are,
    the salt table has at most one row per bucket, and the dimension grows to at most about twice its size.
    """
    spark = facts.sparkSession
    bucket = pmod(
        xxhash64(col(key).try_cast(facts.schema[key].dataType)), lit(_KEY_BUCKETS)
    )
    buckets, n_rows = (
        column.to_numpy() for column in facts.groupBy(bucket).count().toArrow().columns
    )
    salt_counts = n_rows // max(
        chunk_rows(spark) // _SKEW_FACTOR, n_rows.sum() // _KEY_BUCKETS, 1
    )
    hot_buckets = pa.table({"_hot_bucket": buckets, "_n_salts": salt_counts}).filter(
        salt_counts >= _SKEW_FACTOR
    )
    if not len(hot_buckets):
        return facts.withColumn("_salt", lit(0)), dimension.withColumn("_salt", lit(0))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(spark.createDataFrame(hot_buckets)),
            bucket == col("_hot_bucket"),
            "left",
        )
        return joined.withColumn("_salt", salt).drop(*hot_buckets.column_names)

    n_salts = coalesce("_n_salts", lit(1))
    fact_salt = spark_partition_id() % n_salts
    dimension_salt = explode(sequence(lit(0), n_salts - 1))
    return with_salt(facts, fact_salt), with_salt(dimension, dimension_salt)


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Semi-join a large ``table`` to a small ``batch`` on ``key``.

    For integer keys, range predicates covering the batch are pushed down so the scan skips other Parquet pages. Ranges
    narrow towards the highest ID, where new IDs cluster. Up to two million keys are broadcast; more are shuffled.
    """
    keys = batch.select(key).filter(isnotnull(key))
    n_keys, max_key = keys.agg(count("*"), F.max(key)).first()
    if n_keys and isinstance(keys.schema[key].dataType, IntegralType):
        distance_bucket = floor(log2(max_key - col(key).cast("double") + 1) / 2)
        key_ranges = keys.groupBy(distance_bucket).agg(F.min(key), F.max(key)).collect()
        table = table.filter(
            reduce(or_, (col(key).between(low, high) for _, low, high in key_ranges))
        )
    if n_keys <= _MAX_BROADCAST_KEYS:
        return table.join(broadcast(keys.toDF("_key")), col(key) == col("_key"), "semi")
    return lookup(table, keys.distinct(), key, how="semi")


def with_totals(df: DataFrame, source: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global ``aggregates`` of ``source`` to ``df`` as extra columns.

    The totals come from a scalar subquery, so ``df`` is neither joined nor moved to a single partition.
    """
    totals = source.agg(
        struct(*(value.alias(name) for name, value in aggregates.items()))
    ).scalar()
    return df.withColumn("_totals", totals).select("*", "_totals.*").drop("_totals")


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """Return whether ``df`` has at most ``max_rows`` rows. Triggers a job that stops once the limit is exceeded."""
    return len(df.select().take(max_rows + 1)) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Collect an expensive ``df`` once and broadcast it if it has at most ``max_rows`` rows; else return it as is."""
    collected = df.limit(max_rows + 1).toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(collected, df.schema))
        if len(collected) <= max_rows
        else df
    )
