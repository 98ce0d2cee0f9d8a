"""Test the generic operators against brute-force results and check how they handle data skew."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    sha2,
    spark_partition_id,
    when,
)

from subtally.operators.dedup import keep_first
from subtally.operators.intervals import merge_intervals, resolve_overlapping_intervals
from subtally.operators.joins import broadcast_if_small, lookup
from subtally.operators.quantiles import exact_quantiles
from subtally.operators.sequences import (
    CHUNK_ROWS_SETTING,
    ChunkedWindow,
    preceding_max,
    preceding_sum,
    lead,
    lag,
)
from tests.support import (
    NO_BROADCAST_CONF,
    SKEW_JOIN_CONF,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    settings,
)


def create_skewed_df(spark, n_rows):
    """Create a DataFrame of ``id`` and ``key`` where a third of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id div 4) as key"
    )


def test_keep_first_keeps_whole_rows_and_treats_null_as_a_key(spark):
    rows = [(1, 2, "later"), (1, 1, None), (None, 4, "later"), (None, 3, "first")]
    deduplicated = keep_first(
        create_df(spark, "key int, seq int, note string", rows), ["key"], ["seq"]
    )
    assert_rows_equal(deduplicated, [(1, 1, None), (None, 3, "first")])


def test_keep_first_drops_duplicates_before_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        keep_first(create_skewed_df(spark, 100), ["key"], ["id"])
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_lookup_enables_aqe_skew_join_where_plain_join_does_not(spark):
    facts = create_skewed_df(spark, 60_000).withColumn(
        "payload", sha2(col("id").cast("string"), 256)
    )
    dimension = keep_first(
        spark.range(20_000).selectExpr("id div 2 as key", "id as seq"), ["key"], ["seq"]
    )
    with settings(spark, SKEW_JOIN_CONF):
        join_result, lookup_result = (
            joined.groupBy("key").agg(F.max("payload"), F.sum("seq"))
            for joined in (
                facts.join(dimension, "key", "left"),
                lookup(facts, dimension, "key"),
            )
        )
        assert_rows_equal(lookup_result, join_result.collect())
    assert "skew=true" in get_physical_plan(lookup_result)
    assert "skew=true" not in get_physical_plan(join_result)


@pytest.mark.parametrize("hot_key", ["0", "null"])
def test_lookup_salts_hot_key_without_aqe(spark, hot_key):
    facts = create_skewed_df(spark, 90_000).withColumn(
        "key", expr(f"int(if(key = 0, {hot_key}, key))")
    )
    dimension = spark.range(20_000).selectExpr("id as key", "id + 1 as seq")
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        salted = lookup(facts, dimension, "key")
        partition_counts = salted.groupBy(spark_partition_id()).count().collect()
        assert_rows_equal(
            salted,
            facts.join(dimension, "key", "left").select(*salted.columns).collect(),
        )
    assert max(n_rows for _, n_rows in partition_counts) < 90_000 / 4


@pytest.mark.parametrize("key_type", ["int", "double"])
def test_lookup_salts_any_number_of_hot_keys(spark, key_type):
    facts = spark.range(120_000, numPartitions=8).selectExpr(
        f"cast(id % 1500 as {key_type}) as key"
    )
    dimension = spark.range(3000).selectExpr("id as key", "id + 1 as seq")
    with settings(
        spark,
        NO_BROADCAST_CONF
        | {"spark.sql.adaptive.enabled": "false", CHUNK_ROWS_SETTING: "40"},
    ):
        joined = lookup(facts, dimension, "key").withColumn(
            "task", spark_partition_id()
        )
        key_stats = joined.groupBy("key", "seq").agg(
            count("*"), count_distinct("task") > 1
        )
        assert_rows_equal(key_stats, [(key, key + 1, 80, True) for key in range(1500)])


def test_lookup_handles_unskewed_and_empty_facts_without_aqe(spark):
    dimension = create_df(spark, "id long, name string", [(1, "one")])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows_equal(
            lookup(spark.range(2), dimension, "id"), [(0, None), (1, "one")]
        )
        assert_rows_equal(lookup(spark.range(0), dimension, "id"), [])


@pytest.mark.parametrize("key_type", ["long", "int", "double", "decimal(20,0)"])
def test_lookup_matches_equal_keys_of_different_types_but_never_nulls(spark, key_type):
    facts = create_df(spark, "key long", [(1,), (2,), (None,)]).selectExpr(
        f"cast(key as {key_type}) as key"
    )
    dimension = create_df(
        spark, "key long, name string", [(1, "one"), (None, "nobody")]
    )
    assert_rows_equal(
        lookup(facts, dimension, "key"), [(1, "one"), (2, None), (None, None)]
    )


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_threshold_and_keeps_all_rows(
    spark, max_rows, is_broadcast
):
    with settings(spark, NO_BROADCAST_CONF):
        joined = spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )
        assert len(joined.collect()) == 10
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


@pytest.mark.parametrize("chunk_rows", ["8", "40", "100000"])
def test_chunked_window_matches_brute_force_for_any_chunk_size(spark, chunk_rows):
    rng = random.Random(3)
    rows = sorted(
        (
            rng.choice([1, 1, 2, rng.randint(3, 150)]),
            rng.randint(0, 3),
            seq,
            rng.randint(-50, 50),
        )
        for seq in range(900)
    )
    expected = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [row[-1] for row in group]
        for i, row in enumerate(group):
            preceding, following = values[:i], values[i + 1 :]
            lag_and_lead = (preceding or [None])[-1], (following or [None])[0]
            expected.append(
                (*row, *lag_and_lead, max(preceding, default=None), sum(preceding))
            )

    df = create_df(
        spark, "key int, day int, seq long, value int", rng.sample(rows, len(rows))
    )
    with settings(spark, {CHUNK_ROWS_SETTING: chunk_rows}):
        actual = ChunkedWindow(df, "key", ["day", "seq"]).scan(
            df,
            before=lag("value"),
            after=lead("value"),
            top=preceding_max("value"),
            so_far=preceding_sum("value"),
        )
    assert_rows_equal(actual, expected)


def test_chunked_window_splits_only_hot_key_into_balanced_chunks(spark):
    df = create_skewed_df(spark, 300_000)
    with settings(spark, {CHUNK_ROWS_SETTING: "2000"}):
        chunks = (
            ChunkedWindow(df, "key", ["id"])
            .assign_chunks(df)
            .groupBy("key", "_chunk")
            .count()
        )
    max_chunk_rows, max_split_key = chunks.agg(
        F.max("count"), F.max(when(col("_chunk") > 0, col("key")))
    ).first()
    assert max_chunk_rows < 3 * 2000
    assert max_split_key == 0


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(5)
    counts = [
        ("wide", value / 7, rng.randint(1, 9))
        for value in rng.sample(range(-999, 999), 400)
    ]
    counts += [
        ("single", 4.0, 1),
        ("lumpy", 0.0, 1000),
        ("lumpy", 5.0, 300),
        ("lumpy", None, 9),
        ("void", None, 2),
    ]
    probabilities = {
        "least": Decimal(0),
        "low": Decimal("0.01"),
        "mid": Decimal("0.5"),
        "most": Decimal(1),
    }
    expected = []
    for name in ("wide", "single", "lumpy"):
        values = [
            value
            for variable, value, n in counts
            if variable == name and value is not None
            for _ in range(n)
        ]
        expected.append(
            (
                name,
                *map(
                    float,
                    np.quantile(values, [float(p) for p in probabilities.values()]),
                ),
            )
        )
    df = create_df(spark, "variable string, value double, n_rows long", counts)
    with settings(spark, {CHUNK_ROWS_SETTING: "30"}):
        assert_rows_equal(exact_quantiles(df, probabilities), expected)


def test_resolve_overlapping_intervals_selects_highest_rank_per_day(spark):
    rng = random.Random(9)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(200)]
    intervals = [
        (
            rng.choice([1, rng.randint(2, 20)]),
            start,
            start + timedelta(days=rng.randint(-2, 40)),
            rank,
        )
        for rank, start in enumerate(rng.choices(days[5:150], k=120))
    ]
    intervals += [
        (3, days[50], None, -1),
        (4, date.min, date.max, -2),
        (5, None, days[9], 500),
        (None, days[0], None, 501),
    ]
    df = create_df(spark, "key int, since date, until date, rank int", intervals)
    timeline = resolve_overlapping_intervals(
        df, "key", "since", "until", col("rank")
    ).collect()

    for key in range(1, 21):
        for day in (date.min, *days, date.max):
            active_ranks = [
                rank
                for k, a, b, rank in intervals
                if k == key and a and a <= day and (b is None or day < b)
            ]
            started_segments = [
                s for s in timeline if s.key == key and s.from_day <= day
            ]
            active_segments = [
                s for s in started_segments if s.until_day is None or day < s.until_day
            ]
            assert [
                s.winner for s in active_segments if s.winner is not None
            ] == sorted(active_ranks)[-1:]


def test_merge_intervals_merges_within_max_gap(spark):
    def day(n):
        return date(2025, 1, n)

    intervals = [
        (1, day(1), day(10), 5),
        (1, day(2), day(2), 1),
        (1, day(13), day(13), 1),
        (1, day(13), day(13), 1),
    ]
    intervals += [(1, day(17), day(17), 1), (2, day(11), day(11), 1)]
    merged = merge_intervals(
        create_df(spark, "key int, first_day date, last_day date, n long", intervals),
        "key",
        3,
        "n",
    )
    assert_rows_equal(
        merged,
        [(1, day(1), day(13), 8), (1, day(17), day(17), 1), (2, day(11), day(11), 1)],
    )
