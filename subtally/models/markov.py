"""Markov chain attribution: credit each channel by how much conversion would drop without it.

Users' visits form a first-order Markov chain over channels, with conversion and loss as absorbing states. With N the
fundamental matrix (expected visits from state to state), removing channel c loses ``N[start, c] / N[c, c]``, the
probability of ever reaching it, times ``N[c, conversion]``, the probability of converting from there. Solving the
chain once therefore gives the removal effects of all channels.

Channels are free text, so their cardinality is unbounded. The chain is solved by sparse block elimination: the
lowest-degree channels are eliminated recursively, and only the required entries of N are back-substituted.
Matrices are DataFrames in coordinate (COO) format, with row ``i``, column ``j`` and value ``p``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from subtally.functions.columns import fill_unknown
from subtally.functions.numbers import safe_divide, sum_or_zero
from subtally.layers.marts import aggregate_user_payments
from subtally.operators.joins import lookup, with_totals
from subtally.operators.reshape import sum_by, union_all
from subtally.operators.sequences import ChunkedWindow, preceding_sum, lead, lag
from subtally.sources.scratch import materialize

# Maximum number of channels in a block, which a single task inverts.
CHANNELS_PER_BLOCK = 1000

# Channel states are prefixed so that no channel name can collide with the conversion state.
_CHANNEL_PREFIX = "channel:"
_CONVERSION_STATE = "conversion"


def count_channel_transitions(
    users: DataFrame, sessions: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count transitions (``n_steps``) and conversions from each ``origin`` (null for the start) to each ``channel``.

    A user's path is their dated visits in order, truncated after the first payment date for payers. Transitions are
    pre-aggregated per user and day before that date is joined, so a hot user contributes few rows to the join.
    """
    visits = sessions.dropna(subset=["user_id", "session_date"]).select(
        "user_id",
        "session_date",
        "session_id",
        isnull("session_id").alias("has_no_id"),
        fill_unknown("utm_source").alias("channel"),
    )
    daily_transitions = (
        ChunkedWindow(visits, "user_id", ["session_date", "has_no_id", "session_id"])
        .scan(visits, origin=lag("channel"), next_date=lead("session_date"))
        .groupBy("user_id", "session_date", "next_date", "origin", "channel")
        .agg(count("*").alias("n_steps"))
    )
    outcomes = users.select("user_id").join(
        aggregate_user_payments(invoices), "user_id", "left"
    )
    is_conversion = expr(
        "first_paid_date is not null and (next_date is null or next_date > first_paid_date)"
    )
    return (
        lookup(daily_transitions, outcomes, "user_id", how="inner")
        .where("first_paid_date is null or session_date <= first_paid_date")
        .groupBy("origin", "channel")
        .agg(
            F.sum("n_steps").alias("n_steps"),
            sum_or_zero(when(is_conversion, col("n_steps"))).alias("n_conversions"),
        )
    )


def removal_effects(
    transitions: DataFrame, block_size: int = CHANNELS_PER_BLOCK
) -> DataFrame:
    """Compute each channel's ``n_touches``, ``removal_effect`` and credit ``share`` from materialized transitions."""
    channels = transitions.groupBy("channel").agg(
        F.sum("n_steps").alias("n_touches"),
        F.sum("n_conversions").alias("n_conversions"),
    )
    channels = channels.withColumn("state", _channel_state("channel"))
    channel_edges = transitions.where("origin is not null").select(
        _channel_state("origin"), _channel_state("channel"), "n_steps"
    )
    conversion_edges = channels.select("state", lit(_CONVERSION_STATE), "n_conversions")
    counts = channel_edges.union(conversion_edges).toDF("i", "j", "n_steps")
    chain = lookup(counts, channels.selectExpr("state as i", "n_touches"), "i").select(
        "i", "j", safe_divide("n_steps", "n_touches").alias("p")
    )

    wanted = channels.select(
        "state", explode(array("state", lit(_CONVERSION_STATE)))
    ).toDF("i", "j")
    absorption = _absorption_stats(
        materialize(_fundamental_matrix(materialize(chain), wanted, block_size))
    )

    # Every path is absorbed, so the expected visits to a channel are its touches per path, and the conversion
    # probability is the conversions per path. The number of paths cancels out.
    lost_conversions = col("n_touches") / col("own_visits") * col("conversion_chance")
    effects = with_totals(
        channels.join(absorption, "state"),
        channels,
        all_conversions=F.sum("n_conversions"),
    ).select(
        "channel",
        "n_touches",
        safe_divide(lost_conversions, "all_conversions").alias("removal_effect"),
    )
    return with_totals(effects, effects, all_effects=F.sum("removal_effect")).select(
        *effects.columns, safe_divide("removal_effect", "all_effects").alias("share")
    )


def _channel_state(channel_col: str) -> Column:
    return concat(lit(_CHANNEL_PREFIX), channel_col)


def _fundamental_matrix(
    chain: DataFrame, wanted: DataFrame, block_size: int
) -> DataFrame:
    """Compute the ``wanted`` entries of ``(I - chain) ** -1``. Every channel needs a conversion entry, even if 0."""
    pivots = materialize(_select_pivot_blocks(chain, block_size))
    from_pivot = isnotnull("block")
    to_pivot = isnotnull("other")
    edges = lookup(
        lookup(chain, pivots.toDF("i", "block"), "i"), pivots.toDF("j", "other"), "j"
    )
    zero_diagonal = pivots.selectExpr("state as i", "state as j", "0D as p", "block")
    pivot_edges = (
        edges.where(from_pivot & to_pivot).drop("other").unionByName(zero_diagonal)
    )
    pivot_inverse = materialize(
        pivot_edges.groupBy("block").applyInPandas(
            _invert_block, "i string, j string, p double"
        )
    )

    # Non-pivot states map to themselves; pivot states map to the non-pivot states that the chain exits to.
    non_pivot_edges = edges.where(~from_pivot & ~to_pivot).select("i", "j", "p")
    conversion_state = chain.sparkSession.range(1).select(lit(_CONVERSION_STATE))
    identity = (
        non_pivot_edges.where(col("j") == _CONVERSION_STATE)
        .select("i")
        .union(conversion_state)
        .selectExpr("i", "i as j", "1D as p")
    )
    left_factor = materialize(
        _multiply_matrices(
            pivot_inverse, edges.where(from_pivot & ~to_pivot)
        ).unionByName(identity)
    )
    if non_pivot_edges.isEmpty():
        return pivot_inverse.unionByName(left_factor).join(wanted, ["i", "j"])

    right_factor = materialize(
        _multiply_matrices(
            edges.where(~from_pivot & to_pivot), pivot_inverse
        ).unionByName(identity)
    )
    right_terms = lookup(wanted, right_factor.toDF("k", "j", "p_in"), "j", how="inner")
    partial_indices = materialize(right_terms.select("i", "k").distinct())
    left_terms = lookup(
        partial_indices, left_factor.toDF("i", "h", "p_out"), "i", how="inner"
    )
    schur_indices = materialize(left_terms.select("h", "k").distinct().toDF("i", "j"))
    schur_inverse = _fundamental_matrix(
        materialize(_multiply_matrices(edges.where(~from_pivot), left_factor)),
        schur_indices,
        block_size,
    )

    paths = lookup(left_terms, schur_inverse.toDF("h", "k", "p"), "h", "k", how="inner")
    partial_products = paths.selectExpr("i", "k", "p_out * p as p")
    correction = lookup(
        right_terms, sum_by(partial_products, "i", "k"), "i", "k", how="inner"
    ).selectExpr("i", "j", "p * p_in as p")
    return materialize(
        sum_by(
            union_all([correction, pivot_inverse.join(wanted, ["i", "j"])]), "i", "j"
        )
    )


def _select_pivot_blocks(chain: DataFrame, block_size: int) -> DataFrame:
    """Return the ``state`` and ``block`` of the channels to eliminate next, with no transitions between blocks.

    Channels are assigned to blocks by ascending degree. One with a neighbour in an earlier block is deferred.
    """
    edges = chain.select("i", "j").union(
        chain.where(col("j") != _CONVERSION_STATE).select("j", "i")
    )
    degrees = edges.groupBy(lit(0).alias("all"), "i").agg(
        count("*").alias("degree"), xxhash64("i").alias("lot")
    )
    ranked = ChunkedWindow(degrees, "all", ["degree", "lot", "i"]).scan(
        degrees, rank=preceding_sum(lit(1))
    )
    blocks = materialize(ranked.selectExpr("i", f"rank div {block_size} as block"))
    min_neighbour_blocks = (
        lookup(edges, blocks.toDF("j", "other"), "j")
        .groupBy("i")
        .agg(F.min("other").alias("earliest"))
    )
    return (
        blocks.join(min_neighbour_blocks, "i")
        .where("earliest is null or earliest >= block")
        .selectExpr("i as state", "block")
    )


def _invert_block(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute one block's fundamental matrix: the expected visits among its channels before the chain exits it."""
    indices, states = pd.factorize(pd.concat([cells["i"], cells["j"]]), sort=True)
    matrix = np.eye(len(states))
    np.subtract.at(matrix, tuple(indices.reshape(2, -1)), cells["p"].to_numpy())
    inverse = np.linalg.inv(matrix)
    rows, columns = np.nonzero(inverse)
    return pd.DataFrame(
        {"i": states[rows], "j": states[columns], "p": inverse[rows, columns]}
    )


def _absorption_stats(expected_visits: DataFrame) -> DataFrame:
    """Return each state's expected visits to itself and its conversion probability."""
    return expected_visits.groupBy(col("i").alias("state")).agg(
        sum_or_zero(when(col("j") == col("i"), col("p"))).alias("own_visits"),
        sum_or_zero(when(col("j") == _CONVERSION_STATE, col("p"))).alias(
            "conversion_chance"
        ),
    )


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    left = left.selectExpr("i", "j as k", "p as p_left")
    right = right.selectExpr("i as k", "j", "p as p_right")
    return (
        lookup(left, right, "k", how="inner")
        .groupBy("i", "j")
        .agg(F.sum(expr("p_left * p_right")).alias("p"))
    )
