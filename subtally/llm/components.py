"""Connected components of similarity graphs with too many edges to materialise."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from subtally.llm.arrays import is_run_start
from subtally.llm.execution import (
    MAX_BATCH_BYTES,
    Columns,
    map_partitions,
    settle,
    split_batches_by_key,
)
from subtally.operators.joins import lookup

_NUM_PIVOTS = 8
# Above this many blocks of unmatched members, regrouping by subgroup shuffles less than replicating to every block.
_MAX_UNMATCHED_BLOCKS = 16


class UnionFind:
    """Disjoint sets over ``range(size)``; ``roots`` maps each element to the smallest element of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


Linker = Callable[[pa.Array, np.ndarray], UnionFind]
"""Takes payloads and tile offsets, and links the similar payloads within each tile."""


def build_spanning_edges(
    members_df: DataFrame,
    linker: Linker,
    block_weight: int,
    subgroups_df: DataFrame | None = None,
) -> DataFrame:
    """Return edges (``group``, ``doc_id``, ``root``) with the same connectivity as all similar pairs in each group.

    ``members_df`` has ``group``, ``doc_id``, a string or binary ``payload`` and its ``weight``, and is scanned several
    times. A task compares one *tile* (one or two blocks of ``block_weight``) and emits at most one edge per member.

    Larger groups are split into blocks, with the same few pivots replicated to each. Members linked to the group's
    largest component need no further comparison with each other, so a group of duplicates has linear cost. Only the
    remaining, unmatched members are compared against every block of the group, which keeps the result exact.

    In a long chain nearly all members are unmatched. ``subgroups_df`` (``doc_id``, ``group``) assigns each member to a
    bounded number of smaller groups, such that similar members share at least one. A group with many unmatched members
    is compared within those subgroups instead, so chains also have linear cost.
    """
    block_counts_df = members_df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("n_blocks")
    )
    large_groups_df = settle(block_counts_df.filter("n_blocks > 1"))
    if large_groups_df.isEmpty():
        return _link_tiles(members_df, array(lit(0)), linker)

    joined_df = lookup(members_df, large_groups_df, "group")
    multi_block_df = joined_df.filter(isnotnull("n_blocks"))
    pivots_df = multi_block_df.groupBy(
        "group", "n_blocks", pmod(F.hash("doc_id"), _NUM_PIVOTS).alias("lane")
    ).agg(F.min("doc_id").alias("doc_id"), min_by("payload", "doc_id").alias("payload"))
    is_pivot = isnotnull("lane")
    assigned_block = array(_block_id(coalesce("n_blocks", lit(1))))
    blocks = when(is_pivot, sequence(lit(0), col("n_blocks") - 1)).otherwise(
        assigned_block
    )
    block_edges_df = _link_tiles(
        joined_df.unionByName(pivots_df, allowMissingColumns=True),
        blocks,
        linker,
        is_pivot,
    )

    member_roots_df = multi_block_df.join(
        block_edges_df.groupBy("group", "doc_id").agg(F.min("root").alias("root")),
        ["group", "doc_id"],
        "left",
    )
    member_roots_df = settle(
        member_roots_df.withColumn("root", coalesce("root", "doc_id"))
    )
    block_plan_df = settle(
        _plan_group_blocks(member_roots_df, block_weight).filter("n_other > 0")
    )
    use_subgroups = lit(subgroups_df is not None) & (
        col("n_other") > _MAX_UNMATCHED_BLOCKS
    )
    edge_dfs = [block_edges_df]
    if not (pairwise_plan_df := block_plan_df.filter(~use_subgroups)).isEmpty():
        edge_dfs.append(
            _link_unmatched_members(
                lookup(member_roots_df, pairwise_plan_df, "group", how="inner"), linker
            )
        )
    if not (subgroup_plan_df := block_plan_df.filter(use_subgroups)).isEmpty():
        regrouped_df = _explode_subgroups(
            lookup(member_roots_df, subgroup_plan_df, "group", how="semi"), subgroups_df
        )
        edge_dfs.append(build_spanning_edges(regrouped_df, linker, block_weight))
    return reduce(DataFrame.unionByName, edge_dfs)


def _plan_group_blocks(member_roots_df: DataFrame, block_weight: int) -> DataFrame:
    """Return the root of each group's largest component by weight, and block counts for it and the other members."""
    component_weights_df = member_roots_df.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    return component_weights_df.groupBy("group").agg(
        F.max(struct("weight", "root"))["root"].alias("main_root"),
        ceil(F.max("weight") / block_weight).alias("n_main"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_other"),
    )


def _explode_subgroups(members_df: DataFrame, subgroups_df: DataFrame) -> DataFrame:
    """Return one row per member and subgroup. Checkpoint before exploding so each payload is stored only once."""
    joined_df = settle(
        members_df.join(
            subgroups_df.groupBy("doc_id").agg(collect_set("group").alias("subgroups")),
            "doc_id",
        )
    )
    exploded_df = joined_df.withColumn("subgroup", explode("subgroups"))
    return exploded_df.select(
        xxhash64("group", "subgroup").alias("group"), "doc_id", "weight", "payload"
    )


def _link_unmatched_members(members_df: DataFrame, linker: Linker) -> DataFrame:
    """Compare members outside their group's largest component against all other members of the group."""
    n_main = col("n_main")
    n_other = col("n_other")
    is_main = col("root") == col("main_root")
    block = when(is_main, n_other + _block_id(n_main)).otherwise(_block_id(n_other))
    paired_blocks = array_remove(
        sequence(lit(0), when(is_main, n_other).otherwise(n_other + n_main) - 1), block
    )
    tiles = transform(
        paired_blocks,
        lambda other: xxhash64(least(block, other), greatest(block, other)),
    )
    return _link_tiles(members_df, tiles, linker)


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _link_tiles(
    members_df: DataFrame,
    tiles: Column,
    linker: Linker,
    is_pivot: Column | bool = False,
) -> DataFrame:
    """Replicate members to their ``tiles`` and link each to its component's first row per tile. Pivots sort first."""
    tiled_df = members_df.withColumn("tile", explode(tiles)).select(
        xxhash64("group", "tile").alias("tile"),
        "group",
        "doc_id",
        "payload",
        lit(is_pivot).alias("is_pivot"),
    )
    sorted_df = tiled_df.repartition("tile").sortWithinPartitions(
        "tile", desc("is_pivot"), "doc_id"
    )
    return settle(
        map_partitions(
            sorted_df,
            partial(_generate_edges, linker=linker),
            "group long, doc_id long, root long",
        )
    )


def _generate_edges(
    batches: Iterator[pa.RecordBatch], linker: Linker
) -> Iterator[Columns]:
    for batch in split_batches_by_key(batches, "tile", "payload", MAX_BATCH_BYTES):
        tile_offsets = np.append(
            np.flatnonzero(is_run_start(batch["tile"].to_numpy())), len(batch)
        )
        roots = linker(batch["payload"], tile_offsets).roots
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield batch["group"].take(non_roots), batch["doc_id"].take(non_roots), batch[
            "doc_id"
        ].take(roots[non_roots])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with the smallest id in its component as ``root``. Roots themselves have no row.

    Alternates large-star and small-star steps (Kiveris et al., "Connected components in MapReduce and beyond",
    2014). Each step is an aggregation and a join, so no task has to hold all neighbours of a node.
    """
    edge_columns = ("doc_id", "root")
    edges_df = edges_df.select(
        greatest(*edge_columns).alias("doc_id"), least(*edge_columns).alias("root")
    ).filter("doc_id != root")
    while not _is_star_forest(edges_df):
        min_roots_df = edges_df.groupBy(col("doc_id").alias("root")).agg(
            F.min("root").alias("least")
        )
        large_star_df = lookup(edges_df, min_roots_df, "root").select(
            "doc_id", coalesce("least", "root").alias("root")
        )
        min_roots_df = large_star_df.groupBy("doc_id").agg(F.min("root").alias("least"))
        source_node = when(col("root") == col("least"), col("doc_id")).otherwise(
            col("root")
        )
        edges_df = settle(
            lookup(large_star_df, min_roots_df, "doc_id")
            .select(source_node, "least")
            .toDF(*edge_columns)
            .distinct()
        )
    return edges_df


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        posexplode(array("doc_id", "root")).alias("side", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees_df.filter("side = 0 and degree > 1").isEmpty()
