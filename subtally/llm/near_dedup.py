"""Near-duplicate detection and removal for documents.

Two documents share an edge if the weighted Jaccard similarity of their word shingles meets a threshold, and each
connected component is a duplicate cluster. DartMinHash signatures generate candidates, which are then verified
against the full texts:

1. Documents with identical shingles are deduplicated, with the smallest id as their representative.
2. Signatures that share a band hash to the same LSH bucket. Those that also match in enough coordinates are
   connected into *candidate groups*.
3. The texts of each candidate group are co-located once and compared exactly. A large, loosely connected group, such
   as a long chain of page revisions where each is similar only to the next few, is compared bucket by bucket.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from subtally.llm import arrays, dart_minhash
from subtally.llm.components import (
    UnionFind,
    connected_components,
    build_spanning_edges,
)
from subtally.llm.corpus import select_texts, exclude_documents
from subtally.llm.execution import Columns, map_texts, settle
from subtally.operators.joins import lookup

_SIGNATURES_SCHEMA = (
    "doc_id long, digest binary, weight long, signature array<int>, sketch binary"
)

# A text counts as one document towards the block size for every this many shingles.
_SHINGLES_PER_PLACE = 512
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is about one in a million at the threshold and far lower above it.
    ``block_size`` is the number of documents compared at once; larger groups do not lose any edges.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_width: int = 4
    block_size: int = 512

    @property
    def n_coordinates(self) -> int:
        """The signature length."""
        return self.n_bands * self.band_width

    @property
    def min_agreement(self) -> int:
        """Minimum matching coordinates for a candidate: five standard deviations below the mean at the threshold."""
        mean = self.n_coordinates * self.threshold
        return max(math.ceil(mean - 5 * math.sqrt(mean * (1 - self.threshold))), 1)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per document: ``doc_id``, ``class_id`` (the cluster's smallest id), ``class_size`` and ``kept``.

    Matching ignores case and whitespace differences. A text shorter than one shingle matches only texts with the same
    words, and all texts without words, including nulls, form one cluster. See :mod:`subtally.llm` for other edge cases.
    """
    texts = select_texts(docs)
    signatures = settle(
        map_texts(
            texts,
            partial(_compute_doc_signatures, similarity=similarity),
            _SIGNATURES_SCHEMA,
        )
    )
    first_ids = signatures.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    dupes = settle(
        lookup(signatures, first_ids, "digest")
        .filter("doc_id != first_id")
        .select("doc_id", "first_id")
    )
    distinct = signatures.join(dupes, "doc_id", "left_anti")

    candidates = _build_candidate_edges(distinct, similarity)
    groups = _group_candidates(candidates).join(
        signatures.select("doc_id", "weight"), "doc_id"
    )
    weight = ceil(col("weight") / _SHINGLES_PER_PLACE).alias("weight")
    members = settle(
        groups.join(texts, "doc_id").select(
            "group", "doc_id", weight, col("text").alias("payload")
        )
    )
    buckets = candidates.select(
        "group", explode(array("doc_id", "root")).alias("doc_id")
    )
    edges = build_spanning_edges(
        members,
        partial(_link_texts, similarity=similarity),
        similarity.block_size,
        buckets,
    )
    roots = connected_components(edges).withColumnRenamed("doc_id", "first_id")

    canonical_id = coalesce("first_id", "doc_id").alias("first_id")
    all_docs = signatures.join(dupes, "doc_id", "left").select("doc_id", canonical_id)
    class_id = coalesce("root", "first_id").alias("class_id")
    clusters = settle(lookup(all_docs, roots, "first_id").select("doc_id", class_id))
    cluster_sizes = clusters.groupBy("class_id").agg(count("*").alias("class_size"))
    is_canonical = (col("doc_id") == col("class_id")).alias("kept")
    return lookup(clusters, cluster_sizes, "class_id").select(
        "doc_id", "class_id", "class_size", is_canonical
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` cluster, with all its columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter(~col("kept"))
    )


def _compute_doc_signatures(
    docs: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    shingle_hashes, offsets = dart_minhash.hash_shingle_strips(
        docs["text"], similarity.shingle_words
    )
    signatures = dart_minhash.compute_signatures(
        shingle_hashes, offsets, similarity.n_coordinates
    ).ravel()
    prefix_sums = np.zeros((len(shingle_hashes) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(shingle_hashes), np.cumsum(
        arrays.mix64(shingle_hashes)
    )
    row_bounds = np.arange(len(docs) + 1)
    return (
        docs["doc_id"],
        arrays.to_binary_array(
            np.diff(prefix_sums[offsets], axis=0).ravel(), row_bounds * 2
        ),
        np.diff(offsets),
        arrays.to_list_array(signatures, row_bounds * similarity.n_coordinates),
        arrays.to_binary_array(
            signatures.astype(np.uint8), row_bounds * similarity.n_coordinates
        ),
    )


def _build_candidate_edges(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build edges that connect the candidates within each LSH bucket. ``group`` identifies the bucket."""
    width = similarity.band_width
    bands = transform(
        sequence(lit(0), lit(similarity.n_bands - 1)),
        lambda band: xxhash64(band, F.slice("signature", band * width + 1, width)),
    )
    banded = signatures.select("doc_id", explode_outer(bands).alias("group"))
    buckets = settle(_drop_singleton_groups(banded))
    is_oversized = col("size") > similarity.block_size
    oversized = buckets.filter(is_oversized)
    if not oversized.isEmpty():
        regrouped = _split_by_prefix_filter(
            signatures.join(oversized, "doc_id", "left_semi"), similarity
        )
        buckets = buckets.filter(~is_oversized).unionByName(regrouped)
    sketches = signatures.select(
        "doc_id", lit(1).alias("weight"), col("sketch").alias("payload")
    )
    members = settle(buckets.drop("size").join(sketches, "doc_id"))
    return build_spanning_edges(
        members, partial(_link_sketches, similarity=similarity), similarity.block_size
    )


def _group_candidates(candidates: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``group`` (its connected component) for every document in a candidate pair."""
    components = connected_components(candidates)
    return components.union(
        components.select("root").distinct().select("root", "root")
    ).toDF("doc_id", "group")


def _drop_singleton_groups(members: DataFrame) -> DataFrame:
    """Keep groups with at least two members and add the group ``size`` to each row."""
    sizes = members.groupBy("group").agg(count("*").alias("size"))
    return lookup(members, sizes.filter("size > 1"), "group", how="inner")


def _split_by_prefix_filter(
    signatures: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Split oversized buckets, whose documents often share only boilerplate, using prefix filtering.

    Signatures that differ in at most ``d`` coordinates share one of the ``d + 1`` rarest values of each, so every
    candidate pair still shares a group.
    """
    keys = signatures.select("doc_id", posexplode("signature")).select(
        "doc_id", xxhash64("pos", "col").alias("group")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("size"), "group")
    )
    ranked = _drop_singleton_groups(keys).withColumn("commonness", frequency_rank)
    return ranked.filter(col("commonness") >= similarity.min_agreement).drop(
        "commonness"
    )


def _link_sketches(
    payloads: pa.Array, tile_offsets: np.ndarray, similarity: SimilarityConfig
) -> UnionFind:
    """Link candidates by comparing one byte per signature coordinate. Collisions can only add false positives."""
    sketches = arrays.flatten_bytes(payloads)[0].reshape(len(payloads), -1)
    union_find = UnionFind(len(payloads))
    tile_ends = tile_offsets[1:][arrays.owners(tile_offsets)]
    rows = np.arange(len(payloads))
    for distance in range(1, np.diff(tile_offsets).max()):
        rows = rows[rows + distance < tile_ends[rows]]
        unlinked = rows[union_find.roots[rows] != union_find.roots[rows + distance]]
        match_counts = (sketches[unlinked] == sketches[unlinked + distance]).sum(
            axis=1, dtype=np.int32
        )
        matched = unlinked[match_counts >= similarity.min_agreement]
        union_find.link(matched, matched + distance)
    return union_find


def _link_texts(
    texts: pa.Array, tile_offsets: np.ndarray, similarity: SimilarityConfig
) -> UnionFind:
    shingle_hashes, offsets = dart_minhash.hash_shingle_strips(
        texts, similarity.shingle_words
    )
    union_find, pairs = UnionFind(len(texts)), []
    for start, end in pairwise(tile_offsets):
        weights = np.diff(offsets[start : end + 1])
        overlaps = _count_pairwise_overlaps(
            shingle_hashes[offsets[start] : offsets[end]], weights
        )
        is_similar = (
            overlaps / (weights[:, None] + weights - overlaps) >= similarity.threshold
        )
        pairs.append(start + np.argwhere(is_similar))
    union_find.link(*np.concatenate(pairs).T)
    return union_find


def _count_pairwise_overlaps(
    shingle_hashes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Count the shingle hashes shared by each pair of different texts, using bounded-size incidence matrix products."""
    order = np.argsort(shingle_hashes)
    run_starts = arrays.is_run_start(shingle_hashes[order])
    is_shared = arrays.is_in_duplicate_run(run_starts)
    rows = np.repeat(np.arange(len(weights)), weights)[order[is_shared]]
    columns = np.cumsum(run_starts[is_shared]) - 1
    n_columns = np.count_nonzero(run_starts[is_shared])
    width = max(min(_MAX_MATRIX_CELLS // len(weights), n_columns), 1)
    overlaps = np.zeros((len(weights), len(weights)))
    for start in range(0, n_columns, width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(weights), width), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
