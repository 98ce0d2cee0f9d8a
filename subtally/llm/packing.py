"""Packs tokenized documents into fixed-capacity training sequences, splitting only those that exceed the capacity."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from subtally.llm import arrays, tokenization
from subtally.llm.corpus import select_texts
from subtally.llm.execution import Columns, map_texts, settle
from subtally.llm.packing_plan import Placement, plan_packing
from subtally.llm.tokenization import Vocabulary

DEFAULT_CAPACITY = 4096

# Salting for ranking pieces of equal length: the minimum bucket count and the approximate maximum bucket size.
_MIN_SALT_BUCKETS = 64
_PIECES_PER_SALT_BUCKET = 1_000_000


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = DEFAULT_CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (32-bit
    little-endian).

    Each document is encoded as its token ids followed by the end id. Only its last piece can be shorter than
    ``capacity``. A null or empty text yields one piece containing the end id. See :mod:`subtally.llm` for other
    edge cases.
    """
    split_batch = partial(_tokenize_and_split, vocabulary=vocabulary, capacity=capacity)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        select_texts(docs), split_batch, schema, tokenization.TOKENIZER_BATCH_BYTES
    )


def pack(
    pieces: DataFrame, capacity: int = DEFAULT_CAPACITY, n_groups: int = 512
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Pieces must be unique on (``doc_id``, ``piece``) and have a ``length`` from 1 to ``capacity``; other columns pass
    through. Only the length histogram is collected for :func:`plan_packing`, and only its plan is broadcast; both
    are bounded by the capacity. Ties in length are broken by a hash of ``doc_id`` and ``piece``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = settle(pieces.select("doc_id", "piece", "length", struct("*").alias("row")))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    placements = np.array(
        plan_packing(histogram, capacity, n_groups), np.int64
    ).reshape(-1, len(Placement._fields))
    plan = rows.sparkSession.createDataFrame(
        pa.table(list(placements.T), Placement._fields)
    )

    n_salt_buckets = max(
        _MIN_SALT_BUCKETS, max(histogram.values(), default=0) // _PIECES_PER_SALT_BUCKET
    )
    return (
        _rank_within_length(rows, n_salt_buckets)
        .join(broadcast(plan), "length")
        .filter("first_rank <= rank and rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence as sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length as offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into sequences: ``sequence_id``, ``length``, ``ids`` and ``pieces``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _rank_within_length(df: DataFrame, n_salt_buckets: int) -> DataFrame:
    """Add a consecutive zero-based ``rank`` within each length, salting the window because lengths may be skewed."""
    df = df.withColumn("lane", pmod(xxhash64("doc_id", "piece"), lit(n_salt_buckets)))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    bucket_offsets = (
        df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "piece")
    )
    return df.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", col("earlier") + rank_in_bucket - 1
    )


def _tokenize_and_split(
    docs: pa.RecordBatch, vocabulary: Vocabulary, capacity: int
) -> Columns:
    ids, offsets = vocabulary.encode(docs["text"])
    n_pieces = -(-np.diff(offsets) // capacity)
    rows = np.repeat(np.arange(len(docs)), n_pieces)
    indices = arrays.concat_ranges(0, n_pieces)
    bounds = np.append(offsets[rows] + indices * capacity, len(ids))
    return (
        docs["doc_id"].take(rows),
        indices,
        indices * capacity,
        np.diff(bounds),
        arrays.to_binary_array(ids, bounds),
    )
