"""Exact substring deduplication of a corpus using a blockwise suffix array.

A full suffix array is eight times the size of the corpus, so it is never materialized or shuffled. Instead, suffixes
are bucketed so that those sharing their first ``min_length`` bytes are colocated, and each bucket is sorted separately:

1. A suffix's bucket key is its *anchor* (minimizer): the minimum hash of the shorter substrings within those bytes.
   Adjacent suffixes usually share an anchor, so they are shuffled together as one *segment* of text.
2. A bucket whose anchor occurs only once contains no duplicates, so its segment is not shuffled.
3. The remaining buckets are sorted with a difference cover. Adjacent suffixes in sort order are compared byte for
   byte, so hashes affect only partitioning, never the result.
4. A bucket too large for one block is salted across several. Each block finds its own duplicates and forwards one
   copy of every distinct substring to the next pass, which uses longer, more selective anchors.

Running the same search over words instead of bytes finds duplicate passages regardless of their byte length.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from subtally.llm import arrays
from subtally.llm.corpus import select_texts
from subtally.llm.execution import (
    MAX_BATCH_BYTES,
    Columns,
    map_partitions,
    map_texts,
    settle,
    split_batches_by_key,
)
from subtally.llm.suffix_sorting import DIFFERENCE_COVERS, BlockwiseSorter
from subtally.llm.words import bytes_in_class, is_visible
from subtally.operators.joins import lookup

_RUNS_SCHEMA = "doc_id long, start long, first int, n_suffixes int, n_bytes int, anchor long, anchor_recurs boolean"
_SEGMENTS_SCHEMA = "doc_id long, start long, block long, is_spread boolean, text binary"
# Each row is either a duplicate span (end is set) or a segment for the next pass (text is set).
_MATCHES_SCHEMA = "doc_id long, start long, end long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 400, block_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Remove all bytes covered by a ``min_length``-byte substring that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed byte ranges, end-exclusive) and ``kept`` (the
    remaining bytes; a span boundary may split a multi-byte character). All occurrences are removed, including those
    that overlap or lie in the same document, so no tie-breaking is needed. Matches never cross document boundaries.

    Null texts and texts shorter than ``min_length`` are left intact. See :mod:`subtally.llm` for other edge cases.
    ``block_bytes`` controls how much text a task sorts at once and does not affect the result.
    """
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    spans = _find_duplicate_spans(
        _split_with_overlap(texts, min_length, block_bytes),
        _ByteSymbols,
        min_length,
        block_bytes,
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    return map_texts(
        texts.join(spans_by_doc, "doc_id", "left"), _remove_spans, _RESULT_SCHEMA
    )


def find_duplicate_passages(
    docs: DataFrame, min_length: int = 51, block_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Find the maximal word spans covered by ``min_length``-word passages that occur more than once in the corpus.

    Returns ``doc_id``, ``start`` and ``end`` for each span, as zero-based, end-exclusive word offsets. Words are
    split on any whitespace and compared byte for byte. Matching otherwise follows
    :func:`remove_duplicate_substrings`, which leaves such a passage in place if it is below the byte threshold.
    """
    pieces = select_texts(docs).select(
        "doc_id", lit(0).cast("long").alias("start"), col("text").cast("binary")
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _find_duplicate_spans(pieces, _WordSymbols, min_length, block_bytes)
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


class _ByteSymbols:
    """A view of texts with one symbol per byte. Text ``i`` spans symbols ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = arrays.flatten_bytes(texts)

    def hashes(self) -> np.ndarray:
        """Return a hash for each symbol that is stable across tasks."""
        return self.data

    def codes(self) -> np.ndarray:
        """Return an integer code for each symbol. Within this batch, codes are equal only for equal symbols."""
        return self.data

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol ranges to byte ranges in ``data``."""
        return starts, ends


class _WordSymbols:
    """Like :class:`_ByteSymbols`, but with one symbol per word."""

    def __init__(self, texts: pa.Array):
        self.data, offsets = arrays.flatten_bytes(texts)
        self._is_visible = bytes_in_class(self.data, is_visible)
        self._starts, self._ends = arrays.find_true_runs(self._is_visible, offsets)
        self.offsets = np.searchsorted(self._starts, offsets)

    def hashes(self) -> np.ndarray:
        return arrays.mix64(
            arrays.SubstringHashes(self.data).between(self._starts, self._ends)
        )

    def codes(self) -> np.ndarray:
        words = arrays.to_binary_array(
            self.data[self._is_visible],
            arrays.sizes_to_offsets(self._ends - self._starts),
        )
        return words.dictionary_encode().indices.to_numpy()

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._starts[starts], self._ends[ends - 1]


_Symbols = _ByteSymbols | _WordSymbols


def _find_duplicate_spans(
    pieces: DataFrame, unit: type[_Symbols], length: int, block_bytes: int
) -> DataFrame:
    """Return possibly overlapping symbol ranges that together cover all duplicate substrings."""
    if not 0 < 8 * length <= block_bytes:
        raise ValueError(
            "min_length must be positive and at most an eighth of block_bytes"
        )
    sort_blocks = partial(_sort_blocks, unit=unit, length=length, max_bytes=block_bytes)
    max_anchor_offset, span_dfs = length * 5 // 8, []
    while True:
        segments = _find_candidate_segments(
            pieces, unit, length, length - max_anchor_offset, block_bytes
        )
        blocks = segments.repartition("block").sortWithinPartitions("block")
        matches = settle(map_partitions(blocks, sort_blocks, _MATCHES_SCHEMA))
        span_dfs.append(matches.filter(isnotnull("end")).drop("text"))
        pieces = matches.filter(isnull("end")).drop("end")
        if pieces.isEmpty():
            return reduce(DataFrame.unionByName, span_dfs)
        max_anchor_offset //= 8


def _split_with_overlap(texts: DataFrame, length: int, max_suffixes: int) -> DataFrame:
    """Split texts into overlapping pieces of bounded size, so each ``length``-byte substring lies in exactly one."""
    starts = sequence(
        lit(0), greatest(F.length("text") - length, lit(0)), lit(max_suffixes)
    )

    def extract_piece(start: Column) -> Column:
        text = substring("text", start + 1, max_suffixes + length - 1)
        return struct(start.cast("long").alias("start"), text.alias("text"))

    return texts.select("doc_id", inline_outer(transform(starts, extract_piece)))


def _find_candidate_segments(
    pieces: DataFrame,
    unit: type[_Symbols],
    length: int,
    anchor_length: int,
    block_bytes: int,
) -> DataFrame:
    """Return the segments of all buckets that may contain duplicates, each assigned to a sort block."""
    max_suffixes = block_bytes // 8
    find_runs = partial(
        _find_anchor_runs,
        unit=unit,
        length=length,
        anchor_length=anchor_length,
        max_suffixes=max_suffixes,
    )
    runs = settle(map_texts(pieces, find_runs, _RUNS_SCHEMA))
    # Cap the size so a block gets several segments even with very long words; otherwise every pass re-salts duplicates.
    capped_bytes = least("n_bytes", lit(block_bytes // 4))
    buckets = (
        runs.groupBy("anchor")
        .agg(
            F.sum(col("anchor_recurs").cast("int") + 1).alias("n_occurrences"),
            ceil(F.sum(capped_bytes) / block_bytes).alias("n_blocks"),
        )
        .filter("n_occurrences > 1")
    )
    salt = pmod(xxhash64("doc_id", "start", "first"), "n_blocks")
    run = struct(
        "first",
        "n_suffixes",
        xxhash64("anchor", salt).alias("block"),
        col("n_blocks") > 1,
    )
    candidate_runs = lookup(runs, buckets, "anchor", how="inner")
    runs_by_piece = candidate_runs.groupBy("doc_id", "start").agg(
        collect_list(run).alias("runs")
    )
    extract_segments = partial(_extract_segments, unit=unit, length=length)
    return map_texts(
        pieces.join(runs_by_piece, ["doc_id", "start"]),
        extract_segments,
        _SEGMENTS_SCHEMA,
    )


def _find_anchor_runs(
    pieces: pa.RecordBatch,
    unit: type[_Symbols],
    length: int,
    anchor_length: int,
    max_suffixes: int,
) -> Columns:
    """Find runs of consecutive suffixes that share an anchor, flagging runs in which it occurs more than once."""
    symbols = unit(pieces["text"])
    offsets = symbols.offsets
    hashes = arrays.SubstringHashes(symbols.hashes()).sliding(anchor_length)
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    is_new_anchor = arrays.is_run_start(anchors)
    recurrences = np.flatnonzero(
        (hashes[: len(anchors)] == anchors)[:-1] & ~is_new_anchor[1:]
    )

    start_limits = offsets[1:] - length + 1
    bounds = np.unique(
        np.concatenate((np.flatnonzero(is_new_anchor), offsets, start_limits)).clip(
            0, len(anchors)
        )
    )
    n_parts = -(-np.diff(bounds) // max_suffixes)
    bounds = np.append(
        np.repeat(bounds[:-1], n_parts)
        + arrays.concat_ranges(0, n_parts) * max_suffixes,
        bounds[-1],
    )
    rows = arrays.positions_to_rows(offsets, bounds[:-1])
    is_long_enough = bounds[:-1] < start_limits[rows]
    rows = rows[is_long_enough]
    first = bounds[:-1][is_long_enough]
    end = bounds[1:][is_long_enough]
    recurs = np.searchsorted(recurrences, first) < np.searchsorted(recurrences, end - 1)
    doc_ids, starts = pieces.select(["doc_id", "start"]).take(rows).columns
    begins, ends = symbols.byte_ranges(first, end + length - 1)
    return (
        doc_ids,
        starts,
        first - offsets[rows],
        end - first,
        ends - begins,
        anchors[first].view(np.int64),
        recurs,
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _extract_segments(
    pieces: pa.RecordBatch, unit: type[_Symbols], length: int
) -> Columns:
    symbols = unit(pieces["text"])
    rows = pc.list_parent_indices(pieces["runs"]).to_numpy()
    first, n_suffixes, block, is_salted = pieces["runs"].flatten().flatten()
    symbol_starts = symbols.offsets[rows] + first.to_numpy()
    byte_starts, byte_ends = symbols.byte_ranges(
        symbol_starts, symbol_starts + n_suffixes.to_numpy() + length - 1
    )
    content = symbols.data.tobytes()
    texts = [
        content[start:end]
        for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    return (
        pieces["doc_id"].take(rows),
        pc.add(pieces["start"].take(rows), first),
        block,
        is_salted,
        texts,
    )


def _sort_blocks(
    batches: Iterator[pa.RecordBatch], unit: type[_Symbols], length: int, max_bytes: int
) -> Iterator[Columns]:
    for segments in split_batches_by_key(batches, "block", "text", max_bytes):
        encoded = segments["text"].dictionary_encode()
        text_ids = encoded.indices.to_numpy()
        symbols = unit(encoded.dictionary)
        offsets = symbols.offsets
        is_duplicate, is_first = _mark_suffixes(
            symbols.codes(), offsets, np.bincount(text_ids) > 1, length
        )

        starts, ends = arrays.find_true_runs(is_duplicate, offsets)
        run_offsets = np.searchsorted(starts, offsets)
        n_runs = np.diff(run_offsets)[text_ids]
        rows = np.repeat(np.arange(len(text_ids)), n_runs)
        runs = arrays.concat_ranges(run_offsets[text_ids], n_runs)
        base_offsets = (segments["start"].to_numpy() - offsets[text_ids])[rows]
        spans = base_offsets + starts[runs], base_offsets + ends[runs] + length - 1
        yield segments["doc_id"].take(rows), *spans, pa.nulls(len(rows))

        first_rows = np.unique(text_ids, return_index=True)[1][
            np.logical_or.reduceat(is_first, offsets[:-1])
        ]
        next_segments = segments.take(
            first_rows[segments["is_spread"].to_numpy(zero_copy_only=False)[first_rows]]
        )
        yield next_segments["doc_id"], next_segments["start"], pa.nulls(
            len(next_segments)
        ), next_segments["text"]


def _mark_suffixes(
    codes: np.ndarray,
    offsets: np.ndarray,
    is_duplicate_segment: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over the symbols of distinct segments: duplicate substring starts and first occurrences."""
    starts = offsets[:-1]
    n_suffixes = np.diff(offsets) - length + 1
    is_duplicate, is_first = np.zeros((2, len(codes)), bool)
    width = codes.itemsize
    sorter = BlockwiseSorter(
        codes.view(np.uint8),
        max(period for period in DIFFERENCE_COVERS if period <= length * width),
    )
    for positions, matches_previous in sorter.buckets(
        arrays.concat_ranges(starts, n_suffixes) * width, length * width
    ):
        suffixes = positions // width
        is_duplicate[suffixes] = arrays.is_in_duplicate_run(~matches_previous)
        is_first[suffixes] = ~matches_previous
    is_duplicate[
        arrays.concat_ranges(
            starts[is_duplicate_segment], n_suffixes[is_duplicate_segment]
        )
    ] = True
    return is_duplicate, is_first


def _remove_spans(docs: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(docs["text"])
    rows = pc.list_parent_indices(docs["spans"]).to_numpy()
    starts, ends = (
        offsets[rows] + bound.to_numpy() for bound in docs["spans"].flatten().flatten()
    )
    is_removed = np.zeros(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        is_removed[start:end] = True
    starts, ends = arrays.find_true_runs(is_removed, offsets)
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[arrays.owners(span_offsets)]
    spans = arrays.to_list_array(
        arrays.to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
        span_offsets,
    )
    deduped = arrays.to_binary_array(
        data[~is_removed],
        offsets - arrays.sizes_to_offsets(ends - starts)[span_offsets],
    )
    return docs["doc_id"], np.diff(offsets), spans, deduped
