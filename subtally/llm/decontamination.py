"""Detect training documents that contain exact or edited copies of benchmark items.

1. Count the benchmark's words across the corpus. An item's *seeds* are the word n-grams that, given those counts, are
   unlikely to occur by chance. Rarity is estimated from word frequencies rather than the n-gram's own count, so an
   item that has leaked into a third of the corpus keeps its seeds.
2. Use a fixed-size bit filter in each task to extract the passages around candidate seeds and discard all other text.
   Each passage is sized for its own seeds' items, so a very long item does not widen the passages of other items.
3. Join passages to items on their seeds and score each pair with word-level Smith-Waterman alignment.

The benchmark can be any size: a more saturated filter only lets more false positives through to the join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    log1p,
    percent_rank,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from subtally.llm import arrays
from subtally.llm.alignment import MATCH, compute_local_alignments
from subtally.llm.corpus import utf8_or_empty, select_texts, exclude_documents
from subtally.llm.execution import (
    MAX_BATCH_BYTES,
    Columns,
    map_partitions,
    map_texts,
    split_batches,
    settle,
)
from subtally.llm.words import Words
from subtally.operators.joins import lookup

_ITEMS_SCHEMA = "item_id long, words array<long>, ngrams array<long>"
_PASSAGES_SCHEMA = (
    "doc_id long, passage int, hits array<struct<at: int, seed: long>>, "
    "passage_words array<long>, starts array<int>, ends array<int>"
)
_ALIGNMENTS_SCHEMA = "doc_id long, item long, item_id long, n_words int, points long, start long, end long"

_FILTER_BITS = 1 << 26
_RADIUS_TABLE_SIZE = 1 << 20
# A reportable alignment spans at most this many times the length of its item.
_MAX_EXPANSION_FACTOR = 3


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and seed selection settings for contamination detection.

    An alignment scores +2 per matching word and -1 per substitution, insertion or deletion. It counts as a match if
    its score is equivalent to ``min_share`` of the item's words or to ``ample_words`` words, and in either case to at
    least ``min_words`` words.

    Seeds are n-grams of ``seed_words`` words whose expected rate per corpus word, summed over the items that contain
    them, is at most ``max_seed_rate``. The rarer half of each item's n-grams is always included.
    """

    min_share: float = 0.5
    ample_words: int = 13
    min_words: int = 6
    seed_words: int = 3
    max_seed_rate: float = 1e-7


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the best match per document and item: ``doc_id``, ``item_id``, ``score``, ``start`` and ``end``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``score`` is 1 for a verbatim copy of the whole item.
    Offsets are in code points and ``end`` is exclusive. Case and punctuation are ignored. Items with the same words
    are deduplicated to their smallest id, which may be null. Items and documents that are null or shorter than
    ``min_words`` never match. Ties go to the earliest match. See :mod:`subtally.llm` for other edge cases.
    """
    return _find_leaks_in_texts(select_texts(docs), benchmark, config)


def score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``contaminated``, ``score``, ``n_items`` and ``leaks``.

    ``leaks`` holds the document's :func:`find_leaks` rows sorted by item. ``score`` is their maximum, or 0 if none.
    """
    texts = select_texts(docs)
    leaks_by_doc = (
        _find_leaks_in_texts(texts, benchmark, config)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(struct("item_id", "score", "start", "end"))).alias(
                "leaks"
            )
        )
    )
    leaks = coalesce("leaks", array())
    return texts.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        isnotnull("leaks").alias("contaminated"),
        coalesce(array_max("leaks.score"), lit(0.0)).alias("score"),
        size(leaks).alias("n_items"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


def _find_leaks_in_texts(
    texts: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items = settle(_deduplicate_items(benchmark, config))
    seeds = settle(_select_rare_seeds(items, texts, config))
    passages = settle(_find_candidate_passages(texts, items, seeds, config))

    hits = lookup(
        passages.select("doc_id", "passage", inline("hits")), seeds, "seed", how="inner"
    )
    pairs = hits.groupBy("doc_id", "passage", "item").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    pairs = lookup(pairs, items.drop("ngrams"), "item").join(
        passages.drop("hits"), ["doc_id", "passage"]
    )
    alignments = map_partitions(
        pairs,
        lambda batches: map(_align_pairs, filter(len, batches)),
        _ALIGNMENTS_SCHEMA,
    )

    word_score = col("points") / MATCH
    threshold = least(col("n_words") * config.min_share, lit(config.ample_words))
    best_match = F.min(
        struct((-word_score / col("n_words")).alias("lack"), "start", "end")
    )
    return (
        alignments.filter((word_score >= threshold) & (word_score >= config.min_words))
        .groupBy("doc_id", "item", "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id",
            "item_id",
            (-col("best.lack")).alias("score"),
            "best.start",
            "best.end",
        )
    )


def _deduplicate_items(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    def tokenize(items: pa.RecordBatch) -> Columns:
        words = Words(items["text"])
        hashes = (words.hashes, words.ngram_hashes(config.seed_words))
        return items["item_id"], *(
            arrays.to_list_array(values.view(np.int64), words.offsets)
            for values in hashes
        )

    return (
        map_texts(
            benchmark.select(col("item_id").cast("long"), utf8_or_empty("text")),
            tokenize,
            _ITEMS_SCHEMA,
        )
        .filter(size("words") >= config.min_words)
        .groupBy("words", "ngrams")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )


def _select_rare_seeds(
    items: DataFrame, texts: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Select each item's rare n-grams and return the distinct (``item``, ``seed``) pairs."""
    words = items.select(
        "item", posexplode(arrays_zip("words", "ngrams")).alias("at", "pair")
    ).select(
        "item", "at", col("pair.words").alias("word"), col("pair.ngrams").alias("seed")
    )
    partial_counts = map_partitions(
        texts,
        partial(_count_words, wanted=_broadcast_bit_filter(words, "word")),
        "word long, n long",
    )
    word_counts = settle(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    total_words = word_counts.filter(isnull("word")).agg(F.sum("n")).first()[0] or 0

    ngram_window = (
        Window.partitionBy("item").orderBy("at").rowsBetween(0, config.seed_words - 1)
    )
    log_rate = F.sum(log1p(coalesce("n", lit(0))) - math.log1p(total_words)).over(
        ngram_window
    )
    ngrams = (
        lookup(words, word_counts, "word")
        .select(
            "item",
            "seed",
            log_rate.alias("log_rate"),
            count("*").over(ngram_window).alias("length"),
        )
        .filter(col("length") == config.seed_words)
        .distinct()
    )
    items_per_seed = ngrams.groupBy("seed").agg(count("*").alias("n_items"))
    log_hit_rate = col("log_rate") + log("n_items")
    return (
        lookup(ngrams, items_per_seed, "seed")
        .withColumn(
            "place",
            percent_rank().over(Window.partitionBy("item").orderBy(log_hit_rate)),
        )
        .filter(
            (log_hit_rate <= math.log(config.max_seed_rate)) | (col("place") <= 0.5)
        )
        .select("item", "seed")
    )


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, seeds: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return the passages that may contain a benchmark item, each with its candidate seed hits."""
    bucket = col("seed").bitwiseAND(_RADIUS_TABLE_SIZE - 1)
    radius = _MAX_EXPANSION_FACTOR * F.max("n_words")
    seeds_with_lengths = seeds.join(
        items.select("item", size("words").alias("n_words")), "item"
    )
    radii = _broadcast_lookup_array(
        seeds_with_lengths, bucket, radius, _RADIUS_TABLE_SIZE
    )
    extract = partial(
        _extract_passages,
        seeds=_broadcast_bit_filter(seeds, "seed"),
        reaches=radii,
        seed_words=config.seed_words,
    )
    return map_texts(texts, extract, _PASSAGES_SCHEMA)


def _broadcast_bit_filter(rows: DataFrame, column: str) -> Broadcast:
    """Broadcast a fixed-size bitset of the values in ``column``, indexed by their low bits."""
    bit_index = col(column).bitwiseAND(_FILTER_BITS - 1).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    return _broadcast_lookup_array(
        rows, shiftright(bit_index, 6), bit_or(mask), _FILTER_BITS // 64
    )


def _broadcast_lookup_array(
    rows: DataFrame, bucket: Column, aggregate: Column, n_buckets: int
) -> Broadcast:
    """Broadcast an array of ``n_buckets`` integers holding the ``aggregate`` of each ``bucket``, or 0 if empty."""
    aggregated = (
        rows.groupBy(bucket.cast("int").alias("cell"))
        .agg(aggregate.alias("value"))
        .toArrow()
    )
    values = aggregated["value"].to_numpy()
    buckets = np.zeros(n_buckets, values.dtype)
    buckets[aggregated["cell"].to_numpy()] = values
    return rows.sparkSession.sparkContext.broadcast(buckets)


def _might_contain(bit_filter: Broadcast, values: np.ndarray) -> np.ndarray:
    bit_indices = values & (_FILTER_BITS - 1)
    return (bit_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1).astype(bool)


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[Columns]:
    """Yield per-batch counts of the words that pass the ``wanted`` filter, and the total word count under a null key."""
    for batch in filter(len, batches):
        partial_counts, total_words = [], 0
        for docs in split_batches([batch], "text", MAX_BATCH_BYTES):
            hashes = Words(docs["text"]).hashes.view(np.int64)
            partial_counts.append(
                np.unique(hashes[_might_contain(wanted, hashes)], return_counts=True)
            )
            total_words += len(hashes)
        words, counts = np.concatenate(partial_counts, axis=1)
        words, inverse = np.unique(words, return_inverse=True)
        yield words, np.bincount(inverse, counts).astype(np.int64)
        yield [None], [total_words]


def _extract_passages(
    docs: pa.RecordBatch, seeds: Broadcast, reaches: Broadcast, seed_words: int
) -> Columns:
    """Group nearby candidate seeds with similar search radii, and extract the words within those radii."""
    words = Words(docs["text"])
    ngrams = words.ngram_hashes(seed_words).view(np.int64)
    hits = np.flatnonzero(_might_contain(seeds, ngrams))
    radii = reaches.value[ngrams[hits] & (_RADIUS_TABLE_SIZE - 1)]
    scales = 8 ** np.ceil(np.log2(radii) / 3).astype(np.int64)
    order = np.argsort(scales, kind="stable")
    hits = hits[order]
    radii = radii[order]
    scales = scales[order]
    hit_rows = words.owners[hits]
    positions = hits - words.offsets[hit_rows]
    first_hits = np.flatnonzero(
        arrays.is_run_start(scales)
        | arrays.is_run_start(hit_rows)
        | arrays.is_run_start(positions // scales)
    )
    doc_rows = hit_rows[first_hits]
    hit_offsets = np.append(first_hits, len(hits))
    starts = np.maximum(
        np.minimum.reduceat(hits - radii, first_hits), words.offsets[doc_rows]
    )
    sizes = (
        np.minimum(
            np.maximum.reduceat(hits + radii, first_hits), words.offsets[doc_rows + 1]
        )
        - starts
    )
    word_indices = arrays.concat_ranges(starts, sizes)
    offsets = arrays.sizes_to_offsets(sizes)
    hit_structs = arrays.to_struct_array(
        at=hits - starts[arrays.owners(hit_offsets)], seed=ngrams[hits]
    )
    word_columns = (
        words.hashes[word_indices].view(np.int64),
        *words.character_spans(word_indices, word_indices),
    )
    return (
        docs["doc_id"].take(doc_rows),
        positions[first_hits],
        arrays.to_list_array(hit_structs, hit_offsets),
        *(arrays.to_list_array(values, offsets) for values in word_columns),
    )


def _align_pairs(pairs: pa.RecordBatch) -> Columns:
    item_words, item_offsets = arrays.flatten_lists(pairs["words"])
    passage_words, offsets = arrays.flatten_lists(pairs["passage_words"])
    n_words = np.diff(item_offsets)
    window_starts = offsets[:-1] + np.maximum(
        pairs["first"].to_numpy() - _MAX_EXPANSION_FACTOR * n_words, 0
    )
    window_ends = np.minimum(
        offsets[:-1] + pairs["last"].to_numpy() + _MAX_EXPANSION_FACTOR * n_words,
        offsets[1:],
    )
    windows = [
        passage_words[start:end] for start, end in zip(window_starts, window_ends)
    ]
    scores, match_starts, match_ends = compute_local_alignments(
        np.split(item_words, item_offsets[1:-1]), windows
    ).T
    char_starts = arrays.flatten_lists(pairs["starts"])[0][window_starts + match_starts]
    char_ends = arrays.flatten_lists(pairs["ends"])[0][window_starts + match_ends - 1]
    return (
        pairs["doc_id"],
        pairs["item"],
        pairs["item_id"],
        n_words,
        scores,
        char_starts,
        char_ends,
    )
