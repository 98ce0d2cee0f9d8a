"""Toxic span tagging and document scoring with a conditional random field (CRF).

:func:`train_tagger` trains on texts with labelled spans. When only document-level labels are available,
:func:`label_toxic_spans` first derives span labels from them. :func:`score_toxicity` applies a trained tagger.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    isnotnull,
    lit,
    log,
    size,
)

from subtally.llm import arrays, crf
from subtally.llm.corpus import (
    bounded_sample,
    deduplicate_by_id,
    utf8_or_empty,
    select_texts,
)
from subtally.llm.execution import (
    MAX_BATCH_BYTES,
    Columns,
    map_partitions,
    map_texts,
    split_batches,
    settle,
)
from subtally.llm.optimise import minimise, sigmoid
from subtally.llm.words import Words
from subtally.operators.reshape import sum_by

# A word's features are the word itself and its prefixes of these byte lengths.
_STEM_BYTES = (4, 5, 7)
# Number of words per training chunk.
_CHUNK_WORDS = 12

# A feature is selected as toxic if it raises the odds of a toxic label by this factor and is statistically significant.
_MIN_ODDS_RATIO = 10
_MAX_P_VALUE = 1e-4
# A document casts one vote per distinct word with the feature, up to a cap. Support is counted in toxic documents.
_MAX_VOTES = 4
_MIN_SUPPORT = 3

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Tagger:
    """A linear-chain CRF over words, plus logistic regression weights that map its marginals to a document score.

    The weights apply to two log-scaled features: the estimated number of toxic words and the confidence that at
    least one word is toxic.
    """

    chain: crf.ChainModel
    per_amount: float
    per_certainty: float
    bias: float


_NEVER_TOXIC_TAGGER = Tagger(
    crf.ChainModel(np.zeros(0, np.int64), np.zeros(0), -math.inf, np.zeros((2, 2))),
    0,
    0,
    -math.inf,
)


def score_toxicity(
    docs: DataFrame, tagger: Tagger, span_threshold: float = 0.3
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``toxic_share`` and ``spans`` for each document, without a shuffle.

    Each text is tagged as a single sequence, and clean text around a toxic passage does not dilute its score.
    ``toxic_share`` is the mean of the word marginals. ``spans`` are the runs of words with marginals of at least
    ``span_threshold``, as end-exclusive code point offsets. Null texts and texts without words score as clean.
    See :mod:`subtally.llm` for other edge cases.
    """
    margin = (
        col("amount") * tagger.per_amount
        + col("certainty") * tagger.per_certainty
        + tagger.bias
    )
    tagged = _tag_texts(select_texts(docs), tagger.chain, span_threshold)
    return tagged.select(
        "doc_id", (1 / (1 + exp(-margin))).alias("score"), "toxic_share", "spans"
    )


def label_toxic_spans(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_features: int = 100_000,
) -> DataFrame:
    """Derive span labels (``doc_id``, ``text``, ``spans``) from document-level ``labels`` (``doc_id``, ``toxic``).

    A toxic document's spans cover the words that have a feature associated with toxic documents. Duplicate texts
    count once. Samples at most ``max_documents`` per class and uses the ``max_features`` most significant features.
    Null labels and labels for unknown documents are ignored. A document with several labels is toxic if any is true.
    """
    texts = select_texts(docs)
    valid_labels = labels.filter(isnotnull("toxic")).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = settle(
        valid_labels.groupBy("doc_id").agg(
            F.max(col("toxic").cast("boolean")).alias("toxic")
        )
    )
    toxic, clean = (
        bounded_sample(valid_labels.filter(condition), max_documents, "doc_id")
        for condition in ("toxic", "not toxic")
    )
    examples = settle(texts.join(broadcast(toxic.union(clean)), "doc_id"))
    label_fn = partial(
        _label_batch, lexicon=_select_toxic_features(examples, max_features)
    )
    return settle(
        map_texts(examples, label_fn, f"doc_id long, text string, {_SPANS_SCHEMA}")
    )


def train_tagger(labelled: DataFrame, max_chunks: int = 10_000) -> Tagger:
    """Train a tagger on ``doc_id``, ``text`` and toxic ``spans`` (code point offsets). Null spans count as empty.

    Texts are split into 12-word chunks. At most ``max_chunks`` are sampled from each class (with and without toxic
    words) and weighted to represent the full dataset. The document score is then calibrated on at most ``max_chunks``
    texts to predict whether a text has a span. If there are no toxic words, the tagger scores every text 0.
    """
    spans = col("spans").cast("array<struct<start: long, end: long>>")
    valid_spans = F.filter(spans, lambda span: span["start"] < span["end"]).alias(
        "spans"
    )
    labelled = deduplicate_by_id(labelled).select(
        col("doc_id").cast("long"), utf8_or_empty("text"), valid_spans
    )
    schema = (
        "doc_id long, place long, is_toxic boolean, slots array<int>, tags array<byte>"
    )
    chunks = settle(map_texts(labelled, _build_training_chunks, schema))
    class_counts = dict(chunks.groupBy("is_toxic").count().collect())
    if True not in class_counts:
        return _NEVER_TOXIC_TAGGER
    class_samples = []
    for is_toxic, count in sorted(class_counts.items()):
        sampled = bounded_sample(
            chunks.filter(col("is_toxic") == is_toxic), max_chunks, "doc_id", "place"
        )
        class_samples.append(
            sampled.withColumn(
                "importance", lit(max(count / max_chunks, 1.0))
            ).toArrow()
        )
    sample = pa.concat_tables(class_samples)
    tags, offsets = arrays.flatten_lists(sample["tags"].combine_chunks())
    slots = arrays.flatten_lists(sample["slots"].combine_chunks())[0].reshape(
        len(tags), -1
    )
    chunk_indices = arrays.owners(offsets)
    chain = crf.fit(
        slots,
        tags,
        arrays.is_run_start(chunk_indices),
        sample["importance"].to_numpy()[chunk_indices],
    )
    return _calibrate_tagger(chain, labelled, max_chunks)


def _calibrate_tagger(
    chain: crf.ChainModel, labelled: DataFrame, max_texts: int
) -> Tagger:
    labels = labelled.select(
        "doc_id", coalesce(size("spans") > 0, lit(False)).alias("is_toxic")
    )
    tagged = _tag_texts(labelled.drop("spans"), chain, 1).join(
        bounded_sample(labels, max_texts, "doc_id"), "doc_id"
    )
    sample = (
        tagged.select("doc_id", "amount", "certainty", "is_toxic")
        .toArrow()
        .sort_by("doc_id")
    )
    # Add synthetic clean examples with zero-valued features, in case the sample has no clean texts.
    amount, certainty, is_toxic = (
        np.append(column, np.zeros(100)) for column in sample.columns[1:]
    )
    features = np.column_stack((amount, certainty, np.ones(len(amount))))

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = features @ weights
        loss = (
            np.logaddexp(0, margins).sum() - is_toxic @ margins + weights @ weights / 20
        )
        return loss, (sigmoid(margins) - is_toxic) @ features + weights / 10

    return Tagger(chain, *minimise(compute_loss_and_gradient, np.zeros(3)).tolist())


def _hash_features(words: Words) -> np.ndarray:
    """Return a matrix of hashes with one row per feature type and one column per word."""
    stems = [
        (words.prefix_hashes(n_bytes) + np.uint64(n_bytes)) * arrays.GOLDEN_RATIO_64
        for n_bytes in _STEM_BYTES
    ]
    return np.stack([words.hashes, *stems])


def _feature_slots(words: Words) -> np.ndarray:
    return (_hash_features(words) >> (64 - crf.SLOT_BITS)).view(np.int64)


def _select_toxic_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Return the hashes of the features significantly associated with toxic documents."""
    dedup_keys = map_texts(
        examples, _near_duplicate_key, "doc_id long, toxic boolean, family long"
    )
    representatives = settle(
        dedup_keys.groupBy("family", "toxic").agg(F.min("doc_id").alias("doc_id"))
    )
    base_rate = representatives.agg(
        (count_if("toxic") + 0.5) / (F.count("*") + 1)
    ).first()[0]
    deduplicated = examples.join(broadcast(representatives.select("doc_id")), "doc_id")
    schema = "cue long, n long, n_toxic long, n_witnesses long"
    counts = sum_by(
        map_texts(deduplicated, _count_votes, schema, max_bytes=4 * MAX_BATCH_BYTES),
        "cue",
    )

    precision = col("n_toxic") / col("n")
    clean_term = coalesce(
        (1 - precision) * log((1 - precision) / (1 - base_rate)), lit(0.0)
    )
    log_likelihood_ratio = col("n") * (
        precision * log(precision / base_rate) + clean_term
    )
    min_odds = _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
    is_significant = (col("n_witnesses") >= _MIN_SUPPORT) & (
        log_likelihood_ratio >= -math.log(_MAX_P_VALUE)
    )
    selected = counts.filter((precision >= min_odds / (1 + min_odds)) & is_significant)
    return (
        selected.orderBy(desc(log_likelihood_ratio), "cue")
        .limit(max_features)
        .toArrow()["cue"]
        .to_numpy()
    )


def _near_duplicate_key(docs: pa.RecordBatch) -> Columns:
    """Compute the MinHash of each text's word 4-grams, which most of its near-duplicates share."""
    words = Words(docs["text"])
    min_hashes = np.full(len(docs), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.owners, words.ngram_hashes(4).view(np.int64))
    return docs["doc_id"], docs["toxic"], min_hashes


def _count_votes(docs: pa.RecordBatch) -> Columns:
    """Count each feature's total votes, its votes from toxic documents, and the toxic documents containing it."""
    words = Words(docs["text"])
    unique_word_indices = np.unique(
        words.hashes + words.owners.view(np.uint64), return_index=True
    )[1]
    features = _hash_features(words)[:, unique_word_indices].view(np.int64)
    doc_indices = np.tile(words.owners[unique_word_indices], len(features))
    features = features.ravel()
    _, pair_indices, n_words = np.unique(
        features + doc_indices, return_index=True, return_counts=True
    )
    unique_features, inverse = np.unique(features[pair_indices], return_inverse=True)
    votes = np.minimum(n_words, _MAX_VOTES)
    is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[doc_indices[pair_indices]]
    return unique_features, *(
        np.bincount(inverse, weights).astype(np.int64)
        for weights in (votes, votes * is_toxic, is_toxic)
    )


def _label_batch(docs: pa.RecordBatch, lexicon: np.ndarray) -> Columns:
    words = Words(docs["text"])
    is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[words.owners]
    is_toxic[is_toxic] = np.isin(
        _hash_features(words)[:, is_toxic].view(np.int64), lexicon
    ).any(axis=0)
    return docs["doc_id"], docs["text"], _tags_to_spans(words, is_toxic)


def _tags_to_spans(words: Words, is_toxic: np.ndarray) -> pa.Array:
    run_starts, run_ends = arrays.find_true_runs(is_toxic, words.offsets)
    starts, ends = words.character_spans(run_starts, run_ends - 1)
    return arrays.to_list_array(
        arrays.to_struct_array(start=starts, end=ends),
        np.searchsorted(run_starts, words.offsets),
    )


def _build_training_chunks(docs: pa.RecordBatch) -> Columns:
    words = Words(docs["text"])
    word_indices = np.arange(len(words))
    starts, ends = words.character_spans(word_indices, word_indices)
    tags = np.zeros(len(words), np.int8)
    for row, span in zip(
        pc.list_parent_indices(docs["spans"]).to_pylist(),
        docs["spans"].flatten().to_pylist(),
    ):
        doc_slice = slice(*words.offsets[row : row + 2])
        tags[doc_slice][
            np.searchsorted(ends[doc_slice], span["start"], "right") : np.searchsorted(
                starts[doc_slice], span["end"]
            )
        ] = 1
    positions = word_indices - words.offsets[words.owners]
    chunk_starts = np.flatnonzero(positions % _CHUNK_WORDS == 0)
    offsets = np.append(chunk_starts, len(words))
    slots = _feature_slots(words)
    return (
        docs["doc_id"].take(words.owners[chunk_starts]),
        positions[chunk_starts],
        np.diff(arrays.sizes_to_offsets(tags)[offsets]) > 0,
        arrays.to_list_array(slots.T.ravel(), offsets * len(slots)),
        arrays.to_list_array(tags, offsets),
    )


def _tag_texts(texts: DataFrame, chain: crf.ChainModel, threshold: float) -> DataFrame:
    schema = f"doc_id long, amount double, certainty double, toxic_share double, {_SPANS_SCHEMA}"
    return map_partitions(
        texts, partial(_tag_partition, chain=chain, threshold=threshold), schema
    )


def _tag_partition(
    batches: Iterator[pa.RecordBatch], chain: crf.ChainModel, threshold: float
) -> Iterator[Columns]:
    weights = chain.weight_table()
    for docs in split_batches(batches, "text", MAX_BATCH_BYTES):
        words = Words(docs["text"])
        scores = (
            weights[_feature_slots(words)].sum(axis=0, dtype=np.float64) + chain.bias
        )
        marginals = crf.compute_marginals(
            scores, arrays.is_run_start(words.owners), chain.transitions
        )
        # Square the marginals so that small probabilities on clean words do not accumulate in long texts.
        squared_marginals = np.minimum(marginals**2, 1 - 1e-6)
        per_word = (squared_marginals, -np.log1p(-squared_marginals), marginals)
        amount, certainty, total = (
            np.bincount(words.owners, values, len(docs)) for values in per_word
        )
        doc_stats = np.round(
            [
                np.log1p(amount),
                np.log1p(certainty),
                total / np.maximum(np.diff(words.offsets), 1),
            ],
            8,
        )
        yield docs["doc_id"], *doc_stats, _tags_to_spans(words, marginals >= threshold)
