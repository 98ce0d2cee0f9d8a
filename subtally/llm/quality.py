"""Scores document quality with positive-unlabelled (PU) learning, using only trusted examples as labels.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text, so the negative risk is the corpus
risk minus the positive contribution. The model minimises this unbiased risk estimate, clipped at zero (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", 2017). The positive fraction, or *class prior*, is
estimated from the top-scoring documents (Garg et al., "Mixture proportion estimation and PU learning", 2021).

No sampling is used. Each text is read once and reduced to a few language-independent surface features. Spark then
aggregates all documents into at most 65,536 feature-space cells, and the risk is minimised over those cells.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, count_if, exp, lit, stddev_pop

from subtally.llm import arrays
from subtally.llm.corpus import select_texts, exclude_documents
from subtally.llm.execution import Columns, map_partitions, map_texts, settle
from subtally.llm.optimise import minimise, sigmoid
from subtally.llm.words import Words, is_visible

DEFAULT_THRESHOLD = 0.7

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n\r",
    "stops": b".,;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "dividers": b"|/\\_=~\t",
    "symbols": b"#$%&*+@^`",
}
_WORD_FEATURES = (
    "short_words",
    "long_words",
    "doubled_words",
    "repeated_pairs",
    "repeated_phrases",
    "brevity",
)
FEATURES = (*_CHARACTER_CLASSES, *_WORD_FEATURES)

# A cell id combines one sign bit per hyperplane through the trusted documents' mean with the binned distance from it.
_NUM_HYPERPLANES = 12
_NUM_RADIAL_BINS = 16
_WEIGHT_DECAY = 2e-5


@dataclass(frozen=True)
class QualityModel:
    """A linear model over :data:`FEATURES`, with the fraction of high-quality documents in its training corpus."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for each document."""
        return extract_features(docs).select(
            "doc_id", self.probability().alias("score")
        )

    def probability(self) -> Column:
        """Build the column expression that scores a row of :func:`extract_features`."""
        logit = (
            reduce(
                add,
                (F.col(name) * weight for name, weight in zip(FEATURES, self.weights)),
            )
            + self.bias
        )
        return 1 / (1 + exp(-logit))


_ACCEPT_ALL_MODEL = QualityModel((0.0,) * len(FEATURES), float("inf"), 1.0)


def score_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every document, training on ``trusted_ids`` as positive examples.

    ``trusted_ids`` should be a representative sample of the high-quality documents; null, duplicate and unknown
    ``doc_id`` values are ignored. If no document is trusted, all documents score 1. Null and empty texts are scored
    like other very short texts, and identical texts get the same score. See :mod:`subtally.llm` for other edge cases.
    """
    features = settle(extract_features(docs))
    model = fit(
        features.join(trusted_ids.select("doc_id"), "doc_id", "left_semi"), features
    )
    return features.select("doc_id", model.probability().alias("score"))


def drop_low_quality(
    docs: DataFrame, trusted_ids: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the documents whose :func:`score_quality` score is at least ``threshold``, with all their columns."""
    return exclude_documents(
        docs, score_quality(docs, trusted_ids).filter(F.col("score") < threshold)
    )


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and :data:`FEATURES` per document. Each is the square root of a ratio over the full text."""
    return map_texts(
        select_texts(docs),
        _extract_batch_features,
        ", ".join(["doc_id long", *(f"{name} float" for name in FEATURES)]),
    )


def fit(positives: DataFrame, unlabelled: DataFrame) -> QualityModel:
    """Fit a model on :func:`extract_features` rows. Positives may be from another corpus. Each input is read twice."""
    moments = positives.agg(
        count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    )
    n_positives, mean, scale = moments.first()
    if not n_positives or unlabelled.isEmpty():
        return _ACCEPT_ALL_MODEL
    mean = np.round(mean, 6)
    scale = np.round(scale, 6) + 0.01
    cells = _Cells.of(positives, unlabelled, mean, scale)

    logistic_weights = minimise(
        partial(_logistic_risk, cells=cells), np.zeros(len(FEATURES) + 1)
    )
    prior = _estimate_prior(logistic_weights, cells)
    # The logit estimates the log density ratio. Text is more likely positive where the ratio exceeds 1 / (2 * prior).
    initial_weights = np.append(
        logistic_weights[:-1], logistic_weights[-1] + np.log(2 * prior)
    )
    *weights, bias = minimise(
        partial(_non_negative_risk, cells=cells, prior=prior), initial_weights
    ).tolist()
    return QualityModel(tuple(weights), bias - float(mean @ weights), prior)


def _extract_batch_features(docs: pa.RecordBatch) -> Columns:
    data, offsets = arrays.flatten_bytes(docs["text"])
    histograms = np.bincount(
        arrays.owners(offsets) * 256 + data, minlength=256 * len(docs)
    ).reshape(-1, 256)
    n_bytes = np.maximum(np.diff(offsets), 1)
    ratios = [
        histograms[:, list(chars)].sum(axis=1) / n_bytes
        for chars in _CHARACTER_CLASSES.values()
    ]

    words = Words(docs["text"], is_visible)
    n_words = np.maximum(np.diff(words.offsets), 1)
    is_doubled = ~arrays.is_run_start(words.hashes) & ~arrays.is_run_start(words.owners)
    for mask in (
        words.n_bytes <= 3,
        words.n_bytes >= 20,
        is_doubled,
        _find_repeated_ngrams(words, 2),
        _find_repeated_ngrams(words, 5),
    ):
        ratios.append(np.bincount(words.owners[mask], minlength=len(docs)) / n_words)
    return docs["doc_id"], *np.sqrt([*ratios, 1 / n_words]).astype(np.float32)


def _find_repeated_ngrams(words: Words, n: int) -> np.ndarray:
    """Return the positions of all but one occurrence of each n-gram within a text."""
    keys = words.ngram_hashes(n) + words.owners.view(np.uint64) * arrays.GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order[~arrays.is_run_start(keys[order])]


@dataclass(frozen=True)
class _Cells:
    """Per-cell centred feature means (with a 1 appended for the bias) and trusted and unlabelled document counts."""

    points: np.ndarray
    trusted: np.ndarray
    unlabelled: np.ndarray

    @staticmethod
    def of(
        positives: DataFrame, unlabelled: DataFrame, mean: np.ndarray, scale: np.ndarray
    ) -> "_Cells":
        normals = np.random.default_rng(0).normal(
            size=(len(FEATURES), _NUM_HYPERPLANES)
        )

        def assign_cells(batch: pa.RecordBatch) -> Columns:
            scaled = (
                np.column_stack([batch[name].to_numpy() for name in FEATURES]) - mean
            ) / scale
            radial_bins = np.minimum(
                2.5 * np.log2(1 + np.linalg.norm(scaled, axis=1)), _NUM_RADIAL_BINS - 1
            ).astype(np.int64)
            return (
                radial_bins << _NUM_HYPERPLANES
                | (scaled @ normals > 0) @ (1 << np.arange(_NUM_HYPERPLANES)),
                *batch.columns,
            )

        combined = positives.select(lit(True), *FEATURES).union(
            unlabelled.select(lit(False), *FEATURES)
        )
        schema = ", ".join(
            ["cell long", "is_trusted boolean", *(f"{name} float" for name in FEATURES)]
        )
        cells = (
            map_partitions(combined, partial(map, assign_cells), schema)
            .groupBy("cell")
            .agg(
                count_if("is_trusted"),
                count_if(~F.col("is_trusted")),
                *map(avg, FEATURES),
            )
        )
        _, n_trusted, n_unlabelled, *centroids = (
            col.to_numpy() for col in cells.toArrow().sort_by("cell").columns
        )
        points = np.column_stack(
            (np.column_stack(centroids) - mean, np.ones(len(n_trusted)))
        )
        return _Cells(points, n_trusted, n_unlabelled)


def _logistic_risk(weights: np.ndarray, cells: _Cells) -> tuple[float, np.ndarray]:
    """Compute the logistic loss and its gradient for classifying trusted versus unlabelled documents."""
    risk, gradient = _l2_penalty(weights)
    for counts, sign in ((cells.trusted, -1), (cells.unlabelled, 1)):
        sample_weights = counts / counts.sum()
        margins = sign * (cells.points @ weights)
        risk += sample_weights @ np.logaddexp(0, margins)
        gradient += sign * (sample_weights * sigmoid(margins)) @ cells.points
    return risk, gradient


def _estimate_prior(logistic_weights: np.ndarray, cells: _Cells) -> float:
    """Estimate the class prior as the ratio of corpus to trusted tail mass above a score that only positives reach.

    Selects the threshold with the smallest upper confidence bound and returns the lower bound there. Overestimating
    the prior would make the model accept low-quality text, while a slight underestimate has little effect.
    """
    order = np.argsort(-cells.points @ logistic_weights)
    pos_tail, corpus_tail = (
        np.cumsum(counts[order]) / counts.sum()
        for counts in (cells.trusted, cells.unlabelled)
    )
    pos_tail = pos_tail.clip(1e-12)
    ratios = corpus_tail / pos_tail
    errors = (cells.trusted.sum() ** -0.5 + cells.unlabelled.sum() ** -0.5) / pos_tail
    # The scores were fitted on these same documents, so widen the bound with the feature count to offset overfitting.
    best = np.argmin(ratios + errors * len(FEATURES) ** 0.5)
    return float(
        np.clip(ratios[best] - min(errors[best] / 2, ratios[best] / 10), 0.01, 0.99)
    )


def _non_negative_risk(
    weights: np.ndarray, cells: _Cells, prior: float
) -> tuple[float, np.ndarray]:
    """Compute the non-negative PU risk (false negatives plus false positives under sigmoid loss) and its gradient."""
    probs = sigmoid(cells.points @ weights)
    pos_mass = prior * cells.trusted / cells.trusted.sum()
    neg_mass = cells.unlabelled / cells.unlabelled.sum() - pos_mass
    if neg_mass @ probs < 0:
        neg_mass = np.zeros(len(neg_mass))
    risk, gradient = _l2_penalty(weights)
    logit_gradients = (neg_mass - pos_mass) * probs * (1 - probs)
    return (
        risk + pos_mass @ (1 - probs) + neg_mass @ probs,
        gradient + logit_gradients @ cells.points,
    )


def _l2_penalty(weights: np.ndarray) -> tuple[float, np.ndarray]:
    coefficients = np.append(weights[:-1], 0)
    return _WEIGHT_DECAY / 2 * coefficients @ coefficients, _WEIGHT_DECAY * coefficients
