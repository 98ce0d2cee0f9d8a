"""Test linear-chain CRF marginals against exhaustive enumeration, and the tagger on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from subtally.llm import crf
from subtally.llm.queries import read_table, toxic_spans
from subtally.llm.toxicity import label_toxic_spans, score_toxicity, train_tagger
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df

# Fictional insult used as synthetic toxic text.
INSULT = "Snarfling grobwit"


@pytest.fixture(scope="module")
def tagger(spark):
    prefixes = [f"{generate_text(seed, 20 + seed)} " for seed in range(40)]
    rows = [
        (
            n,
            f"{text}{INSULT} {generate_text(99 + n, 30)}",
            [(len(text), len(text + INSULT))],
        )
        for n, text in enumerate(prefixes)
    ]
    rows += [(100, generate_text(1, 500), None), (101, None, [None, (None, 3)])]
    return train_tagger(
        create_df(
            spark,
            "doc_id long, text string, spans array<struct<start: int, end: int>>",
            rows,
        )
    )


@pytest.mark.parametrize("lengths", [[1], [2], [7], [3, 1, 6, 4]])
def test_marginals_match_exhaustive_enumeration(lengths):
    rng = np.random.default_rng(len(lengths))
    transitions = rng.normal(0, 2, (2, 2))
    sequences = [rng.normal(0, 3, length) for length in lengths]
    expected = []
    for scores in sequences:
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        weights = np.exp(
            [
                path @ scores + sum(transitions[step] for step in pairwise(path))
                for path in paths
            ]
        )
        expected.extend(weights @ paths / weights.sum())
    is_sequence_start = np.concatenate([np.arange(length) == 0 for length in lengths])
    assert crf.compute_marginals(
        np.concatenate(sequences), is_sequence_start, transitions
    ) == pytest.approx(expected)


def test_learns_transitions_for_ambiguous_features():
    # Feature 2 has tag 1 exactly when it follows feature 1.
    features = np.tile([0, 1, 2, 0, 2, 0], 50)
    tags = np.tile([0, 1, 1, 0, 0, 0], 50)
    is_sequence_start = np.arange(300) % 6 == 0
    model = crf.fit(features[:, None], tags, is_sequence_start, np.ones(300))
    marginals = crf.compute_marginals(
        model.weight_table()[features] + model.bias,
        is_sequence_start,
        model.transitions,
    )
    assert marginals == pytest.approx(tags, abs=0.1)


def test_spans_locate_toxic_words_even_at_end_of_long_text(spark, tagger):
    texts = [
        f"Café 😀 {generate_text(500, 9)} {INSULT}! {generate_text(501, 9)}",
        f"{generate_text(502, 90_000)} {INSULT.upper()}",
    ]
    for doc_id, row in collect_by_id(
        score_toxicity(create_documents_df(spark, texts), tagger)
    ).items():
        assert row.score > 0.9
        assert [texts[doc_id][start:end].lower() for start, end in row.spans] == [
            INSULT.lower()
        ]


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    rows = (
        toxic_spans(spark, dataset_dir)
        .join(read_table(spark, dataset_dir, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.95
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03


def test_edge_case_rows(spark, tagger):
    rows_by_id = collect_by_id(
        score_toxicity(create_edge_case_documents_df(spark), tagger)
    )
    assert rows_by_id.keys() == EDGE_CASE_TEXTS.keys()
    assert all(row.score < 0.3 and not row.spans for row in rows_by_id.values())
    assert (
        rows_by_id[1].score == rows_by_id[2].score < 0.05
        and rows_by_id[3].score == rows_by_id[4].score
    )


def test_uninformative_labels_and_empty_input(spark):
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [(1, 1), (3, None), (None, 1), (5, 0), (5, 0), (404, 1)],
    )
    for docs_df in (
        create_edge_case_documents_df(spark),
        create_documents_df(spark, []),
    ):
        assert all(
            row.score == 0
            for row in score_toxicity(
                docs_df, train_tagger(label_toxic_spans(docs_df, labels_df))
            ).collect()
        )
