"""Test the positive-unlabeled quality classifier on held-out documents."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from subtally.llm import quality
from subtally.llm.queries import is_held_out, quality_classifier, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal, create_df


def generate_corrupted_text(seed):
    """Generate synthetic text that is deliberately corrupted."""
    words = generate_text(seed, 150).split()
    return random.Random(seed).choice(
        [" ".join(words[:5] * 30), " | ".join(words), "!! ".join(words).upper()]
    )


@pytest.mark.parametrize("n_good", [400, 850])
def test_estimates_class_prior_and_classifies_unseen_documents(spark, n_good):
    features_df = quality.extract_features(
        create_documents_df(
            spark,
            (
                generate_text(n, 150) if n < n_good else generate_corrupted_text(n)
                for n in range(1000)
            ),
        )
    )
    model = quality.fit(features_df.filter("doc_id < 250"), features_df)
    assert model.prior == pytest.approx(n_good / 1000, abs=0.08)
    unseen_df = create_documents_df(
        spark,
        (
            generate_corrupted_text(n) if n % 2 else generate_text(n, 150)
            for n in range(2000, 2100)
        ),
    )
    assert all(
        (row.score < 0.7) == row.doc_id % 2 for row in model.score(unseen_df).collect()
    )


def test_held_out_accuracy(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.1")
    predictions_df = quality_classifier(spark, dataset_dir).join(
        read_table(spark, dataset_dir, "labels"), "doc_id"
    )
    rows = predictions_df.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.97
        )


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, data_dir, tmp_path
):
    dataset_dir = str(data_dir / "sf0.001")
    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, dataset_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, dataset_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_rows_equal(
        quality_classifier(spark, str(tmp_path)),
        quality_classifier(spark, dataset_dir).collect(),
    )


def test_edge_case_rows(spark):
    trusted_df = create_df(spark, "doc_id long", [(3,), (3,), (5,), (None,), (404,)])
    rows_by_id = collect_by_id(
        quality.score_quality(create_edge_case_documents_df(spark), trusted_df)
    )
    assert rows_by_id.keys() == EDGE_CASE_TEXTS.keys() and all(
        0 <= row.score <= 1 for row in rows_by_id.values()
    )
    assert (
        rows_by_id[3].score
        == rows_by_id[4].score
        > rows_by_id[1].score
        == rows_by_id[min(EDGE_CASE_TEXTS)].score
    )


def test_empty_inputs(spark):
    empty_trusted_df = create_df(spark, "doc_id long", [])
    assert_rows_equal(
        quality.score_quality(
            create_documents_df(spark, [generate_corrupted_text(1), None]),
            empty_trusted_df,
        ),
        [(0, 1.0), (1, 1.0)],
    )
    assert_rows_equal(
        quality.score_quality(
            create_documents_df(spark, []), create_df(spark, "doc_id long", [(1,)])
        ),
        [],
    )
