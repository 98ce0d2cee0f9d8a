"""Test that each corpus pipeline stage processes the output of the previous stage."""

import pytest

import corpus_pipeline
from subtally.sources.stores import FolderStore
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import create_df


@pytest.fixture
def kept_by_stage(spark, tmp_path):
    """Provide a function that runs the pipeline and returns the document ids in each stage's output."""

    def run(docs_df, trusted_ids, benchmark_texts):
        source, target = (
            FolderStore(spark, str(tmp_path / name)) for name in ("source", "target")
        )
        source.write("documents", docs_df)
        source.write(
            "labels",
            create_df(
                spark,
                "doc_id long, quality int",
                [(doc_id, 1) for doc_id in trusted_ids],
            ),
        )
        source.write(
            "benchmark",
            create_df(spark, "item_id long, text string", enumerate(benchmark_texts)),
        )
        assert {"sequence_id", "offset", "ids_crc32"} < set(
            corpus_pipeline.run_pipeline(spark, source.location, target).columns
        )
        stage_dfs = [target.read(name) for name, _ in corpus_pipeline.STAGES]
        assert all(
            df.dtypes == docs_df.dtypes and df.exceptAll(docs_df).isEmpty()
            for df in stage_dfs[:-1]
        )
        return [
            {row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs
        ]

    return run


def test_each_stage_removes_expected_documents(spark, kept_by_stage):
    texts = [generate_text(seed, 200) for seed in range(300)]
    benchmark_text = generate_text(999, 30)
    # Synthetic low-quality documents: all caps with excessive punctuation.
    low_quality_texts = [
        "!! ".join(generate_text(seed, 100).upper().split()) for seed in range(400, 440)
    ]
    texts += [
        *low_quality_texts,
        texts[1].replace(" ", "  ", 1),
        replace_random_words(texts[2], 2, 1),
        f"{generate_text(500, 170)} {benchmark_text}",
    ]
    clean_ids = set(range(300))
    ids_by_stage = kept_by_stage(
        create_documents_df(spark, texts), range(200), [benchmark_text]
    )
    assert ids_by_stage == [
        clean_ids | {340, 341, 342},
        clean_ids | {341, 342},
        clean_ids | {342},
        clean_ids,
        clean_ids,
    ]


def test_edge_case_rows(spark, kept_by_stage):
    ids = set(EDGE_CASE_TEXTS)
    ids_by_stage = kept_by_stage(
        create_edge_case_documents_df(spark), [None], [None, EDGE_CASE_TEXTS[5]]
    )
    assert ids_by_stage == [
        ids,
        ids - {1, 4},
        ids - {1, 2, 4},
        ids - {1, 2, 4, 5},
        ids - {1, 2, 4, 5},
    ]


def test_empty_inputs(spark, kept_by_stage):
    assert kept_by_stage(create_documents_df(spark, []), [], []) == [set()] * 5
