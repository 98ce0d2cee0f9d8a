"""Test chunk-based exact deduplication against full-text comparison."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, length

from subtally.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    build_chunk_recipes,
    content_defined_chunks,
    find_exact_duplicates,
)
from subtally.llm.queries import EXACT_DUPLICATE_GROUPS_SQL, exact_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_matches_sql, get_physical_plan


def compute_groups_with_sql(table):
    return duckdb.connect().register("documents", table).sql(EXACT_DUPLICATE_GROUPS_SQL)


def assert_duplicate_groups(result_df, texts):
    table = pa.table(
        {
            "doc_id": pa.array(texts, pa.int64()),
            "text": pa.array(texts.values(), pa.string()),
        }
    )
    assert_matches_sql(result_df.drop("n_chunks"), compute_groups_with_sql(table))


def collect_chunks(spark, texts):
    return [
        row[0]
        for row in create_documents_df(spark, texts)
        .select(content_defined_chunks(col("text")))
        .collect()
    ]


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    assert_matches_sql(
        exact_dedup(spark, str(dataset_dir)),
        compute_groups_with_sql(pq.read_table(dataset_dir / "documents.parquet")),
    )


def test_normalizes_only_ascii_whitespace(spark):
    texts = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n\x0b\x0cb",
        "a\u00a0b",
        "a\x1cb",
        " a b",
        "\na b",
    ]
    texts += ["A b", "a b.", "a b ", "ab"]
    assert_duplicate_groups(
        find_exact_duplicates(create_documents_df(spark, texts)), dict(enumerate(texts))
    )


def test_fingerprint_collisions_do_not_cause_false_duplicates(spark):
    texts = [generate_text(seed % 12, 400) for seed in range(30)] + ["ab", "ba", "ab"]
    result_df = find_exact_duplicates(
        create_documents_df(spark, texts), fingerprint=lambda chunk: length(chunk) % 2
    )
    assert_duplicate_groups(result_df, dict(enumerate(texts)))


def test_texts_with_reordered_chunks_are_not_duplicates(spark):
    first, second, *rest = collect_chunks(spark, [generate_text(1, 2000)])[0]
    texts = [
        b"".join(chunks).decode()
        for chunks in ([first, second, *rest], [second, first, *rest])
    ]
    assert [
        row.kept
        for row in find_exact_duplicates(create_documents_df(spark, texts)).collect()
    ] == [True, True]


def test_chunks_respect_max_size_and_reconstruct_text(spark):
    texts = [
        "",
        ".",
        "..a.",
        generate_text(1, 3000),
        generate_text(2, 40_000).replace(".", ""),
        "é" * 100_000,
    ]
    for text, chunks in zip(texts, collect_chunks(spark, texts)):
        assert (
            b"".join(chunks) == text.encode()
            and max(map(len, chunks)) <= MAX_CHUNK_BYTES
        )


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(1, 5000)
    before, after = map(
        set, collect_chunks(spark, [text, f"{text[:999]} inserted {text[999:]}"])
    )
    assert len(before) > 20 and len(before - after) <= 2


def test_edge_case_rows(spark):
    assert_duplicate_groups(
        find_exact_duplicates(create_edge_case_documents_df(spark)), EDGE_CASE_TEXTS
    )


def test_empty_input(spark):
    assert_duplicate_groups(find_exact_duplicates(create_documents_df(spark, [])), {})


def test_chunking_plan_has_no_python_operators(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    assert not re.search(
        "Python|Arrow|Pandas|RDD", get_physical_plan(build_chunk_recipes(docs_df))
    )
