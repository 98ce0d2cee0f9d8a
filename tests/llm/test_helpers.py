"""Test word splitting, batching and connected components against plain Python references."""

import random
import unicodedata
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from subtally.llm import corpus
from subtally.llm.components import (
    UnionFind,
    connected_components,
    build_spanning_edges,
)
from subtally.llm.corpus import bounded_sample, deduplicate_by_id, select_texts
from subtally.llm.execution import split_batches_by_key
from subtally.llm.words import Words, is_letter_or_digit, is_visible
from tests.llm.support import EDGE_CASE_TEXTS, create_edge_case_documents_df
from tests.support import assert_rows_equal, create_df


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbÉé中İ .\n\u00a0\u2003—“\u0301😀", max_size=12), max_size=6))
def test_word_spans_and_hashes_match_reference_split(texts):
    lowered = pc.utf8_lower(pa.array(texts, pa.string())).to_pylist()
    for is_word_char in (is_visible, is_letter_or_digit):
        word_chars = {
            c
            for text in lowered
            for c in text
            if is_word_char(c) or unicodedata.category(c) == "So"
        }
        runs = (groupby(text, word_chars.__contains__) for text in lowered)
        expected = [
            "".join(run) for text_runs in runs for is_word, run in text_runs if is_word
        ]
        words = Words(pa.array(texts, pa.string()), is_word_char)
        spans = zip(
            words.owners,
            *words.character_spans(np.arange(len(words)), np.arange(len(words)))
        )
        assert [
            lowered[text_index][start:end] for text_index, start, end in spans
        ] == expected
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=40), st.integers(1, 9))
def test_key_groups_are_never_split_across_batches(keys, batch_size):
    table = pa.table(
        {
            "key": pa.array(sorted(keys), pa.int64()),
            "text": pa.array(["x"] * len(keys), pa.string()),
        }
    )
    keys_by_batch = [
        batch["key"].to_pylist()
        for batch in split_batches_by_key(
            table.to_batches(batch_size), "key", "text", 700
        )
    ]
    assert all(keys_by_batch) and sum(keys_by_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_by_batch) == len(set(keys))


@pytest.mark.parametrize("max_broadcast_ids", [1, 1000])
def test_select_texts_returns_one_text_per_id(spark, monkeypatch, max_broadcast_ids):
    monkeypatch.setattr(corpus, "_MAX_BROADCAST_IDS", max_broadcast_ids)
    assert_rows_equal(
        select_texts(create_edge_case_documents_df(spark)), EDGE_CASE_TEXTS.items()
    )


def test_deduplication_does_not_shuffle_rows_with_unique_ids(spark):
    docs_df = spark.range(0, 4000, 1, 4).selectExpr(
        "if(id = 3999, 0, id) as doc_id", "string(id) as text"
    )
    rows = deduplicate_by_id(docs_df).select("*", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == [
        (doc_id, str(doc_id)) for doc_id in range(3999)
    ]
    assert all(partition == doc_id // 1000 for doc_id, _, partition in rows if doc_id)


def test_replaces_invalid_utf8(spark):
    # The test input is intentionally invalid UTF-8.
    assert_rows_equal(
        select_texts(create_df(spark, "doc_id int, text binary", [(1, b"a\xffb")])),
        [(1, "a\ufffdb")],
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        bounded_sample(spark.range(0, 5000, 1, n), 50, "id").collect() for n in (1, 7)
    )
    assert first == second and len(first) == 50


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
        (chain[0], chain[1]),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 1000) for node in (*range(1001, 1500), 2000)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "doc_id long, root long", edges)),
        expected,
    )


def test_chain_in_single_group_requires_linear_work(spark):
    n_members = 4000
    rows_processed = spark.sparkContext.accumulator(0)

    def link_successors(payloads, tile_offsets):
        rows_processed.add(len(payloads))
        values = payloads.cast(pa.int64()).to_numpy()
        union_find = UnionFind(len(payloads))
        for start, end in pairwise(tile_offsets):
            union_find.link(
                *(
                    start
                    + np.argwhere(values[start:end, None] - values[start:end] == 1)
                ).T
            )
        return union_find

    ids_df = spark.range(n_members)
    members_df = ids_df.selectExpr(
        "0L as group", "id as doc_id", "1 as weight", "string(id) as payload"
    )
    subgroups_df = ids_df.selectExpr(
        "id as doc_id", "explode(array(id div 10, (id + 1) div 10)) as group"
    )
    edges_df = build_spanning_edges(members_df, link_successors, 20, subgroups_df)
    union_find = UnionFind(n_members)
    union_find.link(*np.array(edges_df.select("doc_id", "root").collect()).T)
    assert not union_find.roots.any()
    assert rows_processed.value < 4 * n_members
