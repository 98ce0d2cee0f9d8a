"""Test suffix sorting and substring deduplication against brute-force references."""

import hashlib
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm.queries import suffix_array_dedup
from subtally.llm.substring_dedup import (
    remove_duplicate_substrings,
    find_duplicate_passages,
)
from subtally.llm.suffix_sorting import (
    DIFFERENCE_COVERS,
    BlockwiseSorter,
    compute_suffix_ranks,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 40, b"a" * 70]), max_size=12
).map(b"".join)


def brute_force_removals(texts, length):
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + length]
        for data in encoded_texts.values()
        for pos in range(len(data) - length + 1)
    )
    expected = {}
    for doc_id, data in encoded_texts.items():
        is_removed = np.zeros(len(data), bool)
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                is_removed[pos : pos + length] = True
        runs = [
            list(run)
            for removed, run in groupby(range(len(data)), is_removed.__getitem__)
            if removed
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~is_removed].tobytes()
        expected[doc_id] = (
            doc_id,
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return expected


def brute_force_passages(texts, length):
    ngrams_by_doc = {}
    for doc_id, text in texts.items():
        words = text.split()
        ngrams_by_doc[doc_id] = [
            " ".join(words[pos : pos + length])
            for pos in range(len(words) - length + 1)
        ]
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    expected = []
    for doc_id, ngrams in ngrams_by_doc.items():
        duplicate_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(length)
        }
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(ngrams) + length), duplicate_positions.__contains__
            )
            if is_duplicate
        ]
        expected += [(doc_id, run[0], run[-1] + 1) for run in runs]
    return expected


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_every_residue(period):
    assert {
        (a - b) % period
        for a in DIFFERENCE_COVERS[period]
        for b in DIFFERENCE_COVERS[period]
    } == set(range(period))


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.sampled_from(list(DIFFERENCE_COVERS)), st.integers(0, 140))
def test_concatenated_buckets_form_suffix_array(data, period, extra_length):
    length = period + extra_length
    positions = np.arange(len(data) - length + 1)
    buckets = list(
        BlockwiseSorter(np.frombuffer(data, np.uint8), period).buckets(
            positions, length
        )
    )
    suffix_array = [pos for suffixes, _ in buckets for pos in suffixes]
    assert suffix_array == sorted(positions, key=lambda pos: data[pos:])
    matches = [match for _, flags in buckets for match in flags]
    assert matches[1:] == [
        data[a : a + length] == data[b : b + length] for a, b in pairwise(suffix_array)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_depth_limited_suffix_ranks_match_sorted_prefixes(symbols, depth):
    prefixes = [symbols[pos : pos + depth] for pos in range(len(symbols))]
    assert compute_suffix_ranks(np.array(symbols), depth=depth).tolist() == list(
        map(sorted(prefixes).index, prefixes)
    )


def test_substring_removal_boundary_cases(spark):
    ascii_texts = [
        generate_text(seed, 200).encode("ascii", "ignore").decode() for seed in range(5)
    ]
    texts = [
        f"<{ascii_texts[0][:400]}>",
        f"[{ascii_texts[0][:400]}]",
        f"<{ascii_texts[1][:399]}>",
        f"[{ascii_texts[1][:399]}]",
        f"{ascii_texts[2]} in between {ascii_texts[2]}",
        ascii_texts[3][:300],
        ascii_texts[3][300:600],
        ascii_texts[3][:600],
        f"é{ascii_texts[4]}é",
        f"©{ascii_texts[4]}è",
        "x" * 400,
        "y" * 401,
        "z" * 70_000,
        "abc" * 134,
        "def" * 135,
    ]
    assert collect_by_id(
        remove_duplicate_substrings(create_documents_df(spark, texts))
    ) == brute_force_removals(dict(enumerate(texts)), 400)


def test_removes_all_duplicates_when_buckets_span_multiple_blocks(spark):
    # The common text alone is below min_length; only pairs that also share adjacent text have a duplicate.
    common_text = "all pages say just this here"
    texts = [
        f"{generate_text(n, 4)}{common_text}{generate_text(1000 + n % 140, 4)}"
        for n in range(200)
    ] + [generate_text(9, 30)] * 100
    texts += [generate_text(10, 900), generate_text(10, 900)[333:]]
    rows_by_id = collect_by_id(
        remove_duplicate_substrings(
            create_documents_df(spark, texts), min_length=40, block_bytes=1000
        )
    )
    assert rows_by_id == brute_force_removals(dict(enumerate(texts)), 40)
    assert 0 < sum(not row.spans for row in rows_by_id.values()) < 100


def test_edge_case_rows(spark):
    assert collect_by_id(
        remove_duplicate_substrings(create_edge_case_documents_df(spark), 70)
    ) == brute_force_removals(EDGE_CASE_TEXTS, 70)


def test_empty_input(spark):
    assert remove_duplicate_substrings(create_documents_df(spark, [])).collect() == []


def test_passage_detection_boundary_cases(spark):
    halves = generate_text(4, 30), generate_text(5, 30)
    texts = [
        f"< {generate_text(0, 51)} >",
        f"[ {generate_text(0, 51)} ]".replace(" ", "\n\u00a0\t"),
        generate_text(0, 51).upper(),
        f"< {generate_text(1, 50)} >",
        f"[ {generate_text(1, 50)} ]",
        f"{generate_text(2, 60)} in between {generate_text(2, 60)}",
        f"{generate_text(0, 51)} {generate_text(2, 60)}",
        *halves,
        " ".join(halves),
        f"ab c {generate_text(3, 49)}",
        f"a bc {generate_text(3, 49)}",
        "x " * 51,
        "y " * 52,
        "z " * 70_000,
    ]
    assert_rows_equal(
        find_duplicate_passages(create_documents_df(spark, texts)),
        brute_force_passages(dict(enumerate(texts)), 51),
    )


def test_finds_passages_spanning_blocks_or_exceeding_block_size(spark):
    common_text = "all pages say just this here"
    texts = [
        f"{generate_text(n, 4)} {common_text} {generate_text(1000 + n % 140, 4)}"
        for n in range(200)
    ] + [generate_text(9, 30)] * 100
    texts += [" ".join(letter * 500 for letter in "abcdefgh")] * 6
    result_df = find_duplicate_passages(
        create_documents_df(spark, texts), min_length=8, block_bytes=1000
    )
    assert_rows_equal(result_df, brute_force_passages(dict(enumerate(texts)), 8))


def test_passage_detection_on_edge_case_rows_and_empty_input(spark):
    assert_rows_equal(
        find_duplicate_passages(create_edge_case_documents_df(spark)),
        brute_force_passages(EDGE_CASE_TEXTS, 51),
    )
    assert (
        find_duplicate_passages(create_documents_df(spark, [None, "", " "])).collect()
        == []
    )
    assert find_duplicate_passages(create_documents_df(spark, [])).collect() == []


def test_query_reports_passages_too_short_to_remove(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    texts = [f"< {passage} >", f"[ {passage} ]", generate_text(0, 200)]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = suffix_array_dedup(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert_rows_equal(result_df, [(0, 0, 51), (1, 0, 51), (2, 0, 0)])


def test_query_reports_digests_of_deduplicated_text(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    texts = dict(zip(table["doc_id"], table["text"]))
    repeated_word_counts = Counter(
        doc_id
        for doc_id, start, end in brute_force_passages(texts, 51)
        for _ in range(start, end)
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            repeated_word_counts[doc_id],
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force_removals(
            texts, 400
        ).values()
    ]
    assert_rows_equal(suffix_array_dedup(spark, str(data_dir / "sf0.001")), expected)
