"""Test MinHash signatures against exact Jaccard similarity, and clusters against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from subtally.llm.dart_minhash import hash_shingle_strips, compute_signatures
from subtally.llm.near_dedup import SimilarityConfig, find_near_duplicates
from subtally.llm.queries import minhash_near_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal


def weighted_shingles(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
    )
    return {
        (shingle, occurrence)
        for shingle, count in counts.items()
        for occurrence in range(count)
    }


def jaccard_similarity(left, right):
    intersection_size = len(left & right)
    return intersection_size / (len(left) + len(right) - intersection_size)


def brute_force_clusters(texts):
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if b not in clusters[a] and jaccard_similarity(shingles[a], shingles[b]) >= 0.8:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(cluster), len(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


def compute_text_signatures(texts, signature_length):
    return compute_signatures(
        *hash_shingle_strips(pa.array(texts), 5), signature_length
    )


@pytest.mark.parametrize(
    "pair",
    [
        (generate_text(1, 20), replace_random_words(generate_text(1, 20), 1, 1)),
        (
            generate_text(2, 30_000),
            replace_random_words(generate_text(2, 30_000), 900, 1),
        ),
        (f"{generate_text(3, 40)} " * 2, f"{generate_text(3, 40)} " * 7),
        (generate_text(4, 100), generate_text(5, 100)),
    ],
    ids=["short", "long", "weights differ", "unrelated"],
)
def test_signatures_estimate_weighted_jaccard_similarity(pair):
    left, right = compute_text_signatures(pair, 4096)
    assert np.mean(left == right) == pytest.approx(
        jaccard_similarity(*map(weighted_shingles, pair)), abs=0.03
    )


def test_signature_is_independent_of_batch_case_and_whitespace():
    text = generate_text(1, 50)
    assert (
        compute_text_signatures([text], 128)[0]
        == compute_text_signatures(
            ["", generate_text(2, 900), text.upper().replace(" ", "\n "), "x"], 128
        )[2]
    ).all()


def test_query_matches_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = brute_force_clusters(dict(zip(table["doc_id"], table["text"])))
    assert_rows_equal(minhash_near_dedup(spark, str(data_dir / "sf0.001")), expected)


@pytest.mark.parametrize("block_size", [512, 12])
def test_large_buckets_transitive_chains_and_near_threshold_pairs(spark, block_size):
    words = [f"w{n}" for n in range(400)]
    texts = [
        *(
            replace_random_words(generate_text(1, 200), 1 + seed % 7, seed)
            for seed in range(70)
        ),
        *(
            f"{generate_text(2, 150)} {replace_random_words(generate_text(100 + seed // 2, 70), 1, seed)}"
            for seed in range(80)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 100, 10)),
        *(" ".join(words[200:end]) for end in (304, 284, 267)),
        *[generate_text(3, 60)] * 90,
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(block_size=block_size)
    )
    assert_rows_equal(result_df, brute_force_clusters(dict(enumerate(texts))))


def test_long_revision_chain_matches_brute_force(spark):
    # Each text shifts by a few words; every 40th shifts far enough to be a candidate but not a near duplicate.
    starts = np.cumsum(
        [13 if revision % 40 == 0 else 4 + revision % 7 for revision in range(300)]
    )
    texts = [" ".join(f"w{n}" for n in range(start, start + 100)) for start in starts]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert_rows_equal(
        find_near_duplicates(
            create_documents_df(spark, texts), SimilarityConfig(block_size=8)
        ),
        expected,
    )


def test_edge_case_rows(spark):
    assert_rows_equal(
        find_near_duplicates(create_edge_case_documents_df(spark)),
        brute_force_clusters(EDGE_CASE_TEXTS),
    )


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
