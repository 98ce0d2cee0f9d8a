"""Test packing plans against lower bounds, and packed sequences against each document's token ids."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from subtally.llm.packing import assemble_sequences, split_into_pieces, pack
from subtally.llm.packing_plan import solve_configuration_lp, plan_packing
from subtally.llm.queries import best_fit_packing
from subtally.llm.tokenization import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
)
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("word_bpe_49k.json", end_id=1)


def count_sequences(placements, capacity):
    """Assert that (sequence_id, offset, length) placements are contiguous and fit, and return the sequence count."""
    used = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == used[sequence_id] <= capacity - length
        used[sequence_id] += length
    return len(used)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)), st.integers(1, 12))
def test_plan_assigns_every_piece_exactly_once(histogram, n_groups):
    ranks, placements = defaultdict(list), []
    for length, start, end, per_sequence, sequence_id, offset in plan_packing(
        histogram, 40, n_groups
    ):
        ranks[length] += range(start, end)
        positions = (divmod(n, per_sequence) for n in range(end - start))
        placements += [
            (sequence_id + sequence_delta, offset + slot * length, length)
            for sequence_delta, slot in positions
        ]
    assert ranks == {length: list(range(count)) for length, count in histogram.items()}
    count_sequences(placements, 40)


def test_configuration_lp_outperforms_longest_first_packing():
    # Longest-first packing pairs 4 with 4 and needs 3.5 sequences.
    solution = solve_configuration_lp(np.array([4, 3]), np.array([3.0, 6.0]), 10)
    assert solution == [([0, 1, 1], pytest.approx(3))]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(1)
    lengths = Counter(
        int(rng.lognormvariate(6.5, 1)) % 4096 + 1 for _ in range(100_000)
    )
    plan = plan_packing({length: n * 100_003 for length, n in lengths.items()}, 4096)
    n_sequences = max(
        sequence_id + (end - start) // per_sequence
        for _, start, end, per_sequence, sequence_id, _ in plan
    )
    assert len(plan) < 20_000
    assert n_sequences < 1.001 * sum(lengths.elements()) * 100_003 / 4096


def test_query_is_within_one_sequence_of_lower_bound(spark, data_dir):
    rows = (
        best_fit_packing(spark, str(data_dir / "sf0.01"))
        .select("sequence_id", "offset", "length")
        .collect()
    )
    assert count_sequences(rows, 4096) < sum(row.length for row in rows) / 4096 + 2


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id as doc_id", "0 as piece", "if(id % 3 = 0, id % 99 + 1, 25) as length"
    )
    pieces_df = pieces_df.selectExpr(
        "*", "'own' as rank", "'own' as row", "'old' as offset"
    )
    rows = pack(pieces_df, 100).collect()
    assert_rows_equal(pack(pieces_df.repartition(3), 100), rows)
    count_sequences([(row.sequence_id, row.offset, row.length) for row in rows], 100)
    assert len(rows) == 3000 and rows[0].rank == rows[0].row == "own"


def test_edge_case_rows_round_trip_through_packed_sequences(spark, vocabulary):
    capacity = 512
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    pieces_by_doc = defaultdict(dict)
    packed_df = pack(
        split_into_pieces(create_edge_case_documents_df(spark), vocabulary, capacity),
        capacity,
    )
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) == sequence.length <= capacity
        for entry, piece_tokens in zip(
            sequence.pieces,
            np.split(token_ids, [entry.offset for entry in sequence.pieces[1:]]),
        ):
            pieces_by_doc[entry.doc_id][entry.piece] = piece_tokens.tolist()
    for doc_id, text in EDGE_CASE_TEXTS.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert pieces_by_doc.pop(doc_id) == dict(
            enumerate(
                token_ids[pos : pos + capacity]
                for pos in range(0, len(token_ids), capacity)
            )
        )
    assert not pieces_by_doc


def test_empty_input_and_invalid_lengths(spark, vocabulary):
    assert (
        pack(split_into_pieces(create_documents_df(spark, []), vocabulary)).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, None), (2, 0, 0), (3, 0, 4097)],
            )
        )
