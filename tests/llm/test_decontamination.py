"""Test local alignment against a reference Smith-Waterman implementation, and detection of injected benchmark leaks."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from subtally.llm import decontamination
from subtally.llm.alignment import GAP, MATCH, MISMATCH, compute_local_alignments
from subtally.llm.decontamination import score_contamination, find_leaks
from subtally.llm.execution import settle
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=14)


def create_benchmark_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def brute_force_best_score(item, passage):
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[i + 1] + GAP,
                    row[i] + GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_alignment_scores_match_brute_force(pairs):
    alignments = compute_local_alignments(
        *([np.array(pair[side]) for pair in pairs] for side in (0, 1))
    )
    for (item, passage), (score, start, end) in zip(pairs, alignments):
        assert (
            score
            == brute_force_best_score(item, passage)
            == brute_force_best_score(item, passage[start:end])
        )


def test_flags_verbatim_and_edited_copies_but_not_clean_documents(spark):
    items = [generate_text(seed, 40).rstrip(".") for seed in range(6)]
    words = [item.split() for item in items]
    injected_snippets = [
        items[0],
        ", ".join(words[1]).upper(),
        " ".join("other" if i % 5 == 4 else word for i, word in enumerate(words[2])),
        " ".join(
            f"{word} indeed" if i % 8 == 0 else word
            for i, word in enumerate(words[3])
            if i % 8 != 4
        ),
        " ".join(words[4][10:26]),
        " ".join(words[5][:5]),
        " ".join(reversed(words[5])),
    ]
    texts = [
        f"{generate_text(100 + n, 300)} {snippet} {generate_text(200 + n, 300)}"
        for n, snippet in enumerate(injected_snippets + [""] * 30)
    ]
    results = collect_by_id(
        score_contamination(
            create_documents_df(spark, texts),
            create_benchmark_df(spark, enumerate(items)),
        )
    )
    assert len(results) == len(texts)
    assert {
        doc_id: [leak.item_id for leak in row.leaks]
        for doc_id, row in results.items()
        if row.contaminated
    } == {n: [n] for n in range(5)}
    assert (
        results[0].score
        == results[1].score
        == 1
        > results[2].score
        > results[5].score
        == 0
    )
    assert texts[0][results[0].leaks[0].start : results[0].leaks[0].end] == items[0]


def test_detects_item_leaked_into_half_the_corpus(spark):
    item = generate_text(1, 25)
    texts = [f"{generate_text(100 + n, 30)} {item * (n % 2)}" for n in range(300)]
    assert collect_by_id(
        find_leaks(
            create_documents_df(spark, texts), create_benchmark_df(spark, [(7, item)])
        )
    ).keys() == set(range(1, 300, 2))


def test_long_item_matches_fully_without_widening_other_passages(spark, monkeypatch):
    materialized_dfs = []

    def settle_spy(df):
        materialized_dfs.append(settle(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "settle", settle_spy)
    short_item, long_item = (
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("s", 20), ("l", 1500))
    )
    texts = [
        f"{generate_text(n, 5000)} {short_item} {generate_text(100 + n, 5000)}"
        for n in range(10)
    ] + [f"{short_item} {long_item}"]
    leaks = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, [(0, short_item), (1, long_item)]),
    )
    assert sorted(row[:3] for row in leaks.collect()) == [
        *((doc_id, 0, 1) for doc_id in range(11)),
        (10, 1, 1),
    ]
    (passages,) = (df for df in materialized_dfs if "passage_words" in df.columns)
    assert (
        max(
            len(row.passage_words)
            for row in passages.filter("doc_id < 10 and size(hits) > 3").collect()
        )
        < 150
    )


def test_handles_edge_case_rows(spark):
    longest_doc_id = max(EDGE_CASE_TEXTS)
    suffix = " ".join(EDGE_CASE_TEXTS[longest_doc_id].split()[-30:])
    duplicate_text = EDGE_CASE_TEXTS[3]
    items = [
        (1, None),
        (2, ""),
        (3, "a"),
        (None, suffix),
        (9, duplicate_text),
        (8, duplicate_text.upper()),
        (9, duplicate_text),
    ]
    benchmark_df = with_conflicting_columns(
        create_benchmark_df(spark, items).toDF("number", "text")
    ).drop("item_id")
    results = collect_by_id(
        score_contamination(
            create_edge_case_documents_df(spark),
            benchmark_df.withColumnRenamed("number", "item_id"),
        )
    )
    leaks = {
        doc_id: [leak.item_id for leak in row.leaks] for doc_id, row in results.items()
    }
    assert leaks == dict.fromkeys(EDGE_CASE_TEXTS, []) | {
        3: [8],
        4: [8],
        longest_doc_id: [None],
    }


def test_handles_empty_tables(spark):
    assert (
        score_contamination(
            create_documents_df(spark, []),
            create_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )
    assert score_contamination(
        create_documents_df(spark, [generate_text(1, 20)]),
        create_benchmark_df(spark, []),
    ).collect() == [(0, False, 0.0, 0, [])]
