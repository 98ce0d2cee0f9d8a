"""Test lookup table balance and stability, and the assignment of rows to shards."""

import re
from collections import Counter

import pytest

from subtally.llm.__main__ import main
from subtally.llm.queries import read_table
from subtally.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from subtally.sources.stores import FolderStore
from tests.llm.support import create_documents_df, create_edge_case_documents_df
from tests.support import assert_rows_equal, get_physical_plan


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(build_lookup_table(make_shard_names(64))).values()) == {
        1024,
        1025,
    }


def test_removing_shard_reassigns_few_slots_of_other_shards():
    shards = make_shard_names(50)
    before = build_lookup_table(shards)
    after = build_lookup_table(shards[:20] + shards[21:])
    assert sum(
        old not in (new, shards[20]) for old, new in zip(before, after)
    ) < 0.01 * len(before)
    assert build_lookup_table(shards[::-1]) == before


@pytest.mark.parametrize(
    ("shards", "size"),
    [([], 7), (["a", "a"], 7), (["a,b"], 7), (["a"], 9), (list("abc"), 2)],
)
def test_rejects_invalid_config(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_distributes_rows_evenly_without_shuffle_or_python_operators(spark):
    sharded_df = assign_shards(spark.range(40_000), make_shard_names(8), key="id")
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Exchange hashpartitioning",
        get_physical_plan(sharded_df),
    )
    assert all(
        4700 < n < 5300 for _, n in sharded_df.groupBy("shard").count().collect()
    )


def test_writes_all_edge_case_rows_to_assigned_shards(spark, tmp_path):
    docs_df = create_edge_case_documents_df(spark)
    lookup_table = build_lookup_table(list("abc"), 101)
    rows = write_shards(
        docs_df,
        FolderStore(spark, str(tmp_path)),
        "shards",
        list("abc"),
        table_size=101,
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in docs_df.collect()
    )
    assert all(
        row.shard == lookup_table[row.slot] and row.score == "score" for row in rows
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )


def test_empty_input(spark, tmp_path):
    assert (
        write_shards(
            create_documents_df(spark, []),
            FolderStore(spark, str(tmp_path)),
            "shards",
            ["a"],
        ).collect()
        == []
    )


def test_cli_writes_every_document_and_reports_its_shard(spark, data_dir, tmp_path):
    main(
        [
            "document_shards",
            "--source",
            str(data_dir / "sf0.001"),
            "--target",
            str(tmp_path),
        ]
    )
    written_df, report_df = (
        FolderStore(spark, str(tmp_path)).read(name)
        for name in ("shards", "document_shards")
    )
    assert_rows_equal(
        written_df.drop("slot", "shard"),
        read_table(spark, str(data_dir / "sf0.001"), "documents").collect(),
    )
    assert_rows_equal(
        report_df.select("doc_id", "shard"),
        written_df.select("doc_id", "shard").collect(),
    )
