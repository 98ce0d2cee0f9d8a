"""Test token ids against the tokenizers library, and round trips through Simple-8b encoding and token files."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer, normalizers

from subtally.llm import simple8b, tokenization
from subtally.llm.queries import binary_token_output
from subtally.llm.token_files import TokenFile, read_token_files, write_token_files
from subtally.llm.tokenization import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_edge_case_documents_df,
    generate_text,
)
from tests.support import assert_rows_equal

SPACES = [" ", "  ", "\n", "\u00a0", "\x85", "\x1c"]
WORDS = ["a", " café", " İs", " Of"]
FRAGMENTS = [
    *SPACES,
    *WORDS,
    "'",
    "s",
    "'ll",
    "12",
    ".",
    '"',
    "$",
    "ΑΣ",
    "\u0301",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both(request):
    vocabulary = Vocabulary.load(request.param, end_id=7)
    return vocabulary, Tokenizer.from_str(vocabulary.definition)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def assert_same_token_ids(vocabulary, tokenizer, texts):
    token_ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:])[:-1]
    ] == expected


def expected_rows(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    start = 0
    for doc_id in sorted(texts):
        token_ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0], "<u4"
        )
        yield doc_id, start, len(token_ids), token_ids.tobytes()
        start += len(token_ids)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_segmented_encoding_matches_reference_tokenizer(both, texts):
    assert_same_token_ids(*both, texts)


def test_full_cache_does_not_affect_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokenization, "_MAX_KNOWN_PARTS", 40)
    for seed in range(4):
        assert_same_token_ids(*both, [generate_text(seed, 300)])


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.normalizer = normalizers.Strip()
    assert_same_token_ids(
        Vocabulary(tokenizer.to_str(), 0), tokenizer, [f" {generate_text(1, 30)} ", ""]
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 64), st.sampled_from([1, 2, 7, 130, 1100])), max_size=6
    )
)
def test_simple8b_blocks_round_trip_independently(runs):
    values = np.array(
        [(1 << width) - 1 >> n % 3 for width, count in runs for n in range(count)],
        np.uint64,
    )
    words, word_offsets, value_offsets = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words), values)
    for block, expected in zip(
        np.split(words, word_offsets[1:]),
        np.split(values, value_offsets[1:]),
        strict=True,
    ):
        assert np.array_equal(simple8b.decode(block), expected)


def test_simple8b_word_layout():
    three_20_bit_values = 0xD_0C350_00002_00001
    one_60_bit_value = 0xF << 60 | 3
    assert simple8b.encode(np.array([1, 2, 50_000, 3], np.uint32)).words.tolist() == [
        three_20_bit_values,
        one_60_bit_value,
    ]
    assert simple8b.encode(np.zeros(120, np.uint32)).words.tolist() == [1 << 60]
    assert simple8b.encode(np.array([9 << 60 | 5], np.uint64)).words.tolist() == [
        9,
        0xF << 60 | 5,
    ]


def test_multi_file_output_preserves_order_and_supports_random_access(
    spark, tmp_path, vocabulary
):
    texts = [generate_text(seed, 10 * seed) for seed in range(60)]
    manifest_df = write_token_files(
        create_documents_df(spark, texts).repartition(5),
        str(tmp_path),
        vocabulary,
        file_tokens=5000,
    )
    expected = list(expected_rows(vocabulary, dict(enumerate(texts))))
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)

    token_stream = np.frombuffer(b"".join(row[3] for row in expected), "<u4")
    files = sorted(manifest_df.collect())
    assert (
        len(files) > 5
        and sum(file.n_bytes for file in files) < 0.6 * token_stream.nbytes
    )
    with pa.OSFile(str(tmp_path / files[2].file)) as file_handle:
        assert np.array_equal(
            TokenFile(file_handle).tokens(1000, 2100),
            token_stream[files[2].start :][1000:2100],
        )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader((tmp_path / files[2].file).read_bytes()[:-16]))
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, texts), str(tmp_path), vocabulary)


def test_ignores_files_from_failed_task_attempts(spark, tmp_path, vocabulary):
    class FailingVocabulary(Vocabulary):
        def encode(self, texts):
            if TaskContext.get().attemptNumber() == 0 and "last" in texts.to_pylist():
                raise ConnectionError("lost the executor")
            return Vocabulary.encode(self, texts)

    texts = [*(generate_text(seed, 200) for seed in range(5)), "last"]
    manifest_df = write_token_files(
        create_documents_df(spark, texts),
        str(tmp_path),
        FailingVocabulary(vocabulary.definition, 0),
        500,
    )
    assert manifest_df.count() < len(list(tmp_path.glob("*.s8b")))
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)),
        expected_rows(vocabulary, dict(enumerate(texts))),
    )


def test_edge_case_rows(spark, tmp_path, vocabulary):
    write_token_files(
        create_edge_case_documents_df(spark), f"{tmp_path}/a folder", vocabulary
    )
    assert_rows_equal(
        read_token_files(spark, f"{tmp_path}/a folder"),
        expected_rows(vocabulary, EDGE_CASE_TEXTS),
    )


def test_empty_input(spark, tmp_path, vocabulary):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path), vocabulary
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_reports_checksums(spark, data_dir, vocabulary):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = expected_rows(vocabulary, dict(zip(table["doc_id"], table["text"])))
    checksums = [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert_rows_equal(binary_token_output(spark, str(data_dir / "sf0.001")), checksums)
