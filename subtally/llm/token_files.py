"""Read and write a tokenized corpus as Simple-8b files sorted by ascending ``doc_id``.

A ``.s8b`` file consists of little-endian 64-bit words. Each offset array includes a final end offset:

    magic | encoded words | block word offsets | block token offsets |
    document ids | document token offsets | block count | document count | magic

``manifest.parquet`` in the same folder lists each file with its global token offset. Every task attempt writes
uniquely named files, and Spark commits the manifest rows of only one attempt. Files from uncommitted attempts are
therefore never read, and a folder without a manifest is incomplete. The folder must be on a file system accessible to
both Spark and Arrow.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtally.llm import arrays, simple8b, tokenization
from subtally.llm.corpus import select_texts
from subtally.llm.execution import Columns, map_partitions, split_batches, settle
from subtally.llm.tokenization import Vocabulary
from subtally.operators.sequences import ChunkedWindow, preceding_sum
from subtally.sources.files import SharedPath
from subtally.sources.stores import FolderStore

MAGIC = b"SIMPLE8B"
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, n_documents long, n_tokens long, n_bytes long"
)
_WORD_BYTES = 8
_TOKENS_PER_READ = 1 << 20


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, file_tokens: int = 1 << 28
) -> DataFrame:
    """Write each document's token ids, followed by the end-of-document id, to ``folder`` and return the manifest.

    Files roll over shortly after reaching ``file_tokens`` tokens; documents never span files. A null or empty text
    produces only the end-of-document id, and an empty input produces an empty manifest. See :mod:`subtally.llm` for
    other edge cases. Raises ``FileExistsError`` if the folder already contains a complete corpus.
    """
    spark = docs.sparkSession
    output_path = SharedPath(spark, folder)
    if (output_path / f"{_MANIFEST}.parquet").exists():
        raise FileExistsError(f"{folder} holds token files already")
    output_path.make_folder()
    sorted_docs = (
        select_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    write = partial(
        _write_partition,
        folder=output_path.uri(),
        vocabulary=vocabulary,
        file_tokens=file_tokens,
    )
    files = settle(
        map_partitions(sorted_docs, write, _MANIFEST_SCHEMA).withColumn(
            "corpus", lit(0)
        )
    )
    manifest = ChunkedWindow(files, "corpus", ["first_doc_id"]).scan(
        files, start=preceding_sum("n_tokens")
    )
    return FolderStore(spark, folder).write(_MANIFEST, manifest.drop("corpus"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` contains the token ids as little-endian unsigned 32-bit integers.
    """
    files = FolderStore(spark, folder).read(_MANIFEST).select("file", "start")
    partitioned_files = files.repartition(max(files.count(), 1))
    read = partial(_read_partition, folder=SharedPath(spark, folder).uri())
    return map_partitions(
        partitioned_files, read, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file. The tokens of ``doc_ids[i]`` start at ``doc_offsets[i]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        n_words = file.size() // _WORD_BYTES
        if n_words < 4 or any(
            file.read_at(_WORD_BYTES, offset) != MAGIC
            for offset in (0, file.size() - _WORD_BYTES)
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_documents = self._words(n_words - 3, 2).astype(np.int64)
        bounds = arrays.sizes_to_offsets(
            [n_blocks + 1, n_blocks + 1, n_documents, n_documents + 1]
        )
        index = self._words(n_words - 3 - bounds[-1], bounds[-1]).astype(np.int64)
        self._word_offsets, self._token_offsets, self.doc_ids, self.doc_offsets = (
            np.split(index, bounds[1:-1])
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        first = arrays.positions_to_rows(self._token_offsets, start)
        last = np.searchsorted(self._token_offsets, end)
        words = self._words(
            1 + self._word_offsets[first],
            self._word_offsets[last] - self._word_offsets[first],
        )
        base_offset = self._token_offsets[first]
        return simple8b.decode(words)[start - base_offset : end - base_offset].astype(
            "<u4"
        )

    def _words(self, start: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(int(count) * _WORD_BYTES, int(start) * _WORD_BYTES),
            "<u8",
        )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    file_tokens: int,
) -> Iterator[Columns]:
    file_system, path = _resolve_filesystem(folder)
    remaining_batches = split_batches(
        batches, "text", min(tokenization.TOKENIZER_BATCH_BYTES, file_tokens)
    )
    for first_batch in remaining_batches:
        first_doc_id = first_batch["doc_id"][0].as_py()
        name = f"tokens-{first_doc_id:020d}-{uuid.uuid4().hex[:12]}.s8b"
        with file_system.open_output_stream(f"{path}/{name}") as file:
            file_stats = _write_file(
                file, chain([first_batch], remaining_batches), vocabulary, file_tokens
            )
        yield [[value] for value in (name, first_doc_id, *file_stats)]


def _write_file(
    file: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    file_tokens: int,
) -> tuple[int, int, int]:
    """Write documents from ``batches`` until the file is full, and return its document, token and byte counts."""
    word_offsets = []
    token_offsets = []
    doc_ids = []
    doc_offsets = []
    n_words = n_tokens = 0
    file.write(MAGIC)
    for batch in batches:
        ids, offsets = vocabulary.encode(batch["text"])
        encoded = simple8b.encode(ids)
        file.write(encoded.words.astype("<u8").tobytes())
        word_offsets.append(n_words + encoded.word_offsets[:-1])
        token_offsets.append(n_tokens + encoded.value_offsets[:-1])
        doc_ids.append(batch["doc_id"].to_numpy().copy())
        doc_offsets.append(n_tokens + offsets[:-1])
        n_words = n_words + len(encoded.words)
        n_tokens = n_tokens + len(ids)
        if n_tokens >= file_tokens:
            break
    counts = [sum(map(len, word_offsets)), sum(map(len, doc_ids))]
    footer = [
        *word_offsets,
        [n_words],
        *token_offsets,
        [n_tokens],
        *doc_ids,
        *doc_offsets,
        [n_tokens],
        counts,
    ]
    file.write(np.concatenate(footer).astype("<i8").tobytes() + MAGIC)
    return counts[1], n_tokens, file.tell()


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[Columns]:
    file_system, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as handle:
            file = TokenFile(handle)
            batch_starts = np.flatnonzero(
                arrays.is_run_start(file.doc_offsets[:-1] // _TOKENS_PER_READ)
            )
            for start, end in pairwise([*batch_starts, len(file.doc_ids)]):
                offsets = file.doc_offsets[start : end + 1]
                ids = arrays.to_binary_array(
                    file.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                )
                yield file.doc_ids[start:end], entry["start"] + offsets[:-1], np.diff(
                    offsets
                ), ids


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for ``uri``, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
