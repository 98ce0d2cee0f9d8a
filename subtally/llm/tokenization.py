"""Cached tokenization that produces the same token ids as the ``tokenizers`` library, several times faster.

Most words in a corpus are repeats. Texts are split into parts at word ends, where the tokenizer would split them
anyway. Only uncached parts are sent to the library, and the token ids are assembled with vectorized array operations.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from subtally.llm import arrays
from subtally.llm.words import bytes_in_class, is_visible

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Encoding batch size in bytes, followed by the per-worker limits on cached parts and token ids.
TOKENIZER_BATCH_BYTES = 1 << 22
_MAX_KNOWN_PARTS = 400_000
_MAX_CACHED_IDS = 1 << 22
_PARTS_PER_CALL = 2_000

# Words matching this pattern can be concatenated without changing their ids, which halves time spent in the library.
_PLAIN_WORD = r"^[ \n][!-~\x{A1}-\x{FF}]*[A-Za-z]$"
_WORDS_PER_STRING = 100

# Texts are split before these spaces when they follow a visible character, and before this punctuation after a letter.
_SPACES = " \n"
_PUNCTUATION = '!"#$%&)*,.:;?'

# Caching is enabled only if splitting this text into parts changes neither its pre-tokenization nor its token ids.
_PROBE_TEXT = " It's 12 in  New York,\n of the \t café's <|endoftext|> ... e\u0301 \u0301 中文 😀 a\u00a0 b \n\n x  "
_PROBE_TEXT += "".join(
    f"word{mark}word{mark}{mark} " for mark in _PUNCTUATION + _SPACES
)


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition, which is shipped to the executors, and the end-of-document token id."""

    definition: str
    end_id: int

    @staticmethod
    def load(file_name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return Vocabulary(
            Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return little-endian 32-bit ids and offsets, appending ``end_id`` to each text but no other special token."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    """A tokenizer wrapper with a bounded cache of encoded parts."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts = pa.array([], pa.large_binary())
        self._ids, self._offsets = self._from_library(self._parts)
        self._uses = np.zeros(0)
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        tokens = (
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        )
        self._n_letters = _count_letters(
            pa.array([token.removesuffix(suffix) for token in tokens])
        )
        self._can_cut = self._splits_at_every_cut()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._by_parts(texts) if self._can_cut else self._from_library(texts)

    def _splits_at_every_cut(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        probe = pa.array([_PROBE_TEXT])
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if pre_tokenizer is None or set(added_token_chars) & set(
            _SPACES + _PUNCTUATION
        ):
            return False
        data, offsets = arrays.flatten_bytes(probe)
        parts = [
            part.decode()
            for part in arrays.to_binary_array(data, _cuts(data, offsets)).to_pylist()
        ]
        expected = [word for word, _ in pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)]
        actual = [
            word for part in parts for word, _ in pre_tokenizer.pre_tokenize_str(part)
        ]
        return expected == actual and np.array_equal(
            self._by_parts(probe)[0], self._from_library(probe)[0]
        )

    def _from_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, "<u4")], []
        for start in range(0, len(texts), _PARTS_PER_CALL):
            batch = (
                texts[start : start + _PARTS_PER_CALL]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            batch_ids = [
                enc.ids
                for enc in self._tokenizer.encode_batch_fast(
                    batch.tolist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            sizes.extend(map(len, batch_ids))
        return np.concatenate(ids), arrays.sizes_to_offsets(np.array(sizes, np.int64))

    def _from_library_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_from_library`, but concatenates plain words. Each ends at the token with its last letter."""
        data, offsets = arrays.flatten_bytes(words)
        ids, _ = self._from_library(
            arrays.to_binary_array(
                data, np.append(offsets[:-1:_WORDS_PER_STRING], len(data))
            )
        )
        token_letter_offsets = arrays.sizes_to_offsets(
            self._n_letters.take(ids, mode="clip")
        )
        word_letter_offsets = arrays.sizes_to_offsets(_count_letters(words))
        ends = np.searchsorted(token_letter_offsets, word_letter_offsets)
        is_aligned = ends[-1] == len(ids) and np.array_equal(
            token_letter_offsets[ends], word_letter_offsets
        )
        return (ids, ends) if is_aligned else self._from_library(words)

    def _by_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = arrays.flatten_bytes(texts)
        part_offsets = _cuts(data, text_offsets)
        ids, offsets = self._ids_of(
            self._look_up(arrays.to_binary_array(data, part_offsets))
        )
        self._forget_rare_parts()
        return ids, offsets[np.searchsorted(part_offsets, text_offsets)]

    def _look_up(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each part, encoding and inserting any cache misses."""
        n_cached = len(self._parts)
        encoded = pa.concat_arrays([self._parts, parts]).dictionary_encode()
        misses = encoded.dictionary[n_cached:]
        is_plain = pc.match_substring_regex(
            misses.cast(pa.large_string()), _PLAIN_WORD
        ).to_numpy(zero_copy_only=False)
        plain_words = misses.filter(is_plain)
        other_parts = misses.filter(~is_plain)
        self._parts = pa.concat_arrays([self._parts, plain_words, other_parts])
        for ids, offsets in (
            self._from_library_joined(plain_words),
            self._from_library(other_parts),
        ):
            self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
            self._ids = np.append(self._ids, ids)
        new_indices = (
            n_cached
            + np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        indices = np.append(np.arange(n_cached), new_indices)[
            encoded.indices.to_numpy()[n_cached:]
        ]
        self._uses = np.append(self._uses, np.zeros(len(misses))) + np.bincount(
            indices, minlength=len(self._parts)
        )
        return indices

    def _ids_of(self, cache_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(self._offsets)[cache_indices]
        return self._ids[
            arrays.concat_ranges(self._offsets[cache_indices], sizes)
        ], arrays.sizes_to_offsets(sizes)

    def _forget_rare_parts(self) -> None:
        entry_sizes = (
            np.diff(self._offsets) + np.diff(arrays.flatten_bytes(self._parts)[1]) // 4
        )
        if len(entry_sizes) > _MAX_KNOWN_PARTS or entry_sizes.sum() > _MAX_CACHED_IDS:
            retained_indices = np.argsort(-self._uses / (entry_sizes + 1))[
                : _MAX_KNOWN_PARTS * 3 // 4
            ]
            retained_indices = retained_indices[
                np.cumsum(entry_sizes[retained_indices]) <= _MAX_CACHED_IDS * 3 // 4
            ]
            self._ids, self._offsets = self._ids_of(retained_indices)
            self._parts, self._uses = (
                self._parts.take(retained_indices),
                self._uses[retained_indices] * 0.9,
            )


def _count_letters(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(texts)
    return np.diff(
        arrays.sizes_to_offsets(_is_in_charset(data, string.ascii_letters))[offsets]
    )


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in charset for byte in range(256))),
        bool,
    )


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        bytes_in_class(data, is_visible)[:-1] & _is_in_charset(data, _SPACES)[1:]
    )
    is_boundary[1:-1] |= (
        _is_in_charset(data, string.ascii_letters)[:-1]
        & _is_in_charset(data, _PUNCTUATION)[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)
