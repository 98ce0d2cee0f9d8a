"""Vectorised word tokenisation and hashing that avoids creating a Python object per word."""

import unicodedata
from collections.abc import Callable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from subtally.llm.arrays import (
    GOLDEN_RATIO_64,
    SubstringHashes,
    flatten_bytes,
    mix64,
    owners,
    find_true_runs,
)

_BMP_SIZE = 0x10000

CharacterClass = Callable[[str], bool]


def is_visible(character: str) -> bool:
    """Match non-whitespace characters, for splitting words on whitespace only."""
    return not character.isspace()


def is_letter_or_digit(character: str) -> bool:
    """Match Unicode letters, marks and numbers, for splitting words on punctuation and symbols as well."""
    return unicodedata.category(character)[0] in "LMN"


def bytes_in_class(data: np.ndarray, belongs: CharacterClass) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character satisfies ``belongs``. Four-byte characters always match."""
    table = _build_class_table(belongs)
    mask = np.frombuffer(
        bytearray(data).translate(table[:128].tobytes() + b"\1" * 128), bool
    )
    lead_indices = np.flatnonzero(data >= 0xC2)
    byte1, byte2, byte3 = (
        data.take(lead_indices + offset, mode="clip").astype(np.int32)
        for offset in range(3)
    )
    widths = 2 + (byte1 >= 0xE0)
    leading_bits = (byte1 & 0x1F) << 6 | byte2 & 0x3F
    code_points = np.where(
        widths == 2, leading_bits, (leading_bits << 6 | byte3 & 0x3F) % _BMP_SIZE
    )
    is_excluded = ~table[code_points] & (byte1 < 0xF0)
    for offset in range(3):
        mask.put(
            lead_indices[is_excluded & (offset < widths)] + offset, False, mode="clip"
        )
    return mask


@cache
def _build_class_table(belongs: CharacterClass) -> np.ndarray:
    return np.array([belongs(chr(code_point)) for code_point in range(_BMP_SIZE)])


class Words:
    """The lower-cased word tokens of ``texts``. Text ``i`` covers the word indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, belongs: CharacterClass = is_letter_or_digit):
        self._data, self._text_offsets = flatten_bytes(pc.utf8_lower(texts))
        self._substrings = SubstringHashes(self._data)
        self._starts, self._ends = find_true_runs(
            bytes_in_class(self._data, belongs), self._text_offsets
        )
        self.offsets = np.searchsorted(self._starts, self._text_offsets)

    def __len__(self) -> int:
        return len(self._starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return owners(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return mix64(self._substrings.between(self._starts, self._ends))

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.owners] - np.arange(len(self))

    @property
    def n_bytes(self) -> np.ndarray:
        """The length of each word in UTF-8 bytes."""
        return self._ends - self._starts

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Hash the first ``n_bytes`` of each word."""
        return self._substrings.between(
            self._starts, np.minimum(self._starts + n_bytes, self._ends)
        )

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        combined = self.hashes.copy()
        for offset in range(1, n):
            combined *= GOLDEN_RATIO_64
            combined[:-offset] += self.hashes[offset:] * (
                self.remaining[:-offset] > offset
            )
        return mix64(combined)

    def character_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the inclusive word ranges ``first`` to ``last`` into code point offsets within their texts."""
        continuations = np.flatnonzero(self._data & 0xC0 == 0x80)
        text_start, start, end = (
            byte_offset - np.searchsorted(continuations, byte_offset)
            for byte_offset in (
                self._text_offsets[self.owners[first]],
                self._starts[first],
                self._ends[last],
            )
        )
        return start - text_start, end - text_start
