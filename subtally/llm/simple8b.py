"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

Each 64-bit word has a selector in its top four bits and a 60-bit payload. The selector gives the number of equal-width
values in the payload, packed from the lowest bits up. Values wider than 60 bits are escaped: a word with selector 0
stores the high bits and the next word stores the rest. Words never span blocks, so blocks decode independently.
"""

from typing import NamedTuple

import numpy as np

from subtally.llm.arrays import sizes_to_offsets

# Value count and bit width for each selector. Selector 0 is the escape code and selector 1 is a run of zeros.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_ESCAPE, _SINGLE = 0, 15

BLOCK_VALUES = 1024
_PAYLOAD_BITS = 60
_PAYLOAD_MASK = np.uint64((1 << _PAYLOAD_BITS) - 1)


class EncodedBlocks(NamedTuple):
    """Encoded words with the word and value offset of each block. Both offset arrays include the end offset."""

    words: np.ndarray
    word_offsets: np.ndarray
    value_offsets: np.ndarray


def encode(values: np.ndarray) -> EncodedBlocks:
    """Encode unsigned ``values``, greedily packing as many as possible into each word."""
    value_offsets = np.append(np.arange(0, len(values), BLOCK_VALUES), len(values))
    densest_selectors = _find_densest_selectors(values, value_offsets)
    starts = _find_word_starts(densest_selectors, value_offsets)
    selectors = densest_selectors[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        fields = values[starts[indices] + np.arange(COUNTS[selector])[:, None]].astype(
            np.uint64
        ) << _shifts(selector)
        words[indices] |= np.bitwise_or.reduce(fields) & _PAYLOAD_MASK

    high_bits = values[starts].astype(np.uint64) >> _PAYLOAD_BITS
    escape_indices = np.flatnonzero(high_bits)
    word_offsets = np.searchsorted(starts, value_offsets)
    word_offsets += np.searchsorted(escape_indices, word_offsets)
    return EncodedBlocks(
        np.insert(words, escape_indices, high_bits[escape_indices]),
        word_offsets,
        value_offsets,
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the words of complete blocks, unpacking all words with the same selector in one vectorized step."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = sizes_to_offsets(COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        indices = np.flatnonzero(selectors == selector)
        fields = words[indices] >> _shifts(selector) & np.uint64(
            (1 << int(WIDTHS[selector])) - 1
        )
        values[offsets[indices] + np.arange(COUNTS[selector])[:, None]] = fields
    escape_indices = np.flatnonzero(selectors == _ESCAPE)
    values[offsets[escape_indices]] |= words[escape_indices] << _PAYLOAD_BITS
    return values


def _shifts(selector: int) -> np.ndarray:
    return (np.arange(COUNTS[selector]) * WIDTHS[selector]).astype(np.uint64)[:, None]


def _find_densest_selectors(
    values: np.ndarray, block_offsets: np.ndarray
) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values without crossing a block boundary."""
    selectors = np.full(len(values), _SINGLE, np.uint8)
    window_max = values
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        step = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-step], window_max[step:])
        fits = window_max < 1 << int(WIDTHS[selector])
        cross_block_starts = (
            block_offsets[1:-1, None] - np.arange(1, COUNTS[selector])
        ).ravel()
        fits[cross_block_starts[cross_block_starts < len(fits)]] = False
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the position of each word's first value, scanning all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        in_block = positions < ends
        positions = positions[in_block]
        ends = ends[in_block]
    return np.flatnonzero(is_start)
