"""Simple-8b integer encoding (Anh and Moffat, 2010), vectorized across blocks.

The top 4 bits of a 64-bit word select how many values are packed into the other 60. No word spans two
blocks, so decoding can start at any block. A value that is negative or at least ``2**60 - 1`` is
escaped: an all-ones word, followed by one word for each of its 32-bit halves.
"""

import numpy as np

from closecall.llm.pieces import lengths_to_offsets

BLOCK_SIZE = 512

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

SELECTOR_MAX_VALUES = np.array(
    [(1 << width) - 1 for width in SELECTOR_BIT_WIDTHS], np.uint64
)
SINGLE_VALUE_SELECTOR = len(SELECTOR_BIT_WIDTHS) - 1
ESCAPE = np.uint64(2**64 - 1)
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """For each start position, return the selector that packs the most values without crossing a block boundary."""
    n_blocks = -(-len(values) // BLOCK_SIZE)
    sentinel = SINGLE_VALUE_SELECTOR + 1
    min_selectors = np.full(n_blocks * BLOCK_SIZE, sentinel, np.uint8)
    min_selectors[: len(values)] = np.searchsorted(SELECTOR_MAX_VALUES, values)
    window_max = np.pad(
        min_selectors.reshape(n_blocks, BLOCK_SIZE),
        ((0, 0), (0, 1)),
        constant_values=sentinel,
    ).ravel()
    selectors = np.full(len(window_max), SINGLE_VALUE_SELECTOR, np.uint8)
    for selector in reversed(range(SINGLE_VALUE_SELECTOR)):
        # Each count is at most twice the next, so two windows of the previous length cover one of this length.
        shift = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        window_max[:-shift] = np.maximum(window_max[:-shift], window_max[shift:])
        selectors -= window_max <= selector
    return selectors.reshape(n_blocks, BLOCK_SIZE + 1)[:, :BLOCK_SIZE].ravel()


def _word_starts(selectors: np.ndarray, size: int) -> np.ndarray:
    """Return the start position of each word under greedy packing, scanning all blocks in lockstep."""
    is_start = np.zeros(size, bool)
    positions = np.arange(0, size, BLOCK_SIZE)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[(positions % BLOCK_SIZE > 0) & (positions < size)]
    return np.flatnonzero(is_start)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode 64-bit integers, returning the packed words and the number of words per block."""
    values = ids.astype(np.int64, copy=False).view(np.uint64)
    clipped = np.minimum(values, SELECTOR_MAX_VALUES[SINGLE_VALUE_SELECTOR])
    densest = _densest_selectors(clipped)
    starts = _word_starts(densest, len(values))
    selectors = densest[starts]
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        for lane in range(SELECTOR_COUNTS[selector]):
            packed |= clipped[lane:][offsets] << (lane * SELECTOR_BIT_WIDTHS[selector])
        words[word_indices] = packed

    escape_indices = np.flatnonzero(words == ESCAPE)
    escaped = values[starts[escape_indices]]
    halves = np.column_stack(
        [escaped >> 32, escaped & LOW_32_BITS_MASK]
    ).ravel() | np.uint64(SINGLE_VALUE_SELECTOR << 60)
    block_ids = np.concatenate([starts, starts[escape_indices].repeat(2)]) // BLOCK_SIZE
    return np.insert(words, (escape_indices + 1).repeat(2), halves), np.bincount(
        block_ids
    )


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode packed words into integers. ``words`` must consist of complete blocks."""
    escape_indices = np.flatnonzero(words == ESCAPE)
    escaped = (words[escape_indices + 1] << 32) | (
        words[escape_indices + 2] & LOW_32_BITS_MASK
    )
    words = np.delete(words, np.concatenate([escape_indices + 1, escape_indices + 2]))
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        offsets = starts[word_indices]
        packed = words[word_indices]
        for lane in range(SELECTOR_COUNTS[selector]):
            values[lane:][offsets] = (
                packed >> (lane * SELECTOR_BIT_WIDTHS[selector])
            ) & SELECTOR_MAX_VALUES[selector]
    values[starts[:-1][words == ESCAPE]] = escaped
    return values.view(np.int64)
