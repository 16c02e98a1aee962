"""Simple-8b integer compression: each 64-bit word holds a 4-bit selector and as many bit-packed values as fit.

See Anh and Moffat, "Index Compression Using 64-Bit Words" (2010). This variant uses selector 0 as an escape: its word
stores only the top four bits of the value in the next word, so any unsigned 64-bit integer can be packed.
"""

import numpy as np

BLOCK_VALUES = 1024
_PAYLOAD_BITS = 60
_ESCAPE, _SINGLE = 0, 15
# Values per word and bits per value, indexed by selector.
_COUNTS = (0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """For each position, return the selector that packs the most values without crossing a block boundary."""
    sentinel = np.iinfo(values.dtype).max
    padding = np.full(-len(values) % BLOCK_VALUES, sentinel, values.dtype)
    window_bits = np.concatenate([values, padding]).reshape(-1, BLOCK_VALUES)
    selectors = np.full(window_bits.shape, _SINGLE, np.uint8)
    for selector in range(_SINGLE - 1, _ESCAPE, -1):
        n_added = _COUNTS[selector] - _COUNTS[selector + 1]
        window_bits = window_bits[:, :-n_added] | window_bits[:, n_added:]
        fits = window_bits < 1 << _WIDTHS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray, n_values: int) -> np.ndarray:
    """Return the index of the first value in each word. The scan is vectorised across blocks."""
    counts = np.array(_COUNTS)
    is_start = np.zeros(n_values, bool)
    positions = np.arange(0, n_values, BLOCK_VALUES)
    while len(positions):
        is_start[positions] = True
        positions = positions + counts[selectors[positions]]
        positions = positions[(positions % BLOCK_VALUES != 0) & (positions < n_values)]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack a ``uint32`` or ``uint64`` array, returning the packed words and the word offsets of the blocks.

    Each block holds ``BLOCK_VALUES`` values, except the last, which holds the remainder. Any range of complete blocks
    can be unpacked independently.
    """
    selectors = _choose_selectors(values)
    starts = _find_word_starts(selectors, len(values))
    selectors = selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(_COUNTS[selector]):
            payload |= (
                values[slot:][value_starts].astype(np.uint64)
                << slot * _WIDTHS[selector]
            )
        words[word_indices] = (
            payload & (1 << _PAYLOAD_BITS) - 1
        ) | selector << _PAYLOAD_BITS

    single_indices = np.flatnonzero(selectors == _SINGLE)
    top_bits = values[starts[single_indices]].astype(np.uint64) >> _PAYLOAD_BITS
    escaped = single_indices[top_bits > 0]
    block_offsets = np.searchsorted(
        starts, np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    )
    return np.insert(
        words, escaped, top_bits[top_bits > 0]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def unpack(words: np.ndarray) -> np.ndarray:
    """Unpack words into a ``uint64`` array. Words with the same selector are unpacked together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    counts = np.array(_COUNTS)[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        value_starts = starts[word_indices]
        payload = words[word_indices]
        width = _WIDTHS[selector]
        for slot in range(_COUNTS[selector]):
            values[slot:][value_starts] = (payload >> slot * width) & (1 << width) - 1
    escapes = np.flatnonzero(selectors == _ESCAPE)
    values[starts[escapes]] |= words[escapes] << _PAYLOAD_BITS
    return values
