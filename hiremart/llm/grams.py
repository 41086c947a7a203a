"""Byte n-grams packed into integers.

An n-gram is a byte plus its preceding context, packed at nine bits per symbol with the latest in the lowest bits.
Symbols are never 0, so an n-gram's magnitude determines its order, and dropping its most significant symbol gives its
parent in the context tree.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SYMBOL_BITS = 9
WINDOW_BYTES = 2 * 1024 * 1024

_START_SYMBOL = 257


def gram_mask(order: int) -> int:
    """Return the bit mask covering a byte and the `order` symbols before it."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def find(ascending: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each query's insertion index and whether it was found."""
    indices = np.searchsorted(ascending, queries)
    found = (
        ascending.take(indices, mode="clip") == queries
        if len(ascending)
        else np.zeros(len(queries), dtype=bool)
    )
    return indices, found


def iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window of text bytes, yield the n-gram at every byte, the row indices and their window offsets."""
    contents = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = contents.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[contents.offset :][
        : len(contents) + 1
    ]
    for start in range(offsets[0], offsets[-1], WINDOW_BYTES):
        end = min(start + WINDOW_BYTES, offsets[-1])
        overlap = min(order, start)
        symbols = np.ones(order + end - start, dtype=np.int16)
        symbols[order - overlap :] += np.frombuffer(byte_buffer, np.uint8)[
            start - overlap : end
        ]
        bounds = np.clip(offsets, start, end) - start
        rows = np.flatnonzero(np.diff(bounds))
        ngrams = np.zeros(end - start, dtype=np.int64)
        for lag in range(order, -1, -1):
            lagged_symbols = symbols[order - lag : len(symbols) - lag].copy()
            pad_indices = (offsets[rows, None] - start + np.arange(lag)).ravel()
            lagged_symbols[
                pad_indices[(pad_indices >= 0) & (pad_indices < len(ngrams))]
            ] = _START_SYMBOL
            ngrams <<= SYMBOL_BITS
            ngrams |= lagged_symbols
        yield ngrams, rows, bounds[rows]
