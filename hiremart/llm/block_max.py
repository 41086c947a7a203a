"""Exact top-k inner product search over sparse, non-negative vectors using a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (SIGIR 2011), with the blocks of all
posting lists aligned on the same entry ranges. The maximum weights of the query terms in a block give an upper bound
on the score of every entry in it. Blocks are scanned in descending order of upper bound until no remaining block can
reach the k-th highest score. A cell holds one term's postings in one block. Only non-empty cells are stored, so rare
terms use little memory.
"""

from typing import NamedTuple

import numpy as np

# Bounds and scores sum the same products in different orders, so allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-12
_INITIAL_BLOCK_COUNT = 8


class SearchResult(NamedTuple):
    """The top-k entries and their scores, in descending score order, and the number of blocks scanned."""

    entries: np.ndarray
    scores: np.ndarray
    blocks_read: int


class BlockMaxIndex:
    """An inverted index built from postings, where entry `entries[i]` has weight `weights[i]` for term `terms[i]`."""

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block: int = 64,
    ):
        self.block = block
        self.n_blocks = int(entries.max(initial=0)) // block + 1
        cells = terms.astype(np.int64) * self.n_blocks + entries // block
        order = np.argsort(cells, kind="stable")
        self._slots = (entries % block)[order].astype(np.int32)
        self._weights = weights[order]
        unique_cells, starts = np.unique(cells[order], return_index=True)
        self._first_cells = np.searchsorted(
            unique_cells, np.arange(n_terms + 1) * self.n_blocks
        )
        self._blocks = unique_cells % self.n_blocks
        self._starts = np.append(starts, len(cells))
        self._maxima = np.maximum.reduceat(self._weights, starts)

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> SearchResult:
        """Return the `k` highest-scoring entries that share a term with the query, breaking ties by lowest entry ID."""
        cells, lengths = _expand_ranges(self._first_cells, terms)
        weights = np.repeat(weights, lengths)
        upper_bounds = np.bincount(self._blocks[cells], weights * self._maxima[cells])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        entries = np.zeros(0, dtype=np.int64)
        scores = np.zeros(0)
        blocks_read = 0
        while len(pending):
            batch_size = max(_INITIAL_BLOCK_COUNT, 3 * blocks_read)
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            blocks_read += len(blocks)
            batch_scores = self._score_blocks(cells, weights, blocks)
            indices = np.flatnonzero(
                batch_scores >= scores[-1] if len(scores) == k else batch_scores
            )
            entries = np.concatenate(
                [
                    entries,
                    blocks[indices // self.block] * self.block + indices % self.block,
                ]
            )
            scores = np.concatenate([scores, batch_scores[indices]])
            top_k = np.lexsort((entries, -scores))[:k]
            entries, scores = entries[top_k], scores[top_k]
            if len(scores) == k:
                pending = pending[
                    upper_bounds[pending] + _ROUNDING_TOLERANCE >= scores[-1]
                ]
        return SearchResult(entries, scores, blocks_read)

    def _score_blocks(
        self, cells: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return the slot scores of `blocks`, flattened in block order, given the query weight for each cell."""
        block_ranks = np.full(self.n_blocks, -1)
        block_ranks[blocks] = np.arange(len(blocks))
        cell_ranks = block_ranks[self._blocks[cells]]
        selected = np.flatnonzero(cell_ranks >= 0)
        postings, lengths = _expand_ranges(self._starts, cells[selected])
        cell_idx = np.repeat(selected, lengths)
        return np.bincount(
            cell_ranks[cell_idx] * self.block + self._slots[postings],
            weights[cell_idx] * self._weights[postings],
        )


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ranges [offsets[i], offsets[i + 1]) for each i in `range_ids`, and their lengths."""
    starts = offsets[range_ids]
    lengths = offsets[range_ids + 1] - starts
    return (
        np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        + np.arange(lengths.sum()),
        lengths,
    )
