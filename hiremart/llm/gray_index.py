"""A hierarchical index for Hamming distance search over 64-bit fingerprints in Gray code order.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (EDBT
2015). Adjacent fingerprints in Gray order share most of their leading bits. Each node covers a contiguous range and
stores the bits common to that range that no ancestor already stores. A search accumulates the distance as it descends
and prunes a subtree as soon as the limit is exceeded. At a leaf, the accumulated distance is exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4
VISITS_AT_ONCE = 65_536


class Level(NamedTuple):
    """One tree level. Node `n` covers `span` indices from `n * span` and stores `patterns[n]` under `masks[n]`."""

    span: int
    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned 64-bit code in the reflected binary Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """An index of unsigned fingerprints. Pairs must match exactly on all bits in the `agreed` mask."""

    def __init__(self, fingerprints: np.ndarray, agreed: int = 0):
        self.agreed = np.uint64(agreed)
        # Sort in Gray order, treating the `agreed` bits as the most significant.
        self.fingerprints = fingerprints[
            np.lexsort((gray_rank(fingerprints), gray_rank(fingerprints & self.agreed)))
        ]
        self.levels = self._factor_levels()

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield unique pairs of indices into `fingerprints` at most `max_distance` bits apart, in bounded batches."""
        indices = np.arange(len(self.fingerprints))
        stack = [
            (0, indices, np.zeros_like(indices), np.zeros(len(indices), dtype=np.uint8))
        ]
        while stack:
            depth, *visits = stack.pop()
            if len(visits[0]) > VISITS_AT_ONCE:
                stack.append((depth, *(column[VISITS_AT_ONCE:] for column in visits)))
            queries, nodes, distances = (column[:VISITS_AT_ONCE] for column in visits)
            level = self.levels[depth]
            diff_bits = (
                self.fingerprints[queries] ^ level.patterns[nodes]
            ) & level.masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            has_later_indices = (nodes + 1) * level.span - 1 > queries
            is_candidate = (
                (distances <= max_distance)
                & (diff_bits & self.agreed == 0)
                & has_later_indices
            )
            if level.span == 1:
                yield queries[is_candidate], nodes[is_candidate]
                continue
            children = (
                nodes[is_candidate, None] * FAN_OUT + np.arange(FAN_OUT)
            ).ravel()
            in_bounds = children < len(self.levels[depth + 1].masks)
            queries, distances = (
                np.repeat(column[is_candidate], FAN_OUT)[in_bounds]
                for column in (queries, distances)
            )
            stack.append((depth + 1, queries, children[in_bounds], distances))

    def _factor_levels(self) -> list[Level]:
        """Build the tree bottom-up and return its levels ordered from root to leaves."""
        levels, span = [], 1
        and_bits = or_bits = self.fingerprints
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            masks = (
                ~(and_bits ^ or_bits)
                & np.repeat(parent_and ^ parent_or, FAN_OUT)[: len(and_bits)]
            )
            levels.append(Level(span, masks, and_bits & masks))
            and_bits = parent_and
            or_bits = parent_or
            span = span * FAN_OUT
        return [Level(span, ~(and_bits ^ or_bits), and_bits), *reversed(levels)]
