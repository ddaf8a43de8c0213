"""A hierarchical index for Hamming distance search over 64-bit fingerprints (based on Tang et al., 2015).

Fingerprints that are adjacent in Gray code order share long runs of bits. Each node covers a few adjacent nodes
of the level below and stores the bits common to all their fingerprints, excluding those stored by an ancestor.
A search accumulates the Hamming distance as it descends and prunes a subtree once it exceeds the threshold.
"""

from collections.abc import Iterator

import numpy as np

BITS = 64

_FAN_OUT = 4
_MAX_FRONTIER_SIZE = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


class GrayIndex:
    """A search tree over ``codes``, stored in Gray code order. Level 0 holds the fingerprints themselves."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes[np.argsort(gray_rank(codes))]
        self.patterns = [self.codes]
        self.masks = [~np.zeros_like(codes)]
        and_bits = or_bits = self.codes
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), _FAN_OUT)
            n_children = len(and_bits)
            and_bits = np.bitwise_and.reduceat(and_bits, starts)
            or_bits = np.bitwise_or.reduceat(or_bits, starts)
            shared_mask = ~(and_bits ^ or_bits)
            self.masks[-1] = (
                self.masks[-1] & ~np.repeat(shared_mask, _FAN_OUT)[:n_children]
            )
            self.patterns.append(and_bits)
            self.masks.append(shared_mask)

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all index pairs ``i < j`` within Hamming distance ``max_distance``, in batches of bounded size."""
        queries = np.arange(len(self.codes))
        stack = [
            (
                len(self.masks) - 1,
                queries,
                np.zeros_like(queries),
                np.zeros(len(queries), np.uint8),
            )
        ]
        while stack:
            level, queries, nodes, distances = stack.pop()
            differing_bits = (
                self.codes[queries] ^ self.patterns[level][nodes]
            ) & self.masks[level][nodes]
            distances = distances + np.bitwise_count(differing_bits)
            has_later_codes = (nodes + 1) * _FAN_OUT**level > queries + 1
            frontier = np.flatnonzero((distances <= max_distance) & has_later_codes)
            if level == 0:
                yield queries[frontier], nodes[frontier]
                continue
            for start in range(0, len(frontier), _MAX_FRONTIER_SIZE):
                parents = frontier[start : start + _MAX_FRONTIER_SIZE]
                children = (
                    nodes[parents, None] * _FAN_OUT + np.arange(_FAN_OUT)
                ).ravel()
                in_bounds = children < len(self.masks[level - 1])
                parents = np.repeat(parents, _FAN_OUT)[in_bounds]
                stack.append(
                    (
                        level - 1,
                        queries[parents],
                        children[in_bounds],
                        distances[parents],
                    )
                )
