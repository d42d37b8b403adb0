"""Binary trie over 64-bit fingerprints, supporting a self-join on Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIR_BATCH_SIZE = 1 << 17


def _smear_bits(values: np.ndarray) -> np.ndarray:
    """Set all bits below the most significant set bit of each value."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values


@dataclass(frozen=True, eq=False)
class HammingTries:
    """One path-compressed binary trie per bucket. Node indices below ``n_leaves`` are leaves, one per fingerprint.

    Attributes:
        path: A representative fingerprint per node. All fingerprints in its subtree match it outside ``open_bits``.
        open_bits: Mask of each node's branching bit and all lower bits, or 0 for a leaf.
        children: Each node's child indices for branching bit values 0 and 1.
    """

    n_leaves: int
    path: np.ndarray
    open_bits: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, same_bucket: np.ndarray) -> HammingTries:
        """Build the tries bottom-up.

        Args:
            fingerprints: Unsigned fingerprints, distinct and sorted ascending within each bucket.
            same_bucket: For each fingerprint except the last, whether the next one is in the same bucket.
        """
        n = len(fingerprints)
        splits = np.flatnonzero(same_bucket)
        branch_masks = _smear_bits(fingerprints[splits] ^ fingerprints[splits + 1])
        children = np.zeros((n + len(splits), 2), np.int64)
        # Each completed subtree's root and opposite boundary leaf, maintained only at its first and last leaves.
        root, other_end = np.arange(n), np.arange(n)
        for branch_mask in np.unique(branch_masks):
            split_idx = np.flatnonzero(branch_masks == branch_mask)
            nodes = n + split_idx
            left = splits[split_idx]
            right = splits[split_idx] + 1
            children[nodes] = np.stack([root[left], root[right]], 1)
            first, last = other_end[left], other_end[right]
            root[first], root[last], other_end[first], other_end[last] = (
                nodes,
                nodes,
                last,
                first,
            )
        return cls(
            n,
            np.append(fingerprints, fingerprints[splits]),
            np.append(np.zeros(n, np.uint64), branch_masks),
            children,
        )

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        """Yield each pair of leaves in the same trie within Hamming distance ``max_distance`` once, in bounded batches.

        The traversal visits pairs of nodes, starting from the two children of each internal node. A pair and its
        subtrees are pruned as soon as their prefixes differ in more than ``max_distance`` bits.
        """
        stack = [self.children[self.n_leaves :]]
        while stack:
            pairs = stack.pop()
            if len(pairs) > _PAIR_BATCH_SIZE:
                stack += np.array_split(pairs, 2)
                continue
            a, b = pairs.T
            suffix_mask = self.open_bits[a] | self.open_bits[b]
            is_close = (
                np.bitwise_count((self.path[a] ^ self.path[b]) & ~suffix_mask)
                <= max_distance
            )
            yield pairs[is_close & (suffix_mask == 0)]
            a, b = pairs[is_close & (suffix_mask != 0)].T
            to_expand = np.where(self.open_bits[a] >= self.open_bits[b], a, b)
            if len(to_expand):
                stack.append(
                    np.stack(
                        [
                            self.children[to_expand].ravel(),
                            np.repeat(a + b - to_expand, 2),
                        ],
                        1,
                    )
                )

    def groups(self, max_distance: int) -> np.ndarray:
        """Label each leaf with the smallest leaf index in its connected component, using close pairs as edges."""
        parent = np.arange(self.n_leaves)
        for pairs in self.close_pairs(max_distance):
            while len(pairs := pairs[parent[pairs[:, 0]] != parent[pairs[:, 1]]]):
                np.minimum.at(
                    parent, parent[pairs].max(axis=1), parent[pairs].min(axis=1)
                )
                while (parent != (grandparent := parent[parent])).any():
                    parent = grandparent
        return parent
