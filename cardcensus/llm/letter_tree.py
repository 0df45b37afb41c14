"""K-d trees over the letter counts of words, with vectorized construction and search.

Each word is a point with one dimension per letter. Counts are unary-encoded, with one bit for each
'at least n of this letter', so the L1 distance from a point to a bounding box is a popcount. Letters outside
a to z share six dimensions, and counts are capped at four. Both can only reduce distances, so no neighbour is missed.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cardcensus.llm.arrays import sizes_to_offsets, batch_slices, ragged_indices, mix64

_ALPHABET_SIZE = 32
_MAX_COUNT = 4

_QUERIES_AT_ONCE = 1024
_MAX_BATCH_COMPARISONS = 2**21


class KdForest(NamedTuple):
    """Each node's bounding box and first child index (-1 for a leaf). Siblings are adjacent, and roots come first."""

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray


def to_code_points(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the concatenated code points of all words."""
    return np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )


def letter_counts(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode each word's letter counts as two 64-bit integers, given the concatenated code points and word lengths."""
    letters = letters.ravel().astype(np.int64) - ord("a")
    dimensions = np.where(
        (letters >= 0) & (letters < 26), letters, 26 + letters % (_ALPHABET_SIZE - 26)
    )
    bin_idx = np.repeat(np.arange(len(lengths)) * _ALPHABET_SIZE, lengths) + dimensions
    counts = np.bincount(bin_idx, minlength=len(lengths) * _ALPHABET_SIZE).reshape(
        -1, 1, _ALPHABET_SIZE
    )
    return (
        np.packbits(counts > np.arange(_MAX_COUNT)[:, None])
        .view(np.uint64)
        .reshape(-1, 2)
    )


def build_forest(
    points: np.ndarray, roots: np.ndarray, leaf_size: float, tight: bool
) -> tuple[KdForest, np.ndarray]:
    """Build one tree per root, and return the forest and each point's leaf. Root ids must be contiguous from 0.

    Each node is split on the letter and count that divide it most evenly, until it has at most ``leaf_size``
    points or only identical ones. With ``tight``, nodes store minimal bounding boxes; otherwise the leaves
    cover the whole space.
    """
    bits = np.unpackbits(points.view(np.uint8), axis=1)
    bit_masks = np.packbits(np.eye(bits.shape[1], dtype=bool), axis=1).view(np.uint64)
    point_idx = np.argsort(roots, kind="stable")
    sizes = np.bincount(roots)
    low = np.zeros((len(sizes), 2), np.uint64)
    high = ~low
    levels = []
    leaves = np.zeros(len(points), np.int64)
    n_nodes = 0
    while len(sizes):
        level_points = points[point_idx]
        starts = sizes_to_offsets(sizes)[:-1]
        tight_low = np.bitwise_and.reduceat(level_points, starts)
        tight_high = np.bitwise_or.reduceat(level_points, starts)
        should_split = (sizes > leaf_size) & (tight_low != tight_high).any(axis=1)
        leaves[point_idx] = n_nodes + np.repeat(np.arange(len(sizes)), sizes)
        n_nodes += len(sizes)
        child = np.where(should_split, n_nodes + 2 * (np.cumsum(should_split) - 1), -1)
        levels.append((tight_low, tight_high, child) if tight else (low, high, child))

        point_idx = point_idx[np.repeat(should_split, sizes)]
        sizes = sizes[should_split]
        cumulative_counts = np.cumsum(bits[point_idx], axis=0, dtype=np.int32)[
            np.cumsum(sizes) - 1
        ]
        split_bits = np.abs(
            2 * np.diff(cumulative_counts, axis=0, prepend=0) - sizes[:, None]
        ).argmin(axis=1)
        parents = np.repeat(np.arange(len(sizes)), sizes)
        child_idx = 2 * parents + bits[point_idx, split_bits[parents]]
        point_idx = point_idx[np.argsort(child_idx, kind="stable")]
        sizes = np.bincount(child_idx)
        low = low[should_split].repeat(2, axis=0)
        high = high[should_split].repeat(2, axis=0)
        high[0::2] &= ~bit_masks[split_bits]
        low[1::2] |= bit_masks[split_bits]
    return KdForest(*map(np.concatenate, zip(*levels))), leaves


def range_search(
    forest: KdForest,
    points: np.ndarray,
    roots: np.ndarray,
    max_surplus: int,
    max_deficit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (point, leaf) index pairs for the leaves within range of each point, searching from its root.

    A leaf is in range if the point exceeds its bounding box by at most ``max_surplus`` letters and falls
    short of it by at most ``max_deficit``.
    """
    point_idx = np.arange(len(points))
    node_idx = roots
    matches = [(point_idx[:0], node_idx[:0])]
    while len(point_idx):
        active_points = points.take(point_idx, axis=0)
        surplus = np.bitwise_count(active_points & ~forest.high.take(node_idx, axis=0))
        deficit = np.bitwise_count(forest.low.take(node_idx, axis=0) & ~active_points)
        in_range = np.flatnonzero(
            (surplus[:, 0] + surplus[:, 1] <= max_surplus)
            & (deficit[:, 0] + deficit[:, 1] <= max_deficit)
        )
        point_idx = point_idx[in_range]
        node_idx = node_idx[in_range]
        child = forest.child[node_idx]
        is_leaf = child < 0
        matches.append((point_idx[is_leaf], node_idx[is_leaf]))
        point_idx = point_idx[~is_leaf]
        child = child[~is_leaf]
        point_idx = np.concatenate([point_idx, point_idx])
        node_idx = np.concatenate([child, child + 1])
    return tuple(map(np.concatenate, zip(*matches)))


class WordTree:
    """A k-d tree of distinct, equal-length words, given as rows of code points. Words in a leaf have equal counts."""

    def __init__(self, words: np.ndarray) -> None:
        self._words, self._length = words, words.shape[1]
        self._forest, leaves = build_forest(
            _words_to_points(words), np.zeros(len(words), np.int64), 1, tight=True
        )
        # A single edit leaves either the first or the second half unchanged, so a query only needs comparing
        # with the anagrams in a leaf that share one of its halves.
        self._head = self._length // 2
        self._ends = []
        for half in (slice(self._head), slice(self._head - self._length, None)):
            keys = _hash_rows(words[:, half]) + leaves.astype(np.uint64)
            order = np.argsort(keys)
            self._ends.append((half, keys[order], order))

    def neighbours(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, word) index pairs at edit distance 1.

        Queries must be the same length as the indexed words, or one letter longer.
        """
        # A substitution adds one letter and removes one; an insertion only adds one.
        max_deficit = int(queries.shape[1] == self._length)
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = queries[start : start + _QUERIES_AT_ONCE]
            query_idx, leaf_idx = range_search(
                self._forest,
                _words_to_points(batch),
                np.zeros(len(batch), np.int64),
                1,
                max_deficit,
            )
            for matched_query_idx, word_idx in self._verified(
                batch, query_idx, leaf_idx
            ):
                yield start + matched_query_idx, word_idx

    def _verified(
        self, queries: np.ndarray, query_idx: np.ndarray, leaf_idx: np.ndarray
    ) -> Iterator[tuple]:
        for is_first_half, (half, keys, order) in zip((True, False), self._ends):
            lookup_keys = _hash_rows(queries[:, half])[query_idx] + leaf_idx.astype(
                np.uint64
            )
            starts = np.searchsorted(keys, lookup_keys)
            sizes = np.searchsorted(keys, lookup_keys, "right") - starts
            for batch in batch_slices(sizes * self._length, _MAX_BATCH_COMPARISONS):
                pair_idx, offset = ragged_indices(sizes[batch])
                candidate_query_idx = query_idx[batch][pair_idx]
                word_idx = order[starts[batch][pair_idx] + offset]
                left = queries[candidate_query_idx]
                right = self._words[word_idx]
                prefix_len = _count_leading_true(left[:, : self._length] == right)
                suffix_len = _count_leading_true(
                    (left[:, -self._length :] == right)[:, ::-1]
                )
                is_one_edit = (prefix_len + suffix_len >= left.shape[1] - 1) & (
                    prefix_len < left.shape[1]
                )
                is_match = is_one_edit & ((prefix_len >= self._head) == is_first_half)
                yield candidate_query_idx[is_match], word_idx[is_match]


def _words_to_points(words: np.ndarray) -> np.ndarray:
    return letter_counts(words, np.full(len(words), words.shape[1]))


def _hash_rows(letters: np.ndarray) -> np.ndarray:
    return letters @ mix64(np.arange(1, letters.shape[1] + 1, dtype=np.uint64))


def _count_leading_true(mask: np.ndarray) -> np.ndarray:
    """Count the leading true values in each row."""
    return np.logical_and.accumulate(mask, axis=1).sum(axis=1)
