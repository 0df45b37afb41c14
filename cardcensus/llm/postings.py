"""Positional posting lists: compression and phrase matching."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cardcensus.llm.arrays import (
    pack_binary,
    sizes_to_offsets,
    batch_slices,
    ragged_indices,
    unpack_binary,
)

_MAX_BATCH_CANDIDATES = 500_000
# Farther from any valid position than a phrase can span.
_DISTANCE_SENTINEL = 2**30


def compress(positions: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each non-empty, ascending list delimited by ``bounds`` as varints (7 bits per byte, low first)."""
    deltas = np.diff(positions, prepend=0).astype(np.int32)
    deltas[bounds[:-1]] = positions[bounds[:-1]]
    starts = sizes_to_offsets(
        1 + sum((deltas >= 1 << shift).view(np.uint8) for shift in (7, 14, 21, 28))
    )
    packed = np.empty(starts[-1], np.uint8)
    write_offsets = starts[:-1]
    while len(deltas):
        has_more = deltas > 127
        packed[write_offsets] = (deltas & 127) | (has_more.view(np.uint8) << 7)
        deltas, write_offsets = deltas[has_more] >> 7, write_offsets[has_more] + 1
    return pack_binary(packed, starts[bounds])


def decompress(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``compress`` back into positions and bounds."""
    packed, byte_bounds = unpack_binary(lists, np.uint8)
    starts = np.concatenate([[0], np.flatnonzero(packed < 128) + 1])
    deltas = np.zeros(len(starts) - 1, np.int64)
    pending = np.arange(len(starts) - 1)
    for byte_index in range(5):
        current = packed[starts[pending] + byte_index]
        deltas[pending] |= (current & 127).astype(np.int64) << 7 * byte_index
        pending = pending[current > 127]
    bounds = np.searchsorted(starts, byte_bounds)
    prefix_sums = sizes_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds)),
        bounds,
    )


class Postings:
    """Posting lists stored as one sorted array of (term, position). Term ids are zero-based and must be ascending."""

    def __init__(self, terms: np.ndarray, lists: pa.Array | pa.ChunkedArray) -> None:
        positions, bounds = decompress(lists)
        keys = np.repeat(terms.astype(np.int64), np.diff(bounds)) << 32 | positions
        self._keys = np.concatenate([[-(2**62)], keys, [2**62]])

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield (phrase index, first position, last position) columns for equal-length phrases, given one per row.

        A match is a minimal span containing the terms in order, with at most ``slop`` other words
        between them. It may be reported more than once.
        """
        list_starts = np.searchsorted(self._keys, phrases << 32)
        list_sizes = np.searchsorted(self._keys, (phrases + 1) << 32) - list_starts
        by_rarity = np.argsort(list_sizes, axis=1)
        min_sizes = list_sizes.min(axis=1)
        for batch in batch_slices(min_sizes, _MAX_BATCH_CANDIDATES):
            phrase_ids, occurrence = ragged_indices(min_sizes[batch])
            phrase_ids += batch.start
            rarest = by_rarity[phrase_ids, 0]
            starts = (
                self._keys[list_starts[phrase_ids, rarest] + occurrence] & 0xFFFFFFFF
            ) - rarest
            for offsets in by_rarity.T[1:]:
                expected = (
                    (phrases[phrase_ids, offsets[phrase_ids]] << 32)
                    + starts
                    + offsets[phrase_ids]
                )
                present = (
                    self._keys[np.searchsorted(self._keys, expected - slop)]
                    <= expected + slop
                )
                phrase_ids = phrase_ids[present]
                starts = starts[present]
            rarest = by_rarity[phrase_ids, 0]
            first, last = self._shortest_around(
                phrases[phrase_ids], rarest, starts + rarest
            )
            yield np.stack([phrase_ids, first, last])[
                :, (first >= 0) & (last - first < phrases.shape[1] + slop)
            ]

    def _shortest_around(
        self, phrases: np.ndarray, offset: np.ndarray, position: np.ndarray
    ) -> tuple:
        """Find a minimal span: scan from a term to the phrase's earliest end, back to its latest start, then forward."""
        first = self._end_after(phrases, offset, position)
        for terms in phrases.T[-2::-1] << 32:
            first = np.maximum(
                self._keys[np.searchsorted(self._keys, terms + first) - 1] - terms,
                -_DISTANCE_SENTINEL,
            )
        return first, self._end_after(phrases, 0, first)

    def _end_after(
        self, phrases: np.ndarray, offset: np.ndarray | int, position: np.ndarray
    ) -> np.ndarray:
        for term_index, terms in enumerate(phrases.T << 32):
            next_position = np.minimum(
                self._keys[np.searchsorted(self._keys, terms + position, "right")]
                - terms,
                _DISTANCE_SENTINEL,
            )
            position = np.where(term_index > offset, next_position, position)
        return position
