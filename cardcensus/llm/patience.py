"""Patience diff of two sequences of line hashes.

Once both sides are indexed, comparison time is proportional to the shorter one. A very long document
can therefore be indexed once and compared in full against many candidates.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import accumulate

LinePair = tuple[int, int]

# Line spans use a polynomial rolling hash modulo a Mersenne prime.
_MODULUS, _BASE = 2**89 - 1, 3**55


class LineSignatures:
    """The ``hashes`` and ``sizes`` of a document's lines. A passage is a line span of at least ``passage_bytes``."""

    def __init__(
        self, hashes: Sequence[int], sizes: Iterable[int] = (), passage_bytes: int = 1
    ) -> None:
        self.hashes = hashes
        self._passage_bytes = max(passage_bytes, 1)
        self._bytes_before = list(accumulate(sizes, initial=0))

    def size(self, span: range | None = None) -> int:
        """Return the byte size of a line span, or of the whole document by default."""
        offsets = self._bytes_before
        return offsets[-1] if span is None else offsets[span.stop] - offsets[span.start]

    @cached_property
    def places(self) -> dict[int, list[int]]:
        """A mapping from each line hash to its positions in the document."""
        positions = defaultdict(list)
        for position, line_hash in enumerate(self.hashes):
            positions[line_hash].append(position)
        return positions

    @cached_property
    def passages(self) -> dict[tuple[int, int], list[range]]:
        """The shortest passages starting and ending at each line, keyed by length and hash.

        Every line of any passage is covered by one of these that is contained in that passage.
        """
        offsets = self._bytes_before
        min_size = self._passage_bytes
        forward = (
            (start, bisect_left(offsets, offset + min_size))
            for start, offset in enumerate(offsets)
        )
        backward = (
            (bisect_right(offsets, offset - min_size) - 1, stop)
            for stop, offset in enumerate(offsets)
        )
        prefix_hashes = list(
            accumulate(
                self.hashes,
                lambda acc, line_hash: (acc * _BASE + line_hash) % _MODULUS,
                initial=0,
            )
        )
        powers = list(
            accumulate(
                self.hashes, lambda power, _: power * _BASE % _MODULUS, initial=1
            )
        )
        passages = defaultdict(list)
        for start, stop in {*forward, *backward}:
            if start >= 0 and stop < len(offsets):
                span_hash = (
                    prefix_hashes[stop] - prefix_hashes[start] * powers[stop - start]
                ) % _MODULUS
                passages[stop - start, span_hash].append(range(start, stop))
        return passages


def find_aligned_blocks(earlier: LineSignatures, later: LineSignatures) -> list[range]:
    """Return the spans of ``later`` that align line by line with a span of ``earlier``."""
    blocks, previous = [], None
    for left, right in align(earlier, later):
        start = blocks.pop().start if previous == (left - 1, right - 1) else right
        blocks.append(range(start, right + 1))
        previous = left, right
    return blocks


def find_moved_blocks(
    earlier_docs: Iterable[LineSignatures], later: LineSignatures
) -> list[range]:
    """Return overlapping spans covering the passages of ``later`` that occur anywhere in an earlier document.

    Alignment alone can't match passages that are reordered or that ``later`` repeats.
    """
    shared = set().union(
        *(earlier.passages.keys() & later.passages.keys() for earlier in earlier_docs)
    )
    return [span for passage in shared for span in later.passages[passage]]


def align(earlier: LineSignatures, later: LineSignatures) -> list[LinePair]:
    """Return the index pairs of matching lines, increasing on both sides.

    The common prefix and suffix are matched first, then the longest increasing subsequence of lines
    that are unique on each side. The gaps between those anchors are aligned in the same way.
    """
    old, new = earlier.hashes, later.hashes
    pairs = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        left, right = gaps.pop()
        while left and right and old[left[0]] == new[right[0]]:
            pairs.append((left[0], right[0]))
            left, right = left[1:], right[1:]
        while left and right and old[left[-1]] == new[right[-1]]:
            pairs.append((left[-1], right[-1]))
            left, right = left[:-1], right[:-1]
        if (
            left
            and right
            and (
                anchors := _longest_increasing_subsequence(
                    _find_anchor_pairs(earlier, left, later, right)
                )
            )
        ):
            pairs += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(boundaries, boundaries[1:])
            ]
    return sorted(pairs)


def _find_anchor_pairs(
    earlier: LineSignatures, left: range, later: LineSignatures, right: range
) -> list[LinePair]:
    """Pair lines that are unique on both sides, falling back to pairing repeated lines in order of occurrence."""

    def find_index_range(positions: list[int], span: range) -> range:
        return range(
            bisect_left(positions, span.start), bisect_left(positions, span.stop)
        )

    shorter, span, other = (
        (earlier, left, later) if len(left) < len(right) else (later, right, earlier)
    )
    unique, repeated = [], []
    for line_hash in filter(
        other.places.__contains__, set(shorter.hashes[span.start : span.stop])
    ):
        old, new = earlier.places[line_hash], later.places[line_hash]
        in_left, in_right = find_index_range(old, left), find_index_range(new, right)
        target = unique if len(in_left) == len(in_right) == 1 else repeated
        target.extend((old[i], new[j]) for i, j in zip(in_left, in_right))
    return sorted(unique or repeated, key=lambda pair: pair[1])


def _longest_increasing_subsequence(pairs: list[LinePair]) -> list[LinePair]:
    """Return the longest subsequence of pairs with increasing first elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[0])
        pile_tops[pile : pile + 1] = [pair[0]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]
