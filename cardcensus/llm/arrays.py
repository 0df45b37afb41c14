"""NumPy helpers for processing a single Arrow batch."""

import ctypes
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# Word separator sets. Non-ASCII bytes are always treated as part of a word.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The words of text i are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array | pa.ChunkedArray, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split texts on the ASCII ``separators``, which must include the space."""
    text_bytes = to_utf8_bytes(texts)
    joined = b" ".join([b"", *text_bytes, b""]).lower()
    word_mask = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    words = pack_binary(
        np.frombuffer(joined, np.uint8)[word_mask], sizes_to_offsets(ends - starts)
    )
    encoded = words.view(pa.string()).dictionary_encode()
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in text_bytes])
    )
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def concat_words(batches: Sequence[TokenizedTexts]) -> TokenizedTexts:
    """Concatenate tokenized batches in order, merging their vocabularies."""
    encoded = pa.concat_arrays(
        [batch.vocabulary for batch in batches]
    ).dictionary_encode()
    new_codes = encoded.indices.to_numpy()
    vocab_offsets = sizes_to_offsets([len(batch.vocabulary) for batch in batches])
    codes = np.concatenate(
        [
            new_codes[offset:][batch.codes]
            for offset, batch in zip(vocab_offsets, batches)
        ]
    )
    return TokenizedTexts(
        encoded.dictionary,
        codes,
        sizes_to_offsets(np.concatenate([np.diff(batch.bounds) for batch in batches])),
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64, len(strings)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row of each element in a ragged array with these row sizes."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes total at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into a binary array, with one value per pair of consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a column created by ``pack_binary``."""
    rows = to_utf8_bytes(column)
    values = np.frombuffer(b"".join(rows), dtype)
    return values, sizes_to_offsets([len(row) for row in rows]) // values.itemsize


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def with_memory_release(batches: Iterator) -> Iterator:
    """Yield a task's batches, releasing freed memory to the OS before the first and after the last.

    Spark reuses its Python workers, whose allocators would otherwise retain the peak memory of earlier tasks.
    """
    _release_memory()
    yield from batches
    _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
