"""Prefix filtering for Jaccard similarity joins, using the rarest shingles of each text.

Under a global shingle ordering, two sets that reach a Jaccard threshold t share one of the first
(1 - t) * size + 1 shingles of each (Bayardo et al., 2007; Xiao et al., 2008). Shingles are ordered
here by corpus-wide document frequency, and then by hash.

There are too many shingles to process as individual Spark rows. Instead, texts are hash-partitioned
into blocks and shingles into buckets, and each (block, bucket) pair is shuffled as one packed,
pre-aggregated row: a shingle that occurs in every text costs one entry per block.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cardcensus.llm.arrays import (
    WHITESPACE,
    pack_binary,
    sizes_to_offsets,
    hash_strings,
    build_list_array,
    ragged_indices,
    mix64,
    sorted_distinct,
    split_words,
    unpack_binary,
)

# The shingles after a prefix shingle are hashed into a 512-bit parity bitmap, stored in these columns.
SUFFIX_COLUMNS = [f"suffix_{lane}" for lane in range(8)]

_BLOCK_BYTES = 3 * 1024 * 1024
_BUCKET_BYTES = 8 * 1024 * 1024
_POSTING_SCHEMA = ", ".join(
    f"{name}: long" for name in ["shingle", "previous", "position", *SUFFIX_COLUMNS]
)


class _ShingleSets(NamedTuple):
    """A block's shingle sets: its sorted distinct hashes, and parallel arrays of text index and hash index."""

    hashes: np.ndarray
    text: np.ndarray
    shingle: np.ndarray


def compute_rare_prefixes(
    texts: DataFrame, total_bytes: int, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute a unique ``node`` id, shingle set ``size`` and ``prefix`` for distinct ``texts`` (``digest``, ``text``).

    Shingles that occur in only one text are omitted from the prefix, and ``text`` is set to null if the
    resulting prefix is empty. Each prefix shingle includes its ``position`` in the ordering, the
    ``previous`` shingle in that ordering, and the ``SUFFIX_COLUMNS``.
    """
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    min_groups = min(shuffle_partitions, math.ceil(total_bytes / 2**18))
    num_blocks, num_buckets = (
        max(min_groups, math.ceil(total_bytes / target_bytes), 1)
        for target_bytes in (_BLOCK_BYTES, _BUCKET_BYTES)
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        sets = _build_shingle_sets(block["text"], shingle_words)
        bucket_ids, starts = np.unique(
            (sets.hashes >> 32) * num_buckets >> 32, return_index=True
        )
        offsets = np.append(starts, len(sets.hashes))
        # Shingles that collide on bucket and low bits are counted together, which can only overestimate frequency.
        return pa.table(
            {
                "bucket": bucket_ids.astype(np.int64),
                "block": np.full(len(bucket_ids), block["block"][0].as_py()),
                "shingles": pack_binary(sets.hashes.astype(np.uint32), offsets),
                "counts": pack_binary(
                    np.bincount(sets.shingle).astype(np.uint32), offsets
                ),
            }
        )

    def build_prefixes(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        freq_levels = unpack_binary(
            frequencies.sort_by("bucket")["commonness"], np.uint8
        )[0]
        return _build_block_prefixes(
            block.sort_by("digest"), freq_levels, shingle_words, threshold
        )

    by_block = texts.withColumn(
        "block", pmod(xxhash64("digest"), lit(num_blocks))
    ).groupBy("block")
    partial_counts = by_block.applyInArrow(
        count_shingles, "bucket long, block long, shingles binary, counts binary"
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, "bucket long, block long, commonness binary"
    )
    schema = f"digest binary, node long, size long, text string, prefix array<struct<{_POSTING_SCHEMA}>>"
    return by_block.cogroup(frequencies.groupBy("block")).applyInArrow(
        build_prefixes, schema
    )


def _build_shingle_sets(texts: pa.ChunkedArray, shingle_words: int) -> _ShingleSets:
    words = split_words(texts, WHITESPACE)
    lengths = np.diff(words.bounds)
    # Zero-pad each text so that one shorter than a shingle still produces a single shingle.
    word_hashes = np.insert(
        hash_strings(words.vocabulary)[words.codes],
        np.repeat(words.bounds[1:], shingle_words),
        0,
    )
    window_hashes = word_hashes[:-shingle_words]
    for offset in range(1, shingle_words):
        window_hashes = (
            mix64(window_hashes) + word_hashes[offset : offset - shingle_words]
        )
    text_idx, position = ragged_indices(
        np.where(lengths > 0, np.maximum(lengths - shingle_words + 1, 1), 0)
    )
    hashes, shingle_idx = np.unique(
        window_hashes[words.bounds[text_idx] + text_idx * shingle_words + position],
        return_inverse=True,
    )
    pairs = sorted_distinct(text_idx << 32 | shingle_idx)
    return _ShingleSets(hashes, pairs >> 32, pairs & 0xFFFFFFFF)


def _compute_frequency_levels(tallies: pa.Table) -> pa.Table:
    """Return each block's log-scaled document frequencies for one bucket: 0 for a single text, plus 4 per doubling."""
    shingles, offsets = unpack_binary(tallies["shingles"], np.uint32)
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    doc_freqs = np.bincount(codes, unpack_binary(tallies["counts"], np.uint32)[0])
    freq_levels = np.ceil(4 * np.log2(doc_freqs)).astype(np.uint8)[codes]
    return tallies.select(["bucket", "block"]).append_column(
        "commonness", pack_binary(freq_levels, offsets)
    )


def _build_block_prefixes(
    block: pa.Table, freq_levels: np.ndarray, shingle_words: int, threshold: Fraction
) -> pa.Table:
    sets = _build_shingle_sets(block["text"], shingle_words)
    nodes = block["block"][0].as_py() << 32 | np.arange(len(block))
    sizes = np.bincount(sets.text, minlength=len(block))
    rare_first = (
        np.sort(
            sets.text << 40
            | freq_levels[sets.shingle].astype(np.int64) << 32
            | sets.shingle
        )
        & 0xFFFFFFFF
    )
    hashes = sets.hashes[rare_first]
    position = ragged_indices(sizes)[1]

    max_mismatches = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_idx = np.flatnonzero(
        (position <= max_mismatches[sets.text]) & (freq_levels[rare_first] > 0)
    )
    text_idx = sets.text[prefix_idx]
    postings = {
        "shingle": hashes[prefix_idx].view(np.int64),
        "previous": np.where(
            position[prefix_idx] > 0,
            hashes[prefix_idx - 1].view(np.int64),
            nodes[text_idx],
        ),
        "position": position[prefix_idx],
    }
    last_idx = sizes_to_offsets(sizes)[text_idx + 1] - 1
    lanes = (hashes >> 6) % len(SUFFIX_COLUMNS)
    bits = 1 << (hashes & 63)
    for lane, name in enumerate(SUFFIX_COLUMNS):
        parities = np.bitwise_xor.accumulate(bits * (lanes == lane))
        postings[name] = (parities[last_idx] ^ parities[prefix_idx]).view(np.int64)

    prefix_lengths = np.bincount(text_idx, minlength=len(block))
    return pa.table(
        {
            "digest": block["digest"],
            "node": nodes,
            "size": sizes,
            "text": pc.if_else(prefix_lengths > 0, block["text"], None),
            "prefix": build_list_array(
                pa.record_batch(postings).to_struct_array(),
                sizes_to_offsets(prefix_lengths),
            ),
        }
    )
