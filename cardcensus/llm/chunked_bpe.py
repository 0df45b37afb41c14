"""BPE encoding that tokenizes duplicate content only once.

Texts are split by content-defined chunking: a rolling hash picks boundaries that depend only on nearby
bytes, so duplicates and shared passages produce the same chunks at any offset. Each chunk that occurs
more than once in the corpus is encoded once. A boundary may fall inside a word, so the tokens around
each boundary are then re-encoded over an expanding window until the ids stop changing.
"""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from cardcensus.llm.arrays import (
    sizes_to_offsets,
    build_list_array,
    with_memory_release,
    mix64,
    to_utf8_bytes,
)
from cardcensus.llm.bpe import BpeCodec, Vocabulary, decode_id_lists
from cardcensus.llm.corpus import document_key, limit_batch_bytes, sanitized_text
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import (
    sparse_left_join,
    temp_column_name,
    split_by_bloom_filter,
)
from cardcensus.sources.scratch import materialize

CHUNK_BYTES = 1024

# Gear hash table with a pseudo-random value per byte. Values are shifted by their distance and summed
# in 16 bits, so the hash depends only on the last 16 bytes.
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_CHUNKS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digest", pa.binary())])
)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = CHUNK_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``ids``, identical to encoding each text whole, and ``reused_bytes``, the bytes covered by duplicate chunks.

    Special tokens in the text are encoded as such, but none are inserted. Null and empty texts produce no ids.
    Every row is encoded, including duplicate rows and rows with a null or duplicate ``doc_id``. ``chunk_bytes``
    is the mean chunk size and does not affect the ids. ``round_trip`` adds ``decoded``, the result of
    ``decode`` on the ids, without sending them to a second Python worker.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    occurrences = materialize(find_duplicate_chunks(texts, chunk_bytes))
    encoded_chunks = materialize(
        _encode_distinct_chunks(texts, occurrences.filter("is_first"), vocabulary)
    )
    chunks_by_doc = lookup_join(
        occurrences, encoded_chunks, ["digest"], "inner"
    ).groupBy("key")
    reusable_chunks = chunks_by_doc.agg(
        sort_array(collect_list(struct("start", "end", "ids"))).alias("note")
    )

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def assemble(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = BpeCodec(vocabulary)
        pieces = pa.array(vocabulary.pieces, pa.binary())
        for batch, chunk_lists in with_memory_release(batches):
            rows = zip(to_utf8_bytes(batch), chunk_lists.to_pylist())
            ids = [
                merge_encoded_chunks(
                    codec,
                    list(_iter_encoded_parts(codec, text, chunks, vocabulary.id_type)),
                )
                for text, chunks in rows
            ]
            ids = build_list_array(
                np.concatenate(ids, dtype=np.int32),
                sizes_to_offsets([len(row) for row in ids]),
            )
            decoded = (
                decode_id_lists(pieces, ids)
                if round_trip
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    chunks_col = temp_column_name()
    result_col = temp_column_name()
    reused_bytes = aggregate(
        chunks_col,
        lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.end - chunk.start,
    )
    output_columns = {
        "ids": col(result_col)["ids"],
        "reused_bytes": coalesce(reused_bytes, lit(0)),
    }
    if round_trip:
        output_columns["decoded"] = col(result_col)["decoded"]
    docs_with_chunks = sparse_left_join(
        docs, document_key(), reusable_chunks, chunks_col, occurrences.select("key")
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every reference to the result.
    encoded_docs = docs_with_chunks.withColumn(
        result_col, assemble.asNondeterministic()(sanitized_text(), chunks_col)
    )
    return encoded_docs.withColumns(output_columns).drop(chunks_col, result_col)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a list of token ids to text, including special tokens. A null list decodes to an empty string."""

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(vocabulary.pieces, pa.binary())
        for id_lists in batches:
            yield decode_id_lists(pieces, id_lists)

    return decode_ids(ids)


def find_duplicate_chunks(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Find all occurrences of chunks that appear more than once in ``texts`` (``key``, ``text``).

    Returns ``digest``, ``key``, the ``start`` and ``end`` byte offsets, and ``is_first``, true once per digest.
    """

    @arrow_udf("array<struct<start: int, end: int, digest: binary>>")
    def split_into_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in with_memory_release(batches):
            yield pa.array(
                [
                    list(_iter_chunks(text, chunk_bytes))
                    for text in to_utf8_bytes(batch)
                ],
                _CHUNKS_TYPE,
            )

    chunks = materialize(texts.select("key", inline(split_into_chunks("text"))))
    position = struct("key", "start")
    chunk_counts = chunks.groupBy("digest").agg(
        count("*").alias("uses"), F.min(position).alias("first")
    )
    duplicates = materialize(chunk_counts.filter(col("uses") > 1))
    occurrences = lookup_join(chunks, duplicates, ["digest"], "inner")
    return occurrences.select(
        "digest", "key", "start", "end", (position == col("first")).alias("is_first")
    ).distinct()


def find_chunk_boundaries(text: bytes, chunk_bytes: int) -> list[int]:
    """Return the offsets where the rolling hash falls below a threshold.

    Candidates inside a UTF-8 character or too close to the previous candidate are skipped.
    """
    data = np.frombuffer(text, np.uint8)
    rolling_hash = _GEAR_TABLE.take(data)
    for distance in (1, 2, 4, 8):
        rolling_hash[distance:] += rolling_hash[:-distance] << distance
    candidates = np.flatnonzero(rolling_hash < max(2**16 // chunk_bytes, 1))
    has_min_gap = np.diff(candidates, prepend=0) > chunk_bytes // 8
    return candidates[has_min_gap & (data[candidates] & 0xC0 != 0x80)].tolist()


def merge_encoded_chunks(codec: BpeCodec, parts: list[np.ndarray]) -> np.ndarray:
    """Merge the token ids of a text's consecutive parts, re-encoding a window around each boundary.

    A window is always bounded by word-initial tokens, so nothing outside it affects its encoding. Once
    re-encoding leaves it unchanged, it matches the encoding of the whole text.
    """
    if len(parts) == 1:
        return parts[0]
    ids = np.concatenate(parts)
    word_offsets = [0, *np.flatnonzero(codec.opens_word[ids]).tolist(), len(ids)]
    segments, cursor = [], 0
    for boundary in accumulate(len(part) for part in parts[:-1]):
        if not word_offsets[cursor] < boundary < len(ids):
            continue
        high = bisect_right(word_offsets, boundary)
        low, step = high - 1, 1
        window = ids[word_offsets[low] : word_offsets[high]]
        while not np.array_equal(
            reencoded := codec.encode(codec.bytes_of(window)), window
        ):
            new_low = max(low - step, cursor)
            new_high = min(high + step, len(word_offsets) - 1)
            window = np.concatenate(
                [
                    ids[word_offsets[new_low] : word_offsets[low]],
                    reencoded,
                    ids[word_offsets[high] : word_offsets[new_high]],
                ]
            )
            low, high, step = new_low, new_high, 2 * step
        segments += [ids[word_offsets[cursor] : word_offsets[low]], window]
        cursor = high
    return np.concatenate([*segments, ids[word_offsets[cursor] :]])


def _iter_chunks(text: bytes, chunk_bytes: int) -> Iterator[tuple[int, int, bytes]]:
    offsets = [0, *find_chunk_boundaries(text, chunk_bytes), len(text)] if text else []
    for start, end in zip(offsets, offsets[1:]):
        yield start, end, xxhash.xxh3_128_digest(text[start:end])


def _encode_distinct_chunks(
    texts: DataFrame, first_occurrences: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Encode each duplicate chunk at its first occurrence, returning its ``digest`` and packed ``ids``."""

    @arrow_udf("array<binary>")
    def encode_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = BpeCodec(vocabulary)

        def encode_and_pack(text: bytes, chunk: dict) -> bytes:
            return (
                codec.encode(text[chunk["start"] : chunk["end"]])
                .astype(vocabulary.id_type)
                .tobytes()
            )

        for batch, chunk_lists in with_memory_release(batches):
            rows = zip(to_utf8_bytes(batch), chunk_lists.to_pylist())
            yield pa.array(
                [
                    [encode_and_pack(text, chunk) for chunk in chunks]
                    for text, chunks in rows
                ],
                pa.list_(pa.binary()),
            )

    chunks_by_doc = first_occurrences.groupBy("key").agg(
        collect_list(struct("start", "end", "digest")).alias("chunks")
    )
    source_texts = (
        split_by_bloom_filter(texts, col("key"), first_occurrences.select("key"))[0]
        .dropDuplicates(["key"])
        .join(chunks_by_doc, "key")
    )
    encoded = source_texts.select(
        "chunks.digest", encode_chunks("text", "chunks").alias("ids")
    )
    return encoded.select(inline(arrays_zip("digest", "ids")))


def _iter_encoded_parts(
    codec: BpeCodec, text: bytes, encoded_chunks: list[dict] | None, id_type: str
) -> Iterator[np.ndarray]:
    """Yield token ids in text order, reusing ``encoded_chunks`` and encoding the gaps around them."""
    position = 0
    for chunk in encoded_chunks or ():
        if position < chunk["start"]:
            yield codec.encode(text[position : chunk["start"]])
        yield np.frombuffer(chunk["ids"], id_type)
        position = chunk["end"]
    yield codec.encode(text[position:])
