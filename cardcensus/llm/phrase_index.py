"""A positional inverted index of a corpus, with phrase and proximity search.

As in search engines, the index is partitioned by document into segments of a few megabytes, so even the
most frequent word has short posting lists. It has one row per segment and term, and is built once and
reused across searches.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, inline, octet_length

from cardcensus.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    concat_words,
    ragged_indices,
    with_memory_release,
    split_words,
)
from cardcensus.llm.corpus import document_key, limit_batch_bytes, sanitized_text
from cardcensus.llm.postings import Postings, compress, decompress
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.stack import union_by_name
from cardcensus.sources.scratch import materialize, scratch_path

SEGMENT_WORDS = 2**20

# Sentinel term inserted before every document. Its row also lists the segment's documents.
_DOCUMENT_START_TERM = ""
_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
INDEX_SCHEMA = f"segment long, term string, positions binary, documents array<struct<key: {_KEY_TYPE}, n_words: long>>"
_MATCH_SCHEMA = f"key {_KEY_TYPE}, item int, start long, end long, exact boolean"


def build_index(
    docs: DataFrame, path: str | None = None, segment_words: int = SEGMENT_WORDS
) -> DataFrame:
    """Index every word of every row, write the index to ``path`` or to scratch space, and return it.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A null text has no words.
    A segment is flushed after the batch that brings it to ``segment_words``; this doesn't affect search results.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    path = path or scratch_path(spark, "index")
    texts = docs.select(document_key().alias("key"), sanitized_text().alias("text"))
    posting_lists = texts.mapInArrow(
        lambda batches: _build_segments(batches, segment_words), INDEX_SCHEMA
    )
    posting_lists.write.parquet(path, compression="zstd")
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``key`` (see ``document_key``) and ``n_words`` for every indexed row."""
    return index.filter(col("term") == _DOCUMENT_START_TERM).select(inline("documents"))


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Find spans matching ``window`` consecutive words of an item (``item_id``, ``text``), or all of a shorter item.

    Returns ``key``, ``item_id`` as a string, ``start`` and exclusive ``end`` as word offsets in the
    document, and ``exact``. An inexact match has the words in order, with 1 to ``slop`` other words
    between them. Overlapping or adjacent matches with the same item and ``exact`` flag are merged. Items without
    words match nothing; duplicate items count once, and texts that share an id are treated as one item.

    Items are searched in blocks of at most ``block_bytes`` plus one item, which bounds the amount
    of data collected and broadcast.
    """
    items = items.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    with_offsets = SortedRows(items, ["item_id", "text"]).with_earlier(
        sums={"before": octet_length("text") + 16}
    )
    with_blocks = materialize(
        with_offsets.withColumn("block", expr(f"coalesce(before, 0) div {block_bytes}"))
    )
    blocks = [
        block for (block,) in with_blocks.select("block").distinct().collect()
    ] or [0]
    matches = (
        _search_segments(
            index, with_blocks.filter(col("block") == block).toArrow(), window, slop
        )
        for block in blocks
    )
    return union_by_name(map(materialize, matches)).distinct()


def _group_into_segments(
    batches: Iterator[pa.RecordBatch], segment_words: int
) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
    """Yield the document keys and tokenized texts of each segment, holding one batch of raw text at a time."""
    keys, parts, size = [], [], 0
    for batch in batches:
        # Copy the column, since a reference to it would keep the whole batch in memory.
        keys.append(pa.concat_arrays([batch["key"]]))
        parts.append(split_words(batch["text"], NON_ALPHANUMERIC))
        size += len(parts[-1].codes) + len(batch)
        if size >= segment_words:
            yield pa.concat_arrays(keys), concat_words(parts)
            keys, parts, size = [], [], 0
    if size:
        yield pa.concat_arrays(keys), concat_words(parts)


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_words: int
) -> Iterator[pa.RecordBatch]:
    for segment_number, (keys, words) in enumerate(
        with_memory_release(_group_into_segments(batches, segment_words))
    ):
        terms = pa.concat_arrays([words.vocabulary, pa.array([_DOCUMENT_START_TERM])])
        sort_order = pc.sort_indices(terms).to_numpy()
        token_stream = np.argsort(sort_order)[
            np.insert(words.codes, words.bounds[:-1], len(words.vocabulary))
        ]
        positions = (
            np.sort(token_stream << 32 | np.arange(len(token_stream))) & 0xFFFFFFFF
        )
        documents = pa.StructArray.from_arrays(
            [keys, np.diff(words.bounds)], ["key", "n_words"]
        )
        list_offsets = pa.array(
            np.minimum(np.arange(len(terms) + 1), 1) * len(documents), pa.int32()
        )
        yield pa.record_batch(
            {
                "segment": np.full(
                    len(terms), TaskContext.get().partitionId() << 32 | segment_number
                ),
                "term": terms.take(sort_order),
                "positions": compress(
                    positions, sizes_to_offsets(np.bincount(token_stream))
                ),
                "documents": pa.ListArray.from_arrays(list_offsets, documents),
            }
        )


def _search_segments(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    """Search for one block of items by intersecting the posting lists of its terms within each segment."""
    spark = index.sparkSession
    words = split_words(items["text"], NON_ALPHANUMERIC)
    ids = items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    item_codes = ids.indices.to_numpy()
    terms = pa.concat_arrays([words.vocabulary, pa.array([_DOCUMENT_START_TERM])])

    def intersect(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("code")
        postings = Postings(segment["code"].to_numpy(), segment["positions"])
        matches = [np.empty((4, 0), np.int64)]
        for text_ids, phrases in _extract_ngrams(words.codes, words.bounds, window):
            for phrase_ids, first, last in postings.find(phrases, slop):
                is_exact = last - first + 1 == phrases.shape[1]
                matches.append(
                    np.stack(
                        [item_codes[text_ids[phrase_ids]], is_exact, first, last + 1]
                    )
                )
        return _merge_matches(np.concatenate(matches, axis=1), segment[-1:])

    query_terms = spark.createDataFrame(
        pa.table({"term": terms, "code": np.arange(len(terms))})
    )
    item_lookup = spark.createDataFrame(
        pa.table({"item_id": ids.dictionary, "item": np.arange(len(ids.dictionary))})
    )
    posting_lists = index.join(broadcast(query_terms), "term").drop("term")
    results = posting_lists.groupBy("segment").applyInArrow(intersect, _MATCH_SCHEMA)
    return results.join(broadcast(item_lookup), "item").select(
        "key", "item_id", "start", "end", "exact"
    )


def _extract_ngrams(
    codes: np.ndarray, bounds: np.ndarray, window: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the source text index and the term codes of every n-gram."""
    lengths = np.minimum(np.diff(bounds), window)
    for length in np.unique(lengths[lengths > 0]):
        text_ids, offsets = ragged_indices(
            np.where(lengths == length, np.diff(bounds) - length + 1, 0)
        )
        yield text_ids, codes[
            (bounds[text_ids] + offsets)[:, None] + np.arange(length)
        ].astype(np.int64)


def _merge_matches(matches: np.ndarray, sentinel_row: pa.Table) -> pa.Table:
    """Merge overlapping or adjacent matches and convert segment positions to document offsets."""
    doc_starts = decompress(sentinel_row["positions"])[0]
    in_same_doc = np.searchsorted(doc_starts, matches[2]) == np.searchsorted(
        doc_starts, matches[3]
    )
    matches = matches[:, in_same_doc]
    item, exact, start, end = matches[:, np.lexsort(matches[::-1])]
    group_key = (item * 2 + exact) << 32
    running_max_end = np.maximum.accumulate(np.concatenate([[-1], group_key + end]))
    run_starts = np.flatnonzero(group_key + start > running_max_end[:-1])
    doc_indices = np.searchsorted(doc_starts, start[run_starts]) - 1
    return pa.table(
        {
            "key": sentinel_row["documents"][0].values.field("key").take(doc_indices),
            "item": item[run_starts].astype(np.int32),
            "start": start[run_starts] - doc_starts[doc_indices] - 1,
            "end": np.maximum.reduceat(end, run_starts) - doc_starts[doc_indices] - 1,
            "exact": exact[run_starts].astype(bool),
        }
    )
