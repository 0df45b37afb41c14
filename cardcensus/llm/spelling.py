"""Group rare spelling variants under a frequent word at edit distance one.

One edit changes a word's letter-count vector by an L1 distance of at most two, so candidate neighbours
are found by range search in one k-d tree per word length, and then verified against letter order.
The top levels of each tree partition the words into cells, and a task builds the subtree for one cell. A word
queries only the cells, for its own length and one shorter, whose bounding box is within the search radius.
"""

import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    try_multiply,
    when,
    xxhash64,
)

from cardcensus.llm.arrays import with_memory_release
from cardcensus.llm.corpus import limit_batch_bytes, sanitized_text
from cardcensus.llm.letter_tree import (
    KdForest,
    WordTree,
    to_code_points,
    build_forest,
    letter_counts,
    range_search,
)
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.sources.scratch import materialize

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"

# Maximum sample size for fitting the partition trees, which only determine the task each word is assigned to.
SAMPLE_WORDS = 50_000
_MIN_CELL_WORDS, _MAX_CELL_WORDS = 2**12, 2**16
# Letter limits for a cell's members and its queries. Skewed cells (e.g. many anagrams) above them are split by hash.
_MEMBER_LETTERS, _VISITOR_LETTERS = 2**20, 2**23

_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def extract_words(
    docs: DataFrame, min_length: int = 7, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, lowercasing A-Z.

    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all(
        sanitized_text(), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    # translate() is slow, so use it only where lower() would also change non-ASCII letters.
    translated = translate("word", string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(
        octet_length("word") == F.length("word"), lower("word")
    ).otherwise(translated)
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points and ``min_count`` occurrences, and its count ``n``."""
    counts = (
        words.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def group_variants(vocabulary: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for a vocabulary of ``word`` and count ``n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's form is
    its most frequent neighbour, with ties going to the first in code point order, provided it is at least
    ``min_ratio`` times as frequent. The root is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive count, are
    dropped. Words may have any length, other columns are ignored, and empty input produces no rows.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"A form must be commoner than its variants, so min_ratio can't be {min_ratio}."
        )
    valid_df = vocabulary.filter((col("word") != "") & (col("n") > 0))
    words = materialize(
        valid_df.groupBy(make_valid_utf8("word").alias("word")).agg(
            F.sum("n").cast("long").alias("n")
        )
    )

    def build_edge(word_col: str, neighbour_col: str, count_col: str) -> Column:
        sort_key = struct(
            (-col(count_col)).alias("minus_n"), col(neighbour_col).alias("word")
        )
        return struct(col(word_col).alias("word"), sort_key.alias("near"))

    symmetric_edges = inline(
        array(build_edge("word", "other", "other_n"), build_edge("other", "word", "n"))
    )
    top_neighbours = (
        union_by_name([words, _find_near_pairs(words).select(symmetric_edges)])
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            count("near").alias("n_near"),
            F.min("near").alias("near"),
        )
    )
    form = when(-col("near.minus_n") >= try_multiply("n", lit(min_ratio)), col("near"))
    forms_df = materialize(
        top_neighbours.withColumns(
            {"form": form["word"], "form_n": -form["minus_n"]}
        ).drop("near")
    )
    with_roots = forms_df.join(_resolve_roots(forms_df), "word", "left").withColumn(
        "root", coalesce("root", "word")
    )
    return with_roots.select("word", "form", "root", "n", "n_near", "form_n")


def _find_near_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words at edit distance one exactly once, with both counts."""
    limit_batch_bytes(words.sparkSession)
    replicated = materialize(_replicate_to_cells(words, *_build_partition_trees(words)))
    cell_keys = ["length", "cell"]
    slice_counts = replicated.groupBy(cell_keys).agg(
        ceil(count_if("is_home") * col("length") / _MEMBER_LETTERS).alias(
            "member_slices"
        ),
        ceil(count("*") * col("length") / _VISITOR_LETTERS).alias("visitor_slices"),
    )
    joined = lookup_join(
        replicated,
        materialize(slice_counts.filter(col("member_slices") > 0)),
        cell_keys,
        "inner",
    )

    # A cell's tiles form a grid. Members are replicated across one row and queries across one column,
    # so each pair is compared in exactly one tile.
    num_rows = col("member_slices")
    num_cols = col("visitor_slices")
    word_hash = xxhash64("word")
    row_start = pmod(word_hash, num_rows) * num_cols
    row_tiles = sequence(row_start, row_start + num_cols - 1)
    column_tiles = sequence(
        pmod(word_hash, num_cols), num_rows * num_cols - 1, num_cols
    )
    member_flags = array_distinct(array(lit(False), "is_home"))
    tiles = when(col("is_member"), row_tiles).otherwise(column_tiles)
    tiled = joined.withColumn("is_member", explode(member_flags)).withColumn(
        "tile", explode(tiles)
    )
    return (
        tiled.drop(num_rows, num_cols)
        .groupBy(*cell_keys, "tile")
        .applyInArrow(_search_tile, _PAIR_SCHEMA)
    )


def _build_partition_trees(words: DataFrame) -> tuple[KdForest, np.ndarray]:
    """Return trees whose leaves are the cells, and each tree's word length. The first covers all other lengths."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lengths, points in (
            _lengths_and_points(batch["word"]) for batch in batches
        ):
            yield pa.record_batch(
                [lengths, *np.ascontiguousarray(points.view(np.int64).T)],
                ["length", "few", "many"],
            )

    num_words = words.count()
    stride = math.ceil(num_words / SAMPLE_WORDS) or 1
    sampled_df = words.filter(pmod(xxhash64("word"), lit(stride)) == 0)
    sample = (
        sampled_df.mapInArrow(vectorize, "length int, few long, many long")
        .limit(SAMPLE_WORDS)
        .toArrow()
    )
    # No word has length 0, so this sentinel creates a fallback tree with a single cell.
    lengths, *point_columns = (
        np.append(column.to_numpy(), 0) for column in sample.columns
    )
    tree_lengths, roots = np.unique(lengths, return_inverse=True)
    words_per_task = num_words / (
        2 * words.sparkSession.sparkContext.defaultParallelism
    )
    leaf_size = np.clip(words_per_task, _MIN_CELL_WORDS, _MAX_CELL_WORDS) / stride
    return (
        build_forest(
            np.column_stack(point_columns).view(np.uint64),
            roots,
            leaf_size,
            tight=False,
        )[0],
        tree_lengths,
    )


def _replicate_to_cells(
    words: DataFrame, forest: KdForest, tree_lengths: np.ndarray
) -> DataFrame:
    """Replicate each word to every cell it must query; ``is_home`` marks the cell that contains it."""

    def get_roots(lengths: np.ndarray) -> np.ndarray:
        return np.where(
            np.isin(lengths, tree_lengths), np.searchsorted(tree_lengths, lengths), 0
        )

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            lengths, points = _lengths_and_points(batch["word"])
            word_idx, cells = range_search(forest, points, get_roots(lengths), 0, 0)
            home_cells = cells[np.argsort(word_idx)]
            for length_diff in (0, 1):
                word_idx, cells = range_search(
                    forest, points, get_roots(lengths - length_diff), 1, 1 - length_diff
                )
                # Search between cells of the same word length is symmetric, so only the lower id queries the higher.
                mask = (cells >= home_cells[word_idx]) | bool(length_diff)
                word_idx, cells = word_idx[mask], cells[mask]
                cell_columns = [
                    lengths[word_idx] - length_diff,
                    cells,
                    (cells == home_cells[word_idx]) & (not length_diff),
                ]
                yield pa.record_batch(
                    [*batch.take(word_idx).columns, *cell_columns],
                    ["word", "n", "length", "cell", "is_home"],
                )

    return words.mapInArrow(
        route, "word string, n long, length int, cell long, is_home boolean"
    )


def _lengths_and_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.utf8_length(words).to_numpy().astype(np.int32)
    return lengths, letter_counts(to_code_points(words), lengths)


def _search_tile(rows: pa.Table) -> pa.Table:
    members = rows.filter(rows["is_member"])
    all_queries = rows.filter(pc.invert(rows["is_member"]))
    if not len(members):
        return pa.table({})
    length = rows["length"][0].as_py()
    tree = WordTree(to_code_points(members["word"]).reshape(-1, length))
    members = members.combine_chunks()
    results = []
    for query_length in (length, length + 1):
        queries = all_queries.filter(
            pc.equal(pc.utf8_length(all_queries["word"]), query_length)
        ).combine_chunks()
        for query_idx, member_idx in tree.neighbours(
            to_code_points(queries["word"]).reshape(-1, query_length)
        ):
            left = queries.take(query_idx)
            right = members.take(member_idx)
            # Pairs within the same cell match in both directions; deduplicate by keeping one.
            is_duplicate = pc.and_(
                left["is_home"], pc.greater(left["word"], right["word"])
            )
            pairs = pa.table(
                {
                    "word": left["word"],
                    "n": left["n"],
                    "other": right["word"],
                    "other_n": right["n"],
                }
            )
            results.append(pairs.filter(pc.invert(is_duplicate)))
    return pa.concat_tables(results).combine_chunks() if results else pa.table({})


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Return ``word`` and ``root`` for each word that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms and each pass doubles the hops covered, so few passes are needed.
    """
    links = forms_df.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        joined = materialize(lookup_join(links, links.toDF("root", "onward"), ["root"]))
        links = joined.select("word", coalesce("onward", "root").alias("root"))
        if joined.filter(col("onward").isNotNull()).isEmpty():
            return links
