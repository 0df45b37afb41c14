"""Bottom-k document sketches, implemented with built-in Spark functions.

A sketch is the k smallest hashes of a text's distinct word shingles, in ascending order. It is a uniform
sample of the shingle set, and sketches can be merged to get the sketch of a union. Estimates
have a standard error of about 1 / sqrt(k), and are exact for sets of fewer than k shingles.
All functions must be given the same ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from cardcensus.functions.values import bind_once
from cardcensus.llm.corpus import sanitized_text
from cardcensus.operators.sparse_join import temp_column_name

SKETCH_SIZE = 64
SHINGLE_WORDS = 5


def fingerprint(
    docs: DataFrame,
    k: int = SKETCH_SIZE,
    shingle_words: int = SHINGLE_WORDS,
    unspaced: Sequence[str] = (),
) -> DataFrame:
    """Add each text's ``sketch``, its hex encoding ``fingerprint``, and the cardinality estimate ``n_shingles``.

    These depend only on the text, so identical texts and duplicate rows get identical results. Unicode scripts
    listed in ``unspaced``, such as 'Han' or 'Thai', are tokenized per character, which gives character shingles.
    """
    sketched_df = docs.withColumn(
        "sketch", sketch(pad_script_chars(sanitized_text(), unspaced), k, shingle_words)
    )
    return sketched_df.withColumns(
        {
            "fingerprint": sketch_to_hex(col("sketch")),
            "n_shingles": estimate_distinct_shingles(col("sketch"), k),
        }
    )


def compare_texts(
    docs: DataFrame, other_columns: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Fingerprint the documents and compare each text with the texts in ``other_columns`` of the same row.

    For each column x, add ``x_fingerprint``, the Jaccard similarity ``near_x`` and the containment ``within_x``.
    """
    result_df = fingerprint(docs, k)
    doc_sketch = col("sketch")
    other_sketch_col = temp_column_name()
    for name in other_columns:
        metric_cols = {
            f"{name}_fingerprint": sketch_to_hex(col(other_sketch_col)),
            f"near_{name}": estimate_jaccard(doc_sketch, col(other_sketch_col), k),
            f"within_{name}": estimate_containment(
                doc_sketch, col(other_sketch_col), k
            ),
        }
        result_df = result_df.withColumn(
            other_sketch_col, sketch(col(name), k)
        ).withColumns(metric_cols)
    return result_df.drop(other_sketch_col)


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the sketch of a whole text, lowercased and tokenized on whitespace.

    A text with fewer than ``shingle_words`` words is one shingle. A null text, or one without words, has an
    empty sketch. Apply ``pad_script_chars`` first for scripts written without spaces, or a whole line counts
    as one word.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_words))
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return _bottom_k(
        array_distinct(
            bind_once(array_remove(split(lower(text), r"\s"), ""), hash_shingles)
        ),
        k,
    )


def pad_script_chars(text: Column, scripts: Sequence[str]) -> Column:
    """Add spaces around each character that belongs to one of the given Unicode scripts."""
    char_classes = "".join(rf"\p{{script={script}}}" for script in scripts)
    return regexp_replace(text, f"[{char_classes}]", " $0 ") if scripts else text


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two sets. Chunks of one text must overlap by ``shingle_words - 1`` words."""
    return _bottom_k(array_union(left, right), k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge row sketches into one ``sketch`` per group. Null keys form a group, and null sketches count as empty.

    Each group is first reduced within hash buckets, so large groups don't cause skew.
    """
    hash_col = temp_column_name()
    bucket_col = temp_column_name()
    rank_col = temp_column_name()

    def keep_bottom_k(rows: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(asc_nulls_last(hash_col))
        )
        return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    hashes = df.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
    bucket_bottom_k = keep_bottom_k(
        hashes.withColumn(bucket_col, pmod(hash_col, lit(1024))), *keys, bucket_col
    )
    return (
        keep_bottom_k(bucket_bottom_k, *keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list(hash_col)).alias("sketch"))
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two sketches. Returns 1 if both are empty."""

    def intersection_ratio(sample: Column) -> Column:
        return try_divide(
            size(array_intersect(sample, array_intersect(left, right))), size(sample)
        )

    return coalesce(bind_once(merge(left, right, k), intersection_ratio), lit(1.0))


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that are also in ``reference``. Returns 1 if ``query`` is empty.

    Only hashes within the range covered by ``reference`` can be tested. The result is null if there are none,
    which happens when ``reference`` is more than about k times as large.
    """
    in_range_hashes = F.filter(
        query,
        lambda value: (size(reference) < k)
        | (value <= try_element_at(reference, lit(-1))),
    )
    containment = try_divide(
        size(array_intersect(query, reference)), size(in_range_hashes)
    )
    return when(size(query) == 0, 1.0).otherwise(containment)


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a set's cardinality from the fraction of the hash space covered by its k smallest hashes."""
    covered_fraction = try_element_at(hashes, lit(k)) / 2.0**64 + 0.5
    return when(size(hashes) < k, size(hashes)).otherwise((k - 1) / covered_fraction)


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string of 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(text: Column) -> Column:
    hex_hashes = regexp_extract_all(text, lit("[0-9a-f]{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, -10).cast("long"))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(hashes), 1, k)
