"""Joins for wide rows with a low match rate: a Bloom filter lets definite non-matches bypass the shuffle."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cardcensus.operators.skew import estimate_size_bytes
from cardcensus.sources.scratch import materialize

# Inputs up to this size are shuffled anyway: it is cheap, and spreads a few files over all cores.
SMALL_INPUT_BYTES = 2**30

# Maximum number of values in an IN filter that is pushed down to the Parquet scan.
MAX_IN_LIST_VALUES = 1000

# The Bloom filter is a table of at most this many 64-bit words, regardless of the number of keys.
_FILTER_WORDS = 2**20
# With this fraction of its bits set, the filter's false positive rate is about 50%.
_BLOOM_SATURATION_THRESHOLD = 0.7


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def is_large(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to justify extra work to avoid shuffling most of its rows."""
    return estimate_size_bytes(df) > SMALL_INPUT_BYTES


def exceeds_max_bloom_size(df: DataFrame) -> bool:
    """Return whether ``df`` exceeds the maximum Bloom filter size, the cutoff when a shuffle has no work to spread."""
    return estimate_size_bytes(df) > min(8 * _FILTER_WORDS, SMALL_INPUT_BYTES)


def split_by_bloom_filter(
    df: DataFrame, key: Column, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in the single column of ``keys`` and rows whose key definitely isn't.

    Uses a fixed-size Bloom filter, so ``df`` isn't shuffled. More keys mean more false positives in
    the first DataFrame. A saturated filter isn't worth a second scan of a large input, so in that
    case all rows are returned in the first DataFrame.
    """
    word_column = temp_column_name()
    bits_column = temp_column_name()
    build_word, build_mask = _bloom_word_and_mask(keys[0])
    bloom = keys.groupBy(build_word.alias(word_column)).agg(
        bit_or(build_mask).alias(bits_column)
    )
    if is_large(df):
        bloom = materialize(bloom)
        if (
            bloom.agg(F.sum(bit_count(bits_column))).first()[0] or 0
        ) > _BLOOM_SATURATION_THRESHOLD * 64 * _FILTER_WORDS:
            return df, df.limit(0)
    probe_word, probe_mask = _bloom_word_and_mask(key)
    might_contain = (col(word_column) == probe_word) & (
        col(bits_column).bitwiseAND(probe_mask) == probe_mask
    )
    return df.join(broadcast(bloom), might_contain, "left_semi"), df.join(
        broadcast(bloom), might_contain, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """If ``df`` is large, drop most rows whose key isn't in ``batch``, so that joining the two shuffles less data."""
    if not is_large(df):
        return df
    return prefilter_by_cheap_keys(df, batch, keys)


def prefilter_by_cheap_keys(
    df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_keys``, for batch keys that are cheap to reread, so it pays off on a much smaller ``df``."""
    if not exceeds_max_bloom_size(df):
        return df
    key = struct(*(col(name).cast(df.schema[name].dataType) for name in keys))
    return split_by_bloom_filter(df, key, batch.select(key))[0]


def build_pushdown_filter(name: str, values: DataFrame) -> Column:
    """Build a predicate that matches at least the rows whose string column ``name`` is in ``values``.

    The predicate is an IN list, so a scan can skip row groups with no match. With too many values, it is always true.
    The first rows usually show which case applies; only heavily duplicated values need a full scan and shuffle.
    """
    # Hex literals make any string safe to embed in SQL, and the whole list reaches the JVM in one call.
    values = values.select(F.hex(values[0].cast("binary")))
    sample_size = 4 * (MAX_IN_LIST_VALUES + 1)
    rows = values.take(sample_size)
    if len(rows) == sample_size and len(set(rows)) <= MAX_IN_LIST_VALUES:
        rows = values.distinct().take(MAX_IN_LIST_VALUES + 1)
    distinct_values = {value for (value,) in rows}
    if len(distinct_values) > MAX_IN_LIST_VALUES or None in distinct_values:
        return lit(True)
    in_list = ", ".join(sorted(f"string(X'{value}')" for value in distinct_values))
    return expr(f"`{name}` IN ({in_list})") if distinct_values else lit(False)


def sparse_left_join(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    name: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add its ``note`` column as ``name``, which is null for unmatched rows.

    Both sides are read twice, so either materialize ``lookup`` or pass its ``keys`` separately.
    """
    candidates, unmatched = split_by_bloom_filter(
        df, key, lookup.select("key") if keys is None else keys
    )
    key_column = temp_column_name()
    value_column = temp_column_name()
    joined = candidates.join(
        lookup.select("key", "note").toDF(key_column, value_column),
        key == col(key_column),
        "left",
    )
    null_padded = unmatched.withColumn(
        name, lit(None).cast(lookup.schema["note"].dataType)
    )
    return (
        joined.withColumn(name, col(value_column))
        .drop(key_column, value_column)
        .union(null_padded)
    )


def sparse_anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose key isn't in the single column of ``keys``, prefiltering as in ``sparse_left_join``."""
    candidates, unmatched = split_by_bloom_filter(df, key, keys)
    key_column = temp_column_name()
    return candidates.join(
        keys.toDF(key_column), key == col(key_column), "left_anti"
    ).union(unmatched)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows, assuming those that share an id are identical. Only rows with repeated ids need the shuffle."""
    if not is_large(df):
        return df.distinct()
    duplicate_ids = (
        df.groupBy(id_column).count().filter(col("count") > 1).select(id_column)
    )
    candidates, unique_rows = split_by_bloom_filter(df, col(id_column), duplicate_ids)
    return candidates.distinct().union(unique_rows)


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index for a key and the mask of its two bits within that word."""
    key_hash = xxhash64(key)
    first_bit, second_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(key_hash, shift).cast("int"),
        )
        for shift in (52, 58)
    )
    return pmod(key_hash, lit(_FILTER_WORDS)), first_bit.bitwiseOR(second_bit)
