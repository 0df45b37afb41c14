"""Partition a corpus into shards of equal byte size using a k-d tree over its metadata.

Each node is split along its widest dimension at the weighted median, so similar documents share a
shard and a reader filtering on source or language can skip most shards. Medians are exact and are
computed by iterative histogram refinement: each pass shuffles only per-bin sums and collects only
one row per node. The size of the tree is bounded by the number of shards.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, TimestampType

from cardcensus.llm.corpus import sanitized_text
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.sparse_join import sparse_left_join, temp_column_name
from cardcensus.session import create_literal_df
from cardcensus.sources.scratch import materialize

DIMENSIONS = ("source", "lang", "n_chars")
MAX_SHARDS = 2**20

# A point's key in each dimension is its coordinate followed by this many bits of a tie-breaking hash.
_KEY_BITS = 31
_BINS_PER_PASS = 2**14


class _MedianSearch(NamedTuple):
    """The key range containing a node's median, and how many bytes of that range belong in the left child."""

    node: int
    dimension: int
    low: int
    high: int
    wanted: float


# Maps each split node to (dimension, maximum key of the left child, right child id).
_LevelSplits = dict[int, tuple[int, int, int]]


def assign_shards(
    docs: DataFrame,
    num_shards: int | None = None,
    target_bytes: int = 2**30,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add ``size``, the text's byte length plus one, and a zero-based ``shard``.

    The tree has ``num_shards`` leaves, or by default enough to meet ``target_bytes`` per shard. Duplicate
    texts are treated as one weighted point and share a shard; only a group larger than a whole shard is
    split, and its rows are assigned individually. A shard's size deviates from the mean by at most the
    size of the largest point. Numeric and timestamp dimensions are min-max scaled; other types are hashed,
    which co-locates equal values. Nulls map to the lowest coordinate. Ties are broken by a hash of id and
    text, so a hot source can span multiple shards. Duplicate rows each count toward the size and share a shard.
    """
    size = octet_length(sanitized_text()).cast("long") + 1
    text_hash = xxhash64(sanitized_text())
    row_keys = _keys(docs, dimensions, xxhash64("doc_id", text_hash))
    keyed_df = materialize(
        docs.select(text_hash.alias("key"), row_keys.alias("keys"), size.alias("size"))
    )
    total_bytes = keyed_df.agg(F.sum("size")).first()[0] or 1
    num_shards = (
        math.ceil(total_bytes / target_bytes) if num_shards is None else num_shards
    )
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {num_shards}.")

    groups = keyed_df.groupBy("key").agg(
        F.min("keys").alias("note"),
        F.count("*").alias("n"),
        F.sum("size").alias("size"),
    )
    duplicate_groups = materialize(
        groups.filter((col("n") > 1) & (col("size") <= total_bytes / num_shards))
    )
    with_group_keys = sparse_left_join(keyed_df, col("key"), duplicate_groups, "home")
    points = materialize(
        with_group_keys.select(coalesce("home", "keys").alias("keys"), "size")
    )

    keys_col = temp_column_name()
    sharded_df = sparse_left_join(
        docs, text_hash, duplicate_groups, keys_col
    ).withColumn(keys_col, coalesce(keys_col, row_keys))
    sharded_df = sharded_df.withColumns({"size": size, "shard": lit(0)})
    for level in _build_kd_tree(points, len(dimensions), num_shards):
        sharded_df = _assign_child_nodes(sharded_df, level, "shard", keys_col)
    return sharded_df.drop(keys_col)


def assign_slots(sharded_df: DataFrame) -> DataFrame:
    """Add ``slot``, the zero-based row number within each ``shard``, ordered by ``doc_id`` with nulls first."""
    packed = sharded_df.select("shard", "doc_id", struct("*").alias("row"))
    numbered = SortedRows(packed, ["doc_id"], ["shard"]).with_earlier(
        sums={"before": lit(1)}
    )
    row_with_slot = col("row").withField("slot", coalesce("before", lit(0)))
    return numbered.select(row_with_slot.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to the new directory ``path`` as Parquet, partitioned by shard."""
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _keys(docs: DataFrame, dimensions: Sequence[str], tie_breaker: Column) -> Column:
    scaled_cols = [
        name
        for name in dimensions
        if isinstance(docs.schema[name].dataType, (NumericType, TimestampType))
    ]
    finite = {
        name: when(F.abs(col(name).cast("double")) < math.inf, col(name).cast("double"))
        for name in scaled_cols
    }
    ranges = (
        docs.agg(
            *(array(F.min(value), F.max(value)) for value in finite.values())
        ).first()
        if scaled_cols
        else ()
    )
    coordinates = {
        name: when(col(name).isNotNull(), _top_bits(xxhash64(name)))
        for name in dimensions
    }
    for name, (min_value, max_value) in zip(scaled_cols, ranges):
        normalized = (
            (finite[name] - min_value) / (max_value - min_value)
            if min_value != max_value
            else lit(0)
        )
        coordinates[name] = (normalized * (2**_KEY_BITS - 1)).cast("long")
    tie_bits = _top_bits(tie_breaker)
    return array(
        *(
            shiftleft(coalesce(value, lit(0)), _KEY_BITS) + tie_bits
            for value in coordinates.values()
        )
    )


def _top_bits(hashed: Column) -> Column:
    return shiftrightunsigned(hashed, 64 - _KEY_BITS)


def _build_kd_tree(
    points: DataFrame, n_dimensions: int, num_shards: int
) -> list[_LevelSplits]:
    """Return the splits for each level. A node's id is its first shard; ``leaf_counts`` holds its number of shards."""
    levels, leaf_counts = [], {0: num_shards}
    points = points.withColumn("node", lit(0))
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        splits = _find_weighted_medians(
            points, _select_split_dimensions(points, n_dimensions, leaf_counts)
        )
        levels.append(
            {
                node: (dimension, split_key, node + leaf_counts[node] // 2)
                for node, dimension, split_key in splits
            }
        )
        points = _assign_child_nodes(points, levels[-1], "node", "keys")
        left_counts = {node: right - node for node, (_, _, right) in levels[-1].items()}
        leaf_counts = left_counts | {
            right: leaf_counts[node] - left_counts[node]
            for node, (_, _, right) in levels[-1].items()
        }
    return levels


def _assign_child_nodes(
    df: DataFrame, level: _LevelSplits, node_col: str, keys_col: str
) -> DataFrame:
    split_col = temp_column_name()
    joined = _join_node_values(
        df, node_col, level, split_col, "dimension: int, cut: long, right: int"
    )
    split = col(split_col)
    child = when(col(keys_col)[split.dimension] > split.cut, split.right).otherwise(
        col(node_col)
    )
    return joined.withColumn(node_col, child).drop(split_col)


def _join_node_values(
    df: DataFrame, node_col: str, values: dict[int, tuple], output_col: str, fields: str
) -> DataFrame:
    """Add the struct ``output_col`` with the values for each row's node, or null. Skips the join for a single node."""
    if len(values) == 1:
        ((node, node_values),) = values.items()
        return df.withColumn(
            output_col,
            when(
                col(node_col) == node,
                struct(*map(lit, node_values)).cast(f"struct<{fields}>"),
            ),
        )
    join_key = temp_column_name()
    lookup_df = create_literal_df(
        df.sparkSession,
        values.items(),
        f"{join_key} int, {output_col} struct<{fields}>",
    )
    return df.join(broadcast(lookup_df), col(node_col) == col(join_key), "left").drop(
        join_key
    )


def _select_split_dimensions(
    points: DataFrame, n_dimensions: int, leaf_counts: dict[int, int]
) -> list[_MedianSearch]:
    key_ranges = (
        array(F.min(col("keys")[index]), F.max(col("keys")[index]))
        for index in range(n_dimensions)
    )
    searches = []
    for node, size, bounds in (
        points.groupBy("node").agg(F.sum("size"), array(*key_ranges)).collect()
    ):
        if node in leaf_counts:
            widths = [(high >> _KEY_BITS) - (low >> _KEY_BITS) for low, high in bounds]
            dimension = widths.index(max(widths))
            searches.append(
                _MedianSearch(
                    node,
                    dimension,
                    *bounds[dimension],
                    size * (leaf_counts[node] // 2) / leaf_counts[node],
                )
            )
    return searches


def _find_weighted_medians(
    points: DataFrame, searches: list[_MedianSearch]
) -> list[tuple[int, int, int]]:
    """Return (node, dimension, maximum key of the left child) for each search."""
    splits = []
    while searches:
        median_bins = _find_median_bins(points, searches).collect()
        searches = []
        for *fields, size in median_bins:
            search = _MedianSearch(*fields)
            if search.low < search.high:
                searches.append(search)
            else:
                splits.append(
                    (
                        search.node,
                        search.dimension,
                        search.low - (search.wanted < size / 2),
                    )
                )
    return splits


def _find_median_bins(points: DataFrame, searches: list[_MedianSearch]) -> DataFrame:
    """Narrow each search to the histogram bin containing its median, and include that bin's size in bytes."""
    num_bins = max(_BINS_PER_PASS // len(searches), 64)
    by_node = {search.node: search[1:] for search in searches}
    joined = _join_node_values(
        points,
        "node",
        by_node,
        "search",
        "dimension: int, low: long, high: long, wanted: double",
    )
    keyed_df = joined.select("node", "keys", "size", "search.*").withColumn(
        "key", col("keys")[col("dimension")]
    )
    bin_index = expr(f"(key - low) div ((high - low) div {num_bins} + 1)").alias("bin")
    histogram = (
        keyed_df.filter(col("key").between(col("low"), col("high")))
        .groupBy("node", "dimension", "wanted", bin_index)
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("bin")
    ) - col("size")
    remaining = histogram.withColumn("wanted", col("wanted") - preceding_bytes)
    return remaining.filter(
        (col("wanted") > 0) & (col("wanted") <= col("size"))
    ).select(*_MedianSearch._fields, "size")
