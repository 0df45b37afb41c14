"""Graph algorithms implemented as iterative joins. Edges are rows with non-null ``src`` and ``dst``."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cardcensus.operators.skew import lookup_join
from cardcensus.sources.scratch import materialize

# Materialize the visited nodes once per this many levels, to keep the query plans of deep searches small.
_LEVELS_PER_MERGE = 16


def bfs_depths(edges: DataFrame, start: str) -> DataFrame:
    """Return each ``node`` reachable from ``start`` with its ``depth``, the length of the shortest directed path.

    The edges are read once per level, so materialize them first.
    """
    frontier = edges.sparkSession.range(1, numPartitions=1).select(
        lit(start).alias("node")
    )
    visited = frontier.withColumn("depth", lit(0))
    for depth in count(1):
        outgoing_edges = lookup_join(edges, frontier.toDF("src"), ["src"], "left_semi")
        neighbours = outgoing_edges.select(col("dst").alias("node")).distinct()
        frontier = materialize(neighbours.join(visited, "node", "left_anti"))
        if frontier.isEmpty():
            return visited
        visited = visited.unionByName(frontier.withColumn("depth", lit(depth)))
        if depth % _LEVELS_PER_MERGE == 0:
            visited = materialize(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another, treating edges as undirected.

    Each iteration contracts every node into a nearby representative and keeps only the edges between different
    representatives. These are chosen by hash, so even a sorted chain shrinks by a constant factor per
    iteration, and later iterations process fewer edges. ``component`` is one of the component's nodes.
    """
    mappings = []
    edges = materialize(_to_undirected(edges))
    while not edges.isEmpty():
        representatives = materialize(_find_representatives(edges))
        mappings.append(representatives)
        edges = materialize(
            _to_undirected(
                _relabel(
                    _relabel(edges, "src", representatives), "dst", representatives
                )
            )
        )
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, mapping: _relabel(mapping, "component", acc), reversed(mappings)
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _find_representatives(edges: DataFrame) -> DataFrame:
    """Map each node to its lowest-hash neighbour (itself included), then apply one step of pointer jumping."""

    def with_hash_rank(name: str) -> Column:
        return struct(xxhash64(name).alias("rank"), col(name).alias("node"))

    candidates = edges.select(
        explode(array("src", "dst")).alias("node"),
        least(with_hash_rank("src"), with_hash_rank("dst")).alias("offer"),
    )
    min_neighbours = candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component")
    )
    return _relabel(min_neighbours, "component", min_neighbours)


def _relabel(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    lookup = representatives.select(
        col("node").alias(column), col("component").alias("leader")
    )
    return (
        lookup_join(df, lookup, [column])
        .withColumn(column, coalesce("leader", column))
        .select(*df.columns)
    )
