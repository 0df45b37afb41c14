"""Synthetic embeddings and brute-force reference implementations of the vector searches."""

import math
import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

BIGINT = 2**63 - 1

# Rows of (id, vector, label).
EDGE_CASE_VECTORS = [
    (1000, None, 0),
    (1001, [1.0, None], 0),
    (1002, [math.nan, 1.0], 1),
    (1003, [-math.inf, 1.0], 1),
    (None, [9.0, 9.0], 0),
    (1004, [0.5, 0.5], None),
    (1005, [], 1),
    (1010, [0.0] * 6, 2),
    (1015, [0.25] * 3000, 0),
    (1020, [0.5, -0.5], 2),
    (1020, [0.5, -0.5], 2),
    (1025, [1.0, 1.0], 1),
    (1025, [-1.0, 1.0], 2),
    (-BIGINT - 1, [0.125, 0.5, 0.5], 1),
    (BIGINT, [0.125, 0.5, 0.5], 1),
]

# Vectors whose scores exceed the exact integer range of floats, doubles and bigints.
HUGE_VECTORS = [
    (2000 + 5 * i, [x, 0.75, -x / 4], i % 3)
    for i, x in enumerate([300.0, 4e6, -4e6, 2.0**100])
]


def random_vectors(seed: int, count: int, dim: int = 6) -> list[tuple]:
    """Generate skewed rows: a third share a vector, about half share a label, and coarse values make ties common."""
    rng = random.Random(seed)

    def generate_vector() -> list[float]:
        return [rng.randrange(-4, 5) / 8 for _ in range(dim)]

    shared_vector = generate_vector()
    return [
        (
            row_id,
            generate_vector() if row_id % 3 else shared_vector,
            rng.choice([0, 0, 1, 2]),
        )
        for row_id in range(count)
    ]


def embeddings(spark, rows: list[tuple]) -> DataFrame:
    """Build an embeddings DataFrame with extra columns whose names conflict with those the searches use."""
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    conflicting_columns = "vector row page tile score rank windows query_id a.b".split()
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .select("*", *(lit(name).alias(name) for name in conflicting_columns))
    )


def brute_force_top_k(rows: list[tuple], every: int, k: int) -> list[tuple]:
    valid_vectors = _filter_valid_vectors(
        [(row_id, vector, 0) for row_id, vector, _ in rows]
    )
    query_ids = (query_id for query_id in valid_vectors if query_id % every == 0)
    return [
        (query_id, rank, *hit)
        for query_id in query_ids
        for rank, hit in enumerate(_rank_neighbors(valid_vectors, query_id)[:k], 1)
    ]


def brute_force_negatives(
    rows: list[tuple], every: int, positives: int = 5, negatives: int = 3
) -> list[tuple]:
    valid_vectors = _filter_valid_vectors(rows)
    results = []
    for anchor in (anchor for anchor in valid_vectors if anchor % every == 0):
        neighbors, label = (
            _rank_neighbors(valid_vectors, anchor),
            valid_vectors[anchor][1],
        )
        negative_candidates = [
            (row_id, score)
            for row_id, score in neighbors
            if valid_vectors[row_id][1] != label
        ]
        for positive, positive_score in [
            hit for hit in neighbors if valid_vectors[hit[0]][1] == label
        ][:positives]:
            hard_negatives = [
                hit
                for hit in negative_candidates
                if 50 * positive_score <= 100 * hit[1] <= 95 * positive_score
            ][:negatives]
            results += [
                (anchor, positive, rank, row_id, positive_score, score)
                for rank, (row_id, score) in enumerate(hard_negatives, 1)
            ]
    return results


def _filter_valid_vectors(rows: list[tuple]) -> dict[int, tuple]:
    valid_vectors = {}
    for row_id, vector, label in rows:
        if None not in (row_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            quantized_row = [
                max(-BIGINT - 1, min(math.floor(256 * x), BIGINT)) for x in vector
            ], label
            valid_vectors[row_id] = min(
                quantized_row, valid_vectors.get(row_id, quantized_row)
            )
    return valid_vectors


def _rank_neighbors(valid_vectors: dict[int, tuple], query_id: int) -> list[tuple]:
    def score(row_id: int) -> int:
        return max(
            -BIGINT,
            min(
                sum(
                    x * y
                    for x, y in zip(
                        valid_vectors[query_id][0], valid_vectors[row_id][0]
                    )
                ),
                BIGINT,
            ),
        )

    return sorted(
        ((row_id, score(row_id)) for row_id in valid_vectors if row_id != query_id),
        key=lambda hit: (-hit[1], hit[0]),
    )
