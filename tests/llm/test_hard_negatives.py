import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardcensus.llm.hard_negatives import (
    ScoreWindows,
    build_sorted_lists,
    mine_hard_negatives,
    sorted_lists,
    scan_sorted_lists,
)
from tests.llm.embeddings import (
    HUGE_VECTORS,
    EDGE_CASE_VECTORS,
    embeddings,
    brute_force_negatives,
    random_vectors,
)
from tests.support import assert_rows_equal


def mine_negatives(spark, rows: list[tuple], **options):
    embeddings_df = embeddings(spark, rows)
    return mine_hard_negatives(
        build_sorted_lists(embeddings_df),
        embeddings_df.filter(col("vec_id") % 5 == 0),
        **options
    )


def reference_negative_search(
    vectors: np.ndarray, anchor: list[int], bounds: list[tuple], k: int
) -> tuple[list[list[int]], int]:
    """Return the top-k row IDs for each score window of one anchor, and the depth at which the scan stopped."""
    page = {"vec_id": np.arange(len(vectors)), "vector": vectors} | sorted_lists(
        vectors
    )
    windows = ScoreWindows(np.array([len(bounds)]), *map(np.array, zip(*bounds)), k)
    depth = scan_sorted_lists(
        page, np.array([anchor]), np.ones((1, len(vectors)), bool), windows
    )
    window_ids, row_ids, _ = windows.leaders.entries()
    return [row_ids[window_ids == i].tolist() for i in range(len(bounds))], depth


@given(st.integers(0, 2**32), st.integers(1, 300), st.integers(1, 4))
def test_scan_finds_top_k_rows_per_window(seed, n_rows, n_dims):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-5, 6, (n_rows, n_dims))
    anchor = rng.integers(-2, 3, n_dims)
    bounds = [tuple(sorted(rng.integers(-10, 25, 2))) for _ in range(3)]
    scores = vectors @ anchor
    ranked = sorted(range(n_rows), key=lambda row: -scores[row])
    expected = [
        [row for row in ranked if low <= scores[row] <= high][:3]
        for low, high in bounds
    ]
    assert reference_negative_search(vectors, anchor, bounds, 3)[0] == expected


def test_scan_follows_anchor_sign_and_stops_at_threshold():
    vectors = np.column_stack([np.arange(4000), -np.arange(4000)])
    assert reference_negative_search(vectors, [1, -1], [(0, 7990)], 3) == (
        [[3995, 3994, 3993]],
        16,
    )
    assert reference_negative_search(vectors, [-1, 1], [(-9000, 0)], 3) == (
        [[0, 1, 2]],
        4,
    )
    assert reference_negative_search(vectors, [-1, 1], [(1, 9000)], 3) == ([[]], 0)


def test_scan_continues_when_threshold_equals_kth_score():
    assert reference_negative_search(np.ones((100, 2), int), [1, 1], [(0, 5)], 2) == (
        [[0, 1]],
        100,
    )


@pytest.mark.parametrize("options", [{}, {"positives": 30, "negatives": 1}])
def test_mining_matches_brute_force_on_ties_clusters_and_edge_cases(
    spark, many_tiles, options
):
    rows = random_vectors(len(options), 400) + EDGE_CASE_VECTORS
    expected = brute_force_negatives(rows, 5, **options)
    assert len(expected) > 500
    assert_rows_equal(mine_negatives(spark, rows, **options), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_VECTORS[:6],
        [(5, [1.0], 0), (6, [1.0], 0)],
        EDGE_CASE_VECTORS + HUGE_VECTORS,
    ],
)
def test_small_inputs_return_all_available_negatives(spark, rows):
    assert_rows_equal(mine_negatives(spark, rows), brute_force_negatives(rows, 5))


def test_bounds_are_inclusive_and_positive_scoring_below_zero_has_no_negatives(spark):
    candidates = [
        (row_id, [score / 256], 1)
        for row_id, score in zip((11, 12, 13, 14, 16), (96, 95, 50, 49, -70))
    ]
    rows = [(0, [1 / 256], 0), (1, [100 / 256], 0), (2, [-100 / 256], 0), *candidates]
    assert_rows_equal(
        mine_negatives(spark, rows), [(0, 1, 1, 12, 100, 95), (0, 1, 2, 13, 100, 50)]
    )


def test_duplicate_vectors_yield_lowest_ids_per_label(spark):
    rows = [
        (row_id, [0.5, 0.5 - row_id % 2 / 4], row_id // 40) for row_id in range(120)
    ]
    expected = brute_force_negatives(rows, 5)
    assert len(expected) > 300
    assert_rows_equal(mine_negatives(spark, rows), expected)
