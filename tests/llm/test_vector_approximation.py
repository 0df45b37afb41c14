import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from cardcensus.llm.queries import nearest_neighbours
from cardcensus.llm.vector_approximation import (
    ScoreBounds,
    approximate,
    build_approximations,
    search_page,
    search_top_k,
)
from cardcensus.llm.vectors import (
    TopKAccumulator,
    PagedIndex,
    quantize_embeddings,
    search_pages,
    with_duplicate_counts,
)
from tests.llm.embeddings import (
    BIGINT,
    HUGE_VECTORS,
    EDGE_CASE_VECTORS,
    brute_force_top_k,
    embeddings,
    random_vectors,
)
from tests.llm.support import SAMPLE
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    sample,
)


def make_vector_page(vectors: np.ndarray, bits: int) -> dict:
    return with_duplicate_counts(
        {"vec_id": np.arange(len(vectors)), "vector": vectors}
    ) | approximate(vectors, bits)


def search(spark, rows: list[tuple], k: int, bits: int = 6):
    embeddings_df = embeddings(spark, rows)
    return search_top_k(
        build_approximations(embeddings_df, bits=bits),
        embeddings_df.filter(col("vec_id") % 5 == 0),
        k,
    )


@given(
    st.integers(0, 2**32),
    st.integers(1, 8),
    st.integers(1, 60),
    st.sampled_from([1, 100, 2**29]),
)
def test_scores_are_within_cell_bounds(seed, bits, n_rows, max_abs):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs, max_abs + 1, (n_rows, 7))
    queries = rng.integers(-max_abs, max_abs + 1, (5, 7))
    bounds = ScoreBounds(make_vector_page(vectors, bits), queries)
    lower = bounds.least()
    upper = bounds.greatest
    scores = (queries @ vectors.T).astype(object)
    assert (lower.astype(object) <= scores).all() and (
        scores <= upper.astype(object)
    ).all()


@given(st.integers(0, 2**32), st.sampled_from([0, 2**12, 2**25, 2**40]))
def test_ranking_across_pages_is_exact_beyond_float_precision(seed, offset):
    rng = np.random.default_rng(seed)
    vectors = offset + rng.integers(-2, 3, (240, 3))
    ids = rng.permutation(240)
    queries = vectors[:6] * rng.choice([-1, 1], (6, 3))
    top_k = TopKAccumulator(6, 2)
    for indices in np.split(np.arange(240), 3):
        page = with_duplicate_counts(
            {"vec_id": ids[indices], "vector": vectors[indices]}
        ) | approximate(vectors[indices], 4)
        search_page(page, ids[:6], queries, top_k, 2)
    scores = (queries.astype(object) @ vectors.T.astype(object)).clip(-BIGINT, BIGINT)
    rankings = [
        [vec_id for _, vec_id in sorted(zip(-query_scores, ids)) if vec_id != query_id]
        for query_scores, query_id in zip(scores, ids)
    ]
    assert top_k.entries()[1].tolist() == [
        vec_id for ranking in rankings for vec_id in ranking[:2]
    ]


def test_pruning_skips_most_exact_vector_reads():
    rng = np.random.default_rng(1)
    vectors, queries = (
        np.floor(rng.normal(0, 32, (n_rows, 64))).astype(np.int16)
        for n_rows in (4000, 50)
    )
    page = make_vector_page(vectors, 6)
    top_k = TopKAccumulator(50, 5)
    n_reads = search_page(page, np.full(50, -1), queries, top_k, 5)
    expected_ids = np.argsort(
        -(queries.astype(int) @ vectors.T), axis=1, kind="stable"
    )[:, :5]
    assert top_k.entries()[1].tolist() == expected_ids.ravel().tolist()
    assert n_reads < 0.01 * 4000 * 50 and page["cells"].nbytes < 0.4 * vectors.nbytes


def test_reads_only_first_few_duplicate_vectors():
    vectors = np.ones((4000, 8), np.int8)
    top_k = TopKAccumulator(2, 5)
    assert (
        search_page(
            make_vector_page(vectors, 6), np.array([2, 3000]), vectors[:2], top_k, 5
        )
        == 11
    )
    assert top_k.entries()[1].tolist() == [0, 1, 3, 4, 5, 0, 1, 2, 3, 4]


@pytest.mark.parametrize(("k", "bits"), [(1, 1), (5, 6), (40, 3)])
def test_search_matches_brute_force_on_ties_duplicates_and_edge_cases(
    spark, many_tiles, k, bits
):
    rows = random_vectors(k, 400) + EDGE_CASE_VECTORS
    assert_rows_equal(search(spark, rows, k, bits), brute_force_top_k(rows, 5, k))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_VECTORS[:5],
        [(5, [1.0], 0)],
        [(1, [1.0], 0)],
        EDGE_CASE_VECTORS + HUGE_VECTORS,
    ],
)
def test_returns_all_neighbours_when_fewer_than_k(spark, rows):
    assert_rows_equal(search(spark, rows, 20), brute_force_top_k(rows, 5, 20))


def test_each_tile_gets_its_own_partition(spark, monkeypatch):
    monkeypatch.setattr("cardcensus.llm.vectors._PAGE_ROWS", 2)
    monkeypatch.setattr("cardcensus.llm.vectors._PAGES_PER_STRIPE", 1)
    embeddings_df = embeddings(spark, random_vectors(0, 24))
    index = build_approximations(embeddings_df)
    queries = quantize_embeddings(embeddings_df, 256)
    tiles_df = search_pages(
        index,
        queries,
        lambda pages, *_: pa.table({"pages": [len(pages)]}),
        "pages long",
    )
    assert_rows_equal(
        tiles_df.select(spark_partition_id(), "pages"),
        [(partition_id, 1) for partition_id in range(index.n_pages)],
    )


def test_index_is_reusable_for_external_queries(spark):
    index = build_approximations(
        embeddings(spark, [(1, [1.0, 0.0], 0), (2, [0.0, 1.0], 0)]), scale=10
    )
    for vector, expected in [
        ([0.5, 0.25], (9, 1, 1, 50)),
        ([-0.5, -0.25], (9, 1, 2, -30)),
    ]:
        assert_rows_equal(
            search_top_k(index, embeddings(spark, [(9, vector, 0)]), 1), [expected]
        )


@pytest.mark.parametrize(
    ("rows", "expected"), [([(1, [1.0, 0.0], 0)], [(9, 1, 1, 50)]), ([], [])]
)
def test_saved_index_preserves_scale(spark, tmp_path, rows, expected):
    build_approximations(embeddings(spark, rows), scale=10).to_rows().write.parquet(
        str(tmp_path / "index")
    )
    index = PagedIndex.read(spark, str(tmp_path / "index"))
    assert_rows_equal(
        search_top_k(index, embeddings(spark, [(9, [0.5, 0.25], 0)])), expected
    )


def test_matches_reference_sql_on_sample_data(spark):
    actual_df = nearest_neighbours(spark, sample(SAMPLE))
    assert "Broadcast" not in get_physical_plan(
        actual_df
    ) and "Cartesian" not in get_physical_plan(actual_df)
    assert_matches_sql(actual_df, nearest_neighbours, sample(SAMPLE))
