"""Exact top-k search by inner product over a vector-approximation file (Weber, Schek and Blott, 1998).

Each page splits every dimension into equal-frequency bins and stores a few bits per component, which
identify a vector's cell. Scanning the cells gives a lower and an upper bound for every score. Exact vectors
are then read in descending order of upper bound, until no unread vector can reach the kth score. Distance
is the negated score, so the highest upper bound on the score is the smallest lower bound on the distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardcensus.llm.arrays import ragged_indices
from cardcensus.llm.vectors import (
    MAX_SCORE,
    SCALE,
    TopKAccumulator,
    Page,
    PagedIndex,
    merge_top_k,
    build_paged_index,
    exact_inner_products,
    quantize_embeddings,
    inner_product_bound,
    search_pages,
    nonzero_indices,
)
from cardcensus.sources.scratch import materialize

# The number of vectors read per query doubles with each step, up to this limit.
_MAX_READS_PER_STEP = 64
# Lower bounds are computed only if pruning by the current kth scores leaves more than this many candidates per result.
_CANDIDATES_PER_RESULT = 8


def build_approximations(
    embeddings: DataFrame, scale: float = SCALE, bits: int = 6
) -> PagedIndex:
    """Build an index over ``vec_id`` and ``embedding``, quantizing each component as ``floor(scale * x)``.

    More ``bits`` per component give tighter bounds and a larger file, but never change the results.
    """
    if not 1 <= bits <= 8:
        raise ValueError(f"A component takes 1 to 8 bits, not {bits}.")
    return build_paged_index(
        quantize_embeddings(embeddings, scale), scale, partial(approximate, bits=bits)
    )


def search_top_k(index: PagedIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` best matches per query.

    ``queries`` must have a ``vec_id`` and an ``embedding``; a query never matches the row with its own id. The
    score is the integer inner product, clipped to the bigint range, and ties go to the smaller id. Shorter vectors,
    including empty ones, are zero-padded. Rows with a null id or vector, or a null or non-finite component,
    are dropped, and ids are deduplicated (see ``quantize_embeddings``). Other columns are ignored, and
    the result is empty if the index or the queries are empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}.")
    index.require("cells", "approximations")

    def search_batch(
        pages: list[Page], query_batch: pa.Table, vectors: np.ndarray
    ) -> pa.Table:
        query_ids = query_batch["vec_id"].to_numpy()
        top_k = TopKAccumulator(len(query_batch), k)
        for page in pages:
            search_page(page, query_ids, vectors, top_k, k)
        query_idx, ids, scores = top_k.entries()
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": ids, "score": scores}
        )

    quantized_queries = materialize(quantize_embeddings(queries, index.scale))
    candidates = search_pages(
        index, quantized_queries, search_batch, "query_id long, vec_id long, score long"
    )
    return merge_top_k(candidates, k, "query_id").select(
        "query_id", "rank", "vec_id", "score"
    )


def approximate(vectors: np.ndarray, bits: int) -> Page:
    """Return each dimension's bin edges as ``marks``, and each component's bin index as bit planes in ``cells``."""
    bin_edges = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, 2**bits + 1).astype(int)
    ]
    bin_idx = np.zeros(vectors.shape, np.uint8)
    for edge in bin_edges[1:-1]:
        bin_idx += vectors >= edge
    cells = np.stack([np.packbits(bin_idx >> bit & 1) for bit in range(bits)])
    return {"marks": bin_edges, "cells": cells}


class ScoreBounds:
    """Upper (``greatest``) and lower (``least``) score bounds for each query-row pair, using only the row's cell."""

    def __init__(self, page: Page, queries: np.ndarray) -> None:
        self._may_clip = inner_product_bound(queries, page["marks"]) > MAX_SCORE
        dtype = np.float64 if self._may_clip else np.float32
        dim = queries.shape[1]
        bin_edges = page["marks"].astype(np.float64)
        shape = (len(page["vec_id"]), page["marks"].shape[1])
        bit_planes = (
            np.unpackbits(plane, count=shape[0] * shape[1]) << bit
            for bit, plane in enumerate(page["cells"])
        )
        cells = sum(bit_planes).reshape(shape)[:, :dim].astype(np.intp) * shape[
            1
        ] + np.arange(dim)
        # Widen each bin by more than the worst-case rounding error of a sum of ``dim`` products.
        margin = (
            (dim + 4)
            * float(np.finfo(dtype).eps)
            * (np.abs(bin_edges[1:]) + np.abs(bin_edges[:-1]))
        )
        self._ends = np.hstack(
            [
                edges.astype(dtype).take(cells)
                for edges in (bin_edges[:-1] - margin, bin_edges[1:] + margin)
            ]
        ).T
        self._falling = np.minimum(queries, 0).astype(dtype)
        self._rising = np.maximum(queries, 0).astype(dtype)
        upper_bounds = np.hstack([self._falling, self._rising]) @ self._ends
        self.greatest = (
            np.maximum(upper_bounds, -MAX_SCORE) if self._may_clip else upper_bounds
        )

    def least(self) -> np.ndarray:
        lower_bounds = np.hstack([self._rising, self._falling]) @ self._ends
        return np.minimum(lower_bounds, MAX_SCORE) if self._may_clip else lower_bounds


def search_page(
    page: Page,
    query_ids: np.ndarray,
    queries: np.ndarray,
    top_k: TopKAccumulator,
    k: int,
) -> int:
    """Update ``top_k`` with each query's best matches in a page, and return the number of exact vectors read."""
    ids = page["vec_id"]
    dim = min(queries.shape[1], page["marks"].shape[1])
    queries = queries[:, :dim]
    bounds = ScoreBounds(page, queries)
    upper_bounds = bounds.greatest
    is_candidate = (
        upper_bounds >= top_k.kth_scores.astype(upper_bounds.dtype)[:, None]
    ) & (page["twins"] <= k)
    if np.count_nonzero(is_candidate) > _CANDIDATES_PER_RESULT * k * len(queries):
        # At least k + 1 rows are guaranteed to reach this score, so k remain after excluding the query itself.
        is_candidate &= (
            upper_bounds
            >= np.partition(bounds.least(), -k - 1, axis=1)[:, -k - 1, None]
        )
    query_idx, row_idx = nonzero_indices(is_candidate)
    is_not_self = ids[row_idx] != query_ids[query_idx]
    query_idx = query_idx[is_not_self]
    row_idx = row_idx[is_not_self]
    row_idx = row_idx[np.lexsort((-upper_bounds[query_idx, row_idx], query_idx))]
    rank = ragged_indices(np.bincount(query_idx))[1]

    n_reads = 0
    rank_cutoff = 0
    step = min(k, _MAX_READS_PER_STEP)
    while len(query_idx):
        rank_cutoff = rank_cutoff + step
        step = min(2 * step, _MAX_READS_PER_STEP)
        to_read = rank < rank_cutoff
        scores = exact_inner_products(
            np.vecdot,
            queries[query_idx[to_read]],
            page["vector"][row_idx[to_read], :dim],
        )
        top_k.offer(query_idx[to_read], ids[row_idx[to_read]], scores)
        n_reads += len(scores)
        # A row that can at best tie with the kth score is still read, as its id may be smaller.
        remaining = ~to_read & (
            upper_bounds[query_idx, row_idx] >= top_k.kth_scores[query_idx]
        )
        query_idx = query_idx[remaining]
        row_idx = row_idx[remaining]
        rank = rank[remaining]
    return n_reads
