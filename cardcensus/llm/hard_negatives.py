"""Hard negative mining with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Each page stores one sorted list of its rows per dimension. An anchor scans a list in descending order if its
own component is positive and in ascending order if it is negative, and scores each row when first seen.
The threshold, the anchor's inner product with the values at the current depth, is an upper bound on the
score of any unseen row. The scan stops once the threshold is strictly below the kth score in each of the
anchor's score windows. The kth scores carry over from page to page.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, collect_list, floor, lit, struct

from cardcensus.llm.arrays import sizes_to_offsets, ragged_indices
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
    search_pages,
    nonzero_indices,
)
from cardcensus.sources.scratch import materialize

# The scan depth grows by this factor between threshold checks.
_DEPTH_FACTOR = 4
_MAX_BATCH_ENTRIES = 2**21


class ScoreWindows:
    """Tracks the top ``k`` rows within each score range. Every anchor has at least one range."""

    def __init__(
        self,
        windows_per_anchor: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
    ) -> None:
        self._per_anchor = windows_per_anchor
        self._firsts = sizes_to_offsets(windows_per_anchor)[:-1]
        self._lows = lower_bounds
        self._highs = upper_bounds
        self.leaders = TopKAccumulator(len(lower_bounds), k)

    def needed(self) -> np.ndarray:
        """Return, for each anchor, the minimum score that can still enter the top k of one of its windows."""
        return np.minimum.reduceat(
            np.maximum(self._lows, self.leaders.kth_scores), self._firsts
        )

    def offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        row_idx, window_offset = ragged_indices(self._per_anchor[anchors])
        window_idx = self._firsts[anchors[row_idx]] + window_offset
        in_range = (self._lows[window_idx] <= scores[row_idx]) & (
            scores[row_idx] <= self._highs[window_idx]
        )
        self.leaders.offer(
            window_idx[in_range], ids[row_idx[in_range]], scores[row_idx[in_range]]
        )


def build_sorted_lists(embeddings: DataFrame, scale: float = SCALE) -> PagedIndex:
    """Index rows of ``vec_id``, ``embedding`` and an integer ``label``, quantizing components to ``floor(scale * x)``."""
    # Sorting by label leaves few labels per page, so the search for positives can skip most pages.
    return build_paged_index(
        quantize_embeddings(embeddings, scale, "label").sortWithinPartitions("label"),
        scale,
        sorted_lists,
    )


def mine_hard_negatives(
    index: PagedIndex,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    min_percent: int = 50,
    max_percent: int = 95,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    For each anchor, select the top ``positives`` other rows with the same label. For each positive, select up to
    ``negatives`` top rows with a different label that score between ``min_percent`` and ``max_percent`` of the
    positive's score. The upper bound excludes rows that are probably mislabelled. A positive that scores
    below 0 gets no negatives.

    The score is the integer inner product with the anchor, clipped to a bigint, with ties broken by smaller id.
    Shorter vectors, including empty ones, are treated as zero-padded. Rows with a null id, label or vector, or
    a null or non-finite component, are excluded, and ids are deduplicated (see ``quantize_embeddings``). Other
    columns are ignored. The result is empty if the index or ``anchors`` is empty.
    """
    if min(positives, negatives) < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "It takes at least one positive and one negative, and rising limits from 0 to 100 percent."
        )
    index.require("lists", "sorted lists")
    quantized_anchors = materialize(quantize_embeddings(anchors, index.scale, "label"))
    unbounded_window = array(
        _score_window(lit(0), lit(0), lit(-MAX_SCORE), lit(MAX_SCORE))
    )
    positives_df = _top_k_per_window(
        index,
        quantized_anchors.withColumn("windows", unbounded_window),
        positives,
        same_label=True,
    )

    one_percent = col("score").cast("decimal(19, 0)") * Decimal("0.01")
    score_bounds = ceil(one_percent * min_percent), floor(one_percent * max_percent)
    windows = (
        positives_df.select(
            col("anchor_id").alias("vec_id"),
            _score_window(col("vec_id"), col("score"), *score_bounds).alias("own"),
        )
        .filter(col("own.low") <= col("own.high"))
        .groupBy("vec_id")
        .agg(collect_list("own").alias("windows"))
    )
    negatives_df = _top_k_per_window(
        index,
        materialize(quantized_anchors.join(windows, "vec_id")),
        negatives,
        same_label=False,
    )
    triplets_df = negatives_df.withColumnsRenamed(
        {"vec_id": "negative_id", "score": "negative_score"}
    )
    return triplets_df.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def sorted_lists(vectors: np.ndarray) -> Page:
    """Build a page's ``lists``: for each dimension, the row indices in ascending order of that component."""
    return {
        "lists": np.argsort(vectors.T, axis=1, kind="stable").astype(
            np.min_scalar_type(len(vectors))
        )
    }


def scan_sorted_lists(
    page: Page, anchors: np.ndarray, eligible: np.ndarray, windows: ScoreWindows
) -> int:
    """Update ``windows`` with the page's rows that are ``eligible`` for each anchor, and return the depth reached."""
    n_rows = len(page["vec_id"])
    n_dims = min(anchors.shape[1], len(page["lists"]))
    anchors = anchors[:, :n_dims]
    vectors = page["vector"][:, :n_dims]
    ascending_lists = page["lists"][:n_dims]
    # Include each list twice: once descending and once ascending.
    lists = np.vstack([ascending_lists[:, ::-1], ascending_lists])
    dimensions = np.tile(np.arange(n_dims), 2)
    scan_mask = np.hstack([anchors >= 0, anchors < 0])
    weights = np.where(scan_mask, anchors[:, dimensions], 0)

    ranks = np.empty_like(ascending_lists)
    np.put_along_axis(
        ranks, ascending_lists, np.arange(n_rows, dtype=ascending_lists.dtype), axis=1
    )
    ranks = np.ascontiguousarray(ranks.T)

    def first_seen_depth(anchor_idx: np.ndarray, row_idx: np.ndarray) -> np.ndarray:
        """Return the minimum depth at which a row appears across the lists, in the anchor's scan order."""
        return np.where(
            scan_mask[anchor_idx, :n_dims], n_rows - 1 - ranks[row_idx], ranks[row_idx]
        ).min(axis=1)

    active_anchors = np.flatnonzero(eligible.any(axis=1))
    is_eligible_row = eligible.any(axis=0)
    depth = 0
    while depth < n_rows:
        thresholds = exact_inner_products(
            np.inner, weights[active_anchors], vectors[lists[:, depth], dimensions]
        )
        min_scores = windows.needed()[active_anchors]
        still_active = thresholds >= min_scores
        active_anchors = active_anchors[still_active]
        min_scores = min_scores[still_active]
        if not len(active_anchors):
            break

        # Sorted access: read the next block of every list that an active anchor scans.
        start = depth
        depth = min(max(1, depth * _DEPTH_FACTOR), n_rows)
        in_block = np.zeros(n_rows, bool)
        in_block[lists[scan_mask[active_anchors].any(axis=0), start:depth]] = True

        # Random access: fetch those rows' vectors. An anchor only accepts a row in the block where it first sees it.
        fetched_rows = np.flatnonzero(in_block & is_eligible_row)
        scores = exact_inner_products(
            np.inner, anchors[active_anchors], vectors[fetched_rows]
        )
        active_pos, fetched_pos = nonzero_indices(scores >= min_scores[:, None])
        anchor_idx, row_idx, pair_scores = (
            active_anchors[active_pos],
            fetched_rows[fetched_pos],
            scores[active_pos, fetched_pos],
        )
        eligible_pairs = np.flatnonzero(eligible[anchor_idx, row_idx])
        for batch in np.array_split(
            eligible_pairs, len(eligible_pairs) * n_dims // _MAX_BATCH_ENTRIES + 1
        ):
            first_seen = first_seen_depth(anchor_idx[batch], row_idx[batch])
            new_pairs = batch[(start <= first_seen) & (first_seen < depth)]
            windows.offer(
                anchor_idx[new_pairs],
                page["vec_id"][row_idx[new_pairs]],
                pair_scores[new_pairs],
            )
    return depth


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    window = struct(positive_id, positive_score, low, high)
    return window.cast(
        "struct<positive_id: long, positive_score: long, low: long, high: long>"
    )


def _top_k_per_window(
    index: PagedIndex, anchors: DataFrame, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows in each of an anchor's ``windows``, excluding the anchor itself.

    Searches rows with the anchor's label if ``same_label`` is set, and rows with any other label otherwise.
    """

    def search(
        pages: list[Page], anchor_batch: pa.Table, vectors: np.ndarray
    ) -> pa.Table:
        anchor_ids = anchor_batch["vec_id"].to_numpy()
        labels, label_idx = np.unique(
            anchor_batch["label"].to_numpy(), return_inverse=True
        )
        windows_per_anchor = pc.list_value_length(anchor_batch["windows"]).to_numpy()
        window_table = pa.Table.from_struct_array(
            pc.list_flatten(anchor_batch["windows"])
        )
        windows = ScoreWindows(
            windows_per_anchor,
            window_table["low"].to_numpy(),
            window_table["high"].to_numpy(),
            k,
        )
        for page in pages:
            eligible_by_label = ((page["label"] == labels[:, None]) == same_label) & (
                page["twins"] <= k
            )
            if eligible_by_label.any():
                scan_sorted_lists(
                    page,
                    vectors,
                    eligible_by_label[label_idx]
                    & (page["vec_id"] != anchor_ids[:, None]),
                    windows,
                )
        window_idx, ids, scores = windows.leaders.entries()
        positive_cols = {
            name: window_table[name].take(window_idx)
            for name in ("positive_id", "positive_score")
        }
        return pa.table(
            {
                "anchor_id": anchor_ids.repeat(windows_per_anchor)[window_idx],
                **positive_cols,
                "vec_id": ids,
                "score": scores,
            }
        )

    schema = (
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
    )
    candidates = search_pages(
        index, anchors.select("label", "vec_id", "vector", "windows"), search, schema
    )
    return merge_top_k(candidates, k, "anchor_id", "positive_id")
