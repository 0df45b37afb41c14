"""Paged storage and tiled search for embeddings quantized to integer vectors.

An index is a stored table with one row per page. A search partitions the pages into stripes and the
queries into groups, both of bounded size, and assigns each stripe-group pair (a tile) to a task.
Each task emits only its top few rows per query. Rows are partitioned by id, never by content, so
many duplicate vectors or one very common label cause no skew.
"""

import io
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from cardcensus.llm.arrays import ragged_indices, with_memory_release, sorted_distinct
from cardcensus.llm.corpus import limit_batch_bytes
from cardcensus.operators.ordered import add_row_numbers

SCALE = 256

# Scores lie in [-MAX_SCORE, MAX_SCORE]; the minimum bigint is reserved as the sentinel for an empty slot.
MAX_SCORE = 2**63 - 1
_SCORE_SENTINEL = -MAX_SCORE - 1

_PAGE_ROWS = 4096
_PAGE_COMPONENTS = 2**18
_PAGES_PER_STRIPE = 64
_COMPONENTS_PER_GROUP = 2**22
# With more tiles than this, each task processes several sequentially.
_MAX_TASKS = 2**16
# Query batch size. A search holds a few values in memory for each pair of a batched query and a page row.
_QUERIES_AT_ONCE = 512

Page = dict[str, np.ndarray]


class PagedIndex(NamedTuple):
    """A vector index. ``pages`` has a ``page`` number and a serialized array in every other column.

    ``scale`` is the factor that the vectors were multiplied by during quantization.
    """

    pages: DataFrame
    n_pages: int
    scale: float

    def to_rows(self) -> DataFrame:
        """Return the index as a DataFrame to save, so that later applications can ``read`` it instead of rebuilding it."""
        return self.pages.withColumn("scale", lit(float(self.scale)))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "PagedIndex":
        stored = spark.read.parquet(path)
        n_pages, scale = stored.agg(count("*"), F.max("scale")).first()
        return cls(stored.drop("scale"), n_pages, scale if n_pages else SCALE)

    def require(self, column: str, kind: str) -> None:
        if column not in self.pages.columns:
            raise ValueError(f"This search needs an index of {kind}.")


class TopKAccumulator:
    """Tracks the running top ``k`` rows of many rankings, ordered by descending score, then ascending id."""

    def __init__(self, n_rankings: int, k: int) -> None:
        self._scores = np.full((n_rankings, k), _SCORE_SENTINEL)
        self._ids = np.zeros((n_rankings, k), np.int64)

    @property
    def kth_scores(self) -> np.ndarray:
        """The minimum score needed to enter each ranking; lower than any valid score until the ranking is full."""
        return self._scores[:, -1]

    def offer(
        self, ranking_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidate rows into their rankings. A row must not be offered to the same ranking twice."""
        thresholds = self.kth_scores[ranking_idx]
        k = self._scores.shape[1]
        qualifies = (scores > thresholds) | (scores == thresholds) & (
            ids < self._ids[ranking_idx, -1]
        )
        affected = sorted_distinct(ranking_idx[qualifies])
        ranking_idx = np.concatenate([np.repeat(affected, k), ranking_idx[qualifies]])
        ids = np.concatenate([self._ids[affected].ravel(), ids[qualifies]])
        scores = np.concatenate([self._scores[affected].ravel(), scores[qualifies]])
        order = np.lexsort((ids, ~scores, ranking_idx))
        top_idx = order[
            np.searchsorted(ranking_idx[order], affected)[:, None] + np.arange(k)
        ]
        self._ids[affected], self._scores[affected] = ids[top_idx], scores[top_idx]

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ranking index, id and score of every filled slot."""
        is_filled = self._scores != _SCORE_SENTINEL
        return np.nonzero(is_filled)[0], self._ids[is_filled], self._scores[is_filled]


def quantize_embeddings(
    embeddings: DataFrame, scale: float, *extra_cols: str
) -> DataFrame:
    """Return ``vec_id``, ``vector`` (``floor(scale * x)`` for each x in ``embedding``) and ``extra_cols`` as bigints.

    Rows with a null in any of these columns, or with a null or non-finite component, are dropped. The
    rest are deduplicated by id, keeping the row with the lexicographically smallest vector.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale)).alias(
        "vector"
    )
    row = struct(vector, *(col(name).cast("long").alias(name) for name in extra_cols))
    valid_rows = (
        embeddings.select("vec_id", "embedding", *extra_cols).dropna().filter(is_finite)
    )
    deduplicated = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(row).alias("row")
    )
    return deduplicated.select("vec_id", "row.*")


def build_paged_index(
    vectors: DataFrame, scale: float, build_extra_arrays: Callable[[np.ndarray], Page]
) -> PagedIndex:
    """Pack the output of ``quantize_embeddings`` into pages: one array per column, plus those from ``build_extra_arrays``.

    Each page also gets the ``twins`` array from ``with_duplicate_counts``.
    """
    limit_batch_bytes(vectors.sparkSession)
    scalar_cols = vectors.drop("vector").columns

    def pack_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in with_memory_release(batches):
            for rows, matrix in _iter_padded_batches(batch, _PAGE_ROWS):
                page = with_duplicate_counts(
                    {name: rows[name].to_numpy() for name in scalar_cols}
                    | {"vector": _downcast(matrix)}
                )
                page |= build_extra_arrays(page["vector"])
                yield pa.record_batch(
                    {name: [_serialize_array(array)] for name, array in page.items()}
                )

    page_cols = [
        *scalar_cols,
        "vector",
        "twins",
        *build_extra_arrays(np.zeros((1, 1), np.int8)),
    ]
    pages = vectors.mapInArrow(
        pack_pages, ", ".join(f"{name} binary" for name in page_cols)
    )
    return PagedIndex(*add_row_numbers(pages, "page"), scale)


def with_duplicate_counts(page: Page) -> Page:
    """Add ``twins``: for each row, the number of otherwise identical rows with a smaller id.

    Duplicates always tie, so only the first k + 1 can reach the top k (one of them may be the query itself).
    """
    content = np.ascontiguousarray(
        np.column_stack([array for name, array in page.items() if name != "vec_id"])
    )
    _, group_ids, counts = np.unique(
        content.view(f"V{content[0].nbytes}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    duplicate_counts = np.empty(len(content), np.min_scalar_type(len(content)))
    duplicate_counts[np.lexsort((page["vec_id"], group_ids))] = ragged_indices(counts)[
        1
    ]
    return page | {"twins": duplicate_counts}


def search_pages(
    index: PagedIndex,
    queries: DataFrame,
    search_fn: Callable[[list[Page], pa.Table, np.ndarray], pa.Table],
    columns: str,
) -> DataFrame:
    """Run ``search_fn(pages, query_batch, query_vectors)`` over all query-page pairs and union the results.

    ``queries`` must have a unique ``vec_id`` and a ``vector``, and are read twice. Each task sorts its
    queries by their first column.
    """
    n_components = queries.agg(F.sum(size("vector") + 1)).first()[0] or 1
    n_groups = math.ceil(n_components / _COMPONENTS_PER_GROUP)
    min_stripes = min(
        index.n_pages,
        math.ceil(queries.sparkSession.sparkContext.defaultParallelism / n_groups),
    )
    n_stripes = max(math.ceil(index.n_pages / _PAGES_PER_STRIPE), min_stripes, 1)

    def search_tile(stripe: pa.Table, group: pa.Table) -> pa.Table:
        serialized_pages = stripe.drop_columns(["tile", "page"]).to_pylist()
        pages = [
            {name: np.load(io.BytesIO(array)) for name, array in page.items()}
            for page in serialized_pages
        ]
        query_batches = _iter_padded_batches(
            group.sort_by(group.column_names[0]), _QUERIES_AT_ONCE
        )
        results = [search_fn(pages, rows, matrix) for rows, matrix in query_batches]
        return pa.concat_tables(results) if results else pa.table({})

    def group_by_tile(df: DataFrame, tiles: Column) -> GroupedData:
        # Tiles are small but compute-heavy, so keep hash collisions and partition coalescing from putting two in one task.
        replicated = df.withColumn("tile", explode(tiles.cast("array<int>")))
        return replicated.repartitionById(
            min(n_groups * n_stripes, _MAX_TASKS), "tile"
        ).groupBy("tile")

    # Tiles are numbered group by group. A page is replicated to one tile per group, a query to every tile in its group.
    last_tile = lit(n_groups * n_stripes - 1).cast("long")
    page_tiles = sequence(
        col("page") % n_stripes, last_tile, lit(n_stripes).cast("long")
    )
    first_query_tile = pmod(xxhash64("vec_id"), lit(n_groups)) * n_stripes
    query_tiles = sequence(first_query_tile, first_query_tile + n_stripes - 1)
    return (
        group_by_tile(index.pages, page_tiles)
        .cogroup(group_by_tile(queries, query_tiles))
        .applyInArrow(search_tile, columns)
    )


def merge_top_k(candidates: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    """Return the top ``k`` rows per ``partition_cols`` across all tiles, by ``score`` then ``vec_id``, with a 1-based ``rank``."""
    rank = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def exact_inner_products(
    product_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute inner products of integer rows in the fastest dtype that is exact, clipped to the bigint range."""
    bound = inner_product_bound(left, right)
    if bound < 2**53:
        dtype = np.float32 if bound < 2**24 else np.float64
        return product_fn(left.astype(dtype), right.astype(dtype)).astype(np.int64)
    return (
        product_fn(left.astype(object), right.astype(object))
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


def inner_product_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the magnitude of any inner product of the integer rows, including partial sums."""
    return _max_abs(left) * _max_abs(right) * left.shape[-1]


def nonzero_indices(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, but much faster when few elements are true."""
    return np.divmod(np.flatnonzero(matrix), max(matrix.shape[1], 1))


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _iter_padded_batches(
    rows: pa.Table | pa.RecordBatch, max_rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield batches of rows with their zero-padded vectors, bucketed by length so one long vector can't inflate the padding."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    length_buckets = np.frexp(lengths)[1]
    for bucket_rows in (
        np.flatnonzero(length_buckets == bucket)
        for bucket in sorted_distinct(length_buckets)
    ):
        dim = lengths[bucket_rows].max(initial=1)
        batch_size = max(1, min(max_rows, _PAGE_COMPONENTS // dim))
        for indices in np.array_split(
            bucket_rows, math.ceil(len(bucket_rows) / batch_size)
        ):
            batch = rows.take(indices)
            matrix = np.zeros((len(indices), dim), np.int64)
            matrix[np.arange(dim) < lengths[indices, None]] = pc.list_flatten(
                batch["vector"]
            ).to_numpy()
            yield batch, matrix


def _downcast(matrix: np.ndarray) -> np.ndarray:
    safe_dtypes = (
        dtype
        for dtype in (np.int8, np.int16, np.int32)
        if _max_abs(matrix) <= np.iinfo(dtype).max
    )
    return matrix.astype(next(safe_dtypes, np.int64))


def _serialize_array(array: np.ndarray) -> bytes:
    stream = io.BytesIO()
    np.save(stream, array)
    return stream.getvalue()
