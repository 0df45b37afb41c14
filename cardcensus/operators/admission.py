"""Sliding-window rate limiting: determine which requests are admitted.

Only admitted requests count against the quota, so each decision depends on the earlier ones and can't
be expressed as a window function. The sequential part can still be kept small: a key has at most
``limit`` grants per window, and each is simply the first request after an earlier grant expires.

Each key's timeline is therefore split into short time buckets (cells). The cells are sorted in parallel
and the first requests of each are collected into an array; the rest are dropped before the shuffle.
A sequential scan then skips from grant to grant by binary search. Its input size and cost are bounded
by the time range covered, regardless of request volume.

If a cell was truncated, the scan checks that the quota stays exhausted until the cell ends, which
proves that the dropped requests are rejected. Otherwise the scan stops there, and another pass resumes
from that request, with additional cell boundaries wherever its grants expire. Every pass advances by
at least one window, and a key that never fills a cell finishes in the first pass. The result is exact.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)

from cardcensus.functions.times import truncating_divide
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.sources.scratch import materialize

CELLS_PER_WINDOW = 64
# The largest rank filter that Spark applies before a shuffle by default.
ROWS_PER_CELL = 1000


def admitted(
    requests: DataFrame,
    keys: Sequence[str],
    limit: int,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Return the requests whose key had fewer than ``limit`` admitted requests less than one window earlier.

    ``requests`` must be distinct rows with non-null ``keys``, ``at`` and ``window`` (both in microseconds;
    one window per key) and an ``id`` that breaks timestamp ties. They may be read more than once. Rows with
    a null id represent up to ``limit`` grants made before the key's first request; they count against
    the quota but aren't returned.
    """
    if limit < 1:
        raise ValueError("limit must be at least 1")
    requests = requests.select(*keys, "window", "at", "id")
    rows_per_cell = max(rows_per_cell, 2 * limit)
    pending = requests.withColumn("cell_end", _cell_end(col("at")))
    admitted_dfs = []
    while True:
        scan_result = materialize(
            _admit_requests(
                _group_into_cells(pending, keys, rows_per_cell),
                keys,
                limit,
                rows_per_cell,
            )
        )
        admitted_dfs.append(
            scan_result.filter(col("grants").isNull() & col("id").isNotNull()).drop(
                "grants"
            )
        )
        resume_points = scan_result.filter(col("grants").isNotNull())
        if resume_points.isEmpty():
            return union_by_name(admitted_dfs)
        # Later passes read only the remaining requests of the keys whose scan stopped early.
        pending = materialize(
            _requests_to_resume(requests, materialize(resume_points), keys)
        )
        requests = pending.filter(col("id").isNotNull()).drop("cell_end")


def _cell_length() -> Column:
    return truncating_divide(col("window") + (CELLS_PER_WINDOW - 1), CELLS_PER_WINDOW)


def _cell_index(timestamp: Column) -> Column:
    """Return a timestamp's cell index within its window. Timestamps a whole number of windows apart share an index."""
    return truncating_divide(pmod(timestamp, "window"), _cell_length())


def _cell_end(timestamp: Column) -> Column:
    return (
        timestamp
        - pmod(timestamp, "window")
        + least((_cell_index(timestamp) + 1) * _cell_length(), "window")
    )


def _requests_to_resume(
    requests: DataFrame, resume_points: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the requests after each resume point, along with the grants active at that point."""
    active_grants = resume_points.select(*keys, "window", explode("grants").alias("at"))
    slots = resume_points.withColumn(
        "slot", explode(sequence(lit(0), lit(CELLS_PER_WINDOW - 1)))
    ).select(
        *keys,
        "slot",
        struct("at", "id").alias("cursor"),
        F.filter("grants", lambda grant: _cell_index(grant) == col("slot")).alias(
            "grants"
        ),
    )
    candidates = union_by_name(
        [requests, active_grants.withColumn("in_force", lit(True))]
    ).withColumn("slot", _cell_index(col("at")))
    next_micro = col("at") + 1
    next_expiry = array_min(
        transform(
            "grants", lambda grant: next_micro + pmod(grant - next_micro, "window")
        )
    )
    return (
        lookup_join(candidates, slots, [*keys, "slot"], "inner")
        .filter(col("in_force") | (struct("at", "id") > col("cursor")))
        .select(
            *requests.columns,
            least(next_expiry, _cell_end(col("at"))).alias("cell_end"),
        )
    )


def _group_into_cells(
    pending: DataFrame, keys: Sequence[str], rows_per_cell: int
) -> DataFrame:
    """Return one row per cell, with its first ``rows_per_cell`` requests as the sorted array ``heads``."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "cell_end").orderBy("at", "id")
    )
    return (
        pending.withColumn("nth", row_number)
        .filter(col("nth") <= rows_per_cell)
        .groupBy(*keys, "window", "cell_end")
        .agg(sort_array(collect_list(struct("at", "id"))).alias("heads"))
    )


def _admit_requests(
    cells: DataFrame, keys: Sequence[str], limit: int, rows_per_cell: int
) -> DataFrame:
    """Return the admitted requests, plus a resume point with the latest ``grants`` for each key that stopped early."""
    passthrough_cols = [*keys, "window"]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = None
        grants = deque(maxlen=limit)
        stopped = False
        for batch in batches:
            requests = batch["heads"].flatten()
            timestamps = memoryview(requests.field("at").to_numpy())
            end = 0
            selected = []
            columns = [
                batch["heads"].value_lengths(),
                batch["cell_end"],
                *batch.select(passthrough_cols).columns,
            ]
            for cell_idx, (size, cell_end, *key, window) in enumerate(
                zip(*(column.to_pylist() for column in columns))
            ):
                index, end = end, end + size
                if key != current_key:
                    current_key, stopped = key, False
                    grants.clear()
                if stopped:
                    continue
                while index < end:
                    if len(grants) == limit and timestamps[index] < grants[0] + window:
                        index = bisect_left(timestamps, grants[0] + window, index, end)
                    else:
                        grants.append(timestamps[index])
                        selected.append((cell_idx, index, None))
                        index += 1
                if size == rows_per_cell and grants[0] + window < cell_end:
                    stopped = True
                    selected.append((cell_idx, end - 1, list(grants)))
            if selected:
                cell_indices, request_indices, grant_states = map(list, zip(*selected))
                output_arrays = [
                    *batch.select(passthrough_cols).take(cell_indices).columns,
                    *requests.take(request_indices).flatten(),
                ]
                yield pa.record_batch(
                    [*output_arrays, pa.array(grant_states, pa.list_(pa.int64()))],
                    schema.names,
                )

    schema = cells.select(
        *passthrough_cols,
        inline("heads"),
        lit(None).cast("array<bigint>").alias("grants"),
    ).schema
    return (
        cells.repartition(*keys)
        .sortWithinPartitions(*keys, "cell_end")
        .mapInArrow(scan_partition, schema)
    )
