"""Row numbers and running totals over sequences too large for one task.

A window function sends all rows of a key to one task. Here the sorted rows are instead range-partitioned
into slices of roughly equal size, so a hot key can span several slices. Each slice is scanned
independently, and only one summary row per slice is carried over to the following slices.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from cardcensus.sources.scratch import materialize

# monotonically_increasing_id stores the row offset in this many low bits, and the partition id in the upper bits.
_ROW_BITS = 33


class SortedRows:
    """A DataFrame sorted by ``keys`` and then ``order``, which must be unique within each key.

    The sorted rows are materialized, so the slices stay stable even if executors are lost.
    """

    POSITION = "_position"

    def __init__(
        self, df: DataFrame, order: Sequence[Column | str], keys: Sequence[str] = ()
    ) -> None:
        self.keys = list(keys)
        sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        self._rows, sizes = _materialize_with_positions(sorted_df)
        self._slices = sum(size > 0 for size in sizes)

    def numbered(self, name: str) -> DataFrame:
        """Return the rows with a global, 1-based row number in the column ``name``."""
        return self._rows.withColumnRenamed(self.POSITION, name).drop("_slice")

    def with_earlier(
        self,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums and maxima over the strictly preceding rows of the same key; null if there are none.

        The expressions may reference ``SortedRows.POSITION``, the global row number, which is also returned.
        """
        aggregates = {
            name: (F.sum, value, _add) for name, value in (sums or {}).items()
        }
        aggregates |= {
            name: (F.max, value, greatest) for name, value in (maxima or {}).items()
        }
        slice_window = (
            Window.partitionBy("_slice", *self.keys)
            .orderBy(self.POSITION)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Hash partitioning on the slice number would give some tasks several slices and others none.
        sliced = (
            self._rows.repartitionById(self._slices, "_slice")
            if self._slices > 1
            else self._rows
        )
        df = sliced.withColumns(
            {
                name: agg_fn(value).over(slice_window)
                for name, (agg_fn, value, _) in aggregates.items()
            }
        )
        if self._slices > 1:
            join_condition = [
                col(key).eqNullSafe(col("_carry")[key])
                for key in ["_slice", *self.keys]
            ]
            df = df.join(
                broadcast(self._carried(aggregates)), join_condition, "left"
            ).withColumns(
                {
                    name: combine(col(name), col("_carry")[name])
                    for name, (_, _, combine) in aggregates.items()
                }
            )
        return df.drop("_slice", "_carry")

    def _carried(self, aggregates: dict) -> DataFrame:
        """Return one carry-over row per slice, with the running totals for the last key of the previous slice."""
        per_key = self._rows.groupBy("_slice", *self.keys).agg(
            F.max(self.POSITION).alias("_end"),
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value, _) in aggregates.items()
            ),
        )
        last_key = max_by(struct(*self.keys, *aggregates), "_end")
        slice_tails = (
            per_key.groupBy("_slice")
            .agg(last_key.alias("tail"))
            .select("_slice", "tail.*")
        )
        running_window = Window.partitionBy(*self.keys).orderBy("_slice")
        running_totals = (
            agg_fn(name).over(running_window).alias(name)
            for name, (agg_fn, _, _) in aggregates.items()
        )
        return slice_tails.select(
            struct(
                (col("_slice") + 1).alias("_slice"), *self.keys, *running_totals
            ).alias("_carry")
        )


def add_row_numbers(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Number the rows from 1 in physical order, without shuffling them. Return the result and the row count."""
    numbered, sizes = _materialize_with_positions(df)
    return numbered.withColumnRenamed(SortedRows.POSITION, name).drop("_slice"), sum(
        sizes
    )


def add_row_numbers_where(
    df: DataFrame, name: str, condition: Column, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """Number and count the rows matching ``condition``, in ``order`` within each partition. Other rows get null."""
    numbered, sizes = _materialize_with_positions(
        df.sortWithinPartitions(condition.desc(), *order), condition, "zstd"
    )
    row_number = when(condition, col(SortedRows.POSITION))
    return numbered.withColumn(name, row_number).drop(
        SortedRows.POSITION, "_slice"
    ), sum(sizes)


def _materialize_with_positions(
    df: DataFrame, condition: Column | None = None, compression: str | None = None
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and return it with slice and position columns, along with each partition's row count.

    If ``condition`` is given, only matching rows are counted. They must come first in each partition.
    """
    materialized = materialize(
        df.withColumn("_place", monotonically_increasing_id()), compression
    )
    partition_id = shiftright("_place", _ROW_BITS).cast("int")
    counts = dict(
        (materialized if condition is None else materialized.filter(condition))
        .groupBy(partition_id)
        .count()
        .collect()
    )
    sizes = [counts.get(index, 0) for index in range(max(counts, default=0) + 1)]
    columns = {
        "_slice": _exclusive_prefix_sum(
            partition_id, [min(size, 1) for size in sizes]
        ).cast("int"),
        SortedRows.POSITION: _exclusive_prefix_sum(partition_id, sizes)
        + col("_place") % 2**_ROW_BITS
        + 1,
    }
    return materialized.withColumns(columns).drop("_place"), sizes


def _add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def _exclusive_prefix_sum(index: Column, values: list[int]) -> Column:
    sums = ", ".join(f"{total}L" for total in accumulate(values, initial=0))
    return expr(f"array({sums})")[index]
