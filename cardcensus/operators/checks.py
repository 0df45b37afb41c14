"""Count the violations of many data quality checks at once, with one scan of each table.

Every check reduces to a row count per key: a row-level rule has a single key, a unique key must have one row,
and a foreign key must have a parent. Each table emits a key for every check it takes part in, and one
aggregation, partially computed in each task, covers all checks. There are no joins, so hot keys cause no skew.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from cardcensus.operators.stack import union_by_name


@dataclass(frozen=True)
class RowSelection:
    """Table rows matching a SQL predicate, grouped by ``key``. If ``once_per`` is set, deduplicated on both."""

    table: str
    where: str = "true"
    key: Sequence[str] = ()
    once_per: Sequence[str] = ()


@dataclass(frozen=True)
class CountSpec:
    """What to count in ``rows``: all rows, orphans with no key in ``parents``, or duplicate keys if ``repeated``.

    A key that contains a null never matches a parent.
    """

    rows: RowSelection
    parents: RowSelection | None = None
    repeated: bool = False

    @property
    def tables(self) -> set[str]:
        return {selection.table for selection in (self.rows, self.parents) if selection}


def compute_counts(
    read_table: Callable[[str], DataFrame], specs: Sequence[CountSpec]
) -> list[int]:
    roles = defaultdict(list)
    for index, spec in enumerate(specs):
        for selection, weight in ((spec.rows, 1), (spec.parents, 0)):
            if selection:
                roles[selection.table, bool(selection.once_per)].append(
                    (index, selection, weight)
                )
    emitted = {True: [], False: []}
    for (table, needs_dedup), table_roles in roles.items():
        emitted[needs_dedup].append(_emit(read_table(table), table_roles))
    dfs = emitted[False] + (
        [union_by_name(emitted[True]).distinct()] if emitted[True] else []
    )
    if not dfs:
        return []

    per_key = (
        union_by_name(dfs)
        .groupBy("tally", "key")
        .agg(F.sum("weight").alias("n"), F.min("weight").alias("unparented"))
    )
    totals = per_key.groupBy("tally").agg(
        F.sum(col("n") * col("unparented")), count_if(col("n") > 1)
    )
    counts = {
        index: duplicates if specs[index].repeated else rows
        for index, rows, duplicates in totals.collect()
    }
    return [counts.get(index, 0) for index in range(len(specs))]


def _emit(table: DataFrame, roles: list[tuple[int, RowSelection, int]]) -> DataFrame:
    """Emit one row per input row and count spec that selects it. Parent rows have weight 0."""

    def to_string_array(names: Sequence[str]) -> Column:
        # Use epoch microseconds: distinct instants can have the same local time when daylight saving time ends.
        values = (
            unix_micros(name) if (name, "timestamp") in table.dtypes else col(name)
            for name in names
        )
        return array(*(value.cast("string") for value in values)).cast("array<string>")

    def build_entry(index: int, selection: RowSelection, weight: int) -> Column:
        conditions = [
            selection.where,
            *(f"{name} IS NOT NULL" for name in selection.key if not weight),
        ]
        fields = {
            "tally": lit(index),
            "key": to_string_array(selection.key),
            "once": to_string_array(selection.once_per),
        }
        aliased = (
            value.alias(name)
            for name, value in (fields | {"weight": lit(weight)}).items()
        )
        return when(
            expr(" AND ".join(f"({condition})" for condition in conditions)),
            struct(*aliased),
        )

    return table.select(inline(array(*(build_entry(*role) for role in roles)))).filter(
        col("tally").isNotNull()
    )
