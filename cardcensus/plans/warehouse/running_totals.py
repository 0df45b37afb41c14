"""Graded copy totals at sport, year, set and card scope, maintained incrementally from the change feed.

Each change counts as +1 or -1 for its card and grade. Sums are additive, but distinct counts are not, so the
table also stores the copy count per grade in each group: a grade, card or set contributes to a distinct count
only while its copy count is above zero. A group's total is the row with a null ``grade``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from cardcensus.functions.times import utc_datetime
from cardcensus.operators.delete import delete_keys
from cardcensus.operators.merge import read_matching_rows
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.warehouse.discovery import accepted_grade_rows, load_grade_rows
from cardcensus.sources.revisions import ACTION_COLUMN, to_signed_changes
from cardcensus.sources.schemas import CARD_PATH, COPY_KEY, ROLLUP_SCOPES, TableSpec
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import retry_on_conflict
from cardcensus.sources.warehouse import Warehouse

METRIC_COLUMNS = ("num_sets", "num_cards", "total_graded", "num_grades")

_KEY = ("scope", *CARD_PATH, "grade")

# This table's batch number records the last generation of the copies table it has processed.
TOTALS_TABLE = "copy_totals"
TOTALS = TableSpec(
    ", ".join(
        [
            *(f"{name} STRING" for name in _KEY),
            *(f"{name} BIGINT" for name in METRIC_COLUMNS),
        ]
    ),
    key=_KEY,
    row_key=_KEY,
)
HISTORY_TABLE = "copy_totals_history"


def apply_batch(
    warehouse: Warehouse,
    records: DataFrame | None = None,
    deleted: DataFrame | None = None,
) -> None:
    """Upsert scraped ``records``, delete the copies whose keys are in ``deleted``, and update the totals.

    Idempotent: replaying a completed batch is a no-op, and replaying an interrupted one completes it.
    """
    if records is not None:
        load_grade_rows(warehouse, records)
    if deleted is not None and warehouse.table("card_grade_rows").exists:
        keys = materialize(deleted.select(*COPY_KEY).distinct())
        retry_on_conflict(lambda: delete_keys(warehouse.table("card_grade_rows"), keys))
    update_totals(warehouse)


def update_totals(warehouse: Warehouse) -> None:
    """Update the totals with all changes that any job has made to the copies since the last update.

    Only those changes are read, and only the affected totals are written. A full recompute happens
    only on the first run, or if the copies were rewritten before their changes were processed.
    """

    def attempt_update() -> None:
        totals = warehouse.table(TOTALS_TABLE, TOTALS)
        copies = warehouse.table("card_grade_rows")
        if totals.has_applied(copies.generation):
            return
        changes = copies.changes_since(totals.version.batch) if totals.exists else None
        if changes is None:
            deltas = _steps(
                copies.read_or_empty().select(*CARD_PATH, "grade", lit(1).alias("sign"))
            )
            totals.replace(
                _apply_deltas(totals.read_or_empty().limit(0), deltas).drop(
                    ACTION_COLUMN
                ),
                copies.generation,
            )
        else:
            deltas = materialize(
                _steps(to_signed_changes(changes, (*CARD_PATH, "grade")))
            )
            totals.revise(
                _apply_deltas(read_matching_rows(totals, deltas, _KEY), deltas),
                copies.generation,
            )

    retry_on_conflict(attempt_update)


def read_current_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row per non-empty group, as of the last update. Path columns below its ``scope`` are null."""
    return warehouse.read(TOTALS_TABLE).filter(col("grade").isNull()).drop("grade")


def totals_from_changes(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    split_at: datetime = utc_datetime(2025, 3, 1),
) -> DataFrame:
    """Return the totals after each of three batches: older records, newer records, and deletion of stale copies.

    The first two batches split the records by scrape time at ``split_at``. The third deletes the copies with
    no accepted record in the second. The totals after each batch are appended to ``copy_totals_history``.
    """
    warehouse = Warehouse.branch(spark, location, out)
    history = warehouse.table(HISTORY_TABLE)
    records = warehouse.read("grade_rows")
    older = records.filter(col("scraped_at") < split_at)
    newer = records.filter(col("scraped_at") >= split_at)

    def delete_stale_copies() -> None:
        seen_keys = accepted_grade_rows(newer).select(*COPY_KEY).distinct()
        apply_batch(
            warehouse,
            deleted=warehouse.read("card_grade_rows").join(
                seen_keys, list(COPY_KEY), "left_anti"
            ),
        )

    batches = [
        lambda: apply_batch(warehouse, older),
        lambda: apply_batch(warehouse, newer),
        delete_stale_copies,
    ]
    for batch_id, run_batch in enumerate(batches, start=1):
        if not history.has_applied(batch_id):
            run_batch()
            history.append(
                read_current_totals(warehouse).select(
                    lit(batch_id).alias("batch"), "*"
                ),
                batch_id,
            )
    return history.read()


def _steps(signed_copies: DataFrame) -> DataFrame:
    """Compute the copy count delta for each totals row, pre-aggregating by card and grade before exploding."""
    per_card = (
        signed_copies.groupBy(*CARD_PATH, "grade")
        .agg(F.sum("sign").alias("step"))
        .filter(col("step") != 0)
    )
    grade_and_total = explode(array_distinct(array("grade", lit(None)))).alias("grade")
    exploded = per_card.select(*CARD_PATH, grade_and_total, "step").select(
        _rollup_groups(ROLLUP_SCOPES), "grade", "step"
    )
    return exploded.groupBy(*_KEY).agg(F.sum("step").alias("step"))


def _apply_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the revisions produced by applying ``deltas`` to the matching ``stored`` rows."""
    old_metrics = stored.select(*_KEY, struct(*METRIC_COLUMNS).alias("old"))
    merged = (
        union_by_name([deltas, old_metrics])
        .groupBy(*_KEY)
        .agg(F.sum("step").alias("total_graded"), F.max("old").alias("old"))
    )
    old_count = coalesce("old.total_graded", lit(0))
    distinct_delta = (old_count + col("total_graded") > 0).cast("long") - (
        old_count > 0
    ).cast("long")
    row_deltas = materialize(merged.withColumn("turn", distinct_delta))
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in METRIC_COLUMNS)
    aggregated = (
        _propagate_deltas(row_deltas)
        .groupBy(*_KEY)
        .agg(F.max("old").alias("old"), *sums)
    )
    changed = aggregated.filter(greatest(*map(F.abs, METRIC_COLUMNS)) > 0)
    updated = changed.withColumns(
        {name: col(name) + coalesce(f"old.{name}", lit(0)) for name in METRIC_COLUMNS}
    )
    action = (
        when(col("total_graded") == 0, "deleted")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    return updated.select(*_KEY, *METRIC_COLUMNS, action.alias(ACTION_COLUMN))


def _propagate_deltas(row_deltas: DataFrame) -> DataFrame:
    """Emit each row's own delta plus a row for every group whose distinct counts it changes, in one pass.

    An added (+1) or removed (-1) grade affects its own group; a set or card also affects its ancestor groups.
    """
    distinct_delta = col("turn")
    level = when(col("grade").isNotNull(), "grade").otherwise(col("scope"))
    affected_scopes = (
        when(distinct_delta == 0, array())
        .when(level == "grade", array("scope"))
        .when(level == "set", lit(list(ROLLUP_SCOPES[:3])))
        .when(level == "card", lit(list(ROLLUP_SCOPES)))
        .otherwise(array())
    )
    exploded = row_deltas.withColumn(
        "target", explode(array_append(affected_scopes, "itself"))
    )

    target = col("target")
    is_source_row = col("target") == "itself"
    scope = when(is_source_row, col("scope")).otherwise(target)
    count_conditions = {
        "num_sets": (level == "set") | ((level == "card") & (target == "card")),
        "num_cards": level == "card",
        "num_grades": level == "grade",
    }
    return exploded.select(
        scope.alias("scope"),
        *(
            when(scope.isin(*ROLLUP_SCOPES[depth:]), col(name)).alias(name)
            for depth, name in enumerate(CARD_PATH)
        ),
        *(
            when(is_source_row, col(name)).alias(name)
            for name in ("grade", "total_graded", "old")
        ),
        *(
            when(~is_source_row & condition, distinct_delta).alias(name)
            for name, condition in count_conditions.items()
        ),
    )


def _rollup_groups(scopes: Sequence[str]) -> Column:
    """Explode a row into one ``scope`` and path per rollup level. ``scopes`` must be a prefix of the hierarchy."""

    def build_group_key(depth: int, scope: str) -> Column:
        path = (
            when(lit(index <= depth), col(name)).alias(name)
            for index, name in enumerate(CARD_PATH)
        )
        return struct(lit(scope).alias("scope"), *path)

    return inline(array(*(build_group_key(*level) for level in enumerate(scopes))))
