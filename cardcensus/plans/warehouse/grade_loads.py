"""Incremental loads of graded copies, with a change log of each load's inserts and updates.

Revisions store the load name and the previous values. The log is derived from them, so no entries are
lost if a run fails between the table write and the log write.
"""

from collections.abc import Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format, desc, lit, when
from pyspark.sql.types import StringType, StructField

from cardcensus.functions.times import utc_date
from cardcensus.functions.values import matching_names_csv
from cardcensus.plans.warehouse.discovery import COPY_VALUES, load_grade_rows
from cardcensus.sources.revisions import ACTION_COLUMN, BEFORE
from cardcensus.sources.schemas import COPY_KEY, TableSpec
from cardcensus.sources.table import retry_on_conflict
from cardcensus.sources.warehouse import Warehouse

LOG_TABLE = "grade_load_log"
LOG_SPEC = TableSpec(
    """load STRING, sport STRING, year STRING, set_title STRING, card_name STRING, cert_number STRING,
    action STRING, changed STRING, old_grade STRING, grade STRING""",
    key=("load", *COPY_KEY),
)

_LOAD_FIELD = StructField("_load", StringType())


def merge_load(warehouse: Warehouse, records: DataFrame, load_name: str) -> None:
    """Merge one batch of scraped graded copies and log its changes under ``load_name``.

    A load with no changes, such as a replay, leaves both the table and the log unchanged.
    """
    load_grade_rows(warehouse, records, {_LOAD_FIELD.name: lit(load_name)})
    update_log(warehouse)


def update_log(warehouse: Warehouse) -> None:
    """Append any unlogged changes from named loads to the change log."""

    def append_pending_changes() -> None:
        log = warehouse.table(LOG_TABLE, LOG_SPEC)
        copies = warehouse.table("card_grade_rows")
        if not log.has_applied(copies.generation):
            logged_generation = log.version.batch if log.exists else 0
            changes = copies.changes_since(
                max(logged_generation, copies.version.rewritten), _LOAD_FIELD
            )
            log.append(
                _build_log_entries(changes.filter(col(_LOAD_FIELD.name).isNotNull())),
                copies.generation,
            )

    retry_on_conflict(append_pending_changes)


def split_into_monthly_loads(records: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split the feed into loads named by UTC month, such as '2025_03'.

    A load starts at the first record whose month is later than all preceding records. It includes
    every record until the next load starts, including late-arriving records from earlier months.
    """
    month = date_format(utc_date("scraped_at"), "yyyy_MM").alias("month")
    boundaries = []
    for load_name, first_id in (
        records.groupBy(month).agg(F.min("record_id")).orderBy(desc("month")).collect()
    ):
        if not boundaries or first_id < boundaries[0][1]:
            boundaries.insert(0, (load_name, first_id))
    for (load_name, first_id), next_boundary in zip_longest(boundaries, boundaries[1:]):
        batch = records.filter(col("record_id") >= first_id)
        yield load_name, (
            batch.filter(col("record_id") < next_boundary[1])
            if next_boundary
            else batch
        )


def grade_load_changes(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Merge the scraped graded copies month by month and return each load's inserts and updates.

    For updates, ``changed`` lists the modified columns and ``old_grade`` holds the previous grade.
    """
    warehouse = Warehouse.branch(spark, location, out)
    for month, records in split_into_monthly_loads(warehouse.read("grade_rows")):
        merge_load(warehouse, records, month)
    return (
        warehouse.table(LOG_TABLE, LOG_SPEC)
        .read_or_empty()
        .withColumnRenamed("load", "load_month")
    )


def _build_log_entries(changes: DataFrame) -> DataFrame:
    """Convert revisions to log entries, skipping updates that leave the stored values unchanged."""
    before = col(BEFORE)
    is_update = col(ACTION_COLUMN) == "updated"
    changed_columns = matching_names_csv(
        {name: ~col(name).eqNullSafe(before[name]) for name in COPY_VALUES}
    )
    return changes.filter(~is_update | (changed_columns != "")).select(
        col(_LOAD_FIELD.name).alias("load"),
        *COPY_KEY,
        col(ACTION_COLUMN).alias("action"),
        when(is_update, changed_columns).alias("changed"),
        before["grade"].alias("old_grade"),
        "grade",
    )
