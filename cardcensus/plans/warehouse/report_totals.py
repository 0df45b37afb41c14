"""Report history totals by month and grade, maintained incrementally from the history's change feed.

An update subtracts the report's old values from its total and adds the new ones; a delete only subtracts.
Each refresh therefore reads only the changes since the previous one, regardless of the history's size.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardcensus.functions.times import utc_datetime
from cardcensus.operators.delete import delete_marked
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.warehouse.entities import POPULATION_REPORTS
from cardcensus.plans.warehouse.loading import load
from cardcensus.sources import revisions
from cardcensus.sources.schemas import REPORT_MONTH_PARTITIONING, TableSpec
from cardcensus.sources.table import retry_on_conflict
from cardcensus.sources.warehouse import Warehouse

_KEY = (REPORT_MONTH_PARTITIONING.name, "grade_label")

# This table's batch number records the last history generation it has processed.
REPORT_TOTALS_TABLE = "report_totals"
_TOTALS_SPEC = TableSpec(
    f"{REPORT_MONTH_PARTITIONING.name} STRING, grade_label STRING, reports BIGINT, population BIGINT, total_graded BIGINT",
    key=_KEY,
)

_SOURCE_COLUMNS = ("snapshot_date", "grade_label", "population_count", "total_graded")
# SQL expressions for one report's contribution to each measure.
_MEASURE_EXPRESSIONS = {
    "reports": "1",
    "population": "population_count",
    "total_graded": "coalesce(total_graded, 0)",
}


def update_report_totals(warehouse: Warehouse) -> DataFrame:
    """Apply pending history changes from any writer to the stored totals, and return the totals.

    The result always matches a full recompute: groups with no reports left are dropped, and a null ``total_graded``
    counts as zero. The history is fully scanned only on the first run, or after a rewrite discards pending changes.
    Totals and their checkpoint are committed atomically, so an interrupted or repeated run never double-counts.
    """

    def attempt_update() -> DataFrame:
        totals = warehouse.table(REPORT_TOTALS_TABLE, _TOTALS_SPEC)
        history = warehouse.table(POPULATION_REPORTS.table)
        if not history.exists or totals.has_applied(history.generation):
            return totals.read_or_empty()
        changes = history.changes_since(totals.version.batch) if totals.exists else None
        if changes is None:
            inputs = [_compute_deltas(history.read().withColumn("sign", lit(1)))]
        else:
            inputs = [
                totals.read(),
                _compute_deltas(revisions.to_signed_changes(changes, _SOURCE_COLUMNS)),
            ]
        aggregated = (
            union_by_name(inputs)
            .groupBy(*_KEY)
            .agg(*(F.sum(name).alias(name) for name in _MEASURE_EXPRESSIONS))
        )
        totals.replace(aggregated.filter(col("reports") > 0), history.generation)
        return totals.read()

    return retry_on_conflict(attempt_update)


def delete_uncatalogued_reports(warehouse: Warehouse) -> None:
    """Delete reports for cards missing from the catalog, without rewriting any data files."""
    catalog_cards = warehouse.read("cards").select(
        "card_uid", lit(False).alias("deleted")
    )

    def mark_for_deletion(reports: DataFrame) -> DataFrame:
        return lookup_join(reports, catalog_cards, ["card_uid"]).fillna(
            {"deleted": True}
        )

    delete_marked(warehouse.table(POPULATION_REPORTS.table), mark_for_deletion)


def report_totals_from_changes(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    second_load_from: datetime = utc_datetime(2025, 1, 1),
) -> DataFrame:
    """Return the incrementally maintained report totals by month and grade after each of three steps.

    Step 1 loads the records scraped before ``second_load_from``. Step 2 loads the rest, including corrections to
    earlier months. Step 3 deletes reports for cards missing from the catalog.
    """
    warehouse = Warehouse.branch(spark, location, out)
    feed = warehouse.read("upsert_feed")
    is_first_load = col("scraped_at") < second_load_from
    totals_by_step = []
    for records in (feed.filter(is_first_load), feed.filter(~is_first_load)):
        load(warehouse, records, POPULATION_REPORTS)
        totals_by_step.append(update_report_totals(warehouse))
    delete_uncatalogued_reports(warehouse)
    totals_by_step.append(update_report_totals(warehouse))
    return union_by_name(
        totals.select(lit(step).alias("step"), "*")
        for step, totals in enumerate(totals_by_step, start=1)
    )


def _compute_deltas(signed_changes: DataFrame) -> DataFrame:
    """Convert each added or retracted report into measure deltas for its month and grade."""
    deltas = (
        (col("sign").cast("long") * F.expr(expr)).alias(name)
        for name, expr in _MEASURE_EXPRESSIONS.items()
    )
    return signed_changes.select(
        REPORT_MONTH_PARTITIONING.of().alias(REPORT_MONTH_PARTITIONING.name),
        "grade_label",
        *deltas,
    )
