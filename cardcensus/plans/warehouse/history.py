"""Population report history, partitioned by month. Loads append only new and corrected reports to each partition."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_repeat,
    col,
    concat,
    date_format,
    lit,
    posexplode,
)

from cardcensus.functions.times import utc_datetime, utc_midnight, utc_month
from cardcensus.plans.warehouse.entities import POPULATION_REPORTS
from cardcensus.plans.warehouse.loading import load
from cardcensus.sources.schemas import REPORT_MONTH_PARTITIONING
from cardcensus.sources.warehouse import Warehouse

REPORT_KEY = POPULATION_REPORTS.policy.keys
REPORT_COLUMNS = (*REPORT_KEY, "population_count", "total_graded")


def read_reports_between(
    warehouse: Warehouse, first: datetime, last: datetime
) -> DataFrame:
    """Read the reports dated from ``first`` to ``last`` inclusive, pruning partitions outside that range."""
    start_month, end_month = (
        12 * ts.year + ts.month - 1
        for ts in (first.astimezone(UTC), last.astimezone(UTC))
    )
    # List the partitions explicitly: a filter alone wouldn't prune the revisions of other months.
    partitions = {
        f"{month // 12:04d}_{month % 12 + 1:02d}"
        for month in range(start_month, end_month + 1)
    }
    reports = warehouse.table(POPULATION_REPORTS.table).read(partitions=partitions)
    partition_filter = col(REPORT_MONTH_PARTITIONING.name).between(
        REPORT_MONTH_PARTITIONING.of(lit(first)),
        REPORT_MONTH_PARTITIONING.of(lit(last)),
    )
    return reports.filter(partition_filter & col("snapshot_date").between(first, last))


def upsert_population_reports(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Upsert the feed's reports and corrections into their monthly partitions and return the history."""
    warehouse = Warehouse.branch(spark, location, out)
    load(warehouse, warehouse.read("upsert_feed"), POPULATION_REPORTS)
    history = warehouse.read(POPULATION_REPORTS.table)
    return history.select(
        *REPORT_COLUMNS, "created_at", "updated_at", REPORT_MONTH_PARTITIONING.name
    )


def population_reports_in_range(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    first: datetime = utc_datetime(2024, 1, 1),
    last: datetime = utc_datetime(2024, 12, 31),
) -> DataFrame:
    """Return the reports in a date range, first loading the history from the feed if it doesn't exist."""
    warehouse = Warehouse.branch(spark, location, out)
    if not warehouse.table(POPULATION_REPORTS.table).exists:
        load(warehouse, warehouse.read("upsert_feed"), POPULATION_REPORTS)
    return read_reports_between(warehouse, first, last).select(*REPORT_COLUMNS)


def population_report_partitions(
    spark: SparkSession, location: str, months_ahead: int = 12
) -> DataFrame:
    """List the populated and upcoming monthly partitions with their date ranges and row counts.

    Upcoming partitions start at the month of the latest snapshot. They don't need to be created in advance:
    a partition directory is created when its first row is written.
    """
    warehouse = Warehouse(spark, location)
    report_months = (
        POPULATION_REPORTS.accepted(warehouse.read("upsert_feed"))
        .select(*REPORT_KEY)
        .distinct()
        .select(utc_month("snapshot_date").alias("month"), lit(1).alias("rows"))
    )
    upcoming_months = (
        warehouse.read("snapshots")
        .agg(utc_month(F.max("captured_at")).alias("now"))
        .dropna()
        .select(
            "now", posexplode(array_repeat(lit(0), months_ahead)).alias("step", "rows")
        )
        .select(add_months("now", "step").alias("month"), "rows")
    )
    name = concat(
        lit(f"{POPULATION_REPORTS.table}_"),
        date_format("month", REPORT_MONTH_PARTITIONING.pattern),
    )
    return (
        report_months.unionByName(upcoming_months)
        .groupBy("month")
        .agg(F.sum("rows").alias("row_count"))
        .select(
            name.alias("partition_name"),
            utc_midnight("month").alias("range_start"),
            utc_midnight(add_months("month", 1)).alias("range_end"),
            "row_count",
        )
    )
