"""File extracts for reporting tools, written as plain directories containing only the current rows."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    char_length,
    coalesce,
    col,
    count,
    lit,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardcensus.operators.latest import latest
from cardcensus.plans.warehouse.entities import POPULATION_REPORTS
from cardcensus.plans.warehouse.history import REPORT_COLUMNS, REPORT_KEY
from cardcensus.session import map_concurrently, create_literal_df
from cardcensus.sources.editions import OutputVersion
from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.formats import FORMATS
from cardcensus.sources.schemas import CORE_TABLES, REPORT_MONTH_PARTITIONING
from cardcensus.sources.scratch import scratch_path
from cardcensus.sources.warehouse import Warehouse

HISTORY_EXTRACT = "population_extract"
_HISTORY_SCHEMA = f"""card_uid STRING, grade_label STRING, snapshot_date TIMESTAMP, population_count INT,
    total_graded INT, {REPORT_MONTH_PARTITIONING.name} STRING"""


class LossyExport(RuntimeError):
    """Raised when the data read back from an export doesn't match the source table."""


class ExportResult(NamedTuple):
    """Statistics from reading back a completed export. ``path`` is the location reporting tools should read."""

    table_name: str
    format: str
    row_count: int
    null_cells: int
    text_chars: int
    path: str


def export(
    warehouse: Warehouse, out: str, tables: Sequence[str], formats: Sequence[str]
) -> list[ExportResult]:
    """Export tables to ``out/<table>/<format>``, replacing previous exports.

    All stored columns are exported, then read back with their declared types. Raises ``LossyExport``
    and keeps the previous export if the statistics or checksum differ from the source table's. CSV
    doesn't support nested types, so those columns are serialized as JSON.
    """
    spark = warehouse.spark
    output_version = OutputVersion(warehouse.spark, out)

    def read_with_stats(name: str) -> tuple[DataFrame, Row]:
        table = warehouse.table(name)
        declared_fields = {field.name: field for field in table.declared or ()}
        df = table.read(
            StructType(
                [
                    declared_fields.get(field.name, field)
                    for field in table.stored_schema()
                ]
            )
        )
        return df, _compute_export_stats(df)

    sources = dict(zip(tables, map_concurrently(spark, read_with_stats, tables)))

    def export_table(table_and_format: tuple[str, str]) -> ExportResult:
        name, file_format = table_and_format
        (df, expected), folder, format_spec = (
            sources[name],
            f"{name}/{file_format}",
            FORMATS[file_format],
        )
        df = _serialize_nested_columns(df) if file_format == "csv" else df
        df.write.options(**format_spec.write_options).save(
            output_version.draft(folder), format_spec.name
        )
        actual = _compute_export_stats(
            spark.read.options(**format_spec.read_options).load(
                output_version.draft(folder), format_spec.name, df.schema
            )
        )
        if actual != expected:
            raise LossyExport(
                f"{name} as {file_format}: wrote {expected}, read {actual}"
            )
        return ExportResult(
            name,
            file_format,
            actual.row_count,
            actual.null_cells,
            actual.text_chars,
            output_version.publish(folder),
        )

    return map_concurrently(spark, export_table, product(tables, formats))


def bi_extract(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    tables: Sequence[str] = CORE_TABLES,
    formats: Sequence[str] = ("parquet", "csv", "json"),
) -> DataFrame:
    """Export tables in several formats and return the row, null and character counts read back from each export."""
    results = export(
        Warehouse(spark, location),
        out or scratch_path(spark, "extract"),
        tables,
        formats,
    )
    schema = "table_name STRING, format STRING, row_count BIGINT, null_cells BIGINT, text_chars BIGINT, path STRING"
    return create_literal_df(spark, results, schema).drop("path")


def has_history_extract(warehouse: Warehouse) -> bool:
    return HadoopFolder(warehouse.spark, warehouse.location).has(HISTORY_EXTRACT)


def build_history_extract(warehouse: Warehouse, feed: DataFrame) -> None:
    """Write the latest valid version of each population report in the feed, partitioned by month."""
    output_version = OutputVersion(warehouse.spark, warehouse.location)
    _stage_month_partitions(output_version, _get_latest_reports(feed))
    output_version.publish(HISTORY_EXTRACT)


def refresh_history_extract(
    warehouse: Warehouse, feed: DataFrame, today: datetime
) -> DataFrame:
    """Reload the 12 months before ``today`` (in UTC) and return the extract with those rows flagged ``refreshed``.

    Older rows are left unchanged even if they have since been corrected, and month partitions entirely
    outside the refresh window aren't rewritten.
    """
    is_leap_day = (today.month, today.day) == (2, 29)
    start = today.replace(year=today.year - 1, day=28 if is_leap_day else today.day)
    in_range = (col("snapshot_date") >= start) & (col("snapshot_date") < today)
    timestamps = [start + timedelta(weeks=week) for week in range(53)] + [
        today - timedelta(microseconds=1)
    ]
    months = {f"{timestamp:%Y_%m}" for timestamp in timestamps}

    def read_extract() -> DataFrame:
        return warehouse.spark.read.schema(_HISTORY_SCHEMA).parquet(
            f"{warehouse.location}/{HISTORY_EXTRACT}"
        )

    output_version = OutputVersion(warehouse.spark, warehouse.location)
    output_version.finish_earlier(f"{HISTORY_EXTRACT}/*")
    boundary_rows = (
        read_extract()
        .filter(col(REPORT_MONTH_PARTITIONING.name).isin(*months) & ~in_range)
        .select(*REPORT_COLUMNS)
    )
    _stage_month_partitions(
        output_version,
        boundary_rows.unionByName(_get_latest_reports(feed.filter(in_range))),
    )
    for month in sorted(months):
        output_version.publish(
            f"{HISTORY_EXTRACT}/{REPORT_MONTH_PARTITIONING.name}={month}"
        )
    return read_extract().select(*REPORT_COLUMNS, in_range.alias("refreshed"))


def _stage_month_partitions(output_version: OutputVersion, reports: DataFrame) -> None:
    by_month = reports.withColumn(
        REPORT_MONTH_PARTITIONING.name, REPORT_MONTH_PARTITIONING.of()
    ).hint("rebalance", REPORT_MONTH_PARTITIONING.name)
    by_month.write.parquet(
        output_version.draft(HISTORY_EXTRACT),
        partitionBy=REPORT_MONTH_PARTITIONING.name,
    )


def _get_latest_reports(feed: DataFrame) -> DataFrame:
    order = POPULATION_REPORTS.policy.order
    return latest(
        POPULATION_REPORTS.accepted(feed).select(*REPORT_COLUMNS, *order),
        REPORT_KEY,
        order,
    ).drop(*order)


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: to_json(name) for name, dtype in df.dtypes if "<" in dtype}
    )


def _compute_export_stats(df: DataFrame) -> Row:
    df = _serialize_nested_columns(df)
    null_flags = [col(name).isNull().cast("int") for name in df.columns]
    lengths = [
        coalesce(char_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    stats = df.agg(
        count("*").alias("row_count"),
        F.sum(sum(null_flags)).alias("null_cells"),
        F.sum(sum(lengths, lit(0).cast("long"))).alias("text_chars"),
        bit_xor(xxhash64(*df.columns)).alias("checksum"),
    )
    return stats.fillna(0).first()
