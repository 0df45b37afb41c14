"""Audit trail lookups that use predicate pushdown to avoid a full scan.

``cluster_audit_trail`` sorts each day's entries by level, status, error code and time, and adds a Bloom filter
on ``run_id``. Each lookup is then a simple predicate pushed down to the Parquet files. Later writes use the
same layout. On an unclustered table, lookups return the same rows using a full scan.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from cardcensus.functions import json_text
from cardcensus.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import build_pushdown_filter, prefilter_by_keys
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.audit.entries import AUDIT_SPEC, AUDIT_TABLE, record
from cardcensus.sources.layouts import ClusteredLayout
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import Table
from cardcensus.sources.warehouse import Warehouse

_TIME, _CODE = "_created_micros", "_context_code"
# from_json is lenient: it extracts the error code from every valid context that has one, and from some malformed ones.
_DERIVED_COLUMNS = {
    _TIME: "unix_micros(created_at)",
    _CODE: "from_json(context, 'error_code STRING').error_code",
}

_LAYOUT = ClusteredLayout(
    order=(
        f"{_DERIVED_COLUMNS[_TIME]} div {MICROS_PER_DAY}",
        "level",
        "status",
        _DERIVED_COLUMNS[_CODE],
        "created_at",
        "id",
    ),
    filtered=("run_id",),
    derived=_DERIVED_COLUMNS,
)


def cluster_audit_trail(warehouse: Warehouse) -> None:
    """Create or rewrite the audit table with the clustered layout, unless it already has a layout."""
    table = _get_audit_table(warehouse)
    if not table.exists:
        table.create()
    elif table.layout is None:
        table.compact(_LAYOUT)


def find_entries_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Return entries created between ``start`` (inclusive) and ``end`` (exclusive)."""
    start_micros, end_micros = (
        unix_micros(lit(timestamp)) for timestamp in (start, end)
    )
    return (
        _read_entries(warehouse)
        .filter((col(_TIME) >= start_micros) & (col(_TIME) < end_micros))
        .drop(*_DERIVED_COLUMNS)
    )


def find_recent_entries(warehouse: Warehouse, hours: float) -> DataFrame:
    """Return entries within ``hours`` of the latest entry. Finding the latest scans the timestamp column."""
    entries = _read_entries(warehouse)
    latest_micros = entries.agg(F.max(_TIME)).first()[0] or 0
    return entries.filter(
        col(_TIME) >= latest_micros - round(hours * 3600 * MICROS_PER_SECOND)
    ).drop(*_DERIVED_COLUMNS)


def find_entries_by_level(
    warehouse: Warehouse, level: str, status: str | None = None
) -> DataFrame:
    """Return entries matching ``level`` and, if given, ``status``. Both arguments are case-insensitive."""
    matches = (
        _read_entries(warehouse)
        .filter(col("level") == level.upper())
        .drop(*_DERIVED_COLUMNS)
    )
    return (
        matches if status is None else matches.filter(col("status") == status.upper())
    )


def find_entries_by_error_code(warehouse: Warehouse, error_code: str) -> DataFrame:
    """Return entries whose context is a valid JSON object with the given ``error_code`` string."""
    is_match = (col(_CODE) == error_code) & json_text.contains(
        "context", {"error_code": error_code}
    )
    return _read_entries(warehouse).filter(is_match).drop(*_DERIVED_COLUMNS)


def find_entries_by_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Return all entries whose ``run_id`` appears in ``runs``, regardless of age. Null IDs are ignored."""
    run_ids = materialize(runs.select("run_id").dropna().distinct())
    join_keys = ["run_id"]
    candidates = prefilter_by_keys(
        _read_entries(warehouse).filter(build_pushdown_filter("run_id", run_ids)),
        run_ids,
        join_keys,
    )
    return lookup_join(candidates, run_ids, join_keys, "left_semi").select(
        AUDIT_SPEC.schema.names
    )


def audit_trail_lookup(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    hours: int = 24,
    error_code: str = "DB_ERROR",
) -> DataFrame:
    """Search the audit trail without a full scan, returning one row per search and matching entry.

    'recent' matches the last ``hours`` hours, 'failure' all errors that ended an operation, 'error_code' entries
    with that code in their context, and 'failed_run' all entries of each run that failed in those hours.
    If the audit trail is empty, it is first populated from ``audit_logs``.
    """
    warehouse = Warehouse.branch(spark, location, out)
    cluster_audit_trail(warehouse)
    if _get_audit_table(warehouse).is_blank:
        record(warehouse, warehouse.read("audit_logs"))
    recent_entries = find_recent_entries(warehouse, hours)
    results = {
        "recent": recent_entries,
        "failure": find_entries_by_level(warehouse, "ERROR", "FAILURE"),
        "error_code": find_entries_by_error_code(warehouse, error_code),
        "failed_run": find_entries_by_runs(
            warehouse, recent_entries.filter(col("status") == "FAILURE")
        ),
    }
    output_columns = ("id", "created_at", "level", "operation", "status", "run_id")
    return union_by_name(
        df.select(lit(name).alias("search"), *output_columns)
        for name, df in results.items()
    )


def _get_audit_table(warehouse: Warehouse) -> Table:
    return warehouse.table(AUDIT_TABLE, replace(AUDIT_SPEC, layout=_LAYOUT))


def _read_entries(warehouse: Warehouse) -> DataFrame:
    return _get_audit_table(warehouse).read_with_derived()
