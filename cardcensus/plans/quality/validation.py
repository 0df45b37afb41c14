"""Run all data quality checks and summarize the results."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from cardcensus.operators import screening
from cardcensus.operators.checks import RowSelection, CountSpec, compute_counts
from cardcensus.plans.audit.entries import AUDIT_SPEC, normalise_entries
from cardcensus.plans.quality.constraints import CONSTRAINTS
from cardcensus.plans.quality.duplicates import UNIQUE_KEYS
from cardcensus.plans.quality.orphans import DISCOVERY_LEVELS, FOREIGN_KEYS
from cardcensus.plans.quality.subjects import FEED_ENTITIES, get_dedup_key
from cardcensus.plans.warehouse.discovery import PARENTS
from cardcensus.plans.warehouse.feeds import load_feeds
from cardcensus.session import map_concurrently, create_literal_df, run_concurrently
from cardcensus.sources.schemas import COPY_KEY, CORE_TABLES, WAREHOUSE_TABLES
from cardcensus.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RESULTS_TABLE = "validation_results"
SUMMARY_TABLE = "validation_summary"

EXPECTED_TABLES = (*CORE_TABLES, "audit_logs", "upsert_feed", "grade_rows")

# Excluded from the uniqueness checks on stored tables, since no other table references their keys.
_FACT_TABLES = ("populations", "population_reports")
_SPARK_ERRORS = (PySparkException, Py4JJavaError)
_RESULT_SCHEMA = "kind STRING, subject STRING, n_rows BIGINT, n_bad BIGINT, outcome STRING, failure STRING"


@dataclass(frozen=True)
class Check:
    kind: str
    subject: str
    defects: CountSpec


def validate(warehouse: Warehouse) -> Row:
    """Validate the core tables and feed records, write the results and summary, and return the summary.

    Only orphans are errors, which set ``exit_code`` to 1; other violations are warnings. Checks on
    missing tables are skipped, and a check that fails to run is reported as a warning.
    """
    missing_table_count = sum(
        not warehouse.table(name).exists for name in EXPECTED_TABLES
    )
    results = [
        *_run_checks(warehouse, list(_build_feed_checks())),
        _build_result_row("schema", "tables", None, missing_table_count),
    ]
    if (audit_table := warehouse.table("audit_logs")).exists:
        try:
            missing_columns = set(AUDIT_SPEC.schema.names) - {
                "run_id",
                *audit_table.stored_schema().names,
            }
            results.append(
                _build_result_row("schema", "audit_columns", None, len(missing_columns))
            )
        except _SPARK_ERRORS as error:
            results.append(_build_failure_row("schema", "audit_columns", error))
    return _write_summary(warehouse, results)


def validate_stored(warehouse: Warehouse) -> Row:
    """Check existence, key uniqueness and referential integrity of all loaded tables, reporting like ``validate``."""
    missing_table_results = [
        _build_result_row("table", name, None, 1)
        for name in WAREHOUSE_TABLES
        if not warehouse.table(name).exists
    ]
    return _write_summary(
        warehouse,
        missing_table_results + _run_checks(warehouse, list(_build_table_checks())),
    )


def warehouse_validate(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Run validation and return one row per check with its outcome and the run's success rate and exit code."""
    warehouse = Warehouse.branch(spark, location, out)
    summary = validate(warehouse)
    summary_columns = {
        name: lit(summary[name]) for name in ("success_rate", "exit_code")
    }
    return (
        warehouse.read(RESULTS_TABLE)
        .drop("n_rows", "failure")
        .withColumns(summary_columns)
    )


def loaded_warehouse_validate(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Load every feed into the warehouse at ``out``, validate its tables, and return the results with the exit code."""
    warehouse = Warehouse.branch(spark, location, out)
    if warehouse.location == warehouse.source.path:
        raise ValueError(
            "out must differ from location, where the audit table would hide the audit feed."
        )
    valid_entries_df = screening.accepted(
        normalise_entries(Warehouse(spark, location).read("audit_logs")),
        AUDIT_SPEC.rules,
    )
    run_concurrently(
        spark,
        lambda: load_feeds(warehouse),
        lambda: warehouse.table("audit_logs").replace(valid_entries_df.distinct()),
    )
    for name in WAREHOUSE_TABLES:
        warehouse.table(name).create()
    exit_code = lit(validate_stored(warehouse).exit_code)
    return (
        warehouse.read(RESULTS_TABLE).drop("failure").withColumn("exit_code", exit_code)
    )


def _build_feed_checks() -> Iterator[Check]:
    def select_subject(*names: str) -> RowSelection:
        quoted_names = ", ".join(f"'{name}'" for name in names)
        return (
            RowSelection("upsert_feed", f"entity IN ({quoted_names})")
            if names[0] in FEED_ENTITIES
            else RowSelection(names[0])
        )

    for depth, level in enumerate(DISCOVERY_LEVELS):
        *parent_key, child_column = COPY_KEY[: depth + 2]
        parents = (
            replace(select_subject(DISCOVERY_LEVELS[depth - 1]), key=parent_key)
            if depth
            else RowSelection("categories", key=["name"])
        )
        yield Check(
            "link",
            level,
            CountSpec(
                replace(select_subject(level), key=parent_key, once_per=[child_column]),
                parents,
            ),
        )
    for table, key in UNIQUE_KEYS.items():
        yield _build_uniqueness_check(table, replace(select_subject(table), key=key))
    for table, foreign_key in FOREIGN_KEYS:
        children = replace(
            select_subject(table),
            key=[foreign_key.column],
            once_per=get_dedup_key(table),
        )
        yield Check(
            "orphan",
            f"{table}.{foreign_key.column}",
            CountSpec(children, RowSelection(foreign_key.table, key=[foreign_key.key])),
        )
    for tables, constraints in CONSTRAINTS.items():
        selection = replace(select_subject(*tables), once_per=get_dedup_key(tables[0]))
        for name, rules in constraints.items():
            violation_predicate = " OR ".join(
                f"NOT ({condition})" for condition in rules.values()
            )
            yield Check(
                "constraint",
                name,
                CountSpec(
                    replace(
                        selection,
                        where=f"{selection.where} AND ({violation_predicate})",
                    )
                ),
            )


def _build_table_checks() -> Iterator[Check]:
    for table, spec in WAREHOUSE_TABLES.items():
        yield Check("table", table, CountSpec(RowSelection(table, "false")))
        if table not in _FACT_TABLES:
            yield _build_uniqueness_check(table, RowSelection(table, key=spec.key))
    for table, foreign_key in FOREIGN_KEYS:
        yield Check(
            "orphan",
            f"{table}.{foreign_key.column}",
            CountSpec(
                RowSelection(table, key=[foreign_key.column]),
                RowSelection(foreign_key.table, key=[foreign_key.key]),
            ),
        )
    for table, (parent_table, _) in PARENTS.items():
        parent_key = WAREHOUSE_TABLES[table].key[:-1]
        yield Check(
            "link",
            table,
            CountSpec(
                RowSelection(table, key=parent_key),
                RowSelection(parent_table, key=WAREHOUSE_TABLES[parent_table].key),
            ),
        )


def _build_uniqueness_check(subject: str, selection: RowSelection) -> Check:
    """Build a uniqueness check that skips keys with nulls, except in rollups, where null marks a field below the scope."""
    not_null_predicates = [
        f"{name} IS NOT NULL" for name in selection.key if subject != "totals_rollups"
    ]
    return Check(
        "unique",
        subject,
        CountSpec(
            replace(
                selection, where=" AND ".join([selection.where, *not_null_predicates])
            ),
            repeated=True,
        ),
    )


def _run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> list[tuple]:
    """Run the checks whose tables exist in a single query, falling back to one query per check on failure."""
    # Use the stored schema: with the declared one, a missing column would read as nulls and be reported as bad rows.
    read_table = cache(warehouse.read_as_stored)
    table_exists = cache(lambda name: warehouse.table(name).exists)

    def run_batch(batch: list[Check]) -> list[tuple]:
        tables = sorted({name for check in batch for name in check.defects.tables})
        try:
            map_concurrently(warehouse.spark, read_table, tables)
            counts = compute_counts(
                read_table,
                [
                    *(check.defects for check in batch),
                    *(CountSpec(RowSelection(name)) for name in tables),
                ],
            )
        except _SPARK_ERRORS as error:
            if len(batch) == 1:
                return [_build_failure_row(batch[0].kind, batch[0].subject, error)]
            return list(
                chain.from_iterable(
                    map_concurrently(
                        warehouse.spark, run_batch, ([check] for check in batch)
                    )
                )
            )
        row_counts = dict(zip(tables, counts[len(batch) :]))
        return [
            _build_result_row(
                check.kind, check.subject, row_counts[check.defects.rows.table], n_bad
            )
            for check, n_bad in zip(batch, counts)
        ]

    return run_batch(
        [check for check in checks if all(map(table_exists, check.defects.tables))]
    )


def _build_result_row(kind: str, subject: str, n_rows: int | None, n_bad: int) -> tuple:
    return (
        kind,
        subject,
        n_rows,
        n_bad,
        "passed" if not n_bad else "error" if kind == "orphan" else "warning",
        None,
    )


def _build_failure_row(kind: str, subject: str, error: Exception) -> tuple:
    logger.warning("The %s check of %s could not run: %s", kind, subject, error)
    return kind, subject, None, None, "warning", str(error)


def _write_summary(warehouse: Warehouse, results: list[tuple]) -> Row:
    results_df = create_literal_df(warehouse.spark, results, _RESULT_SCHEMA)
    passed_count, error_count, warning_count = (
        count_if(col("outcome") == outcome)
        for outcome in ("passed", "error", "warning")
    )
    warehouse.table(RESULTS_TABLE).replace(results_df)
    summary_table = warehouse.table(SUMMARY_TABLE)
    summary_table.replace(
        results_df.agg(
            count("*").alias("checks"),
            passed_count.alias("passed"),
            error_count.alias("errors"),
            warning_count.alias("warnings"),
            (100 * passed_count / count("*")).alias("success_rate"),
            (error_count > 0).cast("int").alias("exit_code"),
            current_timestamp().alias("checked_at"),
        )
    )
    return summary_table.read().first()
