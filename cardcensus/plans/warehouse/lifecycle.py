"""Warehouse initialization, table compaction and schema migration."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, current_timestamp, initcap, lit
from pyspark.sql.types import StructField, StructType

from cardcensus.operators.merge import assign_new_ids
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.warehouse.grade_loads import LOG_TABLE, update_log
from cardcensus.plans.warehouse.report_totals import (
    REPORT_TOTALS_TABLE,
    update_report_totals,
)
from cardcensus.plans.warehouse.running_totals import TOTALS_TABLE, update_totals
from cardcensus.plans.warehouse.tallies import TALLIES_TABLE, update_tallies
from cardcensus.session import map_concurrently, create_literal_df
from cardcensus.sources.schemas import (
    FLAG_DEFAULTS,
    TABLES,
    TIMESTAMP_COLUMNS,
    WAREHOUSE_TABLES,
)
from cardcensus.sources.warehouse import Warehouse

# Sports and grades seeded into every warehouse.
DEFAULT_SPORTS = ("baseball", "football", "basketball", "hockey", "soccer")
DEFAULT_GRADES = ("10.0", "9.5", "9.0", "8.5", "8.0", "7.5", "7.0")

# Compaction thresholds per table or partition: the fraction of rows that are revisions, and the folder count.
MAX_REVISED_RATIO = 0.2
MAX_FOLDERS = 200

# Maps each source table to its incrementally maintained downstream tables and their update functions.
_DOWNSTREAM_UPDATERS = {
    "card_grade_rows": {LOG_TABLE: update_log, TOTALS_TABLE: update_totals},
    "cards": {TALLIES_TABLE: update_tallies},
    "population_reports": {REPORT_TOTALS_TABLE: update_report_totals},
}


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create missing tables and seed any missing default sports and grades.

    Source tables and feeds are referenced by location rather than copied.
    """
    for name in TABLES:
        table = warehouse.table(name)
        if table.exists or name in WAREHOUSE_TABLES:
            table.create()

    spark = warehouse.spark
    sports = create_literal_df(spark, zip(DEFAULT_SPORTS), "name STRING").withColumns(
        {
            "description": concat(initcap("name"), lit(" cards and memorabilia")),
            "updated_at": current_timestamp(),
        }
    )
    grades = create_literal_df(spark, zip(DEFAULT_GRADES), "grade_label STRING")
    seeds = {
        "categories": sports,
        "grades": grades.withColumn("grade_value", grades[0].cast("decimal(3,1)")),
    }

    def seed_table(name: str) -> None:
        table = warehouse.table(name)
        keys = list(WAREHOUSE_TABLES[name].key)
        existing = table.read()
        missing = (
            seeds[name]
            .join(existing, keys, "left_anti")
            .withColumn("is_active", lit(True))
        )
        if not missing.isEmpty():
            table.replace(
                existing.unionByName(
                    assign_new_ids(missing, existing, keys), allowMissingColumns=True
                )
            )

    map_concurrently(spark, seed_table, seeds)


def warehouse_setup(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Initialize a warehouse and return its sports and grades, flagging those inserted by this run."""
    warehouse = Warehouse.branch(spark, location, out)
    before_setup = {
        name: warehouse.table(name).read_or_empty() for name in ("categories", "grades")
    }
    initialize_warehouse(warehouse)
    categories, grades = (
        warehouse.read(name)
        .join(existing.select("id", lit(False).alias("inserted")), "id", "left")
        .withColumnRenamed("grade_label", "name")
        .withColumn("table_name", lit(name))
        for name, existing in before_setup.items()
    )
    combined = union_by_name([categories, grades]).fillna({"inserted": True})
    return combined.select(
        "table_name", "name", "id", "grade_value", "is_active", "inserted"
    )


def compact(
    warehouse: Warehouse, name: str, partitions: Collection[str] | None = None
) -> list[str]:
    """Compact a table's revisions and small files without changing its rows; return the superseded paths.

    If ``partitions`` is given, only those partitions are rewritten. Pending changes are first applied to
    downstream logs and totals.
    """
    table = warehouse.table(name)
    for downstream_name, update_downstream in _DOWNSTREAM_UPDATERS.get(
        name, {}
    ).items():
        if warehouse.table(downstream_name).exists:
            update_downstream(warehouse)
    if partitions is None:
        table.compact()
    else:
        table.compact_partitions(partitions)
    return table.superseded()


def compact_tables_if_needed(
    warehouse: Warehouse,
    max_revised_ratio: float = MAX_REVISED_RATIO,
    max_folders: int = MAX_FOLDERS,
) -> dict[str, list[str]]:
    """Compact tables that exceed the revision or folder threshold; return the superseded paths per table.

    The check reads no rows, so it can run after every load. Ratio-triggered compaction waits until a fixed
    fraction of the table has changed, so its write amplification is constant regardless of table size.
    Each monthly partition of the report history is checked and compacted independently.
    """
    superseded = {}
    for name in sorted(warehouse.possible_names()):
        table = warehouse.table(name)
        if not (table.exists and table.takes_revisions):
            continue
        if table.partitioning:
            folder_counts = table.folders_per_partition().items()
            to_compact = {
                part
                for part, n in folder_counts
                if n > max_folders or table.revised_share([part]) > max_revised_ratio
            }
            if to_compact:
                superseded[name] = compact(warehouse, name, to_compact)
        elif (
            len(table.paths) > max_folders or table.revised_share() > max_revised_ratio
        ):
            superseded[name] = compact(warehouse, name)
    return superseded


def compact_fragmented_partitions(warehouse: Warehouse, name: str) -> None:
    """Compact partitions that small loads have fragmented into too many folders. The check opens no data files."""
    if to_compact := {
        part
        for part, n in warehouse.table(name).folders_per_partition().items()
        if n > MAX_FOLDERS
    }:
        compact(warehouse, name, to_compact)


def migrate(warehouse: Warehouse, name: str, at: datetime) -> bool:
    """Rewrite a table with its declared schema; return False if it is already up to date.

    Files may have different schema versions. The Parquet reader applies a default only to files that
    lack the column, so stored nulls are preserved. Flags use ``FLAG_DEFAULTS``, timestamps default to
    ``at`` and all other columns to null. Undeclared columns are kept. The old table version stays
    current until the rewrite completes.
    """
    table = warehouse.table(name)
    stored = table.stored_schema()
    declared = table.declared
    stored_types = {column.name: column.dataType.simpleString() for column in stored}
    is_current = all(
        stored_types.get(column.name) == column.dataType.simpleString()
        for column in declared
    )
    if is_current and not table.version.adopted:
        return False

    missing_columns = [column for column in declared if column.name not in stored.names]
    df = table.read(
        StructType(
            [_with_default(column, at) for column in [*stored, *missing_columns]]
        )
    )
    table.replace(
        df.select(
            *(
                col(column.name).cast(column.dataType).alias(column.name, metadata={})
                for column in declared
            ),
            *(column for column in stored.names if column not in declared.names),
        )
    )
    return True


def _with_default(column: StructField, at: datetime) -> StructField:
    """Return the field with default-value metadata, as ``ALTER TABLE ... ADD COLUMN ... DEFAULT`` would record it."""
    defaults = FLAG_DEFAULTS | dict.fromkeys(
        TIMESTAMP_COLUMNS, f"TIMESTAMP '{at.isoformat()}'"
    )
    metadata = {}
    if column.name in defaults:
        metadata["EXISTS_DEFAULT"] = (
            f"CAST({defaults[column.name]} AS {column.dataType.simpleString()})"
        )
    return StructField(column.name, column.dataType, metadata=metadata)
