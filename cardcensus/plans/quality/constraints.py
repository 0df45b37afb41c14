"""Range, domain, format and required-field rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from cardcensus.functions.conditions import (
    Rules,
    violates_any,
    non_negative_rules,
    allowed_values_rule,
    required,
)
from cardcensus.operators import screening
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.quality.subjects import TableReader, get_dedup_key, read_subject
from cardcensus.session import map_concurrently
from cardcensus.sources import schemas
from cardcensus.sources.schemas import TABLES
from cardcensus.sources.warehouse import Warehouse

CLEAN_TABLE = "grade_rows_clean"
QUARANTINE_TABLE = "grade_rows_quarantine"

# Named constraints, keyed by the tables they apply to.
CONSTRAINTS: dict[tuple[str, ...], dict[str, Rules]] = {
    ("category_years",): {
        "year_range": TABLES["category_years"].rules,
        "years_required": required("category_id"),
    },
    ("card_sets",): {
        "sets_num_sets": non_negative_rules("num_sets"),
        "sets_total_items": non_negative_rules("total_items"),
        "sets_required": required("category_id", "year_id"),
    },
    ("cards",): {"cards_required": required("category_id", "year_id", "set_id")},
    ("populations",): {
        "populations_count": non_negative_rules("count"),
        "populations_total": {"total_below_count": "total_graded >= count"},
    },
    ("audit_logs",): {
        "audit_level": allowed_values_rule("level", schemas.AUDIT_LEVELS),
        "audit_status_strict": allowed_values_rule("status", schemas.TERMINAL_STATUSES),
        "audit_status": allowed_values_rule("status", schemas.AUDIT_STATUSES),
        "audit_time": non_negative_rules("execution_time_ms"),
    },
    ("category_totals", "year_totals", "set_totals"): {
        "totals_figures": non_negative_rules(
            "num_sets", "num_cards", "total_items", "total_graded"
        ),
    },
    ("totals_rollups",): {
        "rollup_scope": allowed_values_rule("scope", schemas.ROLLUP_SCOPES)
    },
}


def count_violations(
    df: DataFrame, constraints: Mapping[str, Rules], dedup_key: Sequence[str] = ()
) -> DataFrame:
    """Return ``rule``, ``n_rows`` and ``n_bad`` for all constraints in one scan, deduplicating on ``dedup_key``."""
    flags_df = df.select(
        *dedup_key,
        *(
            violates_any(*rules.values()).alias(name)
            for name, rules in constraints.items()
        ),
    )
    counts_df = (flags_df.distinct() if dedup_key else flags_df).agg(
        count("*").alias("n_rows"),
        *(count_if(name).alias(name) for name in constraints),
    )
    return counts_df.unpivot("n_rows", list(constraints), "rule", "n_bad").select(
        "rule", "n_rows", "n_bad"
    )


def count_table_violations(
    read_table: TableReader, tables: tuple[str, ...], constraints: Mapping[str, Rules]
) -> DataFrame:
    return count_violations(
        read_subject(read_table, *tables), constraints, get_dedup_key(tables[0])
    )


def check_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows checked and the violations for each named constraint."""
    read_table = Warehouse(spark, location).read
    return union_by_name(
        count_table_violations(read_table, *entry) for entry in CONSTRAINTS.items()
    )


def declared_rule_breaches(spark: SparkSession, location: str) -> DataFrame:
    """Count violations of each declared rule and NOT NULL constraint in every existing table."""
    warehouse = Warehouse(spark, location)
    count_dfs = []
    for name, spec in TABLES.items():
        if (table := warehouse.table(name)).exists:
            rules = (
                required(*(field.name for field in spec.schema if not field.nullable))
                | spec.rules
            )
            violations_df = count_violations(
                table.read(),
                {rule: {rule: condition} for rule, condition in rules.items()},
            )
            count_dfs.append(violations_df.select(lit(name).alias("table_name"), "*"))
    return union_by_name(count_dfs)


def grade_row_quarantine(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Split the scraped grade records into clean and quarantine tables, and return the quarantined records."""
    warehouse = Warehouse.branch(spark, location, out)
    records_df = warehouse.read("grade_rows")
    rules = TABLES["card_grade_rows"].rules
    dfs_by_table = {
        CLEAN_TABLE: screening.accepted(records_df, rules),
        QUARANTINE_TABLE: screening.rejected(records_df, rules),
    }
    map_concurrently(
        spark,
        lambda name: warehouse.table(name).replace(dfs_by_table[name].distinct()),
        dfs_by_table,
    )
    return warehouse.read(QUARANTINE_TABLE).select(
        "record_id", "year", "grade", "cert_number", "reasons"
    )
