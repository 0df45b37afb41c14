"""Referential integrity checks that find orphan rows.

Child rows are aggregated by foreign key before the join, so the join only compares keys and is not
skewed by hot parent keys or large numbers of nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from cardcensus.operators.stack import union_by_name
from cardcensus.plans.quality.subjects import TableReader, get_dedup_key, read_subject
from cardcensus.sources.schemas import (
    CARD_PATH,
    COPY_KEY,
    CORE_TABLES,
    TABLES,
    ForeignKey,
)
from cardcensus.sources.warehouse import Warehouse

FOREIGN_KEYS = [
    (table, foreign_key)
    for table in (*CORE_TABLES, "category_totals", "year_totals", "set_totals")
    for foreign_key in TABLES[table].parents
]

# Ordered from parent to child; each level's key adds one more column of COPY_KEY.
DISCOVERY_LEVELS = ("years_index", "sets_per_year", "cards_per_set", "grade_rows")


def find_missing_parents(
    read_table: TableReader, table: str, foreign_key: ForeignKey
) -> DataFrame:
    """Return each unmatched foreign key value (``missing_value``), including null, with its row count (``n_rows``)."""
    row_count = (
        count_distinct(*get_dedup_key(table)) if get_dedup_key(table) else count("*")
    )
    key_counts_df = (
        read_subject(read_table, table)
        .groupBy(col(foreign_key.column).alias("value"))
        .agg(row_count.alias("n_rows"))
    )
    unmatched_df = key_counts_df.join(
        read_table(foreign_key.table).select(col(foreign_key.key).alias("value")),
        "value",
        "left_anti",
    )
    return unmatched_df.select(
        col("value").cast("string").alias("missing_value"), "n_rows"
    )


def find_undiscovered_parents(read_table: TableReader, level: str) -> DataFrame:
    """Return each parent key in ``level`` that is missing from the parent level, with its ``n_children`` count."""
    depth = DISCOVERY_LEVELS.index(level)
    *parent_key, child_column = COPY_KEY[: depth + 2]
    parent_df = (
        read_subject(read_table, DISCOVERY_LEVELS[depth - 1])
        if depth
        else read_table("categories").selectExpr("name AS sport")
    )
    child_counts_df = (
        read_subject(read_table, level)
        .select(*parent_key, child_column)
        .distinct()
        .groupBy(parent_key)
        .agg(count("*").alias("n_children"))
    )
    return child_counts_df.join(
        parent_df.select(parent_key).distinct(), parent_key, "left_anti"
    )


def orphan_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the values with no matching parent row for every foreign key in the warehouse."""
    read_table = Warehouse(spark, location).read
    orphan_dfs = (
        find_missing_parents(read_table, table, foreign_key).select(
            lit(table).alias("child_table"),
            lit(foreign_key.column).alias("child_column"),
            "*",
        )
        for table, foreign_key in FOREIGN_KEYS
    )
    return union_by_name(orphan_dfs)


def discovery_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Return the sports, years, sets and cards that child records reference but that were never discovered."""
    read_table = Warehouse(spark, location).read
    orphan_dfs = (
        find_undiscovered_parents(read_table, level).withColumn("entity", lit(level))
        for level in DISCOVERY_LEVELS
    )
    return union_by_name(orphan_dfs).select("entity", *CARD_PATH, "n_children")
