"""Column metadata and row counts for warehouse tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, lit, struct

from cardcensus.operators.stack import union_by_name
from cardcensus.session import map_concurrently
from cardcensus.sources.schemas import CORE_TABLES, TABLES
from cardcensus.sources.warehouse import Warehouse


def catalog_columns(
    spark: SparkSession,
    location: str,
    tables: Sequence[str] = (*CORE_TABLES, "audit_logs"),
) -> DataFrame:
    """List the stored columns with their data types and null counts, scanning each table once."""
    warehouse = Warehouse(spark, location)

    def profile_table(table_name: str) -> DataFrame:
        df = warehouse.read_as_stored(table_name)
        column_stats = (
            struct(
                lit(field.name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                    "data_type"
                ),
                count("*").alias("table_rows"),
                (count("*") - count(df[ordinal - 1])).alias("null_rows"),
            )
            for ordinal, field in enumerate(df.schema, start=1)
        )
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(table_name).alias("table_name"), inline("columns")
        )

    return union_by_name(map_concurrently(spark, profile_table, tables))


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return total and active row counts for every declared table that exists, ordered by table name."""
    warehouse = Warehouse(spark, location)
    count_dfs = []
    for name, spec in TABLES.items():
        if (table := warehouse.table(name)).exists:
            active_count = (
                count_if("is_active")
                if "is_active" in spec.schema.names
                else lit(None).cast("long")
            )
            agg_exprs = (
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                active_count.alias("active_rows"),
            )
            count_dfs.append(table.read().agg(*agg_exprs))
    return union_by_name(count_dfs).orderBy("table_name")
