"""Statistics and searches over the audit log. Time windows are relative to the latest entry's timestamp."""

import json
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from cardcensus.functions import json_text
from cardcensus.functions.times import add_seconds
from cardcensus.functions.values import matching_names
from cardcensus.operators.ordered import SortedRows
from cardcensus.session import session_settings
from cardcensus.sources.warehouse import Warehouse

CONTEXT_SEARCHES = {
    "db_error": {"error_code": "DB_ERROR"},
    "card_request": {"request": {"page_kind": "card_details"}},
}

CONTEXT_PATTERNS = (
    '{"request":{"tries":[572]}}',
    '{"request":{"tries":[391,759,391]}}',
    '{"request":{"tries":572}}',
    '{"cause":{"error_code":"DB_ERROR","request":{"tries":[]}}}',
    '["DB_ERROR","error_code","DB_ERROR"]',
    '["DB_ERROR"]',
    '"DB_ERROR"',
    '{"result_count":1.0}',
)


def level_aggregates() -> list[Column]:
    return [
        count("*").alias("entries"),
        avg("execution_time_ms").alias("avg_execution_time_ms"),
    ]


def audit_level_stats(spark: SparkSession, location: str, hours: int = 24) -> DataFrame:
    """Return the entry count and mean execution time per level over the last ``hours`` hours."""
    logs = Warehouse(spark, location).read("audit_logs")
    recent_logs = logs.filter(col("created_at") > _hours_before_latest(logs, hours))
    return (
        recent_logs.select("id", "level", "execution_time_ms")
        .distinct()
        .groupBy("level")
        .agg(*level_aggregates())
    )


def slow_operations(spark: SparkSession, location: str) -> DataFrame:
    """Return operations sorted by mean execution time, slowest first."""
    return (
        Warehouse(spark, location)
        .read("audit_logs")
        .filter(col("execution_time_ms").isNotNull())
        .select("id", "operation", "execution_time_ms")
        .distinct()
        .groupBy("operation")
        .agg(avg("execution_time_ms").alias("avg_time_ms"), count("*").alias("entries"))
        .orderBy(desc("avg_time_ms"), "operation")
    )


def audit_error_search(
    spark: SparkSession, location: str, error_text: str = "constraint"
) -> DataFrame:
    """Find errors containing ``error_text``, failed operations and the last day's entries, each ranked newest first."""
    logs = Warehouse(spark, location).read("audit_logs")
    is_error = col("level") == "ERROR"
    predicates = {
        "constraint": is_error & col("error_message").contains(error_text),
        "failure": is_error & (col("status") == "FAILURE"),
        "last_day": col("created_at") >= col("day_ago"),
    }
    output_columns = ("created_at", "operation", "error_message")
    matches = (
        logs.withColumn("day_ago", _hours_before_latest(logs, 24))
        .select(
            explode(matching_names(predicates)).alias("search"), "id", *output_columns
        )
        .distinct()
    )
    ranked = SortedRows(
        matches, [desc("created_at"), desc("id")], ["search"]
    ).with_earlier(sums={"newer": lit(1)})
    return ranked.select(
        "search", "id", (coalesce("newer", lit(0)) + 1).alias("pos"), *output_columns
    )


def audit_context_search(
    spark: SparkSession,
    location: str,
    searches: Mapping[str, Mapping] = CONTEXT_SEARCHES,
) -> DataFrame:
    """Find the entries whose JSON context contains each named pattern, in a single scan."""
    matched_searches = matching_names(
        {
            name: json_text.contains("context", pattern)
            for name, pattern in searches.items()
        }
    )
    logs = (
        Warehouse(spark, location).read("audit_logs").filter(col("context").isNotNull())
    )
    return logs.select(
        explode(matched_searches).alias("search"), "id", "created_at", "operation"
    ).distinct()


def json_containment_search(
    spark: SparkSession,
    location: str,
    patterns: Sequence[str] = CONTEXT_PATTERNS,
    column: str = "context",
) -> DataFrame:
    """Find the entries whose JSON ``column`` contains each pattern, in a single scan.

    ``patterns`` are JSON strings, numbered from 1, and may nest arrays and objects to any depth.
    See ``json_text.contains`` for the containment rules.
    """
    parsed_patterns = (json.loads(pattern, parse_float=Decimal) for pattern in patterns)
    pattern_ids = (
        when(json_text.contains(column, value), index)
        for index, value in enumerate(parsed_patterns, start=1)
    )
    matched_pattern = explode(array(*pattern_ids).cast("array<int>")).alias("pattern")
    logs = Warehouse(spark, location).read("audit_logs").filter(col(column).isNotNull())
    depth_bound = max(
        (pattern.count("[") + pattern.count("{") for pattern in patterns), default=0
    )
    with session_settings(
        spark, {"spark.sql.analyzer.maxIterations": str(100 + 2 * depth_bound)}
    ):
        return (
            logs.select(matched_pattern, "id", "created_at", column)
            .dropna(subset="pattern")
            .distinct()
        )


def _hours_before_latest(logs: DataFrame, hours: int) -> Column:
    return logs.agg(add_seconds(F.max("created_at"), -3600 * hours)).scalar()
