"""Analyse the query log: audit entries whose message is a client's SQL statement."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    char_length,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    upper,
    when,
)

from cardcensus.functions.times import MICROS_PER_SECOND
from cardcensus.functions.values import matching_names_csv
from cardcensus.operators.admission import admitted
from cardcensus.operators.ordered import SortedRows
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

QUERY_OPERATION = "API_QUERY"

# Validation rules for read-only statements.
FORBIDDEN_WORDS = ("DROP", "DELETE", "UPDATE", "INSERT", "ALTER", "CREATE", "TRUNCATE")
MAX_STATEMENT_LENGTH = 1000

# Per-client rate limit.
REQUEST_LIMIT = 100
LIMIT_WINDOW_SECONDS = 3600

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def filter_api_queries(logs: DataFrame) -> DataFrame:
    return logs.filter(col("operation") == QUERY_OPERATION)


def get_client_requests(logs: DataFrame) -> DataFrame:
    """Return ``id``, ``client`` and ``created_at`` for queries that have a client IP address."""
    queries_with_ip = filter_api_queries(logs).filter(col("ip_address").isNotNull())
    return queries_with_ip.select("id", col("ip_address").alias("client"), "created_at")


def screen_statements(statements: DataFrame) -> DataFrame:
    """Replace ``message`` with the results of the read-only checks and an overall ``allowed`` flag.

    The SQL is not parsed, so a forbidden keyword is flagged even inside quotes or a comment.
    """
    sql_text = col("message")
    # The substring check is much cheaper than the regex and rules out nearly every statement.
    keyword_matches = {
        keyword: upper(sql_text).contains(keyword)
        & sql_text.rlike(f"(?iu)(?<!{_WORD_CHARACTER}){keyword}(?!{_WORD_CHARACTER})")
        for keyword in FORBIDDEN_WORDS
    }
    checks = {
        "forbidden": matching_names_csv(keyword_matches),
        "too_long": char_length(sql_text) > MAX_STATEMENT_LENGTH,
        "has_semicolon": sql_text.contains(";"),
    }
    is_allowed = (col("forbidden") == "") & ~col("too_long") & ~col("has_semicolon")
    return (
        statements.withColumns(checks).drop("message").withColumn("allowed", is_allowed)
    )


def sql_screen(spark: SparkSession, location: str) -> DataFrame:
    """Check each logged statement for write keywords, excess length and semicolons (possible stacked queries)."""
    return screen_statements(
        filter_api_queries(Warehouse(spark, location).read("audit_logs")).select(
            "id", "message"
        )
    ).distinct()


def query_analytics(spark: SparkSession, location: str, limit: int = 10) -> DataFrame:
    """Return the latest ``limit`` queries with the overall query count, success rate and mean duration in seconds."""
    queries = filter_api_queries(Warehouse(spark, location).read("audit_logs"))
    aggregates = struct(
        count("*").alias("total_queries"),
        avg(col("status").eqNullSafe("SUCCESS").cast("int")).alias("success_rate"),
        (avg("execution_time_ms") / 1000).alias("avg_processing_time"),
    )
    overall_stats = (
        queries.select("id", "status", "execution_time_ms")
        .distinct()
        .agg(aggregates)
        .scalar()
    )
    return (
        queries.select("created_at", "id", col("message").alias("statement"))
        .distinct()
        .orderBy(desc("created_at"), desc("id"))
        .limit(limit)
        .agg(sort_array(collect_list(struct("*")), asc=False).alias("queries"))
        .select(
            posexplode("queries").alias("index", "query"),
            overall_stats.alias("overall"),
        )
        .select(
            (col("index") + 1).alias("pos"),
            "query.id",
            "query.created_at",
            "query.statement",
            "overall.*",
        )
    )


def rate_limit_decisions(
    spark: SparkSession,
    location: str,
    limit: int = REQUEST_LIMIT,
    window_seconds: int = LIMIT_WINDOW_SECONDS,
) -> DataFrame:
    """Evaluate each request against a per-client sliding-window rate limit. Rejected requests consume no quota.

    Window counts are running sums: each attempt and each grant contributes +1 when it
    occurs and -1 when it leaves the window.
    """
    requests = materialize(
        get_client_requests(Warehouse(spark, location).read("audit_logs")).distinct()
    ).select(
        "client",
        "id",
        unix_micros("created_at").alias("at"),
        lit(window_seconds * MICROS_PER_SECOND).cast("long").alias("window"),
    )
    grants = admitted(requests, ["client"], limit)
    deltas = _window_deltas(requests, is_grant=False).unionByName(
        _window_deltas(grants, is_grant=True)
    )

    def delta_if(condition: Column) -> Column:
        return when(condition, col("step")).otherwise(0)

    # On timestamp ties, expirations sort first and each grant sorts immediately after its request.
    running_counts = SortedRows(
        deltas, ["at", "step", "id", "is_grant"], ["client"]
    ).with_earlier(
        sums={
            "admitted_before": delta_if(col("is_grant")),
            "attempts_before": delta_if(~col("is_grant")),
        }
    )
    return (
        running_counts.filter((col("step") == 1) & ~col("is_grant"))
        .fillna(0)
        .select(
            "id",
            "client",
            timestamp_micros("at").alias("created_at"),
            (col("admitted_before") < limit).alias("admitted"),
            col("admitted_before").cast("int"),
            "attempts_before",
        )
    )


def _window_deltas(events: DataFrame, is_grant: bool) -> DataFrame:
    deltas = events.withColumn("step", explode(lit([1, -1])))
    effective_at = col("at") + when(col("step") == 1, 0).otherwise(col("window"))
    return deltas.select(
        "client",
        effective_at.alias("at"),
        "step",
        "id",
        lit(is_grant).alias("is_grant"),
    )
