"""Build audit entries and write them to the audit trail."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    from_json,
    json_object_keys,
    lit,
    map_keys,
    nullif,
    replace,
    size,
    sort_array,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    upper,
    when,
)

from cardcensus.functions import json_text
from cardcensus.functions.conditions import violates_any
from cardcensus.functions.times import MICROS_PER_SECOND, truncating_divide
from cardcensus.operators import screening
from cardcensus.operators.merge import (
    insert_if_absent,
    assign_new_ids,
    anti_join_null_safe,
)
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.crawl.extract import LISTING_KINDS, item_name, year_name
from cardcensus.plans.crawl.site import FETCH_ORDER, SITE, Site
from cardcensus.plans.crawl.traversal import Traversal
from cardcensus.session import map_concurrently
from cardcensus.sources.formats import JSON
from cardcensus.sources.schemas import AUDIT_LEVELS, CARD_PATH, TABLES
from cardcensus.sources.table import retry_on_conflict
from cardcensus.sources.warehouse import Warehouse

AUDIT_TABLE = "audit_trail"
JSON_LOG = "audit_trail_json"
TIMING_ENTRIES_TABLE = "audit_trail_timings"
EVENT_ENTRIES_TABLE = "audit_trail_events"

# Default context for entries built from metric samples; an entry's own fields take precedence.
SAMPLE_CONTEXT = {"source": "metrics", "table": "none", "error_type": "none"}

AUDIT_SPEC = TABLES["audit_logs"]

# Longer timings are treated as clock errors and dropped.
MAX_TIMING_SECONDS = 1_000_000


def normalise_entries(entries: DataFrame) -> DataFrame:
    """Uppercase levels, default unknown levels to INFO, and strip the package path from components."""
    level = upper("level")
    component = nullif(substring_index("component", ".", -1), lit(""))
    return entries.withColumns(
        {
            "level": when(level.isin(*AUDIT_LEVELS), level).otherwise("INFO"),
            "component": coalesce(component, lit("unknown")),
        }
    )


def record(warehouse: Warehouse, entries: DataFrame) -> None:
    """Idempotently write all entries to the JSON log and the valid ones to the audit table.

    The two writes are independent: if one fails, the other completes before the error is raised.
    """
    entries = normalise_entries(entries)
    sinks = [
        (warehouse.table(JSON_LOG, file_format=JSON), entries),
        (
            warehouse.table(AUDIT_TABLE, AUDIT_SPEC),
            screening.accepted(entries, AUDIT_SPEC.rules),
        ),
    ]
    map_concurrently(
        warehouse.spark, lambda sink: insert_if_absent(*sink, AUDIT_SPEC.key), sinks
    )


def audit_log_ingest(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Ingest all entries and return each JSON log line with its field count and whether it is also in the table."""
    warehouse = Warehouse.branch(spark, location, out)
    record(warehouse, warehouse.read("audit_logs"))
    lines = spark.read.text(warehouse.table(JSON_LOG, file_format=JSON).paths).select(
        from_json("value", AUDIT_SPEC.schema, JSON.read_options).alias("entry"),
        size(json_object_keys("value")).alias("logged_fields"),
    )
    entries = lines.select("entry.*", "logged_fields").withColumn(
        "stored", ~violates_any(*AUDIT_SPEC.rules.values())
    )
    return entries.select(
        "id", "level", "component", "status", "created_at", "stored", "logged_fields"
    )


def entries_from_timings(samples: DataFrame) -> DataFrame:
    """Build two audit entries, without IDs, per profile sample: STARTED and either SUCCESS or FAILURE."""
    timings = (
        samples.filter(
            (col("kind") == "profile") & col("value").between(0, MAX_TIMING_SECONDS)
        )
        .select(
            "sample_id",
            "ts",
            col("name").alias("operation"),
            "value",
            "labels.component",
            "labels.error_type",
        )
        .distinct()
    )
    duration_micros = F.round(col("value") * MICROS_PER_SECOND).cast("long")
    duration_millis = truncating_divide(duration_micros, 1000).cast("int")
    outcome = when(col("error_type").isNull(), "SUCCESS").otherwise("FAILURE")

    def choose_by_status(
        started: Column | str | None,
        success: Column | str | None,
        failure: Column | str | None,
    ) -> Column:
        status = col("status")
        return (
            when(status == "STARTED", started)
            .when(status == "SUCCESS", success)
            .otherwise(failure)
        )

    ended_at = timestamp_micros(unix_micros("ts") + duration_micros)
    message = choose_by_status(
        format_string("Operation: %s", "operation"),
        format_string(
            "Performance: %s completed in %dms", "operation", duration_millis
        ),
        format_string("Operation %s failed", "operation"),
    )
    context = struct(
        "sample_id", choose_by_status(None, None, col("error_type")).alias("error_type")
    )
    return timings.withColumn("status", explode(array(lit("STARTED"), outcome))).select(
        choose_by_status("INFO", "INFO", "ERROR").alias("level"),
        coalesce("component", lit("unknown")).alias("component"),
        "operation",
        "status",
        to_json(context).alias("context"),
        message.alias("message"),
        choose_by_status(None, duration_millis, None).alias("execution_time_ms"),
        choose_by_status(col("ts"), ended_at, ended_at).alias("created_at"),
        concat(lit("sample-"), col("sample_id").cast("string")).alias("run_id"),
    )


def audit_rows_from_timings(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Append audit entries for timings not yet recorded, and return all stored timing entries."""
    warehouse = Warehouse.branch(spark, location, out)
    stored_entries = _append_new_entries(
        warehouse,
        TIMING_ENTRIES_TABLE,
        entries_from_timings(warehouse.read("metric_samples")),
    )
    context = from_json("context", "sample_id BIGINT, error_type STRING")
    return stored_entries.select(
        context["sample_id"].alias("sample_id"),
        *("status", "level", "component", "operation", "message"),
        col("execution_time_ms").cast("long"),
        context["error_type"].alias("error_type"),
        "created_at",
    )


def entries_from_events(samples: DataFrame, context: Mapping) -> DataFrame:
    """Build one audit entry, without an ID, per database operation or error sample.

    Each entry's own context fields are merged into ``context`` and take precedence, even when null.
    """
    events = (
        samples.filter(col("kind").isin("db", "error"))
        .select("sample_id", "ts", "kind", "labels.*")
        .distinct()
    )

    def choose_by_kind(
        db_value: Column | str, error_value: Column | str | None
    ) -> Column:
        return when(col("kind") == "db", db_value).otherwise(error_value)

    def to_json_object(*columns: Column | str) -> Column:
        return to_json(struct(*columns), {"ignoreNullFields": "false"})

    operation = coalesce("operation_type", lit("unknown"))
    component = coalesce(nullif("component", lit("")), lit("unknown"))
    message = choose_by_kind(
        format_string("Operation: %s", operation),
        format_string("Error in %s component", component),
    )
    event_context = choose_by_kind(
        to_json_object(col("table_name").alias("table"), lit(0).alias("record_count")),
        to_json_object("error_type"),
    )
    return events.select(
        choose_by_kind("INFO", "ERROR").alias("level"),
        choose_by_kind("database", component).alias("component"),
        choose_by_kind(operation, None).alias("operation"),
        choose_by_kind("SUCCESS", "FAILURE").alias("status"),
        json_text.merge_objects(lit(json.dumps(context)), event_context).alias(
            "context"
        ),
        message.alias("message"),
        col("ts").alias("created_at"),
        concat(lit("sample-"), col("sample_id").cast("string")).alias("run_id"),
    )


def audit_rows_from_db_and_errors(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    context: Mapping = SAMPLE_CONTEXT,
) -> DataFrame:
    """Append audit entries for database operations and errors not yet recorded, and return all stored event entries."""
    warehouse = Warehouse.branch(spark, location, out)
    stored_entries = _append_new_entries(
        warehouse,
        EVENT_ENTRIES_TABLE,
        entries_from_events(warehouse.read("metric_samples"), context),
    )
    stored_context = from_json("context", "map<string, string>")
    return stored_entries.select(
        replace("run_id", lit("sample-")).cast("long").alias("sample_id"),
        *("level", "status", "component", "operation", "message"),
        array_join(sort_array(map_keys(stored_context)), ",").alias("context_keys"),
        stored_context["table"].alias("context_table"),
        stored_context["error_type"].alias("context_error_type"),
        "created_at",
    )


def audit_rows_from_crawls(
    spark: SparkSession, location: str, site: Site = SITE
) -> DataFrame:
    """Build a start and a completion audit entry for each listing read by a stored crawl.

    The context holds the listing's sport, year and set. Completion entries also include the
    number of distinct items found, which may be 0.
    """
    traversal = Traversal(Warehouse(spark, location).read("page_fetches"), site=site)

    def count_listing_items(depth: int, page_kind: str) -> DataFrame:
        names = transform(
            "entries.name", year_name if page_kind == "years" else item_name
        )
        items_found = size(array_compact(array_distinct(names))).alias("items_found")
        return traversal.listings_read(depth).select(
            *FETCH_ORDER, *CARD_PATH[:depth], items_found
        )

    listings = union_by_name(
        count_listing_items(*level) for level in enumerate(LISTING_KINDS)
    )
    lifecycle_events = explode(
        expr("map('SCRAPING_START', 'STARTED', 'SCRAPING_COMPLETE', 'SUCCESS')")
    )
    item_count = when(col("status") == "SUCCESS", col("items_found")).alias(
        "items_found"
    )
    return listings.select("*", lifecycle_events.alias("operation", "status")).select(
        concat(lit("fetch-"), col("fetch_id").cast("string")).alias("run_id"),
        lit("INFO").alias("level"),
        lit("scraper").alias("component"),
        "operation",
        "status",
        format_string("Operation: %s", "operation").alias("message"),
        to_json(
            struct("sport", "year", col("set_title").alias("set_name"), item_count)
        ).alias("context"),
        col("requested_at").alias("created_at"),
    )


def _append_new_entries(
    warehouse: Warehouse, table_name: str, entries: DataFrame
) -> DataFrame:
    """Assign IDs to entries with a new (``run_id``, ``status``) key, append them, and return the full table."""

    def try_append() -> DataFrame:
        table = warehouse.table(table_name, AUDIT_SPEC)
        key_columns = ["run_id", "status"]
        existing = table.read_or_empty()
        new_entries = assign_new_ids(
            anti_join_null_safe(entries, existing, key_columns),
            existing,
            ["created_at", *key_columns],
        )
        table.append(union_by_name([existing.limit(0), new_entries]))
        return table.read()

    return retry_on_conflict(try_append)
