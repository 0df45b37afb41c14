"""Stateful audit log streams: rate limiting, late-event routing and sessionization.

A per-key state function would send all of a batch's rows for a hot client or run through one task.
These streams use the batch operators instead, and read their state from the tables they write.
Those tables are partitioned by day, so a batch lists only the partitions it needs, regardless of the stream's age.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from cardcensus.functions.times import (
    MICROS_PER_SECOND,
    millis_between,
    add_seconds,
    seconds_between,
)
from cardcensus.operators.admission import admitted
from cardcensus.operators.merge import anti_join_null_safe
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.audit import operations
from cardcensus.plans.audit.query_log import (
    LIMIT_WINDOW_SECONDS,
    REQUEST_LIMIT,
    get_client_requests,
)
from cardcensus.sources.schemas import (
    AUDIT_STATUSES,
    TABLES,
    TimePartitioning,
    TableSpec,
)
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import Table
from cardcensus.sources.warehouse import Warehouse
from cardcensus.streaming.runner import Arrivals

_AUDIT_SPEC = TABLES["audit_logs"]
_DAY_PARTITIONING = TimePartitioning("day", "created_at", "yyyy_MM_dd")

DECISIONS_TABLE = "rate_limit_log"
DECISIONS_SPEC = TableSpec(
    "id BIGINT, client STRING, decided_at TIMESTAMP, admitted BOOLEAN",
    key=("id",),
    partitioning=replace(_DAY_PARTITIONING, source="decided_at"),
)

ON_TIME_TABLE = "audit_on_time"
ON_TIME_SPEC = replace(_AUDIT_SPEC, partitioning=_DAY_PARTITIONING)
CORRECTIONS_TABLE = "audit_corrections"
CORRECTIONS_SPEC = TableSpec(
    f"{_AUDIT_SPEC.columns}, stream_time TIMESTAMP",
    key=("id",),
    partitioning=_DAY_PARTITIONING,
)

OPERATION_EVENTS_TABLE = "operation_marks"
OPERATION_EVENTS_SPEC = TableSpec(
    "run_id STRING, id BIGINT, status STRING, created_at TIMESTAMP",
    key=("id",),
    partitioning=_DAY_PARTITIONING,
)
STREAM_TIME_TABLE = "operation_clock"
STREAM_TIME_SPEC = TableSpec("created_at TIMESTAMP", key=())
OPEN_SESSIONS_TABLE = "open_operations"
OPEN = TableSpec(
    "run_id STRING, started_at TIMESTAMP, outcome STRING, ended_at TIMESTAMP, end_id BIGINT",
    key=("run_id",),
)
CLOSED_SESSIONS_TABLE = "closed_operations"
CLOSED_SESSIONS_SPEC = replace(
    OPEN,
    partitioning=TimePartitioning("start_day", "started_at", _DAY_PARTITIONING.pattern),
)


def stream_rate_limit(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
    limit: int = REQUEST_LIMIT,
    window_seconds: int = LIMIT_WINDOW_SECONDS,
) -> DataFrame:
    """Admit or reject each request in id order, and return all decisions so far. Decisions are final.

    Decision time is monotonic per client: a late request is evaluated at the client's latest event time.
    """
    warehouse = Warehouse.branch(spark, location, out)
    decisions = warehouse.table(DECISIONS_TABLE, DECISIONS_SPEC)

    def apply_rate_limit(batch: DataFrame, _: int) -> None:
        (recent_decisions,) = _read_rows_since(
            batch,
            add_seconds(F.min("created_at"), -window_seconds),
            "decided_at",
            decisions,
        )
        requests = batch.distinct().join(recent_decisions, "id", "left_anti")

        # Seed the running maximum with each client's last decision time, as a null-id row that sorts first.
        client_times = recent_decisions.groupBy("client").agg(
            F.max("decided_at").alias("created_at")
        )
        timed_requests = (
            SortedRows(union_by_name([requests, client_times]), ["id"], ["client"])
            .with_earlier(maxima={"clock": col("created_at")})
            .filter(col("id").isNotNull())
            .select("id", "client", greatest("clock", "created_at").alias("decided_at"))
        )
        active_grants = lookup_join(
            recent_decisions.filter("admitted"), client_times, ["client"]
        ).filter(col("decided_at") > add_seconds("created_at", -window_seconds))
        candidates = union_by_name(
            [timed_requests, active_grants.select("client", "decided_at")]
        ).withColumns(
            {
                "at": unix_micros("decided_at"),
                "window": lit(window_seconds * MICROS_PER_SECOND).cast("long"),
            }
        )
        grants = admitted(candidates, ["client"], limit).select(
            "id", lit(True).alias("admitted")
        )
        decisions.append(
            timed_requests.join(grants, "id", "left").fillna({"admitted": False})
        )

    arrivals.run(
        warehouse,
        DECISIONS_TABLE,
        get_client_requests(arrivals.read(warehouse, "audit_logs")),
        apply_rate_limit,
    )
    return decisions.read_or_empty().select(DECISIONS_SPEC.schema.names)


def stream_late_audit_rows(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
    tolerance_seconds: int = 600,
) -> DataFrame:
    """Route events to the on-time table or the corrections table, and return the late events.

    An event is late if one with a smaller id is newer by more than the tolerance. A watermark
    would drop such rows instead, and which rows it dropped would depend on batch boundaries.
    """
    warehouse = Warehouse.branch(spark, location, out)
    on_time = warehouse.table(ON_TIME_TABLE, ON_TIME_SPEC)
    corrections = warehouse.table(CORRECTIONS_TABLE, CORRECTIONS_SPEC)
    lateness_seconds = seconds_between("created_at", "stream_time")

    def route_events(batch: DataFrame, _: int) -> None:
        recent_on_time, recent_late = _read_rows_since(
            batch, F.min("created_at"), "created_at", on_time, corrections
        )
        processed_ids = recent_on_time.select("id").union(recent_late.select("id"))
        event_times = (
            batch.select("id", "created_at")
            .distinct()
            .join(processed_ids, "id", "left_anti")
        )

        # Seed the running maximum with the current stream time, as a null-id row. Late events never advance it.
        stream_time = recent_on_time.agg(F.max("created_at").alias("created_at"))
        with_stream_time = SortedRows(
            union_by_name([event_times, stream_time]), ["id"]
        ).with_earlier(maxima={"stream_time": col("created_at")})
        late_events = materialize(
            with_stream_time.filter(lateness_seconds > tolerance_seconds).select(
                "id", "stream_time"
            )
        )

        # Write corrections first, so a batch replayed between the writes still sees its original stream time.
        corrections.append(lookup_join(batch, late_events, ["id"], "inner").distinct())
        on_time.append(
            lookup_join(
                batch,
                processed_ids.union(late_events.select("id")),
                ["id"],
                "left_anti",
            ).distinct()
        )

    arrivals.run(
        warehouse,
        CORRECTIONS_TABLE,
        arrivals.read(warehouse, "audit_logs"),
        route_events,
    )
    return corrections.read_or_empty().select(
        "id", "created_at", "stream_time", lateness_seconds.alias("late_by_seconds")
    )


def stream_operation_sessions(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
    timeout_seconds: int = 3600,
) -> DataFrame:
    """Maintain one session per started run: its outcome and duration, TIMEOUT, or OPEN while it may still end.

    State is stored in ``open_operations``. A run moves to ``closed_operations`` when it ends or the stream time
    passes its deadline. Start and end events are partitioned by day, and each new event recomputes its run from
    the surrounding partitions. An arbitrarily late event therefore still updates its session, as a new revision row.
    """
    warehouse = Warehouse.branch(spark, location, out)
    events_table = warehouse.table(OPERATION_EVENTS_TABLE, OPERATION_EVENTS_SPEC)
    stream_time_table = warehouse.table(STREAM_TIME_TABLE, STREAM_TIME_SPEC)
    open_table = warehouse.table(OPEN_SESSIONS_TABLE, OPEN)
    closed_table = warehouse.table(CLOSED_SESSIONS_TABLE, CLOSED_SESSIONS_SPEC)
    deadline = add_seconds("started_at", timeout_seconds)
    is_open = col("outcome") == "OPEN"

    def update_sessions(batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(
            batch.filter(
                col("run_id").isNotNull() & col("status").isin(*AUDIT_STATUSES)
            )
        )
        if not events_table.has_applied(batch_id):
            events_table.append(new_events, batch_id)
        stream_time, _ = _collect_timestamp_literal(
            union_by_name([batch, stream_time_table.read_or_empty()]),
            F.max("created_at"),
        )
        days = {
            day
            for (day,) in new_events.select(explode(_days_within(timeout_seconds)))
            .distinct()
            .collect()
        }
        run_ids = new_events.select("run_id").distinct()
        run_events = lookup_join(
            events_table.read(partitions=days), run_ids, ["run_id"], "left_semi"
        )

        outcome = when(is_open & (deadline < stream_time), "TIMEOUT").otherwise(
            col("outcome")
        )
        merged_sessions = _deduplicate_sessions(
            union_by_name(
                [open_table.read_or_empty(), _build_sessions(run_events, deadline)]
            )
        )
        sessions = materialize(merged_sessions.withColumn("outcome", outcome))
        if not closed_table.has_applied(batch_id):
            closed_updates = anti_join_null_safe(
                sessions.filter(~is_open),
                closed_table.read_or_empty(days),
                sessions.columns,
            )
            closed_table.append(closed_updates, batch_id)
        open_table.replace(sessions.filter(is_open))
        stream_time_table.replace(
            spark.range(1, numPartitions=1).select(stream_time.alias("created_at"))
        )

    arrivals.run(
        warehouse,
        OPERATION_EVENTS_TABLE,
        arrivals.read(warehouse, "audit_logs").select(
            OPERATION_EVENTS_SPEC.schema.names
        ),
        update_sessions,
    )
    return read_current_sessions(warehouse)


def read_current_sessions(warehouse: Warehouse) -> DataFrame:
    """Return one row per started run seen by ``stream_operation_sessions``, with all revisions applied."""
    # Read open sessions first, so a run that closes between the reads is duplicated rather than missed.
    tables = warehouse.table(OPEN_SESSIONS_TABLE, OPEN), warehouse.table(
        CLOSED_SESSIONS_TABLE, CLOSED_SESSIONS_SPEC
    )
    sessions = _deduplicate_sessions(
        union_by_name(table.read_or_empty() for table in tables)
    )
    duration = millis_between("started_at", "ended_at").alias("duration_ms")
    return sessions.select("run_id", "started_at", "outcome", duration)


def _days_within(seconds: int) -> Column:
    """Return an array of the day partitions within ``seconds`` of ``created_at``."""
    offsets = {*range(-seconds, seconds, 86_400), seconds}
    return array(
        *(_DAY_PARTITIONING.of(add_seconds("created_at", offset)) for offset in offsets)
    )


def _build_sessions(events: DataFrame, deadline: Column) -> DataFrame:
    sessions = operations.get_run_start_times(events).join(
        operations.ends(events), "run_id", "left"
    )
    end_columns = {
        name: when(col("ended_at") <= deadline, col(name))
        for name in ("outcome", "ended_at", "end_id")
    }
    return sessions.withColumns(end_columns).fillna({"outcome": "OPEN"})


def _deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Keep each run's session with the earliest start, then end, since new events can only move these earlier."""
    value_columns = OPEN.schema.names[1:]
    sort_key = struct(
        "started_at",
        col("ended_at").isNull(),
        "ended_at",
        "end_id",
        col("outcome") == "OPEN",
    )
    return (
        sessions.groupBy("run_id")
        .agg(min_by(struct(*value_columns), sort_key).alias("best"))
        .select("run_id", "best.*")
    )


def _read_rows_since(
    batch: DataFrame, cutoff_agg: Column, column: str, *tables: Table
) -> list[DataFrame]:
    """Read each table's rows where ``column`` is at or after a cutoff aggregated from the batch."""
    cutoff, day = _collect_timestamp_literal(batch, cutoff_agg)
    recent_dfs = (
        table.read_or_empty(table.partitions_from(day) if day else ())
        for table in tables
    )
    return [df.filter(col(column) >= cutoff) for df in recent_dfs]


def _collect_timestamp_literal(
    df: DataFrame, timestamp_agg: Column
) -> tuple[Column, str | None]:
    """Return an aggregated timestamp as a literal, to avoid recomputing it within a batch, and its day partition."""
    micros, day = df.agg(
        unix_micros(timestamp_agg), _DAY_PARTITIONING.of(timestamp_agg)
    ).first()
    return timestamp_micros(lit(micros).cast("long")), day
