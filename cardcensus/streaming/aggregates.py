"""Incremental aggregates that count each row exactly once, however late it arrives.

Spark's state store is not used. A redelivered row keeps its original timestamp, so seen ids are
partitioned by day. Each batch is deduplicated against the days it covers, and its partial aggregates
are merged into the matching partitions of the result.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, pmod, timestamp_micros, unix_micros

from cardcensus.functions.times import MICROS_PER_SECOND
from cardcensus.plans.monitoring.metrics import (
    COUNTER_KEY,
    RECENT_SECONDS,
    get_counter_events,
    get_metric_readings,
)
from cardcensus.sources.schemas import TimePartitioning, TableSpec
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse
from cardcensus.streaming.runner import Arrivals

SLIDE_SECONDS = 10

_WINDOW_DAY_PARTITIONING = TimePartitioning("window_day", "window_start", "yyyy_MM_dd")
SEEN_IDS_SPEC = TableSpec(
    "id BIGINT, at TIMESTAMP",
    key=("id",),
    partitioning=TimePartitioning("day", "at", "yyyy_MM_dd"),
)


@dataclass(frozen=True)
class AggregateSpec:
    """Definition of an incrementally maintained aggregate table.

    Attributes:
        merge: For each measure, the aggregate function that combines its partial values.
        derived: Derived columns, as SQL expressions over those measures.
    """

    table: str
    spec: TableSpec
    merge: Mapping[str, Callable[[str], Column]]
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def seen_table(self) -> str:
        return f"{self.table}_seen"

    def combined(self, partials_df: DataFrame) -> DataFrame:
        merged_df = partials_df.groupBy(*self.spec.key).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.merge.items())
        )
        derived_columns = {
            name: expr(expression) for name, expression in self.derived.items()
        }
        return merged_df.withColumns(derived_columns).select(self.spec.schema.names)


AUDIT_LEVELS_AGGREGATE = AggregateSpec(
    "audit_levels_hourly",
    TableSpec(
        """window_start TIMESTAMP, level STRING, entries BIGINT, timed_entries BIGINT, total_ms BIGINT,
        avg_execution_time_ms DOUBLE""",
        key=("window_start", "level"),
        partitioning=_WINDOW_DAY_PARTITIONING,
    ),
    dict.fromkeys(("entries", "timed_entries", "total_ms"), F.sum),
    {"avg_execution_time_ms": "try_divide(total_ms, timed_entries)"},
)
METRIC_WINDOWS_AGGREGATE = AggregateSpec(
    "metric_windows",
    TableSpec(
        """name STRING, window_start TIMESTAMP, samples BIGINT, total DOUBLE, avg_value DOUBLE, min_value DOUBLE,
        max_value DOUBLE""",
        key=("name", "window_start"),
        partitioning=_WINDOW_DAY_PARTITIONING,
    ),
    {"samples": F.sum, "total": F.sum, "min_value": F.min, "max_value": F.max},
    {"avg_value": "total / samples"},
)
METRIC_COUNTERS_AGGREGATE = AggregateSpec(
    "metric_counters",
    TableSpec(
        "counter STRING, label_1 STRING, label_2 STRING, label_3 STRING, total BIGINT",
        key=COUNTER_KEY,
    ),
    {"total": F.sum},
)


def stream_audit_levels(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain the count and mean execution time of audit entries per UTC hour and level."""

    def aggregate_hourly(entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy(
            _window_start(3600).alias("window_start"), "level"
        ).agg(
            count("*").alias("entries"),
            count("ms").alias("timed_entries"),
            F.sum("ms").alias("total_ms"),
        )

    warehouse = Warehouse.branch(spark, location, out)
    entries_df = arrivals.read(warehouse, "audit_logs")
    stream_df = entries_df.selectExpr(
        "id", "created_at AS at", "level", "execution_time_ms AS ms"
    )
    return _maintain_aggregate(
        warehouse, arrivals, AUDIT_LEVELS_AGGREGATE, stream_df, aggregate_hourly
    ).drop("timed_entries", "total_ms")


def stream_metric_windows(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain each metric's count, mean, min and max over five-minute windows that slide by ten seconds."""

    def aggregate_window_panes(samples_df: DataFrame) -> DataFrame:
        panes_df = samples_df.groupBy(
            "name", _window_start(SLIDE_SECONDS).alias("pane")
        ).agg(
            count("*").alias("samples"),
            F.sum("value").alias("total"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        window = F.window(
            "pane", f"{RECENT_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"
        )
        return panes_df.withColumn("window_start", window["start"])

    warehouse = Warehouse.branch(spark, location, out)
    stream_df = get_metric_readings(
        arrivals.read(warehouse, "metric_samples")
    ).withColumnsRenamed({"sample_id": "id", "ts": "at"})
    return _maintain_aggregate(
        warehouse, arrivals, METRIC_WINDOWS_AGGREGATE, stream_df, aggregate_window_panes
    ).drop("total")


def stream_metric_counters(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain running counts of requests, database operations, scraped items and errors by label."""

    def count_events(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*COUNTER_KEY).agg(count("*").alias("total"))

    warehouse = Warehouse.branch(spark, location, out)
    events_df = get_counter_events(arrivals.read(warehouse, "metric_samples"))
    stream_df = events_df.withColumnsRenamed({"sample_id": "id", "ts": "at"})
    return _maintain_aggregate(
        warehouse, arrivals, METRIC_COUNTERS_AGGREGATE, stream_df, count_events
    )


def _maintain_aggregate(
    warehouse: Warehouse,
    arrivals: Arrivals,
    aggregate: AggregateSpec,
    stream_df: DataFrame,
    compute_partials: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge each micro-batch's partial aggregates into the table and return its rows.

    ``stream_df`` must have an ``id`` column and an event time column ``at``.
    """
    table = warehouse.table(aggregate.table, aggregate.spec)
    seen_table = warehouse.table(aggregate.seen_table, SEEN_IDS_SPEC)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if seen_table.has_applied(batch_id):
            return
        deduplicated_df = batch_df.distinct()
        if seen_table.exists:
            deduplicated_df = materialize(
                deduplicated_df.join(
                    seen_table.read(partitions=seen_table.partitions_of(batch_df)),
                    "id",
                    "left_anti",
                )
            )
        # Write the ids last, so that a replay after a failure between the two writes deduplicates to the same rows.
        if not table.has_applied(batch_id):
            partials_df = compute_partials(deduplicated_df).select(
                *aggregate.spec.key, *aggregate.merge
            )
            affected_partitions = (
                table.partitions_of(partials_df) if table.exists else None
            )
            combined_df = partials_df.union(
                table.read_or_empty(affected_partitions).select(partials_df.columns)
            )
            table.replace(
                aggregate.combined(combined_df), batch_id, affected_partitions
            )
        seen_table.append(deduplicated_df.select("id", "at"), batch_id)

    arrivals.run(warehouse, aggregate.table, stream_df, process_batch)
    return table.read_or_empty().select(aggregate.spec.schema.names)


def _window_start(window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``at``."""
    return timestamp_micros(
        unix_micros("at")
        - pmod(unix_micros("at"), lit(window_seconds * MICROS_PER_SECOND))
    )
