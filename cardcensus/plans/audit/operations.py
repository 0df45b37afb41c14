"""Reconstruct operation runs from audit entries that share a ``run_id``.

Runs are summarised by aggregation rather than sorting, so a skewed run with very many entries is safe to process.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get_json_object,
    lit,
    min_by,
    struct,
    when,
)

from cardcensus.functions import json_text
from cardcensus.functions.times import millis_between
from cardcensus.operators.skew import lookup_join
from cardcensus.sources.schemas import TERMINAL_STATUSES
from cardcensus.sources.warehouse import Warehouse


def get_run_start_times(entries: DataFrame) -> DataFrame:
    """Return each ``run_id`` with ``started_at``, the timestamp of its first STARTED entry."""
    start_entries = entries.filter(
        (col("status") == "STARTED") & col("run_id").isNotNull()
    )
    return start_entries.groupBy("run_id").agg(F.min("created_at").alias("started_at"))


def ends(entries: DataFrame) -> DataFrame:
    """Return ``run_id``, ``ended_at``, ``end_id`` and ``outcome`` from each run's first terminal entry.

    Terminal entries that precede the run's start are ignored.
    """
    terminal_entries = entries.filter(
        col("status").isin(*TERMINAL_STATUSES) & col("run_id").isNotNull()
    )
    earliest_end = F.min(
        struct(
            col("created_at").alias("ended_at"), "id", col("status").alias("outcome")
        )
    )
    return (
        lookup_join(
            terminal_entries.select("run_id", "created_at", "id", "status"),
            get_run_start_times(entries),
            ["run_id"],
        )
        .filter(col("started_at").isNull() | (col("created_at") >= col("started_at")))
        .groupBy("run_id")
        .agg(earliest_end.alias("end"))
        .selectExpr("run_id", "end.ended_at", "end.id AS end_id", "end.outcome")
    )


def operation_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Return each run's outcome, duration and checkpoint progress. Runs that have not ended are OPEN."""
    entries = (
        Warehouse(spark, location).read("audit_logs").filter(col("run_id").isNotNull())
    )
    runs = (
        entries.withColumn(
            "checkpoint_at",
            when(json_text.has_key("context", "checkpoint"), col("created_at")),
        )
        .select("run_id", "id", "created_at", "operation", "status", "checkpoint_at")
        .distinct()
        .groupBy("run_id")
        .agg(
            min_by("operation", struct("created_at", "id")).alias("operation"),
            F.min(when(col("status") == "STARTED", col("created_at"))).alias(
                "started_at"
            ),
            count("checkpoint_at").alias("checkpoints"),
            F.max("checkpoint_at").alias("checkpoint_at"),
        )
    )
    return runs.join(ends(entries), "run_id", "left").select(
        "run_id",
        "operation",
        "started_at",
        "ended_at",
        coalesce("outcome", lit("OPEN")).alias("outcome"),
        millis_between("started_at", "ended_at").alias("duration_ms"),
        "checkpoints",
        millis_between("started_at", "checkpoint_at").alias("last_checkpoint_ms"),
    )


def checkpoint_timings(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the elapsed time from run start to each named checkpoint, per operation."""
    entries = Warehouse(spark, location).read("audit_logs")
    checkpoint_name = get_json_object("context", "$.checkpoint").alias("checkpoint")
    checkpoint_entries = (
        entries.filter(
            col("run_id").isNotNull() & json_text.has_key("context", "checkpoint")
        )
        .select("run_id", "id", "created_at", "operation", checkpoint_name)
        .distinct()
    )
    elapsed_millis = millis_between("started_at", "created_at")
    return (
        lookup_join(
            checkpoint_entries, get_run_start_times(entries), ["run_id"], "inner"
        )
        .groupBy("operation", "checkpoint")
        .agg(
            count("*").alias("times_reached"),
            avg(elapsed_millis).alias("avg_elapsed_ms"),
            F.max(elapsed_millis).alias("max_elapsed_ms"),
        )
    )
