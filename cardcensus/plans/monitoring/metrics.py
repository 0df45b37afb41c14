"""Compute counters, histograms, recent statistics and profiles from the ``metric_samples`` table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cardcensus.functions.times import add_seconds
from cardcensus.functions.values import is_finite
from cardcensus.sources.warehouse import Warehouse

# Maps each sample kind to the counter it increments and the labels that identify a series.
COUNTERS = {
    "http": ("http_requests_total", ("method", "status_code", "endpoint")),
    "db": ("db_operations_total", ("operation_type", "table_name")),
    "item": ("items_scraped_total", ("item_type", "status")),
    "error": ("scraping_errors_total", ("error_type", "component")),
}
COUNTER_KEY = ("counter", "label_1", "label_2", "label_3")

# The labels of the duration histograms, and the upper bounds of their buckets in seconds.
HISTOGRAM_LABELS = {
    "http": ("method", "endpoint"),
    "db": ("operation_type", "table_name"),
}
BUCKET_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)

# Lookback window in seconds and maximum sample count for a metric's recent statistics.
RECENT_SECONDS = 300
HISTORY_LENGTH = 1000

BOTTLENECK_PERCENTAGE = 10.0


def get_metric_readings(samples: DataFrame) -> DataFrame:
    """Return ``sample_id``, ``ts``, ``name`` and ``value`` for non-profile samples with a finite value."""
    valid_samples = samples.filter((col("kind") != "profile") & is_finite("value"))
    return valid_samples.select("sample_id", "ts", "name", "value")


def get_counter_events(samples: DataFrame) -> DataFrame:
    """Return ``sample_id``, ``ts`` and the ``COUNTER_KEY`` columns for each sample that increments a counter."""
    counter = coalesce(
        *(when(col("kind") == kind, name) for kind, (name, _) in COUNTERS.items())
    )
    labels = _label_columns({kind: names for kind, (_, names) in COUNTERS.items()})
    return samples.filter(col("kind").isin(*COUNTERS)).select(
        "sample_id", "ts", counter.alias("counter"), *labels
    )


def metric_counters(spark: SparkSession, location: str) -> DataFrame:
    """Count requests, database operations, scraped items and errors, grouped by their labels."""
    events = (
        get_counter_events(Warehouse(spark, location).read("metric_samples"))
        .drop("ts")
        .distinct()
    )
    return events.groupBy(*COUNTER_KEY).agg(count("*").alias("total"))


def duration_histograms(spark: SparkSession, location: str) -> DataFrame:
    """Compute cumulative histograms of request and database durations, one row per series and upper bound ``le``."""
    series_keys = ("kind", "label_1", "label_2")
    buckets = (
        struct(
            lit(bound).alias("le"),
            count_if(col("value") <= float(bound)).alias("bucket_count"),
        )
        for bound in BUCKET_BOUNDS
    )
    return (
        Warehouse(spark, location)
        .read("metric_samples")
        .filter(col("kind").isin(*HISTOGRAM_LABELS) & is_finite("value"))
        .select("sample_id", "kind", "value", *_label_columns(HISTOGRAM_LABELS))
        .distinct()
        .groupBy(*series_keys)
        .agg(
            array(*buckets).alias("buckets"),
            count("*").alias("sample_count"),
            F.sum("value").alias("sum_seconds"),
        )
        .select(*series_keys, inline("buckets"), "sample_count", "sum_seconds")
    )


def recent_metric_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return each metric's latest value, plus its mean, min and max over the window ending at the newest sample."""
    samples = Warehouse(spark, location).read("metric_samples")
    last_value = max_by("value", struct("ts", "sample_id"))
    current_values = (
        get_metric_readings(samples)
        .groupBy("name")
        .agg(last_value.alias("current_value"))
    )
    # Spark applies the rank filter in every task before the shuffle, which limits skew from high-volume metrics.
    recency_window = Window.partitionBy("name").orderBy(desc("ts"), desc("sample_id"))
    recent_stats = (
        get_metric_readings(samples)
        .filter(
            col("ts") > samples.agg(add_seconds(F.max("ts"), -RECENT_SECONDS)).scalar()
        )
        .distinct()
        .withColumn("age_rank", row_number().over(recency_window))
        .filter(col("age_rank") <= HISTORY_LENGTH)
        .groupBy("name")
        .agg(
            count("*").alias("recent_count"),
            avg("value").alias("recent_avg"),
            F.min("value").alias("recent_min"),
            F.max("value").alias("recent_max"),
        )
    )
    return current_values.join(recent_stats, "name", "left").fillna({"recent_count": 0})


def profile_bottlenecks(
    spark: SparkSession, location: str, threshold: float = BOTTLENECK_PERCENTAGE
) -> DataFrame:
    """Aggregate time per profiled section, flagging bottlenecks at ``threshold`` percent or more of total time."""
    sections = (
        Warehouse(spark, location)
        .read("metric_samples")
        .filter((col("kind") == "profile") & is_finite("value"))
        .select("sample_id", "name", "value")
        .distinct()
        .groupBy("name")
        .agg(
            count("*").alias("total_calls"),
            F.sum("value").alias("total_time"),
            avg("value").alias("average_time"),
            F.min("value").alias("min_time"),
            F.max("value").alias("max_time"),
        )
    )
    overall_time = sections.agg(
        when(F.sum("total_time") > 0, F.sum("total_time"))
    ).scalar()
    return (
        sections.withColumn(
            "total_percentage",
            coalesce(100 * col("total_time") / overall_time, lit(0.0)),
        )
        .withColumn("is_bottleneck", col("total_percentage") >= threshold)
        .orderBy(desc("total_percentage"), "name")
    )


def _label_columns(names_by_kind: dict[str, tuple[str, ...]]) -> list[Column]:
    """Build the columns ``label_1`` to ``label_n`` from the labels configured for each sample's kind."""
    return [
        coalesce(
            *(
                when(col("kind") == kind, col("labels")[names[index]])
                for kind, names in names_by_kind.items()
                if index < len(names)
            )
        ).alias(f"label_{index + 1}")
        for index in range(max(map(len, names_by_kind.values())))
    ]
