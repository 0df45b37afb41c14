"""Generate the end-of-run JSON monitoring report."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cardcensus.functions.times import format_duration, seconds_between
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.monitoring import metrics
from cardcensus.session import create_literal_df
from cardcensus.sources.editions import OutputVersion
from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.formats import JSON
from cardcensus.sources.warehouse import Warehouse

REPORT_FILENAME = "monitoring_report.json"

# The measure columns of each report section that is keyed by name.
MEASURES = {
    "performance_metrics": ("current_value", "recent_avg", "recent_min", "recent_max"),
    "profiling_summary": (
        "total_calls",
        "total_time",
        "average_time",
        "min_time",
        "max_time",
        "total_percentage",
    ),
    "bottlenecks": ("total_percentage",),
}


def monitoring_report(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Write ``monitoring_report.json`` and return the measures read back from it, one per row.

    The file contains only aggregates, so its size scales with the number of series rather than samples.
    """
    warehouse = Warehouse.branch(spark, location, out)
    runtime = seconds_between(F.min("ts"), F.max("ts"))
    runtime_stats = warehouse.read("metric_samples").agg(
        runtime.alias("runtime_seconds"),
        format_duration(runtime).alias("runtime_formatted"),
        F.min("ts").alias("start_time"),
        F.max("ts").alias("end_time"),
    )
    profiles = metrics.profile_bottlenecks(spark, location)
    sections = {
        "performance_metrics": metrics.recent_metric_stats(spark, location),
        "counters": metrics.metric_counters(spark, location),
        "histograms": _group_buckets_by_series(
            metrics.duration_histograms(spark, location)
        ),
        "profiling_summary": profiles,
        "bottlenecks": profiles.filter("is_bottleneck").select(
            "name", "total_percentage"
        ),
    }

    output_version = OutputVersion(spark, warehouse.location)
    _to_json_lines(runtime_stats, sections).write.text(
        output_version.draft(REPORT_FILENAME)
    )
    (part_file,) = HadoopFolder(spark, output_version.draft(REPORT_FILENAME)).names(
        "part-*"
    )
    path = output_version.publish(REPORT_FILENAME, f"{REPORT_FILENAME}/{part_file}")

    schema = StructType().add("runtime_stats", runtime_stats.schema)
    for name in MEASURES:
        schema.add(name, ArrayType(sections[name].schema))
    return _unpivot_measures(
        spark.read.options(**JSON.read_options).json(path, schema, multiLine=True)
    )


def _to_json_lines(
    runtime_stats: DataFrame, sections: dict[str, DataFrame]
) -> DataFrame:
    """Serialize the report as the ordered lines of a single JSON document, one line per item.

    A single task streams the lines out, and no task holds them all in memory.
    """
    row_json = to_json(struct("*"), JSON.write_options)
    brackets = [(3 * i, f', "{name}": [') for i, name in enumerate(sections)]
    brackets += [(3 * i + 2, "]") for i in range(len(sections))] + [
        (3 * len(sections), "}")
    ]
    parts = [
        create_literal_df(
            runtime_stats.sparkSession, brackets, "part INT, text STRING"
        ),
        runtime_stats.select(
            lit(-1).alias("part"),
            concat(lit('{"runtime_stats": '), row_json).alias("text"),
        ),
    ]
    for i, items in enumerate(sections.values()):
        percentage = (
            col("total_percentage") if "total_percentage" in items.columns else lit(0.0)
        )
        parts.append(
            items.select(
                lit(3 * i + 1).alias("part"),
                row_json.alias("text"),
                percentage.alias("share"),
            )
        )
    order = "part", desc("share"), "text"
    comma = when(
        lag("part").over(Window.orderBy(*order)) == col("part"), ", "
    ).otherwise("")
    return (
        union_by_name(parts)
        .withColumn("line", concat(comma, "text"))
        .sortWithinPartitions(*order)
        .select("line")
    )


def _group_buckets_by_series(histograms: DataFrame) -> DataFrame:
    sorted_buckets = sort_array(
        collect_list(
            struct(col("le").cast("double").alias("bound"), "le", "bucket_count")
        )
    )
    buckets = transform(sorted_buckets, lambda bucket: bucket.dropFields("bound"))
    return histograms.groupBy(histograms.drop("le", "bucket_count").columns).agg(
        buckets.alias("buckets")
    )


def _unpivot_measures(report: DataFrame) -> DataFrame:
    def unpivot_section(
        section: str, df: DataFrame, measures: tuple[str, ...]
    ) -> DataFrame:
        values = df.select(
            lit(section).alias("section"),
            "name",
            *(col(m).cast("double") for m in measures),
        )
        return values.unpivot(["section", "name"], list(measures), "measure", "value")

    runtime = report.select(lit("all").alias("name"), "runtime_stats.runtime_seconds")
    section_dfs = (
        unpivot_section(section, report.select(inline(section)), names)
        for section, names in MEASURES.items()
    )
    return union_by_name(
        [unpivot_section("runtime_stats", runtime, ("runtime_seconds",)), *section_dfs]
    ).filter("value IS NOT NULL")
