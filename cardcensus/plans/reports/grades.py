"""Reports on population distribution by grade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from cardcensus.plans.reports import star
from cardcensus.sources.warehouse import Warehouse

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000


def population_by_grade(spark: SparkSession, location: str) -> DataFrame:
    """Return the current population of each grade, largest first."""
    warehouse = Warehouse(spark, location)
    # A card has one row per snapshot and grade, so the row count equals the distinct card count.
    totals_df = (
        star.current_populations(warehouse)
        .groupBy("grade_id")
        .agg(
            F.sum("count").alias("total_population"),
            count("*").alias("unique_cards"),
            avg("count").alias("avg_population_per_card"),
        )
    )
    return (
        star.grades(warehouse)
        .join(totals_df, "grade_id")
        .drop("grade_id")
        .orderBy(
            desc("total_population"), desc_nulls_last("grade_value"), "grade_label"
        )
    )


def grade_statistics(spark: SparkSession, location: str) -> DataFrame:
    """Compute the size, mean, sample standard deviation, exact median and range of current counts per grade.

    All statistics are derived from a frequency table, so no task has to hold all rows of a grade.
    """
    warehouse = Warehouse(spark, location)
    value = col("count").cast("double")
    frequency = col("rows")
    grade_window = Window.partitionBy("grade_id")
    frequencies_df = (
        star.current_populations(warehouse)
        .groupBy("grade_id", "count")
        .agg(count("*").alias("rows"))
        .withColumns(
            {
                "size": F.sum(frequency).over(grade_window),
                "mean": F.sum(value * frequency).over(grade_window)
                / F.sum(frequency).over(grade_window),
                "last_rank": F.sum(frequency).over(grade_window.orderBy("count")),
            }
        )
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(when(col("last_rank") >= rank, value))

    variance = try_divide(
        F.sum(frequency * (value - col("mean")) ** 2), F.sum(frequency) - 1
    )
    stats_df = frequencies_df.groupBy("grade_id").agg(
        F.sum(frequency).alias("sample_size"),
        F.max("mean").alias("mean_population"),
        sqrt(variance).alias("std_dev_population"),
        (
            (
                get_value_at_rank(col("size") / 2)
                + get_value_at_rank((col("size") + 1) / 2)
            )
            / 2
        ).alias("median_population"),
        F.min("count").alias("min_population"),
        F.max("count").alias("max_population"),
    )
    return _with_grade_labels(warehouse, stats_df).orderBy(
        desc("mean_population"), "grade_label"
    )


def grade_histogram(spark: SparkSession, location: str) -> DataFrame:
    """Count cards per grade in current population bins of 1, 2-3, 4-7 and so on, highest grade first.

    Bins double in width because populations have a long tail. Counts below 1 share a bin with an
    upper bound of 0 and a null lower bound.
    """
    warehouse = Warehouse(spark, location)
    bin_start = expr(
        "CASE WHEN count > 0 THEN shiftleft(1L, length(bin(count)) - 1) END"
    )
    bins_df = (
        star.current_populations(warehouse)
        .groupBy("grade_id", bin_start.alias("bin_start"))
        .agg(count("*").alias("cards"))
    )
    bin_end = coalesce(col("bin_start") * 2 - 1, lit(0))
    return (
        bins_df.join(star.grades(warehouse), "grade_id")
        .select(
            "grade_label", "grade_value", "bin_start", bin_end.alias("bin_end"), "cards"
        )
        .orderBy(desc_nulls_last("grade_value"), "grade_label", "bin_end")
    )


def common_grades_for_sport(
    spark: SparkSession, location: str, sport: str = "Hockey"
) -> DataFrame:
    """Return one sport's population per grade, summed over all snapshots, largest first."""
    warehouse = Warehouse(spark, location)
    selected_sets_df = star.sets_with_sport_of_year(warehouse).filter(
        col("sport") == sport
    )
    cards_df = star.cards_in_sets(
        warehouse.read("cards"), selected_sets_df.select("set_id")
    )
    totals_df = (
        star.aggregate_per_card(warehouse.read("populations"), "grade_id")
        .join(cards_df, "card_uid")
        .groupBy("grade_id")
        .agg(F.sum("total").alias("total_population"))
    )
    return _with_grade_labels(warehouse, totals_df).orderBy(
        desc("total_population"), "grade_label"
    )


def compare_sets(
    spark: SparkSession,
    location: str,
    sport: str = "Baseball",
    year: int = 1987,
    set_names: Sequence[str] = ("Brelmoor", "Kestrova"),
) -> DataFrame:
    """Compare the current grade distributions of the given sets within one sport and year."""
    warehouse = Warehouse(spark, location)
    selected_sets_df = star.sets_with_sport_of_year(warehouse).filter(
        (col("sport") == sport)
        & (col("year") == year)
        & col("set_name").isin(*set_names)
    )
    return (
        star.current_populations(warehouse)
        .join(star.cards_in_sets(warehouse.read("cards"), selected_sets_df), "card_uid")
        .join(star.grades(warehouse), "grade_id")
        .groupBy("set_name", "grade_label")
        .agg(
            count("*").alias("card_count"),
            avg("count").alias("avg_population"),
            F.sum("count").alias("total_population"),
        )
        .orderBy("set_name", "grade_label")
    )


def approx_population_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the counts per grade and month in one pass."""
    warehouse = Warehouse(spark, location)
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("count", list(quantiles.values()), QUANTILE_ACCURACY)
    summary_df = (
        star.population_history(warehouse)
        .groupBy("grade_id", "month")
        .agg(
            count("*").alias("sample_size"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
    return _with_grade_labels(warehouse, summary_df)


def _with_grade_labels(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Replace ``grade_id`` with ``grade_label``, dropping rows with unknown grades."""
    return star.grades(warehouse).join(df, "grade_id").drop("grade_id", "grade_value")
