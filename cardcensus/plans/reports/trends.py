"""Population trend reports.

Each window partition holds one card's months or snapshots, so its size is bounded by the length of the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    lag,
    month,
    regr_intercept,
    regr_slope,
    row_number,
    when,
    year,
)

from cardcensus.functions.times import utc_month
from cardcensus.plans.reports import star
from cardcensus.sources.warehouse import Warehouse


def monthly_population_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return tracked card counts and population by month and sport, summing across each month's snapshots."""
    return _monthly_totals(Warehouse(spark, location), "sport").orderBy(
        "month", "sport"
    )


def monthly_set_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return tracked card counts and population by month and set, for line charts of set performance."""
    return _monthly_totals(Warehouse(spark, location), "sport", "year", "set_name")


def card_monthly_change(spark: SparkSession, location: str) -> DataFrame:
    """Return the change in each card's mean count between consecutive observed months.

    A card's first month is excluded from the comparison, so its second month has no previous value.
    """
    window = Window.partitionBy("card_uid").orderBy("month")
    prev_population = when(col("nth") > 2, col("before"))
    return (
        star.monthly_means(Warehouse(spark, location))
        .withColumns(
            {
                "nth": row_number().over(window),
                "before": lag("avg_population").over(window),
            }
        )
        .filter(col("nth") > 1)
        .select(
            "card_uid",
            "month",
            "avg_population",
            prev_population.alias("prev_month_population"),
            (col("avg_population") - prev_population).alias("population_change"),
        )
    )


def snapshot_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return every count change per card and grade between the snapshots in which it appears."""
    window = Window.partitionBy("card_uid", "grade_id").orderBy("captured_at")
    return (
        star.population_history(Warehouse(spark, location))
        .select(
            "card_uid",
            "grade_id",
            "captured_at",
            lag("captured_at").over(window).alias("prev_captured_at"),
            col("count").alias("population_count"),
            lag("count").over(window).alias("prev_count"),
        )
        .withColumn(
            "change", col("population_count").cast("bigint") - col("prev_count")
        )
        .filter(col("change") != 0)
    )


def population_trend_forecast(
    spark: SparkSession, location: str, min_months: int = 3
) -> DataFrame:
    """Forecast each card's mean count for the next month by linear regression on its monthly means."""
    warehouse = Warehouse(spark, location)
    forecast_month = (
        warehouse.read("snapshots")
        .agg(add_months(utc_month(F.max("captured_at")), 1))
        .scalar()
    )

    def to_month_index(column: str) -> Column:
        return year(column) * 12 + month(column)

    # Offsets are relative to the forecast month, so the regression intercept is the forecast.
    offset = to_month_index("month") - to_month_index("forecast_month")
    return (
        star.monthly_means(warehouse)
        .withColumn("forecast_month", forecast_month)
        .groupBy("card_uid")
        .agg(
            count("*").cast("int").alias("months"),
            regr_slope("avg_population", offset).alias("slope"),
            F.max("forecast_month").alias("forecast_month"),
            regr_intercept("avg_population", offset).alias("forecast"),
        )
        .filter(col("months") >= min_months)
    )


def _monthly_totals(warehouse: Warehouse, *group_cols: str) -> DataFrame:
    cards = star.cards_in_sets(
        warehouse.read("cards"),
        star.sets_with_sport_of_year(warehouse).select("set_id", *group_cols),
    )
    return (
        star.aggregate_per_card(star.population_history(warehouse), "month")
        .join(cards, "card_uid")
        .groupBy("month", *group_cols)
        .agg(
            count("*").alias("cards_tracked"),
            star.mean_count().alias("avg_population"),
            F.sum("total").alias("total_population"),
        )
    )
