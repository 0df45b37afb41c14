"""Dashboard reports comparing sports, sets and players by current population."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from cardcensus.functions.values import share
from cardcensus.plans.reports import star
from cardcensus.sources.warehouse import Warehouse


def latest_card_populations(spark: SparkSession, location: str) -> DataFrame:
    """Return each card's current population by grade, denormalized for import into a reporting tool.

    Year and sport come from the card, even when they differ from those of its set.
    """
    warehouse = Warehouse(spark, location)
    set_names_df = star.sets(warehouse).select("set_id", "set_name")
    cards_df = (
        star.cards_in_sets(
            warehouse.read("cards"),
            set_names_df,
            "player",
            "card_number",
            "year_id",
            "category_id",
        )
        .join(star.years(warehouse).drop("category_id"), "year_id")
        .join(star.sports(warehouse), "category_id")
    )
    return (
        star.current_populations(warehouse)
        .join(cards_df, "card_uid")
        .join(star.grades(warehouse), "grade_id")
        .select(
            "card_uid",
            "grade_label",
            "player",
            "card_number",
            "set_name",
            "year",
            "sport",
            col("count").alias("population_count"),
            "total_graded",
            warehouse.read("snapshots")
            .agg(F.max("captured_at"))
            .scalar()
            .alias("captured_at"),
        )
    )


def sport_overview(
    spark: SparkSession, location: str, active_only: bool = False, by_name: bool = False
) -> DataFrame:
    """Return each sport's year, set and card counts and its share of all sets.

    Results are ordered by card count descending, or by sport if ``by_name`` is set. Each level is
    aggregated before it is joined to its parent, which avoids distinct counts.
    """
    warehouse = Warehouse(spark, location)
    set_totals_df = (
        warehouse.read("cards").groupBy("set_id").agg(count("*").alias("cards"))
    )
    year_totals_df = (
        star.sets(warehouse)
        .join(set_totals_df, "set_id", "left")
        .groupBy("year_id")
        .agg(count("*").alias("sets"), F.sum("cards").alias("cards"))
    )
    sport_totals_df = (
        warehouse.read("category_years")
        .withColumnRenamed("id", "year_id")
        .join(year_totals_df, "year_id", "left")
        .groupBy(col("category_id").alias("id"))
        .agg(
            F.sum("cards").alias("total_cards"),
            F.sum("sets").alias("total_sets"),
            count("*").alias("total_years"),
        )
    )
    categories_df = warehouse.read("categories")
    overview_df = (
        (categories_df.filter("is_active") if active_only else categories_df)
        .join(sport_totals_df, "id", "left")
        .select(
            col("name").alias("sport"),
            "is_active",
            "total_cards",
            "total_sets",
            "total_years",
        )
        .fillna(0)
    )
    total_set_count = overview_df.agg(F.sum("total_sets")).scalar()
    with_share_df = overview_df.withColumn(
        "set_share", share(col("total_sets"), total_set_count)
    )
    return (
        with_share_df.orderBy("sport")
        if by_name
        else with_share_df.orderBy(desc("total_cards"), "sport")
    )


def set_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return current population statistics per set, ordered by the mean count per card and grade."""
    return (
        star.current_cards(Warehouse(spark, location))
        .groupBy("set_name", "year", "sport")
        .agg(
            count("*").alias("card_count"),
            star.mean_count().alias("avg_population"),
            F.max("most").alias("max_population"),
            F.min("least").alias("min_population"),
        )
        .orderBy(desc("avg_population"), "set_name", "year", "sport")
    )


def player_analysis(spark: SparkSession, location: str) -> DataFrame:
    """Return current population statistics for each player with more than one card in a sport."""
    return (
        star.current_cards(Warehouse(spark, location), "player")
        .filter(col("player").isNotNull())
        .groupBy("player", "sport")
        .agg(
            count("*").alias("total_cards"),
            count_distinct("set_name").alias("unique_sets"),
            star.mean_count().alias("avg_population"),
            F.sum("total").alias("total_population"),
        )
        .filter(col("total_cards") > 1)
        .orderBy(desc("total_population"), "player", "sport")
    )


def dashboard_leaders(spark: SparkSession, location: str, top: int = 10) -> DataFrame:
    """Return each sport's top sets and players by current population, with their share of the sport's total."""
    chart_entries = inline(
        array(
            struct(lit("sets").alias("chart"), col("set_name").alias("name"), "year"),
            struct(
                lit("players").alias("chart"),
                col("player").alias("name"),
                lit(None).alias("year"),
            ),
        )
    )
    entry_totals_df = (
        star.current_cards(Warehouse(spark, location), "player")
        .select("sport", "total", chart_entries)
        .dropna(subset=["sport", "name"])
        .groupBy("chart", "sport", "name", "year")
        .agg(F.sum("total").alias("total_population"))
    )
    rank_window = Window.partitionBy("chart", "sport").orderBy(
        desc("total_population"), "name", "year"
    )
    leaders_df = entry_totals_df.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top)
    sport_totals_df = entry_totals_df.groupBy("chart", "sport").agg(
        F.sum("total_population").alias("whole")
    )
    return leaders_df.join(sport_totals_df, ["chart", "sport"]).select(
        "chart",
        "sport",
        "place",
        "name",
        "year",
        "total_population",
        share(col("total_population"), col("whole")).alias("share"),
    )


def set_heat_map(
    spark: SparkSession,
    location: str,
    decades: Sequence[int] = (1980, 1990, 2000, 2010),
) -> DataFrame:
    """Pivot each sport's mean current count over consecutive decades, with open-ended first and last bins."""
    upper_bounds = {f"before_{decades[0]}": decades[0]} | {
        f"y{decade}s": decade + 10 for decade in decades
    }
    last_label = f"from_{decades[-1] + 10}"
    decade_bin = coalesce(
        *(when(col("year") < bound, label) for label, bound in upper_bounds.items()),
        lit(last_label),
    )
    return (
        star.current_cards(Warehouse(spark, location))
        .withColumn("span", decade_bin)
        .groupBy("sport")
        .pivot("span", [*upper_bounds, last_label])
        .agg(star.mean_count())
    )
