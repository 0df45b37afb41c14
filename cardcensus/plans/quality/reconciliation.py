"""Reconciliation of published populations against scraped copies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, when

from cardcensus.functions.urls import strip_query
from cardcensus.functions.values import has_text
from cardcensus.operators.skew import lookup_join
from cardcensus.plans.reports import star
from cardcensus.sources.warehouse import Warehouse


def population_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare each card's current population with the number of distinct certificates scraped from its page.

    Missing copies suggest an incomplete crawl; extra copies suggest a stale snapshot.
    """
    warehouse = Warehouse(spark, location)
    published_df = star.aggregate_per_card(star.current_populations(warehouse)).select(
        "card_uid", col("total").alias("published")
    )
    scraped_df = (
        warehouse.read("grade_rows")
        .select(strip_query("card_url").alias("detail_url"), "cert_number")
        .filter(has_text("cert_number") & has_text("detail_url"))
        .groupBy("detail_url")
        .agg(count_distinct("cert_number").alias("scraped"))
    )
    gap = col("published") - col("scraped")
    status = (
        when(gap == 0, "match")
        .when(gap > 0, "copies_missing")
        .when(gap < 0, "copies_extra")
    )
    return (
        lookup_join(
            warehouse.read("cards").select("card_uid", "detail_url"),
            scraped_df,
            ["detail_url"],
        )
        .fillna({"scraped": 0})
        .join(published_df, "card_uid", "left")
        .select(
            "card_uid",
            "published",
            "scraped",
            gap.alias("gap"),
            status.otherwise("unpublished").alias("verdict"),
        )
    )
