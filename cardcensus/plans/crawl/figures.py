"""Load headline metrics, images and grade cells from crawled listings into the warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    when,
)

from cardcensus.functions.conditions import YEAR_FORMAT
from cardcensus.operators import screening
from cardcensus.operators.merge import MergePolicy, merge_into
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.crawl.extract import (
    HEADLINE_METRICS,
    LISTING_KINDS,
    parse_listing_entry,
)
from cardcensus.plans.crawl.replay import findings
from cardcensus.plans.crawl.site import FETCH_ORDER, SITE, Site
from cardcensus.plans.crawl.traversal import Traversal
from cardcensus.plans.warehouse.discovery import merge_levels
from cardcensus.session import run_concurrently
from cardcensus.sources.schemas import CARD_PATH, ROLLUP_SCOPES, TABLES
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

OBSERVATIONS_TABLE = "crawl_figures"

_SET_PATH = CARD_PATH[:3]


def crawl_figures_load(
    spark: SparkSession, location: str, out: str | None = None, site: Site = SITE
) -> DataFrame:
    """Upsert and return the latest crawled metrics, images and grade cells for each sport, year and set.

    Headline metrics go to ``totals_rollups.metrics``, images to ``categories`` and grade cells to
    ``sets_per_year.metrics``. A listing without metrics or cells doesn't overwrite earlier values.
    The load is incremental: each crawl's observations are stored in ``crawl_figures``, so only crawls
    with new requests are replayed, and only their observations are merged.
    """
    warehouse = Warehouse.branch(spark, location, out)
    with findings(
        warehouse, OBSERVATIONS_TABLE, _aggregate_observations_by_crawl, site
    ) as observations:
        aggregated = observations.groupBy("scope", *_SET_PATH).agg(
            *_latest_observation_aggregates(), bool_or("is_new").alias("is_new")
        )
        latest = materialize(
            aggregated.selectExpr(
                "*", "image.image_url", "cells.grades", "image.requested_at AS seen_at"
            )
        )
        updates = latest.filter("is_new")
        if not (warehouse.table("totals_rollups").exists and updates.isEmpty()):
            run_concurrently(
                spark,
                lambda: _upsert_metrics(
                    warehouse, updates.filter(col("figures").isNotNull())
                ),
                lambda: _upsert_images(
                    warehouse, updates.filter(col("scope") == "sport")
                ),
                lambda: _upsert_grades(
                    warehouse, updates.filter(col("scope") == "set"), site
                ),
            )
    metric_columns = (f"figures.{name}" for name in HEADLINE_METRICS)
    grades = when(col("scope") == "set", coalesce("grades", array())).alias("grades")
    return latest.select(
        "scope", *_SET_PATH, *metric_columns, "image_url", grades, "seen_at"
    )


def _aggregate_observations_by_crawl(traversal: Traversal) -> DataFrame:
    def extract_observations(depth: int) -> DataFrame:
        page_columns = ["crawl_id", *FETCH_ORDER, *CARD_PATH[:depth]]
        entries = traversal.listings_read(depth).select(
            *page_columns, posexplode("entries").alias("pos", "entry")
        )
        items = entries.withColumn(
            "item",
            parse_listing_entry(LISTING_KINDS[depth], col("entry"), traversal.site),
        )
        valid_items = items.filter(col("item").isNotNull()).select(
            *page_columns, "pos", "item.*"
        )
        renamed = valid_items.withColumnsRenamed(
            {"name": "sport", "set_name": "set_title"}
        )
        return renamed.withColumn("scope", lit(ROLLUP_SCOPES[depth]))

    def make_sortable_struct(*columns: str) -> Column:
        return struct(*FETCH_ORDER, "pos", *columns)

    observations = screening.accepted(
        union_by_name(map(extract_observations, range(len(_SET_PATH)))), YEAR_FORMAT
    )
    value_columns = {
        "figures": when(
            coalesce(*HEADLINE_METRICS).isNotNull(),
            make_sortable_struct(*HEADLINE_METRICS),
        ),
        "image": make_sortable_struct("image_url"),
        "cells": when(size("grades") > 0, make_sortable_struct("grades")),
        "discovered_at": col("requested_at"),
    }
    return (
        observations.withColumns(value_columns)
        .groupBy("crawl_id", "scope", *_SET_PATH)
        .agg(*_latest_observation_aggregates())
    )


def _latest_observation_aggregates() -> list[Column]:
    """Return aggregates that reduce observations to one row with the same schema.

    Each struct starts with the fetch order and position on the page, so its maximum is the latest value.
    """
    latest_values = (F.max(name).alias(name) for name in ("figures", "image", "cells"))
    return [*latest_values, F.min("discovered_at").alias("discovered_at")]


def _upsert_metrics(warehouse: Warehouse, observations: DataFrame) -> None:
    records = observations.select("scope", *_SET_PATH, "figures.*").withColumns(
        {
            "card_name": lit(None).cast("string"),
            "metrics": to_json(
                struct(*HEADLINE_METRICS), {"ignoreNullFields": "false"}
            ),
            "computed_at": col("requested_at"),
        }
    )
    order = ("computed_at",)
    policy = MergePolicy(
        TABLES["totals_rollups"].key,
        order,
        overwrite=("metrics", *order),
        stored_order=order,
    )
    merge_into(warehouse.table("totals_rollups"), records, policy)


def _upsert_images(warehouse: Warehouse, sports: DataFrame) -> None:
    records = sports.selectExpr("sport AS name", "image_url", "seen_at AS updated_at")
    policy = MergePolicy(
        ("name",), ("updated_at",), overwrite=("image_url",), latest=("updated_at",)
    )
    merge_into(warehouse.table("categories"), records, policy)


def _upsert_grades(warehouse: Warehouse, sets: DataFrame, site: Site) -> None:
    records = sets.withColumns(
        {
            "metrics": when(col("grades").isNotNull(), to_json(struct("grades"))),
            "year_url": site.url_of(*_SET_PATH[:-1]),
            "set_urls": array(site.url_of(*_SET_PATH)),
        }
    )
    policy = MergePolicy(
        _SET_PATH,
        ("seen_at",),
        patch=("metrics",),
        insert_only=("year_url", "set_urls"),
        earliest=("discovered_at",),
    )
    merge_levels(warehouse, {"sets_per_year": (records, policy)})
