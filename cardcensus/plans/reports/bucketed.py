"""Bucket cards and populations on the same key so that reports can join them without a shuffle.

Bucketing shuffles each table once. New snapshots are then written to the same buckets, so reports need
no shuffle of populations to group by card, window over a card's history or join to cards.
"""

from pyspark.sql import DataFrame, SparkSession

from cardcensus.plans.reports.dashboards import set_performance
from cardcensus.session import map_concurrently
from cardcensus.sources.layouts import BucketedLayout
from cardcensus.sources.schemas import CORE_TABLES
from cardcensus.sources.warehouse import Warehouse

# Sort populations by snapshot within each bucket so that a single-snapshot report can skip the others.
_SORT_COLUMNS = {"cards": ("card_uid",), "populations": ("snapshot_id", "card_uid")}


def bucket_by_card(warehouse: Warehouse, buckets: int) -> None:
    """Rewrite cards and populations into ``buckets`` files each, unless they are already bucketed that way.

    Each bucket is processed by one task in a join, so choose enough to keep each at a few gigabytes.
    """

    def bucket_table(table_name: str) -> None:
        table = warehouse.table(table_name)
        if not (
            isinstance(table.layout, BucketedLayout) and table.layout.count == buckets
        ):
            table.compact(
                BucketedLayout("card_uid", buckets, _SORT_COLUMNS[table_name])
            )

    map_concurrently(warehouse.spark, bucket_table, _SORT_COLUMNS)


def bucketed_set_performance(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket cards and populations by card, then compare sets without shuffling either table for their join.

    Returns the same rows as ``set_performance``. Defaults to one bucket per cluster core.
    """
    warehouse = Warehouse.branch(spark, location, out)
    bucket_by_card(warehouse, buckets or spark.sparkContext.defaultParallelism)
    for name in CORE_TABLES:
        warehouse.table(name).create()
    return set_performance(spark, warehouse.location)
