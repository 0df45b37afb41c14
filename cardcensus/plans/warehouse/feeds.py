"""Load all crawler record feeds into the warehouse."""

from cardcensus.plans.warehouse import discovery, entities, loading, totals
from cardcensus.session import run_concurrently
from cardcensus.sources.warehouse import Warehouse


def load_feeds(warehouse: Warehouse) -> None:
    """Merge the upsert feed and any scraped grade rows into their tables, parent tables first."""
    feed = warehouse.read("upsert_feed")

    def load_hierarchy() -> None:
        loading.load(warehouse, feed, *loading.BULK_ENTITIES, entities.TOTALS_ROLLUPS)
        discovery.load_indexes(warehouse, feed)
        if (grade_rows_table := warehouse.table("grade_rows")).exists:
            discovery.load_grade_rows(warehouse, grade_rows_table.read())

    run_concurrently(
        warehouse.spark,
        load_hierarchy,
        lambda: totals.load_site_totals(warehouse, feed),
    )
