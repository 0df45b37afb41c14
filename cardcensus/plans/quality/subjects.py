"""Input datasets for the data quality checks."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Reads a table by name, raising MissingTable if it doesn't exist.
TableReader = Callable[[str], DataFrame]

# These entities are validated in the raw feed, because the load already drops invalid records.
FEED_ENTITIES = (
    "category_totals",
    "year_totals",
    "set_totals",
    "totals_rollups",
    "years_index",
    "sets_per_year",
    "cards_per_set",
)


def read_subject(read_table: TableReader, *names: str) -> DataFrame:
    """Read a table, or the feed records for one or more entities."""
    if names[0] in FEED_ENTITIES:
        return read_table("upsert_feed").filter(col("entity").isin(*names))
    return read_table(names[0])


def get_dedup_key(name: str) -> list[str]:
    """Return the key used to deduplicate redelivered rows, or an empty list for tables without redeliveries."""
    return (
        ["record_id"]
        if name in FEED_ENTITIES
        else ["id"] if name == "audit_logs" else []
    )
