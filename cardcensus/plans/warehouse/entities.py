"""Entity definitions for the upsert feed: target tables, validation rules and merge policies."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cardcensus.functions.conditions import YEAR_FORMAT, Rules, required
from cardcensus.operators import screening
from cardcensus.operators.merge import MergePolicy
from cardcensus.sources.schemas import METRIC_ORDER_COLUMNS, TABLES, TIMESTAMP_COLUMNS


@dataclass(frozen=True)
class Entity:
    """Load configuration for one value of the feed's ``entity`` column.

    Attributes:
        needs: Record validation rules, applied in addition to the table's rules.
        merge: Keyword arguments for ``MergePolicy``; the merge key is the table's key.
        columns: SQL expressions for table columns that don't map directly to a record field of the same name.
    """

    name: str
    table: str
    needs: Rules
    merge: dict
    columns: dict[str, str] = field(default_factory=dict)

    @property
    def rules(self) -> Rules:
        return self.needs | TABLES[self.table].rules

    @property
    def policy(self) -> MergePolicy:
        return MergePolicy(TABLES[self.table].key, **self.merge)

    def records(self, feed: DataFrame) -> DataFrame:
        return feed.filter(col("entity") == self.name)

    def accepted(self, feed: DataFrame) -> DataFrame:
        """Return the records that pass validation, with timestamp and derived columns added."""
        columns = {name: expr(expression) for name, expression in self.columns.items()}
        return with_timestamps(
            screening.accepted(self.records(feed), self.rules)
        ).withColumns(columns)


def with_timestamps(records: DataFrame) -> DataFrame:
    """Set the timestamp columns to ``scraped_at`` so that loads are deterministic."""
    return records.withColumns(dict.fromkeys(TIMESTAMP_COLUMNS, col("scraped_at")))


CARD_PARENTS = ("category_id", "year_id", "set_id")
CARD_DETAILS = (
    "card_number",
    "player",
    "detail_url",
    "image_url",
    "subset_name",
    "variation",
    "cert_number",
)

CATEGORIES = Entity(
    "categories",
    "categories",
    required("name"),
    {"overwrite": ("image_url", "updated_at")},
)

YEARS = Entity(
    "years",
    "category_years",
    required("category_id", "year") | YEAR_FORMAT,
    {"overwrite": ("updated_at",)},
    columns={"year": "try_cast(year AS INT)"},
)

SETS = Entity(
    "sets",
    "card_sets",
    required("category_id", "year_id", "set_name"),
    {
        "overwrite": ("num_sets", "total_items", "updated_at"),
        "insert_only": ("category_id",),
    },
)

# For partial records: a null metric doesn't overwrite the existing value.
PATCHED_SETS = replace(
    SETS,
    merge={
        "patch": ("num_sets", "total_items"),
        "overwrite": ("updated_at",),
        "insert_only": ("category_id",),
    },
)

CARDS = Entity(
    "cards",
    "cards",
    required("card_uid", *CARD_PARENTS),
    {"overwrite": (*CARD_PARENTS, *CARD_DETAILS, "updated_at")},
)

POPULATION_REPORTS = Entity(
    "population_reports",
    "population_reports",
    required("card_uid", "grade_label", "snapshot_date", "population_count"),
    {
        "overwrite": ("population_count", "total_graded", "updated_at", "record_id"),
        "earliest": ("created_at",),
        "stored_order": ("updated_at", "record_id"),
    },
)

YEARS_INDEX = Entity(
    "years_index",
    "years_index",
    required("sport", "year", "page_url"),
    {"overwrite": ("year_url",), "insert_only": ("discovered_at",)},
    columns={"year_url": "page_url"},
)

SETS_PER_YEAR = Entity(
    "sets_per_year",
    "sets_per_year",
    required("sport", "year", "set_title", "page_url", "urls"),
    {
        "overwrite": ("year_url", "set_urls", "metrics"),
        "insert_only": ("discovered_at",),
    },
    columns={"year_url": "page_url", "set_urls": "urls"},
)

CARDS_PER_SET = Entity(
    "cards_per_set",
    "cards_per_set",
    required("sport", "year", "set_title", "card_name", "page_url", "urls"),
    {
        "overwrite": ("set_url", "card_urls", "metrics"),
        "insert_only": ("discovered_at",),
    },
    columns={"set_url": "page_url", "card_urls": "urls"},
)

TOTALS_ROLLUPS = Entity(
    "totals_rollups",
    "totals_rollups",
    required("scope", "sport"),
    {"overwrite": ("metrics", "computed_at")},
    columns={"metrics": "coalesce(metrics, '{}')"},
)


def _build_totals_entity(name: str, parent_key: str, count_column: str) -> Entity:
    merge = {
        "patch": (count_column, "total_items", "total_graded"),
        "latest": ("last_updated", *METRIC_ORDER_COLUMNS),
    }
    return Entity(name, name, required(parent_key), merge)


TOTALS = (
    _build_totals_entity("category_totals", "category_id", "num_sets"),
    _build_totals_entity("year_totals", "year_id", "num_sets"),
    _build_totals_entity("set_totals", "set_id", "num_cards"),
)
