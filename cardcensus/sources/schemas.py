"""Table definitions: schemas, natural keys, foreign keys and validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import date_format, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cardcensus.functions.conditions import (
    GRADE_FORMAT,
    YEAR_FORMAT,
    Rules,
    non_negative_rules,
    allowed_values_rule,
)
from cardcensus.functions.times import MICROS_PER_DAY, utc_date
from cardcensus.sources.layouts import ClusteredLayout, Layout

# Allowed values.
AUDIT_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
TERMINAL_STATUSES = ("SUCCESS", "FAILURE", "PARTIAL")
AUDIT_STATUSES = ("STARTED", *TERMINAL_STATUSES)
ROLLUP_SCOPES = ("sport", "year", "set", "card")

# Natural key columns of the site's hierarchy, from sport down to a single graded copy.
CARD_PATH = ("sport", "year", "set_title", "card_name")
COPY_KEY = (*CARD_PATH, "cert_number")

# Graded copy fields that a record may omit, followed by the full set it can supply.
OPTIONAL_COPY_FIELDS = (
    "rank",
    "grade",
    "report_url",
    "rank_by_grade",
    "chronology",
    "chron_by_grade",
    "completed_date_raw",
    "completed_date_iso",
)
COPY_FIELDS = ("card_url", *OPTIONAL_COPY_FIELDS)

# Column defaults: a constant for flags, and the time of the change for timestamps.
FLAG_DEFAULTS = {"is_active": True, "is_complete": False}
FIRST_SEEN_COLUMNS = ("created_at", "discovered_at")
TIMESTAMP_COLUMNS = (*FIRST_SEEN_COLUMNS, "updated_at", "computed_at", "last_updated")


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions rows by the UTC calendar period of a timestamp column."""

    name: str
    source: str
    pattern: str

    def of(self, timestamp: Column | None = None) -> Column:
        """Return the partition value for ``timestamp``, which defaults to the source column."""
        return date_format(
            utc_date(self.source if timestamp is None else timestamp), self.pattern
        )


@dataclass(frozen=True)
class HashPartitioning:
    """Partitions rows into ``count`` buckets by key hash, for tables without a time dimension."""

    keys: Sequence[str]
    count: int = 16
    name: str = "key_bucket"

    def of(self) -> Column:
        return pmod(xxhash64(*self.keys), lit(self.count)).cast("string")


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to the ``key`` column of ``table``."""

    column: str
    table: str
    key: str = "id"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Tables with a unique ``row_key`` are updated through revisions instead of rewrites."""

    columns: str
    key: tuple[str, ...]
    parents: tuple[ForeignKey, ...] = ()
    rules: Rules = field(default_factory=dict)
    partitioning: TimePartitioning | HashPartitioning | None = None
    row_key: tuple[str, ...] = ()
    layout: Layout | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


REPORT_MONTH_PARTITIONING = TimePartitioning(
    "snapshot_month", "snapshot_date", "yyyy_MM"
)

_CATEGORY_FK = ForeignKey("category_id", "categories")
_YEAR_FK = ForeignKey("year_id", "category_years")
_SET_FK = ForeignKey("set_id", "card_sets")

_RECORD_ORDER_TYPE = "STRUCT<scraped_at: TIMESTAMP, record_id: BIGINT>"

# For each metric in a totals table, the column identifying the record that last set it.
METRIC_ORDER_COLUMNS = ("children_order", "items_order", "graded_order")
_METRIC_ORDER_DDL = ", ".join(
    f"{name} {_RECORD_ORDER_TYPE}" for name in METRIC_ORDER_COLUMNS
)

# For each field of a graded copy, the record or request that last set it.
_FIELD_ORDER_DDL = ", ".join(f"{name}: {_RECORD_ORDER_TYPE}" for name in COPY_FIELDS)

_CARD_PAGE_SQL = "substring_index(card_url, '?', 1)"
_CERT_DIGITS_SQL = "regexp_replace(cert_number, '[^0-9]', '')"

# Graded copies are queried by certificate, card page and time. A card's copies span only a few discovery dates.
_COPY_LAYOUT = ClusteredLayout(
    order=(
        f"unix_micros(discovered_at) div {MICROS_PER_DAY}",
        _CARD_PAGE_SQL,
        "cert_number",
    ),
    filtered=("cert_number", "_cert_digits", "_card_page"),
    derived={
        "_cert_digits": _CERT_DIGITS_SQL,
        "_card_page": _CARD_PAGE_SQL,
        # Spark's default timestamp encoding (INT96) has no Parquet statistics.
        "_discovered_micros": "unix_micros(discovered_at)",
    },
)

# Opt-in layout for cards, which are queried by player and certificate, and merged on card_uid.
CARD_SEARCH_LAYOUT = ClusteredLayout(
    order=("lower(player)", "card_uid"),
    filtered=("card_uid", "_cert_digits"),
    derived={"_player": "lower(player)", "_cert_digits": _CERT_DIGITS_SQL},
)

# In discovery tables, the latest request whose page contained the row. Null if no crawl has seen it.
_LAST_FETCH_DDL = "requested_at TIMESTAMP, fetch_id BIGINT"


def _build_totals_spec(
    parent: ForeignKey, child_count_column: str, row_key: tuple[str, ...] = ()
) -> TableSpec:
    return TableSpec(
        f"""id BIGINT NOT NULL, {parent.column} BIGINT NOT NULL, {child_count_column} BIGINT, total_items BIGINT,
        total_graded BIGINT, last_updated TIMESTAMP NOT NULL, {_METRIC_ORDER_DDL}""",
        key=(parent.column,),
        parents=(parent,),
        rules=non_negative_rules(child_count_column, "total_items", "total_graded"),
        row_key=row_key,
    )


# Listed in dependency order: parent tables precede their children.
WAREHOUSE_TABLES = {
    "categories": TableSpec(
        """id BIGINT NOT NULL, name STRING NOT NULL, description STRING, is_active BOOLEAN NOT NULL,
        updated_at TIMESTAMP NOT NULL, image_url STRING""",
        key=("name",),
    ),
    "category_years": TableSpec(
        """id BIGINT NOT NULL, category_id BIGINT NOT NULL, year INT NOT NULL, is_active BOOLEAN NOT NULL,
        updated_at TIMESTAMP NOT NULL""",
        key=("category_id", "year"),
        parents=(_CATEGORY_FK,),
        rules={"year_range": "try_cast(year AS INT) BETWEEN 1800 AND 2100"},
    ),
    "card_sets": TableSpec(
        """id BIGINT NOT NULL, category_id BIGINT NOT NULL, year_id BIGINT NOT NULL, set_name STRING NOT NULL,
        set_description STRING, num_sets INT, total_items INT, is_active BOOLEAN NOT NULL,
        updated_at TIMESTAMP NOT NULL""",
        key=("year_id", "set_name"),
        parents=(_CATEGORY_FK, _YEAR_FK),
        rules=non_negative_rules("num_sets", "total_items"),
        row_key=("id",),
    ),
    "cards": TableSpec(
        """id BIGINT NOT NULL, card_uid STRING NOT NULL, category_id BIGINT NOT NULL, year_id BIGINT NOT NULL,
        set_id BIGINT NOT NULL, card_number STRING, player STRING, detail_url STRING, image_url STRING,
        subset_name STRING, variation STRING, cert_number STRING, is_active BOOLEAN NOT NULL,
        updated_at TIMESTAMP NOT NULL""",
        key=("card_uid",),
        parents=(_CATEGORY_FK, _YEAR_FK, _SET_FK),
        row_key=("id",),
    ),
    "grades": TableSpec(
        "id BIGINT NOT NULL, grade_label STRING NOT NULL, grade_value DECIMAL(3,1), is_active BOOLEAN NOT NULL",
        key=("grade_label",),
    ),
    "snapshots": TableSpec(
        "id BIGINT NOT NULL, captured_at TIMESTAMP NOT NULL, source STRING, is_complete BOOLEAN NOT NULL",
        key=("captured_at",),
    ),
    "populations": TableSpec(
        """snapshot_id BIGINT NOT NULL, card_uid STRING NOT NULL, grade_id BIGINT NOT NULL, count INT NOT NULL,
        total_graded INT""",
        key=("snapshot_id", "card_uid", "grade_id"),
        parents=(
            ForeignKey("card_uid", "cards", "card_uid"),
            ForeignKey("grade_id", "grades"),
            ForeignKey("snapshot_id", "snapshots"),
        ),
        rules=non_negative_rules("count")
        | {"total_below_count": "total_graded >= count"},
    ),
    "audit_logs": TableSpec(
        """id BIGINT NOT NULL, level STRING NOT NULL, component STRING, operation STRING, status STRING,
        error_code STRING, error_message STRING, context STRING, message STRING NOT NULL, stack_trace STRING,
        user_agent STRING, ip_address STRING, execution_time_ms INT, created_at TIMESTAMP NOT NULL,
        run_id STRING""",
        key=("id",),
        rules=allowed_values_rule("level", AUDIT_LEVELS)
        | allowed_values_rule("status", AUDIT_STATUSES)
        | non_negative_rules("execution_time_ms"),
    ),
    "category_totals": _build_totals_spec(_CATEGORY_FK, "num_sets"),
    "year_totals": _build_totals_spec(_YEAR_FK, "num_sets"),
    "set_totals": _build_totals_spec(_SET_FK, "num_cards", row_key=("id",)),
    "population_reports": TableSpec(
        """id BIGINT NOT NULL, card_uid STRING NOT NULL, grade_label STRING NOT NULL,
        snapshot_date TIMESTAMP NOT NULL, population_count INT NOT NULL, total_graded INT,
        created_at TIMESTAMP NOT NULL, updated_at TIMESTAMP NOT NULL, record_id BIGINT""",
        key=("card_uid", "grade_label", "snapshot_date"),
        rules=non_negative_rules("population_count")
        | {"total_below_count": "total_graded >= population_count"},
        partitioning=REPORT_MONTH_PARTITIONING,
        row_key=("id",),
    ),
    "years_index": TableSpec(
        f"""id BIGINT NOT NULL, category_id BIGINT, sport STRING NOT NULL, year STRING NOT NULL,
        year_url STRING NOT NULL, is_active BOOLEAN NOT NULL, discovered_at TIMESTAMP NOT NULL, {_LAST_FETCH_DDL}""",
        key=CARD_PATH[:2],
        rules=YEAR_FORMAT,
    ),
    "sets_per_year": TableSpec(
        f"""id BIGINT NOT NULL, year_index_id BIGINT, sport STRING NOT NULL, year STRING NOT NULL,
        year_url STRING NOT NULL, set_title STRING NOT NULL, set_urls ARRAY<STRING> NOT NULL, metrics STRING,
        is_active BOOLEAN NOT NULL, discovered_at TIMESTAMP NOT NULL, {_LAST_FETCH_DDL}""",
        key=CARD_PATH[:3],
        parents=(ForeignKey("year_index_id", "years_index"),),
        rules=YEAR_FORMAT,
        row_key=("id",),
    ),
    "cards_per_set": TableSpec(
        f"""id BIGINT NOT NULL, set_per_year_id BIGINT, sport STRING NOT NULL, year STRING NOT NULL,
        set_title STRING NOT NULL, set_url STRING NOT NULL, card_name STRING NOT NULL,
        card_urls ARRAY<STRING> NOT NULL, metrics STRING, is_active BOOLEAN NOT NULL,
        discovered_at TIMESTAMP NOT NULL, {_LAST_FETCH_DDL}""",
        key=CARD_PATH,
        parents=(ForeignKey("set_per_year_id", "sets_per_year"),),
        rules=YEAR_FORMAT,
        row_key=("id",),
    ),
    "card_grade_rows": TableSpec(
        f"""id BIGINT NOT NULL, card_per_set_id BIGINT, sport STRING NOT NULL, year STRING NOT NULL,
        set_title STRING NOT NULL, card_name STRING NOT NULL, card_url STRING NOT NULL, rank STRING,
        grade STRING, report_url STRING, rank_by_grade STRING, chronology STRING, chron_by_grade STRING,
        completed_date_raw STRING, completed_date_iso TIMESTAMP, cert_number STRING NOT NULL,
        is_active BOOLEAN NOT NULL, discovered_at TIMESTAMP NOT NULL, {_LAST_FETCH_DDL},
        supplied_by STRUCT<{_FIELD_ORDER_DDL}>""",
        key=COPY_KEY,
        parents=(ForeignKey("card_per_set_id", "cards_per_set"),),
        rules={"cert_missing": "coalesce(cert_number, '') <> ''"}
        | YEAR_FORMAT
        | GRADE_FORMAT,
        row_key=("id",),
        layout=_COPY_LAYOUT,
    ),
    "totals_rollups": TableSpec(
        """id BIGINT NOT NULL, scope STRING NOT NULL, sport STRING NOT NULL, year STRING, set_title STRING,
        card_name STRING, metrics STRING NOT NULL, computed_at TIMESTAMP NOT NULL""",
        key=("scope", *CARD_PATH),
        rules=allowed_values_rule("scope", ROLLUP_SCOPES) | YEAR_FORMAT,
        row_key=("id",),
    ),
}

# Input feeds from the crawlers. Delivery is at-least-once: rows with the same key are exact duplicates.
FEEDS = {
    "grade_rows": TableSpec(
        """record_id BIGINT NOT NULL, scraped_at TIMESTAMP NOT NULL, sport STRING NOT NULL,
        year STRING NOT NULL, set_title STRING NOT NULL, card_name STRING NOT NULL, card_url STRING NOT NULL,
        cert_number STRING, rank STRING, grade STRING, report_url STRING, rank_by_grade STRING,
        chronology STRING, chron_by_grade STRING, completed_date_raw STRING, completed_date_iso TIMESTAMP,
        omitted ARRAY<STRING>""",
        key=("record_id",),
    ),
    "upsert_feed": TableSpec(
        """record_id BIGINT NOT NULL, scraped_at TIMESTAMP NOT NULL, entity STRING NOT NULL, name STRING,
        category_id BIGINT, year_id BIGINT, set_id BIGINT, set_name STRING, card_uid STRING,
        card_number STRING, player STRING, detail_url STRING, image_url STRING, subset_name STRING,
        variation STRING, cert_number STRING, num_sets INT, num_cards INT, total_items INT, total_graded INT,
        grade_label STRING, snapshot_date TIMESTAMP, population_count INT, scope STRING, sport STRING,
        year STRING, set_title STRING, card_name STRING, page_url STRING, urls ARRAY<STRING>, metrics STRING""",
        key=("record_id",),
    ),
    "page_fetches": TableSpec(
        """fetch_id BIGINT NOT NULL, crawl_id BIGINT NOT NULL, page_kind STRING NOT NULL, url STRING NOT NULL,
        requested_at TIMESTAMP NOT NULL, status_code INT, html STRING""",
        key=("fetch_id",),
    ),
    "metric_samples": TableSpec(
        """sample_id BIGINT NOT NULL, ts TIMESTAMP NOT NULL, kind STRING NOT NULL, name STRING NOT NULL,
        value DOUBLE, labels STRUCT<method: STRING, status_code: STRING, endpoint: STRING,
        operation_type: STRING, table_name: STRING, item_type: STRING, status: STRING, error_type: STRING,
        component: STRING>""",
        key=("sample_id",),
    ),
}

TABLES = WAREHOUSE_TABLES | FEEDS

# The card hierarchy and population fact tables used by reports.
CORE_TABLES = (
    "categories",
    "category_years",
    "card_sets",
    "cards",
    "grades",
    "snapshots",
    "populations",
)
