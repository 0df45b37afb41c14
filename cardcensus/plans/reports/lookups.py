"""Graded copy and card lookups that avoid full table scans.

The tables store normalized search columns: certificate digits, lowercase player name, card page and discovery
time. Each lookup is therefore a simple predicate that is pushed down to Parquet, where Bloom filters skip row
groups and min/max statistics skip pages. Revisions use the same layout, so later loads are searchable
immediately. Copies always use this layout; cards use it after ``cluster_cards``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, unix_micros

from cardcensus.functions.times import utc_datetime
from cardcensus.functions.values import extract_digits, has_text
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import build_pushdown_filter, prefilter_by_keys
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.warehouse.discovery import load_grade_rows
from cardcensus.sources.layouts import ClusteredLayout
from cardcensus.sources.schemas import CARD_SEARCH_LAYOUT, COPY_KEY
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse


def cluster_cards(warehouse: Warehouse) -> None:
    """Switch the cards table to the clustered search layout, unless it is already clustered.

    Small merges also benefit from data skipping. Cards lose any bucketing; populations keep theirs.
    """
    table = warehouse.table("cards")
    if not isinstance(table.layout, ClusteredLayout):
        table.compact(CARD_SEARCH_LAYOUT)


def find_cards_by_player(warehouse: Warehouse, player: str) -> DataFrame:
    """Return a player's active and inactive cards, matching the name case-insensitively."""
    return _drop_internal_columns(
        _read_cards(warehouse).filter(col("_player") == lower(lit(player)))
    )


def find_cards_by_certificates(
    warehouse: Warehouse, certificates: Sequence[str]
) -> DataFrame:
    """Return cards matching any given certificate on its ASCII digits; leading zeros are significant."""
    return _drop_internal_columns(
        _read_cards(warehouse).filter(_has_certificate(certificates))
    )


def find_copies_by_certificates(
    warehouse: Warehouse, certificates: Sequence[str]
) -> DataFrame:
    """Return copies matching any given certificate on its ASCII digits; leading zeros are significant."""
    return _drop_internal_columns(
        _read_copies(warehouse).filter(_has_certificate(certificates))
    )


def find_copies_by_player(warehouse: Warehouse, player: str) -> DataFrame:
    """Return the copies listed on the pages of a player's active and inactive cards, ignoring name case."""
    cards = find_cards_by_player(warehouse, player).filter(has_text("detail_url"))
    pages = materialize(cards.select(col("detail_url").alias("_card_page")).distinct())
    join_keys = ["_card_page"]
    candidates = prefilter_by_keys(
        _read_copies(warehouse).filter(build_pushdown_filter("_card_page", pages)),
        pages,
        join_keys,
    )
    return _drop_internal_columns(
        lookup_join(candidates, pages, join_keys, "left_semi")
    )


def find_copies_discovered_between(
    warehouse: Warehouse, start: datetime, end: datetime
) -> DataFrame:
    """Return the copies discovered between ``start`` (inclusive) and ``end`` (exclusive)."""
    start_micros, end_micros = (
        unix_micros(lit(timestamp)) for timestamp in (start, end)
    )
    discovered = col("_discovered_micros")
    return _drop_internal_columns(
        _read_copies(warehouse).filter(
            (discovered >= start_micros) & (discovered < end_micros)
        )
    )


def graded_copy_lookup(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    certificates: Sequence[str] = ("100000123", "100000456", "100000789"),
    player: str = "Orvel Tazkin",
    start: datetime = utc_datetime(2025, 3, 16),
    end: datetime = utc_datetime(2025, 3, 17),
) -> DataFrame:
    """Look up graded copies by certificate, player and discovery time, returning one row per search and match.

    If the copies table has never been loaded, it is first loaded from the feed.
    """
    warehouse = Warehouse.branch(spark, location, out)
    if warehouse.table("card_grade_rows").is_blank:
        load_grade_rows(warehouse, warehouse.read("grade_rows"))
    searches = {
        "certificate": find_copies_by_certificates(warehouse, certificates),
        "player": find_copies_by_player(warehouse, player),
        "discovered": find_copies_discovered_between(warehouse, start, end),
    }
    output_columns = (*COPY_KEY, "card_url", "grade", "discovered_at")
    return union_by_name(
        df.select(lit(search).alias("search"), *output_columns)
        for search, df in searches.items()
    )


def clustered_card_lookup(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    player: str = "Orvel Tazkin",
    certificates: Sequence[str] = ("12345",),
) -> DataFrame:
    """Cluster the cards table and search it by player and certificate, returning one row per search and match."""
    warehouse = Warehouse.branch(spark, location, out)
    cluster_cards(warehouse)
    searches = {
        "player": find_cards_by_player(warehouse, player),
        "certificate": find_cards_by_certificates(warehouse, certificates),
    }
    output_columns = ("card_uid", "player", "cert_number", "is_active")
    return union_by_name(
        df.select(lit(search).alias("search"), *output_columns)
        for search, df in searches.items()
    )


def _has_certificate(certificates: Sequence[str]) -> Column:
    return col("_cert_digits").isin(
        [extract_digits(lit(certificate)) for certificate in certificates]
    )


def _read_cards(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("cards").read_with_derived(CARD_SEARCH_LAYOUT)


def _read_copies(warehouse: Warehouse) -> DataFrame:
    return warehouse.table("card_grade_rows").read_with_derived()


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith("_")))
