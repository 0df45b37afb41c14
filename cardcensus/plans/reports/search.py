"""Search cards by player or certificate, and discovered listings by metric key or card URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    explode,
    lit,
    lower,
)

from cardcensus.functions import json_text
from cardcensus.functions.values import extract_digits, matching_names
from cardcensus.operators.latest import latest
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.reports import star
from cardcensus.plans.warehouse.entities import CARDS_PER_SET, SETS_PER_YEAR
from cardcensus.sources.warehouse import Warehouse


def player_card_search(
    spark: SparkSession, location: str, name: str = "Orvel Tazkin"
) -> DataFrame:
    """Return the full population history of cards whose player contains ``name``, ignoring case."""
    warehouse = Warehouse(spark, location)
    matching_cards = warehouse.read("cards").filter(
        lower("player").contains(lower(lit(name)))
    )
    return (
        warehouse.read("populations")
        .join(
            star.cards_in_sets(
                matching_cards, star.sets_with_year(warehouse), "player", "card_number"
            ),
            "card_uid",
        )
        .join(star.grades(warehouse), "grade_id")
        .select(
            "card_uid",
            "snapshot_id",
            "grade_label",
            "player",
            "card_number",
            "set_name",
            "year",
            col("count").alias("population_count"),
        )
        .orderBy(
            "year",
            "set_name",
            asc_nulls_last("card_number"),
            "card_uid",
            "snapshot_id",
            "grade_label",
        )
    )


def player_set_history(
    spark: SparkSession,
    location: str,
    player: str = "Orvel Tazkin",
    set_name: str = "Zorvane",
    year: int = 1989,
) -> DataFrame:
    """Return the per-snapshot population history of a player's cards in one set."""
    warehouse = Warehouse(spark, location)
    selected_sets = star.sets_with_year(warehouse).filter(
        (col("set_name") == set_name) & (col("year") == year)
    )
    cards = star.cards_in_sets(
        warehouse.read("cards").filter(col("player") == player), selected_sets
    )
    return (
        star.population_history(warehouse)
        .join(cards, "card_uid")
        .join(star.grades(warehouse), "grade_id")
        .select(
            "card_uid",
            "captured_at",
            "grade_label",
            col("count").alias("population_count"),
        )
        .orderBy("captured_at", "grade_label", "card_uid")
    )


def card_lookup(
    spark: SparkSession,
    location: str,
    name_part: str = "Tazkin",
    player: str = "Orvel Tazkin",
    cert_digits: str = "12345",
) -> DataFrame:
    """Run three card searches in a single scan, returning one row per search and match.

    The searches match active cards by player name substring, all cards by case-insensitive full name,
    and all cards by certificate digits.
    """
    searches = {
        "active_player": col("is_active") & col("player").contains(name_part),
        "player_any_case": lower("player") == lower(lit(player)),
        "cert_digits": extract_digits("cert_number") == cert_digits,
    }
    search = explode(matching_names(searches)).alias("search")
    return (
        Warehouse(spark, location)
        .read("cards")
        .select(search, "card_uid", "player", "cert_number", "is_active")
    )


def listing_search(
    spark: SparkSession,
    location: str,
    metric_key: str = "total_cards",
    card_url: str = "https://slabs.example/pop-report/card/c0000000123",
) -> DataFrame:
    """Find discovered sets whose metrics contain ``metric_key`` and discovered cards that list ``card_url``.

    Only the latest record per listing is considered. Predicates are evaluated before deduplication so that
    the shuffle carries a boolean flag instead of JSON and URL arrays.
    """
    feed = Warehouse(spark, location).read("upsert_feed")
    searches = [
        ("metric_key", SETS_PER_YEAR, json_text.has_key("metrics", metric_key)),
        ("card_url", CARDS_PER_SET, array_contains("urls", card_url)),
    ]
    results = []
    for search, entity, predicate in searches:
        keys = entity.policy.keys
        order = entity.policy.order
        flagged = entity.accepted(feed).select(
            *keys, *order, predicate.alias("matches")
        )
        results.append(
            latest(flagged, keys, order)
            .filter("matches")
            .select(lit(search).alias("search"), *keys)
        )
    return union_by_name(results)
