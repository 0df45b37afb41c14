"""Tests for data skipping on clustered tables and shuffle-free joins on bucketed tables."""

import pytest

from cardcensus import Warehouse
from cardcensus.operators.merge import read_matching_rows
from cardcensus.plans.reports import bucketed, dashboards, lookups
from cardcensus.plans.warehouse import entities, loading
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    count_scanned_rows,
    sample,
    to_tuples,
)

COPIES, CARDS, DAY = 200_000, 200_000, 86_400


def test_clustered_card_lookups_and_merges_avoid_full_scan(spark, tmp_path):
    cards_df = spark.range(1, CARDS + 1).selectExpr(
        "id",
        "concat('c', id) AS card_uid",
        "concat(if(id % 3 = 0, 'PLAYER ', 'Player '), id % 5000) AS player",
        "concat('K-', id) AS cert_number",
    )
    make_df(spark, "cards", []).unionByName(cards_df, True).write.parquet(
        str(tmp_path / "cards.parquet")
    )
    warehouse = Warehouse(spark, tmp_path)
    unclustered_rows = to_tuples(
        lookups.find_cards_by_player(warehouse, "player 7"), "card_uid"
    )
    lookups.cluster_cards(warehouse)

    card = {"entity": "cards", "category_id": 1, "year_id": 1, "set_id": 1}
    feed = [
        card | {"card_uid": "c7"},
        card | {"card_uid": "new", "player": "pLaYeR 7", "cert_number": "#8"},
    ]
    loading.load(warehouse, make_df(spark, "upsert_feed", feed), entities.CARDS)
    by_player_df = lookups.find_cards_by_player(warehouse, "PLAYER 7")
    by_certificate_df = lookups.find_cards_by_certificates(warehouse, ["7", "no. 8"])
    by_key_df = read_matching_rows(
        warehouse.table("cards"), make_df(spark, "upsert_feed", feed), ["card_uid"]
    )
    assert (
        len(unclustered_rows) == CARDS / 5000
        and by_player_df.columns == warehouse.read("cards").columns
    )
    assert_rows_equal(
        by_player_df.select("card_uid"), {*unclustered_rows, ("new",)} - {("c7",)}
    )
    assert_rows_equal(by_certificate_df.select("card_uid"), [("c8",), ("new",)])
    assert (
        count_scanned_rows(by_player_df) < CARDS / 50
        and count_scanned_rows(by_key_df) < CARDS / 10
    )
    assert count_scanned_rows(by_certificate_df) < CARDS / 5


def test_bucketing_preserves_results(result_of, location):
    assert_matches_sql(
        result_of(bucketed.bucketed_set_performance),
        dashboards.set_performance,
        location,
    )
