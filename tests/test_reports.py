"""Tests for report parameters and edge cases, using data small enough to verify by hand."""

from datetime import date

import pytest

from cardcensus.functions.times import utc_datetime
from cardcensus.plans.reports import dashboards, grades, trends
from cardcensus.plans.warehouse.history import population_report_partitions
from tests.support import assert_rows_equal, to_tuples, write_tables


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    # The backfilled snapshot 4 has the highest id but the earliest timestamp.
    snapshot_months = {4: 1, 1: 2, 2: 4, 3: 5}
    history = [
        {"snapshot_id": id_, "card_uid": "a", "count": 10 * month}
        for id_, month in snapshot_months.items()
    ]
    current = [
        {"snapshot_id": 3, "card_uid": uid, "count": count}
        for uid, count in zip("bcd", (1, 1, 8))
    ]
    return write_tables(
        tmp_path_factory.mktemp("small"),
        categories=[{"name": "Polo"}, {"name": "Jousting", "is_active": False}],
        category_years=[
            {"category_id": 1, "year": 1999},
            {"category_id": 1, "year": 2000},
        ],
        card_sets=[
            {"category_id": 1, "set_name": "Gold"},
            {"category_id": 1, "set_name": "Tin"},
        ],
        cards=[
            {"card_uid": uid, "set_id": 1 if uid == "a" else 2, "player": uid.upper()}
            for uid in "abcd"
        ],
        grades=[{"grade_label": "9"}],
        snapshots=[
            {"id": id_, "captured_at": utc_datetime(2024, month, 1)}
            for id_, month in snapshot_months.items()
        ],
        populations=[row | {"grade_id": 1} for row in history + current],
        upsert_feed=[],
    )


def test_median_is_interpolated_for_even_sample_size(spark, small):
    stats_df = grades.grade_statistics(spark, small)
    assert to_tuples(
        stats_df, "sample_size", "mean_population", "median_population"
    ) == [(4, 15.0, 4.5)]


def test_monthly_change_is_null_for_second_month_and_skips_gaps(spark, small):
    changes_df = trends.card_monthly_change(spark, small)["month", "population_change"]
    assert_rows_equal(
        changes_df,
        [(date(2024, 2, 1), None), (date(2024, 4, 1), 20.0), (date(2024, 5, 1), 10.0)],
    )


def test_trend_accounts_for_missing_months(spark, small):
    assert_rows_equal(
        trends.population_trend_forecast(spark, small),
        [("a", 4, 10.0, date(2024, 6, 1), 60.0)],
    )


def test_leader_share_is_relative_to_sport_total(spark, small):
    leaders_df = dashboards.dashboard_leaders(spark, small, top=1)[
        "chart", "name", "share"
    ]
    assert_rows_equal(
        leaders_df, [("sets", "Gold", 50 / 60), ("players", "A", 50 / 60)]
    )


def test_heat_map_accepts_custom_decades(spark, small):
    heat_map_df = dashboards.set_heat_map(spark, small, decades=[1990])
    assert heat_map_df.columns == ["sport", "before_1990", "y1990s", "from_2000"]
    assert_rows_equal(heat_map_df, [("Polo", None, 50.0, 10 / 3)])


def test_active_only_excludes_inactive_sports(spark, small):
    assert to_tuples(dashboards.sport_overview(spark, small, active_only=True)) == [
        ("Polo", True, 4, 2, 2, 1.0)
    ]


def test_sports_can_be_sorted_by_name(spark, hostile):
    names = to_tuples(dashboards.sport_overview(spark, hostile, by_name=True), "sport")
    assert (
        names
        == sorted(names)
        != to_tuples(dashboards.sport_overview(spark, hostile), "sport")
    )


@pytest.mark.parametrize(
    ("months", "last"),
    [(0, None), (1, utc_datetime(2024, 5, 1)), (40, utc_datetime(2027, 8, 1))],
)
def test_monthly_partitions_are_contiguous(spark, small, months, last):
    starts = [
        start
        for (start,) in to_tuples(
            population_report_partitions(spark, small, months), "range_start"
        )
    ]
    assert (len(starts), max(starts, default=None)) == (months, last)
