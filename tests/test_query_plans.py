"""Physical plan checks for performance problems that would not show up on small datasets."""

import re

import pytest

from cardcensus.operators import skew
from cardcensus.plans.audit.analysis import audit_level_stats
from cardcensus.plans.crawl import cache, extract, politeness
from cardcensus.plans.monitoring.metrics import recent_metric_stats
from cardcensus.plans.reports import dashboards, grades, search
from cardcensus.session import session_settings
from tests.support import get_physical_plan, sample


def lines(plan: str, prefix: str) -> str:
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (grades.population_by_grade, "EqualTo(snapshot_id,"),
        (audit_level_stats, "GreaterThan(created_at,"),
        (search.player_set_history, "EqualTo(player,"),
        (extract.extract_years, "EqualTo(page_kind,years)"),
    ],
)
def test_filters_are_pushed_down(spark, job, pushed):
    assert pushed in lines(
        get_physical_plan(job(spark, sample("sf0.01"))), "PushedFilters"
    )


@pytest.mark.parametrize(
    ("job", "unused"),
    [
        (dashboards.set_performance, "player"),
        (audit_level_stats, "stack_trace"),
        (recent_metric_stats, "labels"),
    ],
)
def test_unused_columns_are_pruned(spark, job, unused):
    assert unused not in lines(
        get_physical_plan(job(spark, sample("sf0.01"))), "ReadSchema"
    )


@pytest.mark.parametrize(
    "job", [extract.extract_cards, extract.extract_card_details, extract.extract_links]
)
def test_each_page_is_parsed_once(spark, job):
    assert (
        len(
            re.findall(
                r"\(\d+\) ArrowEvalPython",
                get_physical_plan(job(spark, sample("sf0.01"))),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [cache.page_changes, cache.cache_stats, cache.card_page_lookup]
)
def test_digests_are_shuffled_instead_of_html(spark, job):
    shuffle_inputs = re.findall(
        r"\) \w*Exchange\n(Input.*)", get_physical_plan(job(spark, sample("sf0.01")))
    )
    assert shuffle_inputs and "html" not in "".join(shuffle_inputs)


@pytest.mark.parametrize("job", [dashboards.dashboard_leaders, recent_metric_stats])
def test_window_group_limit_is_applied_before_shuffle(spark, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, sample("sf0.01")))
    )


def test_single_host_schedule_is_spread_across_partitions(spark, as_if_large):
    schedule_df = politeness.host_request_schedule(spark, sample("sf0.01"))
    partition_sizes = (
        schedule_df.selectExpr("spark_partition_id() AS task", "send_at")
        .toArrow()["task"]
        .value_counts()
    )
    assert (
        max(size["counts"] for size in partition_sizes.to_pylist())
        < schedule_df.count() / 5
    )


def get_broadcast_keys(spark) -> set[str]:
    """Return the first column of each broadcast exchange in the widest report's plan."""
    plan = get_physical_plan(
        dashboards.latest_card_populations(spark, sample("sf0.01"))
    )
    return set(re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan))


def test_broadcasts_respect_size_limit(spark, monkeypatch):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_broadcast_keys(spark) == {"category_id", "year_id", "grade_id"}
        monkeypatch.setattr(skew, "MAX_DIMENSION_BYTES", 10)
        assert not get_broadcast_keys(spark)


def test_salting_broadcasts_only_hot_keys(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "MAX_DIMENSION_BYTES", 10)
    assert get_broadcast_keys(spark) == {"_key"}
