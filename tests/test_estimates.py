"""Validate sketch estimates against exact results and the growth model against held-out counts."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import desc, expr, lit, max_by

from cardcensus import Warehouse
from cardcensus.plans.reports import growth
from cardcensus.plans.reports.certificates import approx_distinct_certs
from cardcensus.plans.reports.grades import approx_population_quantiles
from tests.support import assert_rows_equal, run_sql, sample, to_tuples

DISTINCT_COUNTS_SQL = """
    SELECT sport, period, count(DISTINCT nullif(cert_number, '')), count(DISTINCT card_url)
    FROM (SELECT *, unnest([strftime(scraped_at, '%Y-%m'), 'all']) AS period FROM grade_rows) GROUP BY ALL
"""
SORTED_COUNTS_SQL = """
    SELECT grade_label, date_trunc('month', captured_at)::DATE, list(count ORDER BY count)
    FROM populations JOIN grades g ON g.id = grade_id JOIN snapshots s ON s.id = snapshot_id GROUP BY ALL
"""
HELD_OUT_TOTALS_SQL = """
    SELECT card_uid, lag(sum(count)::BIGINT) OVER (PARTITION BY card_uid ORDER BY captured_at) AS last_total,
           sum(count)::BIGINT
    FROM populations JOIN snapshots s ON s.id = snapshot_id SEMI JOIN cards USING (card_uid)
    WHERE count >= 0 GROUP BY card_uid, captured_at
    QUALIFY last_total IS NOT NULL AND captured_at = (SELECT max(captured_at) FROM snapshots)
"""


def test_approx_distinct_counts_are_within_tolerance(result_of, location):
    exact = {
        row[:2]: row[2:] for row in to_tuples(run_sql(location, DISTINCT_COUNTS_SQL))
    }
    actual = {row[:2]: row[2:] for row in to_tuples(result_of(approx_distinct_certs))}
    assert actual == {
        key: pytest.approx(counts, rel=0.05, abs=2) for key, counts in exact.items()
    }


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark, tmp_path):
    grade_rows_df = spark.range(300_000).selectExpr(
        "'Polo' AS sport",
        "timestamp_seconds(id * 20) AS scraped_at",
        "concat('K', id % 200000) AS cert_number",
        "string(id % 50000) AS card_url",
    )
    grade_rows_df.write.parquet(f"{tmp_path}/once/grade_rows.parquet")
    grade_rows_df.union(grade_rows_df).repartition(5).sortWithinPartitions(
        desc("cert_number")
    ).write.parquet(f"{tmp_path}/twice/grade_rows.parquet")
    baseline = to_tuples(approx_distinct_certs(spark, tmp_path / "once"))
    assert_rows_equal(approx_distinct_certs(spark, tmp_path / "twice"), baseline)
    assert [row[2:] for row in baseline if row[1] == "all"] == [
        pytest.approx((200_000, 50_000), rel=0.05)
    ]


def test_approx_quantiles_are_within_rank_error_bound(result_of, location):
    exact = {row[:2]: row[2] for row in to_tuples(run_sql(location, SORTED_COUNTS_SQL))}
    actual = to_tuples(result_of(approx_population_quantiles))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(counts) for key, counts in exact.items()
    }
    for label, month, size, *estimates in actual:
        assert estimates == sorted(estimates)
        counts = exact[label, month]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(counts, estimate) + 1, bisect_right(counts, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_every_card_with_history_has_finite_prediction(result_of, location):
    predictions = to_tuples(result_of(growth.population_growth_model))
    assert_rows_equal(
        [row[:3] for row in predictions],
        to_tuples(run_sql(location, HELD_OUT_TOTALS_SQL)),
    )
    assert all(0 <= row[3] < math.inf for row in predictions)


def test_saved_model_outperforms_naive_baseline(spark, tmp_path):
    predictions = to_tuples(
        growth.population_growth_model(spark, sample("sf0.1"), tmp_path)
    )
    model_error, naive_error = (
        sum(abs(row[col_idx] - row[2]) for row in predictions) / len(predictions)
        for col_idx in (3, 1)
    )
    assert len(predictions) >= 1000 and model_error <= 0.9 * naive_error

    warehouse = Warehouse(spark, tmp_path, sample("sf0.1"))
    assert_rows_equal(
        warehouse.read(growth.MODEL_TABLE)["model_error", "last_total_error"],
        [(model_error, naive_error)],
    )
    assert_rows_equal(growth.score_latest_snapshot(warehouse), predictions)


def copy_sample_with_counts(
    spark, source: str, output_dir, latest: str, earlier: str
) -> str:
    """Copy a sample, setting counts to the SQL expression ``latest`` in the held-out snapshot and ``earlier`` elsewhere."""
    warehouse = Warehouse(spark, output_dir, source)
    held_out_id = (
        warehouse.read("snapshots").agg(max_by("id", "captured_at")).first()[0]
    )
    overrides = {
        "count": expr(f"if(snapshot_id = {held_out_id}, {latest}, {earlier})"),
        "total_graded": lit(1),
    }
    warehouse.table("populations").replace(
        warehouse.read("populations").withColumns(overrides).repartition(7)
    )
    for name in ("cards", "snapshots"):
        warehouse.table(name).create()
    return warehouse.location


def test_predictions_are_independent_of_held_out_counts_and_partitioning(
    spark, tmp_path
):
    modified_path = copy_sample_with_counts(
        spark, sample("sf0.01"), tmp_path, latest="count * 7", earlier="count"
    )
    original_df, modified_df = (
        growth.population_growth_model(spark, path)
        for path in (sample("sf0.01"), modified_path)
    )
    assert sorted(to_tuples(modified_df, "card_uid", "predicted")) == sorted(
        to_tuples(original_df, "card_uid", "predicted")
    )


def test_model_is_robust_to_outliers(spark, tmp_path):
    # The outliers are synthetic.
    outlier_expr = (
        "if(hash(card_uid, grade_id, snapshot_id) % 3000 = 0, 2000000, count)"
    )
    modified_path = copy_sample_with_counts(
        spark, sample("sf0.1"), tmp_path, latest="count", earlier=outlier_expr
    )
    predictions = to_tuples(growth.population_growth_model(spark, modified_path))
    for rows in (predictions, [row for row in predictions if row[1] < 2_000_000]):
        model_error, naive_error = (
            sum(abs(row[col_idx] - row[2]) for row in rows) for col_idx in (3, 1)
        )
        assert model_error <= 0.9 * naive_error
