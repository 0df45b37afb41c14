"""Tests for upserts into the month-partitioned report history and incremental updates of its totals."""

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from cardcensus import Warehouse
from cardcensus.functions.times import utc_datetime
from cardcensus.plans.warehouse import entities, lifecycle, loading
from cardcensus.plans.warehouse.history import read_reports_between
from cardcensus.plans.warehouse.report_totals import update_report_totals
from cardcensus.streaming.records import stream_population_ingest
from cardcensus.streaming.runner import Arrivals
from tests.support import (
    assert_rows_equal,
    at,
    corrupt_files,
    make_df,
    count_file_rows,
    list_table_files,
    to_tuples,
    write_tables,
)

HISTORY_TABLE = "population_reports"


def make_report(card_id: int, month: int, count: int, time: int = 0) -> dict:
    key = {
        "card_uid": str(card_id),
        "grade_label": "9",
        "snapshot_date": utc_datetime(2024, month, 1),
    }
    return {
        "entity": HISTORY_TABLE,
        **key,
        "population_count": count,
        "scraped_at": at(time),
        "record_id": time,
    }


def load(warehouse: Warehouse, *records: dict):
    return loading.load(
        warehouse,
        make_df(warehouse.spark, "upsert_feed", records),
        entities.POPULATION_REPORTS,
    )[0]


def totals(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        to_tuples(
            update_report_totals(warehouse), "snapshot_month", "reports", "population"
        )
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with January and February reports for ten cards, each with a population of 1."""
    seeded_warehouse = Warehouse(spark, tmp_path)
    load(
        seeded_warehouse,
        *(make_report(card_id, month, 1) for card_id in range(10) for month in (1, 2)),
    )
    return seeded_warehouse


def test_load_writes_only_changed_reports(warehouse):
    files_before = list_table_files(warehouse.table(HISTORY_TABLE))
    batch = make_report(0, 1, 5, time=1), make_report(1, 1, 1), make_report(10, 3, 7)
    merged_df = load(warehouse, *batch).filter("action <> 'untouched'")[
        "card_uid", "snapshot_month", "action"
    ]
    assert_rows_equal(
        merged_df,
        [
            ("0", "2024_01", "updated"),
            ("1", "2024_01", "updated"),
            ("10", "2024_03", "inserted"),
        ],
    )
    files_after = list_table_files(warehouse.table(HISTORY_TABLE))
    assert (
        files_before < files_after and count_file_rows(files_after - files_before) == 2
    )
    load(warehouse, *batch)
    assert list_table_files(warehouse.table(HISTORY_TABLE)) == files_after


def test_loads_and_range_reads_prune_revisions_of_other_months(warehouse, tmp_path):
    load(warehouse, make_report(0, 1, 5, time=1), make_report(0, 2, 6, time=1))
    assert corrupt_files(tmp_path / HISTORY_TABLE, "revises=true/*=2024_01/*.parquet")
    load(warehouse, make_report(1, 2, 8, time=2))
    jan_31_local = datetime(2024, 1, 31, 19, tzinfo=timezone(timedelta(hours=-5)))
    reports_df = read_reports_between(warehouse, jan_31_local, jan_31_local)
    assert_rows_equal(reports_df.select("population_count"), [(6,), (8,), *[(1,)] * 8])
    assert read_reports_between(
        warehouse, utc_datetime(2024, 3, 1), utc_datetime(2024, 1, 1)
    ).isEmpty()


def test_compacts_only_eligible_partitions(warehouse, tmp_path):
    totals(warehouse)
    load(
        warehouse,
        *(make_report(card_id, 1, 2, time=1) for card_id in range(5)),
        make_report(0, 2, 3, time=1),
    )
    rows = to_tuples(warehouse.read(HISTORY_TABLE))
    files_before = list_table_files(warehouse.table(HISTORY_TABLE))
    assert list(lifecycle.compact_tables_if_needed(warehouse)) == [
        HISTORY_TABLE
    ] and not lifecycle.compact_tables_if_needed(warehouse)
    files_after = list_table_files(warehouse.table(HISTORY_TABLE))
    assert (
        files_before & files_after
        == {file for file in files_before if "2024_02" in file}
        and count_file_rows(files_after - files_before) == 10
    )
    assert_rows_equal(warehouse.read(HISTORY_TABLE), rows)
    assert {file.rpartition("/")[0] for file in files_before - files_after} == set(
        warehouse.table(HISTORY_TABLE).superseded()
    )

    assert corrupt_files(tmp_path / HISTORY_TABLE, "*=2024_02/*.parquet")
    load(warehouse, make_report(0, 1, 100, time=2))
    assert totals(warehouse) == [("2024_01", 10, 113), ("2024_02", 10, 12)]


def test_totals_are_recomputed_after_partition_overwrite(warehouse):
    totals(warehouse)
    table = warehouse.table(HISTORY_TABLE)
    table.replace(
        table.read(partitions=["2024_01"]).filter("card_uid = '3'"),
        partitions=["2024_01"],
    )
    assert totals(warehouse) == [("2024_01", 1, 1), ("2024_02", 10, 10)]


def test_out_of_order_loads_into_plain_parquet_history_keep_latest_records(
    spark, as_if_large, tmp_path
):
    rng = random.Random(5)
    records = [
        make_report(rng.randrange(6), rng.randint(1, 3), rng.randrange(50), time)
        for time in range(2, 62)
    ]
    existing_row = {
        "card_uid": "0",
        "grade_label": "9",
        "snapshot_date": utc_datetime(2024, 1, 1),
        "population_count": 77,
    }
    latest_counts = {
        (row["card_uid"], f"{row['snapshot_date']:%Y_%m}"): row["population_count"]
        for row in [existing_row, *records]
    }
    warehouse = Warehouse(
        spark, write_tables(tmp_path, population_reports=[existing_row])
    )
    rng.shuffle(records)
    for i in range(3):
        load(warehouse, *records[i::3])
        totals(warehouse)
        if i < 2:
            lifecycle.compact(warehouse, HISTORY_TABLE, ["2024_02"])
    history_df = warehouse.read(HISTORY_TABLE)[
        "card_uid", "snapshot_month", "population_count"
    ]
    assert_rows_equal(
        history_df, [(*key, count) for key, count in latest_counts.items()]
    )
    reports_per_month = sorted(Counter(month for _, month in latest_counts).items())
    assert totals(warehouse) == [
        (month, n, sum(latest_counts[key] for key in latest_counts if month in key))
        for month, n in reports_per_month
    ]


def test_stream_compacts_partition_after_repeated_appends(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lifecycle, "MAX_FOLDERS", 2)
    landing_path = str(tmp_path / "landing")
    for time in range(3):
        make_df(spark, "upsert_feed", [make_report(time, 1, 1, time)]).coalesce(
            1
        ).write.mode("append").parquet(landing_path)
    history_df = stream_population_ingest(
        spark, tmp_path, tmp_path, Arrivals(landing_path, 1)
    )
    assert history_df.count() == 3 and Warehouse(spark, tmp_path).table(
        HISTORY_TABLE
    ).folders_per_partition() == {"2024_01": 1}
