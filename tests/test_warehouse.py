"""Tests for the warehouse load jobs: output tables, rejected records, idempotency and crash recovery."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cardcensus import Warehouse
from cardcensus.functions.times import utc_datetime
from cardcensus.plans.quality.orphans import orphan_rows
from cardcensus.plans.warehouse import entities, history, lifecycle, loading
from cardcensus.sources.schemas import WAREHOUSE_TABLES
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    corrupt_files,
    make_df,
    get_physical_plan,
    crash_at_write,
    to_tuples,
    write_tables,
)


def collect_tables(warehouse: Warehouse, *tables: str) -> dict:
    return {name: sorted(to_tuples(warehouse.read(name)), key=repr) for name in tables}


def make_report(month: int, count: int, **overrides) -> dict:
    key = {
        "card_uid": "c",
        "grade_label": "9",
        "snapshot_date": utc_datetime(2024, month, 1),
    }
    return {
        "entity": "population_reports",
        **key,
        "population_count": count,
        **overrides,
    }


def test_setup_creates_all_tables_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert set(
        to_tuples(lifecycle.warehouse_setup(spark, tmp_path, tmp_path), "inserted")
    ) == {(True,)}
    for name, spec in WAREHOUSE_TABLES.items():
        assert warehouse.table(name).stored_schema().names == spec.schema.names
    seeded = collect_tables(warehouse, "categories", "grades")
    assert [len(rows) for rows in seeded.values()] == [5, 7]

    assert set(
        to_tuples(lifecycle.warehouse_setup(spark, tmp_path, tmp_path), "inserted")
    ) == {(False,)}
    assert collect_tables(warehouse, "categories", "grades") == seeded


def test_migration_backfills_only_columns_missing_from_each_file(spark, tmp_path):
    table_dir = tmp_path / "categories.parquet"
    table_dir.mkdir()
    ids = pa.array([1, 2], pa.int32())
    pq.write_table(
        pa.table({"id": ids[:1], "name": ["Old"], "note": ["kept"]}),
        table_dir / "old.parquet",
    )
    new_columns = {
        "id": ids[1:],
        "name": [""],
        "is_active": pa.array([None], pa.bool_()),
        "updated_at": [at(0)],
    }
    pq.write_table(pa.table(new_columns), table_dir / "new.parquet")

    warehouse = Warehouse(spark, tmp_path)
    assert lifecycle.migrate(warehouse, "categories", at(50))
    assert not lifecycle.migrate(warehouse, "categories", at(99))
    migrated_df = warehouse.read("categories")
    assert migrated_df.columns == [*WAREHOUSE_TABLES["categories"].schema.names, "note"]
    assert dict(migrated_df.dtypes)["id"] == "bigint"
    assert_rows_equal(
        migrated_df,
        [
            (1, "Old", None, True, at(50), None, "kept"),
            (2, "", None, None, at(0), None, None),
        ],
    )


def test_failed_migration_leaves_original_table_readable(spark, tmp_path):
    pq.write_table(
        pa.table({"id": ["not a number"], "grade_label": ["9"]}),
        tmp_path / "grades.parquet",
    )
    with pytest.raises(PySparkException):
        lifecycle.migrate(Warehouse(spark, tmp_path), "grades", at(0))
    assert to_tuples(Warehouse(spark, tmp_path).read_as_stored("grades")) == [
        ("not a number", "9")
    ]


def test_bulk_load_rerun_after_crash_matches_uninterrupted_run(
    spark, hostile, tmp_path
):
    tables = [
        *(entity.table for entity in loading.BULK_ENTITIES),
        loading.REJECTS_TABLE,
    ]
    rejected_counts = to_tuples(
        loading.warehouse_bulk_load(spark, hostile, tmp_path / "whole"), "rejected"
    )
    with crash_at_write("card_sets"), pytest.raises(SimulatedCrash):
        loading.warehouse_bulk_load(spark, hostile, tmp_path / "stopped")
    loading.warehouse_bulk_load(spark, hostile, tmp_path / "stopped")

    expected = collect_tables(Warehouse(spark, tmp_path / "whole"), *tables)
    assert collect_tables(Warehouse(spark, tmp_path / "stopped"), *tables) == expected
    assert len(expected[loading.REJECTS_TABLE]) == sum(
        rejected for (rejected,) in rejected_counts
    )


def test_load_updates_only_timestamps_and_latest_category_image_on_existing_rows(
    spark, tmp_path
):
    existing_tables = {
        "categories": [
            {"id": 7, "name": "Polo", "description": "kept", "is_active": False}
        ],
        "category_years": [
            {"id": 3, "category_id": 7, "year": 1999, "is_active": False}
        ],
    }
    feed = [
        {
            "entity": "categories",
            "name": "Polo",
            "image_url": "new.png",
            "scraped_at": at(20),
        },
        {
            "entity": "categories",
            "name": "Polo",
            "image_url": "old.png",
            "scraped_at": at(10),
        },
        {"entity": "years", "category_id": 7, "year": "1999", "scraped_at": at(30)},
        {"entity": "years", "category_id": 7, "year": "2000", "scraped_at": at(40)},
        {"entity": "years", "year": "17"},
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, **existing_tables))
    loading.load(
        warehouse,
        make_df(spark, "upsert_feed", feed),
        entities.CATEGORIES,
        entities.YEARS,
    )
    assert to_tuples(warehouse.read("categories")) == [
        (7, "Polo", "kept", False, at(20), "new.png")
    ]
    assert_rows_equal(
        warehouse.read("category_years"),
        [(3, 7, 1999, False, at(30)), (4, 7, 2000, True, at(40))],
    )
    rejects = to_tuples(warehouse.read(loading.REJECTS_TABLE), "record_id", "reasons")
    assert rejects == [(5, "category_id_missing,year_format,year_range")]


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("update", (1, "Bo", "foil", False)), ("replace", (2, "Bo", None, True))],
)
def test_upsert_modes(spark, tmp_path, mode, expected):
    card = {"card_uid": "c", "player": "Ann", "variation": "foil", "is_active": False}
    warehouse = Warehouse(spark, write_tables(tmp_path, cards=[card]))
    feed_df = make_df(spark, "upsert_feed", [{"card_uid": "c", "player": "Bo"}])
    loading.upsert(
        warehouse,
        "cards",
        feed_df["scraped_at", "record_id", "card_uid", "player"],
        ["card_uid"],
        mode,
    )
    assert to_tuples(
        warehouse.read("cards"), "id", "player", "variation", "is_active"
    ) == [expected]


def test_upsert_preserves_discovered_at_and_supports_tables_without_ids(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    for second in (1, 2):
        feed_df = make_df(
            spark,
            "upsert_feed",
            [{"sport": "Polo", "year": "2001", "scraped_at": at(second)}],
        )
        loading.upsert(warehouse, "years_index", feed_df, ["sport", "year"])
        population_df = feed_df.selectExpr(
            "scraped_at",
            "record_id",
            "1L snapshot_id",
            "'c' card_uid",
            f"{second} count",
        )
        loading.upsert(
            warehouse, "populations", population_df, ["snapshot_id", "card_uid"]
        )
    assert to_tuples(warehouse.read("years_index"), "id", "discovered_at") == [
        (1, at(1))
    ]
    assert to_tuples(warehouse.read("populations")) == [(1, "c", None, 2, None)]


def test_report_merge_rewrites_only_affected_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)

    def load_and_get_paths(*records: dict) -> dict:
        loading.load(
            warehouse,
            make_df(spark, "upsert_feed", records),
            entities.POPULATION_REPORTS,
        )
        return {path[-7:]: path for path in warehouse.table("population_reports").paths}

    paths_before = load_and_get_paths(
        make_report(1, 10), make_report(2, 20, total_graded=25)
    )
    paths_after = load_and_get_paths(
        make_report(2, 21, scraped_at=at(50)), make_report(3, 30, scraped_at=at(60))
    )
    assert (
        paths_after["2024_01"] == paths_before["2024_01"]
        and paths_after["2024_02"] != paths_before["2024_02"]
    )
    assert load_and_get_paths(make_report(4, -1)) == paths_after
    reports_df = warehouse.read("population_reports")[
        "id", "population_count", "total_graded", "created_at", "updated_at"
    ]
    assert_rows_equal(
        reports_df,
        [
            (1, 10, None, at(1), at(1)),
            (2, 21, None, at(2), at(50)),
            (3, 30, None, at(60), at(60)),
        ],
    )

    february_df = history.read_reports_between(
        warehouse, utc_datetime(2024, 2, 1), utc_datetime(2024, 2, 29)
    )
    partition_filter = next(
        line
        for line in get_physical_plan(february_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 2024_02" in partition_filter and "<= 2024_02" in partition_filter


def test_report_merge_does_not_read_unaffected_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    loading.load(
        warehouse,
        make_df(spark, "upsert_feed", [make_report(1, 10), make_report(2, 20)]),
        entities.POPULATION_REPORTS,
    )
    assert corrupt_files(tmp_path, "*=2024_02/*.parquet")
    (merged_df,) = loading.load(
        warehouse,
        make_df(spark, "upsert_feed", [make_report(3, 30)]),
        entities.POPULATION_REPORTS,
    )
    assert to_tuples(merged_df, "id", "action") == [(3, "inserted")]


def test_resolved_ids_match_stored_ids_and_are_stable_across_reruns(spark, tmp_path):
    feed = [
        {"entity": "categories", "name": name}
        for name in ("Zorb", "Polo", "Axe", "Zorb")
    ]
    location = write_tables(
        tmp_path,
        categories=[{"id": 7, "name": "Polo"}],
        upsert_feed=[*feed, make_report(2, 20), make_report(1, 10)],
    )
    for _ in range(2):
        resolved_df = loading.resolve_bulk_ids(spark, location, location)
        assert_rows_equal(
            resolved_df["record_id", "row_id"], enumerate([8, 7, 9, 8, 1, 2], 1)
        )
    warehouse = Warehouse(spark, location)
    assert_rows_equal(
        warehouse.read("categories")["id", "name"],
        [(7, "Polo"), (8, "Zorb"), (9, "Axe")],
    )
    assert_rows_equal(
        warehouse.read("population_reports")["id", "population_count"],
        [(1, 20), (2, 10)],
    )
