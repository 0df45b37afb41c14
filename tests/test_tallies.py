"""Tests for incremental updates of sport, year and set totals."""

from unittest import mock

import pytest

from cardcensus import Warehouse
from cardcensus.plans.warehouse import entities, loading, tallies
from cardcensus.plans.warehouse.tallies import TALLIES_TABLE, update_tallies
from cardcensus.sources.table import Table
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    make_df,
    count_file_rows,
    crash_at_write,
    list_table_files,
    to_tuples,
    write_tables,
)

# Maps card UID to (set ID, grade 1 count, grade 2 count) in the latest snapshot. Set 9 does not exist.
CARDS = {
    "a": (1, 5, 2),
    "b": (1, 4, -4),
    "c": (2, 30, 10),
    "d": (9, 100, 0),
    "e": (None, 1000, 0),
}


@pytest.fixture
def warehouse(spark, tmp_path):
    populations = [
        {
            "snapshot_id": snapshot_id,
            "card_uid": uid,
            "grade_id": grade_id,
            "count": count * snapshot_id,
        }
        for snapshot_id in (1, 2)
        for uid, (_, *counts) in (CARDS | {"unlisted": (None, 70, 0)}).items()
        for grade_id, count in enumerate(counts, start=1)
    ]
    write_tables(
        tmp_path,
        categories=[{}],
        category_years=[{"category_id": 1}],
        card_sets=[{"year_id": 1}] * 3,
        cards=[
            {"card_uid": uid, "set_id": set_id} for uid, (set_id, *_) in CARDS.items()
        ],
        grades=[{}, {}],
        snapshots=[{"captured_at": at(5)}, {"captured_at": at(0)}],
        populations=populations,
    )
    seeded_warehouse = Warehouse(spark, tmp_path)
    update_tallies(seeded_warehouse)
    return seeded_warehouse


def scraped(warehouse: Warehouse, **set_ids: int):
    base_record = {"entity": "cards", "category_id": 1, "year_id": 1}
    records = [
        base_record | {"card_uid": uid, "set_id": set_id}
        for uid, set_id in set_ids.items()
    ]
    return make_df(warehouse.spark, "upsert_feed", records)


def read_set_tallies(warehouse: Warehouse) -> list[tuple]:
    return sorted(
        to_tuples(
            warehouse.read(TALLIES_TABLE).dropna(subset="set_id").drop("card_uid")
        )
    )


def test_reassigning_cards_updates_set_totals_without_scanning_source_tables(warehouse):
    assert read_set_tallies(warehouse) == [(1, 2, 7), (2, 1, 40), (9, 1, 100)]
    files_before = list_table_files(warehouse.table(TALLIES_TABLE))
    loading.load(
        warehouse, scraped(warehouse, a=1, c=3, e=3, unlisted=3, new=3), entities.CARDS
    )
    with crash_at_write(TALLIES_TABLE), pytest.raises(SimulatedCrash):
        update_tallies(warehouse)

    with mock.patch.object(
        Table, "_scan", autospec=True, side_effect=Table._scan
    ) as scan_spy:
        update_tallies(warehouse)
        update_tallies(warehouse)
    assert {call.args[0].folder.path for call in scan_spy.call_args_list} == {
        f"{warehouse.location}/{TALLIES_TABLE}"
    }
    assert (
        count_file_rows(list_table_files(warehouse.table(TALLIES_TABLE)) - files_before)
        == 2
    )
    assert read_set_tallies(warehouse) == [(1, 2, 7), (3, 4, 1110), (9, 1, 100)]

    warehouse.table("card_sets").append(
        make_df(warehouse.spark, "card_sets", [{"id": 9, "year_id": 1}])
    )
    set_totals = [
        ("set", 1, 1, 2, 7),
        ("set", 2, 1, 0, 0),
        ("set", 3, 1, 4, 1110),
        ("set", 9, 1, 1, 100),
    ]
    rollup_totals = [(scope, 1, 4, 7, 1217) for scope in ("year", "category")]
    assert_rows_equal(
        tallies.update_hierarchy_totals(warehouse, at(9)), set_totals + rollup_totals
    )
