import json

import pytest

from cardcensus import Warehouse
from cardcensus.cli import main
from cardcensus.jobs import discover_jobs
from tests.support import at, to_tuples, write_tables
from tests.test_crawl import make_small_site_crawl


@pytest.fixture
def cli(spark, capsys):
    """Provide a function that runs a CLI command, checks its exit code and returns its stdout."""

    def run(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run


def test_jobs_command_lists_all_jobs(cli):
    assert [line.split(maxsplit=1)[0] for line in cli("jobs").splitlines()] == list(
        discover_jobs()
    )


def test_warehouse_workflow_end_to_end(spark, cli, tmp_path):
    parent_keys = {"category_id": 1, "year_id": 1, "set_id": 1}
    feed = [
        {"entity": "years", **parent_keys, "year": "2001"},
        {"entity": "sets", **parent_keys, "set_name": "Gold"},
        {"entity": "cards", **parent_keys, "card_uid": "c", "detail_url": "u"},
        {"entity": "cards", **parent_keys, "card_uid": "stray", "set_id": 9},
    ]
    grade_rows = [
        {"year": "2001", "card_url": "u", "cert_number": cert, "grade": "9.5"}
        for cert in ("K1", "K2")
    ]
    source_dir = write_tables(
        tmp_path / "feeds", upsert_feed=feed, grade_rows=grade_rows
    )
    warehouse_dir = tmp_path / "warehouse"

    cli("setup", warehouse_dir, "--source", source_dir)
    cli("load", warehouse_dir)
    assert "migrated" not in cli("migrate", warehouse_dir)
    assert cli("snapshot", warehouse_dir, "--at", "2025-04-01") == "snapshot 1\n"
    assert "|sport|1       |1        |2           |1         |" in cli(
        "totals", warehouse_dir
    )
    assert "K2" in cli(
        "find", warehouse_dir, "--certificates", "#2"
    ) and "K1" not in cli("find", warehouse_dir, "--player", "Nobody")
    assert "requested" in cli(
        "delete", warehouse_dir, "card_grade_rows", "--key", "cert_number=K2"
    )
    assert "K2" not in cli(
        "find", warehouse_dir, "--discovered", "2025-01-01", "2026-01-01"
    )
    cli("delete", warehouse_dir, "cards", "--key", "card_uid=c", exit_code=1)
    assert "cards.set_id" in cli("validate", warehouse_dir, exit_code=1)
    cli("delete", warehouse_dir, "cards", "--where", "set_id = 9")
    assert len(cli("compact", warehouse_dir, "cards").splitlines()) == 2
    assert (
        "/card_grade_rows/" in cli("compact", warehouse_dir)
        and cli("compact", warehouse_dir) == ""
    )
    assert "|baseball  |1       |1          |2           |" in cli(
        "totals", warehouse_dir, "--cards"
    )
    cli("cluster", warehouse_dir)
    assert "|c " not in cli("cards", warehouse_dir, "--player", "Nobody")
    cli("bucket", warehouse_dir, 2)
    cli("validate", warehouse_dir)
    assert "card_grade_rows" in cli("validate", warehouse_dir, "--stored")

    cli(
        "run",
        warehouse_dir,
        "common_grades_for_sport",
        "--set",
        "sport=baseball",
        "--save",
        tmp_path / "r",
        "--format",
        "json",
    )
    (output_file,) = (tmp_path / "r").glob("*.json")
    assert json.loads(output_file.read_text()) == {
        "grade_label": "9.5",
        "total_population": 2,
    }
    output = cli(
        "sql",
        warehouse_dir,
        "SELECT card_uid FROM populations WHERE count = :n",
        "--set",
        "n=2",
    )
    assert output.splitlines() == ["card_uid", "c", "1 rows"]
    assert cli(
        "sql", warehouse_dir, "SELECT reasons FROM upsert_feed_rejects"
    ).endswith("0 rows\n")
    cli("sql", warehouse_dir, "DELETE FROM cards", exit_code=1)
    assert cli(
        "export", warehouse_dir, tmp_path / "out", "--tables", "cards"
    ).startswith(f"1 rows in {tmp_path}/out/cards")


def test_audit_trail_filters_and_monthly_totals(cli, tmp_path):
    # Synthetic audit log entries.
    entries = [
        {"message": "first", "level": "error", "run_id": "a"},
        {"message": "second", "context": '{"error_code": "X"}'},
    ]
    report = {
        "card_uid": "c",
        "grade_label": "9",
        "snapshot_date": at(0),
        "population_count": 7,
    }
    write_tables(tmp_path, audit_logs=entries, population_reports=[report])
    cli("trail", tmp_path, "--hours", 1, exit_code=1)
    cli("record", tmp_path)
    expected_by_filter = {
        "--level error": "first",
        "--runs a b": "first",
        "--hours 0": "second",
        "--error-code X": "second",
    }
    for filter_args, message in expected_by_filter.items():
        output = cli("trail", tmp_path, *filter_args.split())
        assert [word for word in ("first", "second") if word in output] == [message]
    assert "|2025_03       |9          |1      |7         |0           |" in cli(
        "months", tmp_path
    )


def test_update_exit_code_reports_success_or_failure(spark, cli, tmp_path):
    cli("setup", tmp_path)
    cli("update", tmp_path, exit_code=1)
    write_tables(
        tmp_path,
        page_fetches=[
            fetch | {"page_kind": "card_details"} for fetch in make_small_site_crawl()
        ],
    )
    cli("update", tmp_path)
    assert sorted(
        to_tuples(Warehouse(spark, tmp_path).read("category_totals"), "total_graded")
    ) == [(0,)] * 5 + [(4,)]
