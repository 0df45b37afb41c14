import csv
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from cardcensus import Warehouse
from cardcensus.functions.times import utc_datetime
from cardcensus.plans.exports import extracts, guarded_sql
from cardcensus.plans.reports.bucketed import bucket_by_card
from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.formats import FORMATS, FileFormat
from cardcensus.sources.schemas import CORE_TABLES
from tests.hostile import TEXTS
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    at,
    make_df,
    read_stored_rows,
    to_tuples,
    write_tables,
)

# Synthetic edge cases for CSV and JSON writers.
EDGE_CASE_STRINGS = [
    *TEXTS,
    '""',
    '"',
    "a\r\nb",
    "\r",
    "\n",
    " ",
    "\t",
    "#comment",
    'ends\\"',
    "\\",
    "\x00",
    "\ufeff",
    "\u2028",
]


def test_export_metrics_match_source_tables(result_of, location):
    expected = []
    for name in CORE_TABLES:
        rows = read_stored_rows(location, name)
        cells = [value for row in rows for value in row.values()]
        metrics = (
            len(rows),
            cells.count(None),
            sum(len(value) for value in cells if isinstance(value, str)),
        )
        expected += [
            (name, file_format, *metrics) for file_format in ("parquet", "csv", "json")
        ]
    assert_rows_equal(result_of(extracts.bi_extract), expected)


def test_edge_case_values_round_trip_and_rerun_overwrites_export(spark, tmp_path):
    output_dir = tmp_path / "out"
    for sports in (
        [{"name": "earlier"}],
        [
            {"description": text, "updated_at": at(0.000001)}
            for text in EDGE_CASE_STRINGS
        ],
    ):
        warehouse = Warehouse(spark, write_tables(tmp_path, categories=sports))
        exports = extracts.export(warehouse, output_dir, ["categories"], list(FORMATS))
    source_df = warehouse.read("categories")
    for name, file_format in FORMATS.items():
        exported_df = spark.read.options(**file_format.read_options).load(
            f"{output_dir}/categories/{name}", name, source_df.schema
        )
        assert_rows_equal(exported_df, to_tuples(source_df))
    arrow_table = pq.read_table(output_dir / "categories" / "parquet")
    assert arrow_table.column_names == source_df.columns
    assert_rows_equal(arrow_table, to_tuples(source_df))

    (csv_path,) = Path(
        next(export.path for export in exports if export.format == "csv")
    ).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["description"] for row in csv.DictReader(csv_file)] == [
            text or "" for text in EDGE_CASE_STRINGS
        ]


def test_arrays_are_exported_to_csv_as_json(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_tables(tmp_path, sets_per_year=[{"set_urls": ["a,b", None]}])
    )
    extracts.export(warehouse, tmp_path / "out", ["sets_per_year"], ["csv", "json"])
    actual = duckdb.sql(
        f"SELECT set_urls FROM '{tmp_path}/out/sets_per_year/csv/*.csv'"
    )
    assert actual.fetchall() == [('["a,b",null]',)]


def test_lossy_export_raises_and_preserves_previous_export(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(
        spark, write_tables(tmp_path, grades=[{"grade_label": " 9 "}])
    )
    (valid_export,) = extracts.export(warehouse, tmp_path / "out", ["grades"], ["csv"])
    files = sorted(Path(valid_export.path).iterdir())
    monkeypatch.setitem(FORMATS, "csv", FileFormat("csv"))
    with pytest.raises(extracts.LossyExport):
        extracts.export(warehouse, tmp_path / "out", ["grades"], ["csv"])
    assert sorted(Path(valid_export.path).iterdir()) == files


def test_refresh_reloads_trailing_year_and_preserves_older_partitions(spark, tmp_path):
    days = [
        utc_datetime(2023, 1, 5),
        utc_datetime(2023, 2, 27),
        utc_datetime(2023, 2, 28),
        utc_datetime(2024, 2, 28),
        utc_datetime(2024, 2, 29),
    ]

    def make_feed(count: int, *extra_days):
        report = {
            "entity": "population_reports",
            "card_uid": "c",
            "grade_label": "9",
            "population_count": count,
        }
        return make_df(
            spark,
            "upsert_feed",
            [report | {"snapshot_date": day} for day in [*days, *extra_days]],
        )

    def list_partition_files() -> dict:
        return {
            path.name[-7:]: sorted(path.iterdir())
            for path in (tmp_path / extracts.HISTORY_EXTRACT).glob("*=*")
        }

    def crash_between_moves(folder: HadoopFolder, name: str, new_name: str) -> None:
        if "draft" in name:
            raise SimulatedCrash(name)
        original_move(folder, name, new_name)

    warehouse = Warehouse(spark, tmp_path)
    original_move = HadoopFolder.move
    extracts.build_history_extract(warehouse, make_feed(1, utc_datetime(2023, 8, 1)))
    files_before = list_partition_files()
    with mock.patch.object(HadoopFolder, "move", crash_between_moves), pytest.raises(
        SimulatedCrash
    ):
        extracts.refresh_history_extract(
            warehouse, make_feed(2), today=utc_datetime(2024, 2, 29)
        )
    for _ in range(2):
        refreshed_df = extracts.refresh_history_extract(
            warehouse,
            make_feed(2, utc_datetime(2022, 1, 1)),
            today=utc_datetime(2024, 2, 29),
        )
        assert_rows_equal(
            refreshed_df["snapshot_date", "population_count"],
            zip(days, [1, 1, 2, 2, 1]),
        )
    assert (
        list_partition_files()["2023_01"] == files_before["2023_01"]
        and "2023_08" not in list_partition_files()
    )
    assert sorted(
        pq.read_table(tmp_path / extracts.HISTORY_EXTRACT)[
            "population_count"
        ].to_pylist()
    ) == [1, 1, 1, 2, 2]


def test_query_returns_row_count_and_preview_and_is_logged(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path, cards=[{}] * 30))
    statement = "SELECT id FROM Cards WHERE id > :least ORDER BY id DESC"
    result = guarded_sql.run_query(warehouse, statement, {"least": 5})
    assert (result.row_count, [row.id for row in result.preview]) == (
        25,
        list(range(30, 20, -1)),
    )
    with pytest.raises(PySparkException):
        guarded_sql.run_query(warehouse, "SELECT nothing FROM cards")
    log_df = warehouse.read(guarded_sql.LOG_TABLE)["statement", "success", "row_count"]
    assert_rows_equal(
        log_df, [(statement, True, 25), ("SELECT nothing FROM cards", False, None)]
    )


def test_query_is_isolated_from_other_warehouses_and_active_session(spark, tmp_path):
    active_session = SparkSession.getActiveSession()
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path / "one", page_fetches=[{"html": "<a href=/pop-report/x>X"}]
        ),
    )
    statement = "SELECT inline(report_links(html)) FROM page_fetches"
    assert guarded_sql.run_query(warehouse, statement).preview == [
        ("/pop-report/x", "X")
    ]
    assert (
        SparkSession.getActiveSession() is active_session
        and not spark.catalog.tableExists("page_fetches")
    )
    with pytest.raises(PySparkException, match="TABLE_OR_VIEW_NOT_FOUND"):
        guarded_sql.run_query(Warehouse(spark, tmp_path / "other"), statement)


@pytest.mark.parametrize(
    "statement",
    [
        "drop view cards",
        "SELECT 1;",
        "SELECT 1" + " " * 1000,
        "SET spark.sql.ansi.enabled=false",
    ],
    ids=len,
)
def test_disallowed_statements_are_rejected_before_execution(
    spark, tmp_path, statement
):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(guarded_sql.RefusedStatement):
        guarded_sql.run_query(warehouse, statement)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert to_tuples(warehouse.read(guarded_sql.LOG_TABLE), "success") == [(False,)]


def test_query_cannot_read_files_or_execute_external_code(spark, tmp_path):
    warehouse = Warehouse(spark, write_tables(tmp_path / "warehouse", cards=[{}]))
    (tmp_path / "outside.txt").write_text("not in the warehouse")
    arguments = "('java.lang.System', 'setProperty', 'breached', 'yes')"
    statements = [
        f"SELECT * FROM text.`{tmp_path}/outside.txt`",
        f"SELECT reflect{arguments}",
        f"SELECT 1 FROM cards WHERE EXISTS (SELECT 1 WHERE `try_reflect`{arguments} IS NULL)",
        f"WITH t AS (SELECT {'1, ' * 40} IDENTIFIER('java_' || 'method'){arguments} AS x) SELECT x FROM t",
        f"SELECT TRANSFORM(id) USING 'touch {tmp_path}/breached' FROM cards",
    ]
    for statement in statements:
        with pytest.raises(
            (guarded_sql.RefusedStatement, PySparkException),
            match="foreign code|VIEW_NOT_FOUND",
        ):
            guarded_sql.run_query(warehouse, statement)
    assert (
        spark._jvm.System.getProperty("breached") is None
        and not (tmp_path / "breached").exists()
    )
    assert to_tuples(warehouse.read(guarded_sql.LOG_TABLE), "success") == [
        (False,)
    ] * len(statements)


def test_query_cannot_read_global_temp_views_or_catalog_tables(spark, tmp_path):
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "warehouse", cards=[{}], populations=[{}])
    )
    bucket_by_card(warehouse, 2)
    spark.range(3).createOrReplaceGlobalTempView("private_rows")
    spark.range(3).write.saveAsTable("private_table", path=str(tmp_path / "private"))
    statements = [
        "SELECT * FROM global_temp.private_rows",
        "SELECT * FROM private_table AS cards",
        "SELECT (SELECT max(id) FROM IDENTIFIER('global_temp.' || 'private_rows')) FROM cards",
        "WITH cards AS (TABLE spark_catalog.default.private_table) SELECT * FROM cards",
    ]
    for statement in statements:
        with pytest.raises(
            guarded_sql.RefusedStatement, match="outside the warehouse: private_"
        ):
            guarded_sql.run_query(warehouse, statement)
    allowed_statement = "WITH c AS (TABLE cards) SELECT * FROM c JOIN populations p USING (card_uid), range(2)"
    assert guarded_sql.run_query(warehouse, allowed_statement).row_count == 2
