from collections import Counter
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_type

from cardcensus import Warehouse
from cardcensus.jobs import read_reference_sql
from cardcensus.operators import checks
from cardcensus.plans.quality import (
    catalog,
    constraints,
    duplicates,
    orphans,
    validation,
)
from cardcensus.sources.schemas import CORE_TABLES, FEEDS
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    run_sql,
    to_tuples,
    write_tables,
)


def test_validation_aggregates_individual_checks(result_of, location):
    def get_reference_rows(job):
        return run_sql(location, read_reference_sql(job)).to_pylist()

    n_bad = Counter({("schema", "tables"): 0, ("schema", "audit_columns"): 0})
    n_bad.update(
        {
            ("orphan", f"{table}.{parent.column}"): 0
            for table, parent in orphans.FOREIGN_KEYS
        }
    )
    n_bad.update({("link", level): 0 for level in orphans.DISCOVERY_LEVELS})
    for row in get_reference_rows(orphans.orphan_rows):
        n_bad["orphan", f"{row['child_table']}.{row['child_column']}"] += row["n_rows"]
    for row in get_reference_rows(orphans.discovery_orphans):
        n_bad["link", row["entity"]] += row["n_children"]
    n_bad.update(
        {
            ("constraint", row["rule"]): row["n_bad"]
            for row in get_reference_rows(constraints.check_constraints)
        }
    )
    n_bad.update(
        {
            ("unique", row["table_name"]): row["repeated_keys"]
            for row in get_reference_rows(duplicates.duplicate_keys)
        }
    )

    outcomes = {
        key: "passed" if not n else "error" if key[0] == "orphan" else "warning"
        for key, n in n_bad.items()
    }
    summary = 100 * list(outcomes.values()).count("passed") / 42, int(
        "error" in outcomes.values()
    )
    assert len(n_bad) == 42
    expected = [(*key, n, outcomes[key], *summary) for key, n in n_bad.items()]
    assert_rows_equal(result_of(validation.warehouse_validate), expected)


def test_validation_skips_missing_tables_and_tolerates_corrupt_tables(spark, tmp_path):
    write_tables(tmp_path, categories=[{}], category_years=[{"year": 2000}])
    legacy_log = make_arrow_table("audit_logs", [{"level": "INFO"}]).drop_columns(
        ["execution_time_ms", "run_id"]
    )
    pq.write_table(legacy_log, tmp_path / "audit_logs.parquet")
    # Deliberately corrupted for the test.
    (tmp_path / "grades.parquet").write_text("this is not Parquet")

    results_df = validation.warehouse_validate(spark, tmp_path, tmp_path)
    actual = {
        subject: rest
        for subject, *rest in to_tuples(results_df, "subject", "n_bad", "outcome")
    }
    assert actual["tables"] == [6, "warning"] and actual["audit_columns"] == [
        1,
        "warning",
    ]
    assert actual["audit_time"] == actual["grades"] == [None, "warning"]
    assert (
        actual["audit_level"] == actual["category_years.category_id"] == [0, "passed"]
    )
    assert not {"cards", "cards.set_id", "years_index", "rollup_scope"} & set(actual)
    summary_df = Warehouse(spark, tmp_path).read(validation.SUMMARY_TABLE)
    assert to_tuples(summary_df, "passed", "errors", "warnings", "exit_code") == [
        (len(actual) - 4, 0, 4, 0)
    ]


def test_validation_scans_the_largest_table_once(spark, hostile):
    with mock.patch.object(checks, "_emit", wraps=checks._emit) as emit_spy:
        validation.warehouse_validate(spark, hostile)
    assert (
        sum("snapshot_id" in call.args[0].columns for call in emit_spy.call_args_list)
        == 1
    )


def test_validate_stored_detects_injected_defects(spark, tmp_path):
    write_tables(
        tmp_path,
        card_sets=[{}],
        set_totals=[{"set_id": 1}, {"set_id": 1}, {"set_id": 5}],
        sets_per_year=[{}],
    )
    warehouse = Warehouse(spark, tmp_path)
    assert validation.validate_stored(warehouse).exit_code == 1
    results = to_tuples(
        warehouse.read(validation.RESULTS_TABLE), "kind", "subject", "n_bad"
    )
    assert sum(n_bad for kind, _, n_bad in results if kind == "table") == 14
    assert_rows_equal(
        [result for result in results if result[0] != "table"],
        [
            ("unique", "card_sets", 0),
            ("unique", "sets_per_year", 0),
            ("unique", "set_totals", 1),
        ]
        + [("orphan", "set_totals.set_id", 1)],
    )


def test_every_record_is_either_clean_or_quarantined(spark, hostile, tmp_path):
    constraints.grade_row_quarantine(spark, hostile, tmp_path)
    warehouse = Warehouse(spark, tmp_path, hostile)
    combined_df = warehouse.read(constraints.CLEAN_TABLE).union(
        warehouse.read(constraints.QUARANTINE_TABLE).drop("reasons")
    )
    assert_rows_equal(combined_df, to_tuples(warehouse.read("grade_rows").distinct()))


def test_declared_rules_are_checked_on_existing_tables(spark, tmp_path):
    rollups = [
        {"scope": "sport"},
        {"scope": "galaxy", "year": "89", "metrics": None},
        {"scope": None, "year": "1989"},
    ]
    location = write_tables(
        tmp_path,
        totals_rollups=rollups,
        populations=[{"count": -1, "total_graded": -2}],
    )
    results_df = constraints.declared_rule_breaches(spark, location)
    rules = ["scope_missing", "metrics_missing", "scope_unknown", "year_format"]
    expected = [("totals_rollups", rule, 3, 1) for rule in rules]
    expected += [
        ("populations", rule, 1, 1) for rule in ("count_negative", "total_below_count")
    ]
    assert_rows_equal(results_df.where("n_bad > 0"), expected)
    assert results_df.count() == 13


def test_catalog(result_of, location):
    expected = []
    for name in (*CORE_TABLES, "audit_logs"):
        table = pq.read_table(f"{location}/{name}.parquet")
        for ordinal, column in enumerate(table.schema, 1):
            data_type = from_arrow_type(column.type).simpleString()
            expected.append(
                (
                    name,
                    column.name,
                    ordinal,
                    data_type,
                    len(table),
                    table[column.name].null_count,
                )
            )
    assert_rows_equal(result_of(catalog.catalog_columns), expected)


def test_row_counts(result_of, location):
    expected = []
    for name in sorted([*CORE_TABLES, *FEEDS, "audit_logs"]):
        table = pq.read_table(f"{location}/{name}.parquet")
        active_count = (
            pc.sum(table["is_active"], min_count=0).as_py()
            if "is_active" in table.column_names
            else None
        )
        expected.append((name, len(table), active_count))
    assert_rows_equal(result_of(catalog.table_row_counts), expected, ordered=True)


def test_duplicate_clusters_never_match_detail_url_to_cert_number(spark, tmp_path):
    identifiers = [
        ("7", None),
        (None, "K7"),
        ("u", "#7"),
        ("u", "07"),
        ("", "none"),
        ("", "n/a"),
    ]
    cards = [
        {"card_uid": uid, "detail_url": url, "cert_number": cert}
        for uid, (url, cert) in zip("abcdef", identifiers)
    ]
    location = write_tables(tmp_path, cards=cards)
    assert_rows_equal(
        duplicates.duplicate_card_clusters(spark, location),
        zip("abcdef", "abbbef", [1, 3, 3, 3, 1, 1]),
    )
