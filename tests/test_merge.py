import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from cardcensus.operators.merge import PreparedMerge, MergePolicy, merge_into
from cardcensus.operators.skew import ROWS_PER_SALT_SETTING
from cardcensus.session import create_literal_df, session_settings
from cardcensus.sources.layouts import ClusteredLayout
from cardcensus.sources.revisions import ACTION_COLUMN
from cardcensus.sources.table import Table
from tests.support import assert_rows_equal, count_shuffled_rows, to_tuples

VALUE_COLUMNS = ("overwritten", "patched", "supplied", "inserted", "least", "most")
VALUE_COLUMNS_DDL = ", ".join(f"{name} INT" for name in VALUE_COLUMNS)
RECORDS_SCHEMA = f"key STRING, scraped_at INT, record_id INT, omitted ARRAY<STRING>, {VALUE_COLUMNS_DDL}"

POLICY = MergePolicy(
    ("key",),
    overwrite=("overwritten",),
    patch=("patched",),
    if_supplied=("supplied",),
    insert_only=("inserted",),
    earliest=("least",),
    latest=("most",),
)


def merge_sequentially(state: dict, records: list[tuple]) -> None:
    for key, _, _, omitted, *values in sorted(records, key=lambda record: record[1:3]):
        incoming = dict(zip(VALUE_COLUMNS, values))
        row = state.setdefault(
            key, dict.fromkeys(VALUE_COLUMNS) | {"inserted": incoming["inserted"]}
        )
        row["overwritten"] = incoming["overwritten"]
        if incoming["patched"] is not None:
            row["patched"] = incoming["patched"]
        if "supplied" not in (omitted or []):
            row["supplied"] = incoming["supplied"]
        for name, agg_func in (("least", min), ("most", max)):
            row[name] = agg_func({row[name], incoming[name]} - {None}, default=None)


def test_batch_merge_matches_sequential_merge(spark, as_if_large, tmp_path):
    table = Table(
        spark,
        tmp_path,
        StructType.fromDDL(
            f"id BIGINT, key STRING, {VALUE_COLUMNS_DDL}, is_active BOOLEAN"
        ),
    )
    rng, state, ids = random.Random(3), {}, {}
    keys = [None, "", *["hot"] * 20, *map(str, range(40))]
    for batch in range(3):
        records = [
            (
                rng.choice(keys),
                rng.randrange(4),
                batch * 100 + i,
                rng.choice([None, [None], ["supplied"]]),
            )
            + tuple(rng.choice([None, 1, 2, 3]) for _ in VALUE_COLUMNS)
            for i in range(70)
        ]
        existing_keys, batch_keys = set(state), {record[0] for record in records}
        merge_sequentially(state, records)
        merged_df = merge_into(
            table, create_literal_df(spark, records * 2, RECORDS_SCHEMA), POLICY
        )

        assert_rows_equal(
            table.read().drop("id"),
            [(key, *row.values(), True) for key, row in state.items()],
        )
        assert_rows_equal(merged_df.drop("action"), to_tuples(table.read()))
        actions = {
            key: (
                "inserted"
                if key not in existing_keys
                else "updated" if key in batch_keys else "untouched"
            )
            for key in state
        }
        assert dict(to_tuples(merged_df, "key", "action")) == actions
        previous_ids = ids
        ids = dict(to_tuples(table.read(), "key", "id"))
        assert previous_ids.items() <= ids.items() and sorted(ids.values()) == list(
            range(1, len(state) + 1)
        )

    rows_before = to_tuples(table.read())
    merge_into(table, create_literal_df(spark, records, RECORDS_SCHEMA), POLICY)
    assert_rows_equal(table.read(), rows_before)


@pytest.mark.parametrize(
    ("stored_order", "winner"), [((), "late"), (("scraped_at", "record_id"), "newest")]
)
def test_late_record_overwrites_only_without_stored_order(
    spark, tmp_path, stored_order, winner
):
    schema = "key INT, scraped_at INT, record_id INT, value STRING"
    table = Table(spark, tmp_path, StructType.fromDDL(f"id BIGINT, {schema}"))
    policy = MergePolicy(
        ("key",),
        overwrite=("scraped_at", "record_id", "value"),
        stored_order=stored_order,
    )
    for record in [(1, 5, 2, "newest"), (1, 5, 1, "late")]:
        merge_into(table, create_literal_df(spark, [record], schema), policy)
    assert to_tuples(table.read(), "value") == [(winner,)]


@pytest.mark.parametrize("hot_from", ["2", "1000"])
def test_clustered_merge_matches_unclustered_merge(spark, tmp_path, hot_from):
    rng = random.Random(4)
    schema = f"id BIGINT, key STRING, {VALUE_COLUMNS_DDL}"
    keys = [None, "", "twice", "twice", *map(str, range(20))]
    existing_rows = [
        (i, key, *[2] * len(VALUE_COLUMNS))
        for i, key in enumerate([*keys[:12], "left alone"], start=1)
    ]
    records = [
        (rng.choice(keys), rng.randrange(4), i, rng.choice([None, ["supplied"]]))
        + tuple(rng.choice([None, 1, 2, 3]) for _ in VALUE_COLUMNS)
        for i in range(150)
    ]
    results = []
    for name, layout in (
        ("plain", None),
        ("clustered", ClusteredLayout(["least"], ["key"])),
    ):
        table = Table(spark, tmp_path / name, row_key=["id"], layout=layout)
        table.replace(create_literal_df(spark, existing_rows, schema))
        with session_settings(spark, {ROWS_PER_SALT_SETTING: hot_from}):
            merged_df = merge_into(
                table, create_literal_df(spark, records, RECORDS_SCHEMA), POLICY
            )
        assert_rows_equal(merged_df.drop("action"), to_tuples(table.read()))
        assert sorted(to_tuples(table.read(), "id")) == [
            (i + 1,) for i in range(table.last_id())
        ]
        results.append(
            [
                (row[0] if row[0] <= len(existing_rows) else None, *row[1:])
                for row in to_tuples(merged_df)
            ]
        )
    assert_rows_equal(*results)


@pytest.mark.parametrize("layout", [None, ClusteredLayout(["key"])])
def test_derived_column_is_written_only_for_changed_rows(spark, tmp_path, layout):
    table = Table(spark, tmp_path, row_key=["id"], layout=layout)
    existing_rows = [
        (1, None, None, None),
        (2, "", 1, 7),
        (3, "twice", 1, 7),
        (4, "twice", 1, 8),
        (5, "unlinked", 1, 9),
    ]
    table.replace(
        create_literal_df(
            spark, existing_rows, "id BIGINT, key STRING, value INT, link INT"
        )
    )
    source_rows = [
        (None, None, None),
        ("", 1, None),
        ("twice", 1, None),
        ("unlinked", 1, None),
        ("new", None, None),
    ]
    source_df = create_literal_df(
        spark, source_rows * 2, "key STRING, value INT, link INT"
    )
    policy = MergePolicy(
        ("key",), order=("value",), overwrite=("value",), patch=("link",)
    )

    def add_link(df):
        return df.withColumn("link", when(~col("key").eqNullSafe("unlinked"), 7))

    expected_changes = [
        (1, None, None, 7, "updated"),
        (4, "twice", 1, 7, "updated"),
        (6, "new", None, 7, "inserted"),
    ]
    for batch_df in (source_df, source_df, source_df.limit(0)):
        PreparedMerge(table, batch_df, policy).apply(add_link)
        assert_rows_equal(
            table.changes_since(1)["id", "key", "value", "link", ACTION_COLUMN],
            expected_changes,
        )
    assert_rows_equal(
        table.read()["id", "link"], [(1, 7), (2, 7), (3, 7), (4, 7), (5, 9), (6, 7)]
    )


def test_clustered_merge_shuffles_batch_once_to_merge_and_once_to_write(
    spark, as_if_large, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path, row_key=["id"], layout=ClusteredLayout(["value"]))
    table.replace(spark.range(1, 6001).selectExpr("id", "id AS key", "0L AS value"))
    shuffled_row_counts = []
    original_write = DataFrameWriter.parquet

    def counting_write(writer, *args, **kwargs):
        shuffled_row_counts.append(count_shuffled_rows(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", counting_write)
    source_df = spark.range(1, 12_001).selectExpr("id AS key", "id AS value")
    merge_into(
        table, source_df, MergePolicy(("key",), order=("value",), overwrite=("value",))
    )
    assert sum(shuffled_row_counts) == 6000 + 2 * 12_000
    assert_rows_equal(table.read(), [(i,) * 3 for i in range(1, 12_001)])
