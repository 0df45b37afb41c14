import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from cardcensus.operators import sparse_join
from cardcensus.operators.merge import read_matching_rows
from cardcensus.sources.layouts import ClusteredLayout
from cardcensus.sources.table import Table
from tests.support import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(sparse_join, "_FILTER_WORDS", filter_words)
    df = spark.range(900)
    lookup_df = spark.range(0, 2000, 3).select(col("id").alias("key"), -col("id"))
    lookup_df = lookup_df.toDF("key", "note")
    expected = [(n, None if n % 3 else -n) for n in range(900)]
    assert_rows_equal(
        sparse_join.sparse_left_join(df, col("id"), lookup_df, "found"), expected
    )
    assert_rows_equal(
        sparse_join.sparse_anti_join(df, col("id"), lookup_df.select("key")),
        [(n,) for n in range(900) if n % 3],
    )


def test_unmatched_rows_bypass_the_shuffle(spark, as_if_large):
    candidates_df, unmatched_df = sparse_join.split_by_bloom_filter(
        spark.range(10_000), col("id"), spark.range(100)
    )
    assert 100 <= candidates_df.count() < 110
    assert "SortMergeJoin" not in get_physical_plan(unmatched_df)


@pytest.mark.parametrize("filter_words, scans", [(1, 1), (2**20, 2)])
def test_large_input_is_scanned_once_when_bloom_filter_is_saturated(
    spark, monkeypatch, filter_words, scans
):
    monkeypatch.setattr(sparse_join, "_FILTER_WORDS", filter_words)
    monkeypatch.setattr(sparse_join, "SMALL_INPUT_BYTES", 0)
    unmatched_df = sparse_join.sparse_anti_join(
        spark.range(900), col("id"), spark.range(0, 2000, 3)
    )
    assert (
        unmatched_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Range (0, 900")
        == scans
    )
    assert_rows_equal(unmatched_df, [(n,) for n in range(900) if n % 3])


@pytest.mark.parametrize("small_input_bytes", [0, 2**30])
def test_removes_duplicates_at_any_input_size(spark, monkeypatch, small_input_bytes):
    monkeypatch.setattr(sparse_join, "SMALL_INPUT_BYTES", small_input_bytes)
    df = (
        spark.range(300)
        .selectExpr("nullif(least(id, 200) % 150, 7) AS id")
        .withColumn("page", md5(F.bin("id")))
    )
    assert_rows_equal(
        sparse_join.deduplicate_by_id(df, "id"), map(tuple, df.distinct().collect())
    )


def test_pushdown_stops_scanning_when_values_exceed_in_list_limit(spark, tmp_path):
    table = Table(spark, tmp_path, layout=ClusteredLayout(["name"], ["name"]))
    table.replace(spark.sql("SELECT '7' AS name"))
    batch_df = spark.range(0, 100_000, 1, 2).selectExpr(
        "if(id < 50000, string(id), raise_error('read too far')) AS name"
    )
    assert " IN " not in get_physical_plan(
        read_matching_rows(table, batch_df, ["name"])
    )


@pytest.mark.parametrize(
    ("count", "last", "found"),
    [
        (0, "'b'", ""),
        (3, "'b'", "ab"),
        (20_000, "'b'", "ab"),
        (3, "NULL", "abc"),
        (20_000, "NULL", "abc"),
    ],
)
def test_low_cardinality_values_are_pushed_down_regardless_of_duplicates(
    spark, count, last, found
):
    values_df = spark.range(count).selectExpr(f"if(id < {count - 1}, 'a', {last})")
    names_df = spark.sql("SELECT explode(array('a', 'b', 'c')) AS name")
    assert_rows_equal(
        names_df.filter(sparse_join.build_pushdown_filter("name", values_df)),
        zip(found),
    )
