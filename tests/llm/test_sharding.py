import math
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit, timestamp_seconds, when

from cardcensus.llm.queries import document_shards
from cardcensus.llm.sharding import assign_shards, assign_slots, write_shards
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SAMPLE,
    corpus,
    random_text,
    collect_checked_rows,
    load_sample_texts,
)
from tests.support import get_physical_plan, sample


def group_by_shard(rows: list, column: str) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row[column])
    return dict(sorted(shards.items()))


def assert_balanced(rows: list, n_shards: int, text_col: str = "text") -> None:
    """Assert that duplicate groups that fit in a shard are not split, and shard sizes deviate from the mean by at most the largest such group or row."""
    groups = defaultdict(list)
    sizes_by_shard = group_by_shard(rows, "size")
    for row in rows:
        groups[row[text_col], row["size"]].append(row["shard"])
    mean_size = sum(row["size"] for row in rows) / n_shards
    small_groups = [
        (size * len(shard_ids), set(shard_ids))
        for (_, size), shard_ids in groups.items()
        if size * len(shard_ids) <= mean_size
    ]
    assert all(len(shard_ids) == 1 for _, shard_ids in small_groups)
    tolerance = max(*(size for size, _ in small_groups), *(row["size"] for row in rows))
    assert list(sizes_by_shard) == list(range(n_shards))
    assert all(
        abs(sum(sizes) - mean_size) <= tolerance for sizes in sizes_by_shard.values()
    )


def reference_kd_tree_shards(
    points: list[tuple], first_shard: int, n_leaves: int
) -> dict[str, int]:
    """Map each text to its shard by sorting the (coordinates, bytes, text) points at every k-d tree node."""
    if n_leaves == 1 or not points:
        return {text: first_shard for _, _, text in points}
    widths = [
        max(axis_values) - min(axis_values)
        for axis_values in zip(*(coords for coords, _, _ in points))
    ]
    ordered = sorted(points, key=lambda point: point[0][widths.index(max(widths))])
    remaining_bytes = sum(size for _, size, _ in points) * (n_leaves // 2) / n_leaves
    split = 0
    while split < len(ordered) and remaining_bytes >= ordered[split][1] / 2:
        remaining_bytes = remaining_bytes - ordered[split][1]
        split = split + 1
    n_left = n_leaves // 2
    return reference_kd_tree_shards(
        ordered[:split], first_shard, n_left
    ) | reference_kd_tree_shards(
        ordered[split:], first_shard + n_left, n_leaves - n_left
    )


def assert_contiguous_slots(rows: list) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by_shard(rows, "slot").values()
    )


def test_splits_at_weighted_median(spark):
    docs = corpus(
        spark, [(doc_id, f"{doc_id:09d}") for doc_id in range(100)] + [(100, "x" * 499)]
    )
    rows = collect_checked_rows(assign_shards(docs, 2, dimensions=["doc_id"]))
    assert [sorted(ids) for ids in group_by_shard(rows, "doc_id").values()] == [
        list(range(75)),
        list(range(75, 101)),
    ]


def test_splits_on_widest_dimension(spark):
    grid = corpus(spark, [(doc_id, f"{doc_id:03d}") for doc_id in range(256)])
    grid = grid.withColumns(
        {"x": col("doc_id") % 16, "y": timestamp_seconds(expr("doc_id div 16"))}
    )
    rows = collect_checked_rows(assign_shards(grid, 4, dimensions=["x", "y"]))
    assert all(
        row["shard"] == 2 * (row["x"] >= 8) + (row["doc_id"] >= 128) for row in rows
    )


@pytest.mark.parametrize("shards", [7, 16])
def test_shards_match_reference_kd_tree(spark, shards):
    rng, n_docs = random.Random(4), 600
    texts = [
        f"{group} " * (1 + group % 23) for group in rng.choices(range(400), k=n_docs)
    ]
    points = list(zip(*(rng.sample(range(10**6), n_docs) for _ in "xyz")))
    rows = [
        (doc_id, text, *point)
        for doc_id, (text, point) in enumerate(zip(texts, points))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, x int, y int, z int")
    sharded = assign_shards(docs, shards, dimensions=["x", "y", "z"])
    assert "NestedLoopJoin" not in get_physical_plan(sharded)

    ranges = [(min(axis_values), max(axis_values)) for axis_values in zip(*points)]
    groups = defaultdict(list)
    for text, point in zip(texts, points):
        groups[text].append(
            [(value - low) / (high - low) for value, (low, high) in zip(point, ranges)]
        )
    expected = reference_kd_tree_shards(
        [
            (min(group_points), (len(text) + 1) * len(group_points), text)
            for text, group_points in groups.items()
        ],
        0,
        shards,
    )
    assert dict(sharded["doc_id", "shard"].collect()) == dict(
        enumerate(map(expected.get, texts))
    )


def test_shards_meet_target_size_with_skewed_source_and_duplicates(
    spark, as_if_large, tmp_path
):
    rng = random.Random(1)
    texts = [random_text(rng, rng.randrange(60)) + str(i) for i in range(2000)] + [
        "a flood of copies " * 9
    ] * 1500
    texts += [f"pair {i // 2}" for i in range(400)]
    source = when(col("doc_id") % 3 > 0, "hot").when(
        col("doc_id") % 2 > 0, col("doc_id").cast("string")
    )
    docs = corpus(spark, enumerate(texts)).withColumns(
        {"source": source, "lang": lit("en"), "n_chars": lit(5)}
    )
    sharded = assign_shards(docs, target_bytes=100_000)
    rows = collect_checked_rows(sharded)
    assert_balanced(rows, math.ceil(sum(len(text) + 1 for text in texts) / 100_000))
    assert (
        len(
            {
                (row["text"], row["shard"])
                for row in rows
                if row["text"].startswith("pair")
            }
        )
        == 200
    )

    write_shards(sharded, str(tmp_path / "shards"))
    stored = collect_checked_rows(
        spark.read.parquet(str(tmp_path / "shards" / "shard=3"))
    )
    assert sorted(row["doc_id"] for row in stored) == sorted(
        group_by_shard(rows, "doc_id")[3]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []])
def test_assigns_shard_and_slot_to_edge_case_rows(spark, rows):
    non_finite_score = when(col("doc_id") == 9001, math.nan).when(
        col("doc_id") == 9002, math.inf
    )
    docs = corpus(spark, rows).withColumns(
        {"score": non_finite_score, "shard": lit("old"), "slot": lit("old")}
    )
    actual = collect_checked_rows(
        assign_slots(assign_shards(docs, 16, dimensions=["doc_id", "score"]))
    )
    assert sorted(row["size"] for row in actual) == sorted(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert all(0 <= row["shard"] < 16 for row in actual)
    assert_contiguous_slots(actual)


def test_document_shards_query_on_sample_data(spark):
    rows = document_shards(spark, sample(SAMPLE)).collect()
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in load_sample_texts().items()
    }
    assert (
        len(rows) == len(expected)
        and {row.doc_id: (row["size"], row.text_crc32) for row in rows} == expected
    )
    assert_balanced(rows, 16, "text_crc32")
    assert_contiguous_slots(rows)
