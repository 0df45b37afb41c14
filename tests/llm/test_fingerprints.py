import random
import re
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from cardcensus.llm import fingerprints as sketches
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    random_text,
    collect_checked_rows,
    shingle_set,
)
from tests.support import assert_rows_equal, get_physical_plan


def estimate_similarities(spark, pairs: list[tuple], k: int) -> list[tuple]:
    texts = spark.createDataFrame(pairs, "a string, b string")
    a, b = col("a"), col("b")
    sketched = texts.select(
        sketches.sketch(a, k).alias("a"), sketches.sketch(b, k).alias("b")
    )
    metrics = (
        sketches.estimate_jaccard(a, b, k),
        sketches.estimate_containment(a, b, k),
        sketches.estimate_distinct_shingles(a, k),
    )
    return [tuple(row) for row in sketched.select(*metrics).collect()]


def compute_exact_similarities(pairs: list[tuple]) -> list[tuple]:
    shingle_sets = [(shingle_set(a, 5), shingle_set(b, 5)) for a, b in pairs]
    return [
        (len(a & b) / len(a | b), len(a & b) / len(a), len(a)) for a, b in shingle_sets
    ]


def make_overlapping_texts(n_words: int) -> list[tuple[str, str]]:
    rng = random.Random(n_words)
    overlaps = [random_text(rng, rng.randrange(1, n_words)) for _ in range(60)]
    return [
        (
            f"{random_text(rng, rng.randrange(n_words))} {overlap}",
            f"{overlap}\n{random_text(rng, n_words)}",
        )
        for overlap in overlaps
    ]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        *make_overlapping_texts(20),
        ("One two", " one\tTWO "),
        ("a " * 500, "a a a a a"),
        ("ab c", "a bc"),
    ]
    assert estimate_similarities(spark, pairs, 64) == compute_exact_similarities(pairs)


def test_estimates_are_close_and_unbiased_for_large_sets(spark):
    pairs = make_overlapping_texts(3000)
    comparisons = zip(
        estimate_similarities(spark, pairs, 256), compute_exact_similarities(pairs)
    )
    errors = [
        (estimate[0] - exact[0], estimate[1] - exact[1], estimate[2] / exact[2] - 1)
        for estimate, exact in comparisons
    ]
    for metric_errors in zip(*errors):
        assert abs(mean(metric_errors)) < 0.02 and max(map(abs, metric_errors)) < 0.25


def test_estimates_for_empty_sets(spark):
    assert estimate_similarities(
        spark, [(None, " "), ("", "word"), ("word", None)], 64
    ) == [(1, 1, 0), (0, 1, 0), (0, 0, 1)]


def test_compares_text_columns_within_row(spark):
    docs = corpus(spark, [(1, "a b c d e f")]).withColumns(
        {"longer": lit("a b c d e f g h"), "same": col("text")}
    )
    (row,) = collect_checked_rows(sketches.compare_texts(docs, ["longer", "same"]))
    assert (row["near_longer"], row["within_longer"], row["near_same"]) == (0.5, 1, 1)
    assert row["longer_fingerprint"] != row["same_fingerprint"] == row["fingerprint"]


def test_scripts_without_spaces_are_shingled_by_character(spark):
    # Synthetic Han text, including characters outside the Basic Multilingual Plane.
    chars = random.Random(2).choices(
        [chr(start + offset) for start in (0x4E00, 0x20000) for offset in range(200)],
        k=5000,
    )
    texts = [
        "".join(chars),
        " ".join(chars),
        "".join([*chars[:99], "字", *chars[100:]]),
        "plain words",
        None,
    ]
    docs = corpus(spark, enumerate(texts))
    char_sketches = [
        row["sketch"]
        for row in collect_checked_rows(
            sketches.fingerprint(docs, unspaced=["Han", "Thai"])
        )
    ]
    word_sketches = [
        row["sketch"] for row in collect_checked_rows(sketches.fingerprint(docs))
    ]
    assert (
        char_sketches[0] == char_sketches[1] == word_sketches[1]
        and char_sketches[3:] == word_sketches[3:]
    )
    assert len({*char_sketches[0]} & {*char_sketches[2]}) >= 60 and not {
        *word_sketches[0]
    } & {*word_sketches[2]}


def test_merged_chunk_sketches_equal_full_text_sketch(spark, as_if_large):
    words = random_text(random.Random(1), 30_000).split()
    chunks = [
        ("long", " ".join(words[start : start + 104]))
        for start in range(0, len(words), 100)
    ]
    texts = spark.createDataFrame(
        [*chunks, *chunks[:9], (None, "a b"), ("none", None)],
        "name string, text string",
    )
    full_texts = spark.createDataFrame(
        [("long", " ".join(words)), (None, "a b"), ("none", "")], texts.schema
    )
    merged = sketches.merge_sketches(sketches.fingerprint(texts), ["name"])
    assert_rows_equal(
        merged,
        map(tuple, sketches.fingerprint(full_texts).select("name", "sketch").collect()),
    )

    first, second, full = (
        sketches.sketch(lit(" ".join(chunk)))
        for chunk in (words[:504], words[500:], words)
    )
    assert spark.range(1).select(sketches.merge(first, second) == full).first()[0]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_fingerprints_round_trip_without_udfs_or_shuffles(spark, rows):
    result = sketches.fingerprint(corpus(spark, rows)).withColumn(
        "restored", sketches.sketch_from_hex(col("fingerprint"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    actual = collect_checked_rows(result)
    assert [row["n_shingles"] for row in actual] == [
        len(shingle_set(text, 5)) for _, text in rows
    ]
    assert all(row["restored"] == row["sketch"] for row in actual)
