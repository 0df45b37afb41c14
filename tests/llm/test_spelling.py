import random
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cardcensus.llm import spelling
from cardcensus.llm.letter_tree import (
    WordTree,
    to_code_points,
    build_forest,
    letter_counts,
    range_search,
)
from cardcensus.llm.spelling import count_words, group_variants, extract_words
from cardcensus.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    corpus,
    is_one_edit_apart,
    letter_runs,
    find_spelling_variants,
)
from tests.support import assert_rows_equal


def vocabulary(spark, rows):
    conflicting_columns = {
        name: lit(name)
        for name in ("form", "root", "near", "length", "cell", "tile", "other")
    }
    return create_literal_df(spark, rows, "word string, n long").withColumns(
        conflicting_columns
    )


def to_code_point_matrix(words: list[str]) -> np.ndarray:
    return to_code_points(pa.array(words)).reshape(len(words), -1)


@given(st.data(), st.integers(1, 7), st.booleans())
def test_word_tree_finds_each_single_edit_match_once(data, length, is_insertion):
    def draw_words(size: int) -> list[str]:
        return data.draw(
            st.lists(
                st.text("abéï😀", min_size=size, max_size=size), min_size=1, unique=True
            )
        )

    indexed_words = draw_words(length)
    edited = [
        word[:pos] + "a" + word[pos + 1 - is_insertion :]
        for word in indexed_words
        for pos in range(length)
    ]
    queries = draw_words(length + is_insertion) + edited
    actual = [
        pair
        for batch in WordTree(to_code_point_matrix(indexed_words)).neighbours(
            to_code_point_matrix(queries)
        )
        for pair in zip(*batch)
    ]
    expected = [
        (a, b)
        for a, query in enumerate(queries)
        for b, word in enumerate(indexed_words)
        if is_one_edit_apart(query, word)
    ]
    assert sorted(actual) == expected


def test_range_search_returns_exactly_the_letter_counts_within_distance_two():
    rng = random.Random(1)
    words = sorted(
        {"".join(sorted(rng.sample("abcdefghijkl" * 3, 8))) for _ in range(400)}
    )
    points = letter_counts(to_code_point_matrix(words), np.full(len(words), 8))
    roots = np.zeros(len(words), int)
    forest, leaves = build_forest(points, roots, 1, tight=True)
    counts = list(enumerate(map(Counter, words)))
    expected = {
        (a, leaves[b])
        for a, left in counts
        for b, right in counts
        if (left - right).total() <= 1
    }
    assert set(zip(*range_search(forest, points, roots, 1, 1))) == expected


def test_group_variants_resolves_forms_ties_and_roots(spark):
    counts = {
        "colour": 1000,
        "color": 100,
        "colr": 10,
        "clr": 1,
        "cl": 1,
        "dolor": 100,
        "xolor": 3,
        "colours": 101,
    }
    expected = [
        ("colour", None, "colour", 1000, 2, None),
        ("color", "colour", "colour", 100, 4, 1000),
        ("colr", "color", "colour", 10, 2, 100),
        ("clr", "colr", "colour", 1, 2, 10),
        ("cl", None, "cl", 1, 1, None),
        ("dolor", None, "dolor", 100, 2, None),
        ("xolor", "color", "colour", 3, 2, 100),
        ("colours", None, "colours", 101, 1, None),
    ]
    assert_rows_equal(group_variants(vocabulary(spark, counts.items())), expected)


@pytest.mark.parametrize("sample_words", [10_000, 40])
def test_finds_all_pairs_across_partitions_with_anagram_skew(
    spark, as_if_large, monkeypatch, sample_words
):
    limits = {
        "_MIN_CELL_WORDS": 20,
        "_MAX_CELL_WORDS": 20,
        "_MEMBER_LETTERS": 500,
        "_VISITOR_LETTERS": 900,
    }
    for name, value in (limits | {"SAMPLE_WORDS": sample_words}).items():
        monkeypatch.setattr(spelling, name, value)
    rng = random.Random(sample_words)
    words = {"".join(rng.choices("abcdeñ字", k=rng.randint(1, 7))) for _ in range(900)}
    words |= {
        *map("".join, permutations("aabcde")),
        "a" * 40,
        "a" * 41,
        "a" * 20 + "b" + "a" * 20,
    }
    counts = {word: 4 ** rng.randrange(8) for word in sorted(words)}
    assert_rows_equal(
        group_variants(vocabulary(spark, counts.items())),
        find_spelling_variants(counts),
    )


def test_sums_duplicate_word_counts_and_ignores_invalid_rows(spark):
    rows = [
        ("word", 6),
        ("word", 6),
        ("ward", 1),
        (None, 5),
        ("", 5),
        ("cord", None),
        ("lord", 0),
    ]
    assert_rows_equal(
        group_variants(vocabulary(spark, rows)),
        find_spelling_variants({"word": 12, "ward": 1}),
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, "ÉCLAIRS-Éclairs1éclairs éclairs " + "x" * 70_001)] * 2],
)
def test_handles_edge_case_documents(spark, rows):
    counts = Counter(
        word for _, text in rows for word in letter_runs(text) if len(word) >= 7
    )
    assert_rows_equal(
        group_variants(count_words(extract_words(corpus(spark, rows)))),
        find_spelling_variants(counts),
    )
