"""Tests for spelling normalization. The misspelled texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from cardcensus.llm.respelling import normalize_spelling
from cardcensus.llm.spelling import count_words, group_variants, extract_words
from cardcensus.operators import sparse_join
from cardcensus.session import create_literal_df
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    corpus,
    letter_runs,
    find_spelling_variants,
)
from tests.support import assert_rows_equal


def make_variants_df(spark, *rows: tuple):
    return create_literal_df(spark, rows, "word string, root string")


def test_replaces_whole_words_once_and_preserves_case(spark):
    cases = {
        "colr, Colr\r\nCOLR colrs 1colr_": (
            "colour, Colour\r\nCOLOUR colrs 1colour_",
            4,
        ),
        "éclar Éclar éCLAR 😀": ("éclair Éclar éCLAIR 😀", 2),
        "colour": ("hue", 1),
        "same words": ("same words", 0),
        "colr " * 200_000: ("colour " * 200_000, 200_000),
    }
    rows = [
        ("colr", "colour"),
        ("colr", "colr"),
        ("colr", "dolor"),
        ("colour", "hue"),
        ("éclar", "éclair"),
    ]
    variants = make_variants_df(
        spark, *rows, ("same", "same"), ("words", None), (None, "none")
    )
    actual = normalize_spelling(corpus(spark, [(1, text) for text in cases]), variants)
    assert_rows_equal(actual["text", "n_respelt"], cases.values())


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_preserves_edge_case_rows_and_other_columns(spark, rows):
    def make_expected_row(doc_id: int | None, text: str | None) -> tuple:
        return (
            doc_id,
            text and text.replace("row", "line"),
            *CONFLICTING_COLUMNS,
            (text or "").count("row"),
        )

    assert_rows_equal(
        normalize_spelling(
            corpus(spark, rows), make_variants_df(spark, ("row", "line"))
        ),
        [make_expected_row(*row) for row in rows],
    )


def test_normalizes_spelling_with_corpus_derived_roots(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sparse_join, "SMALL_INPUT_BYTES", 0)
    rng = random.Random(3)
    weights = {
        "population": 900,
        "populaton": 50,
        "poplaton": 2,
        "grading": 30,
        "gradings": 20,
    }
    rows = [
        (doc_id, " ".join(rng.choices(list(weights), weights.values(), k=40)))
        for doc_id in range(90)
    ]
    counts = Counter(word for _, text in rows for word in letter_runs(text))
    roots = {word: root for word, _, root, *_ in find_spelling_variants(counts)}
    assert roots["poplaton"] == "population" and roots["gradings"] == "gradings"
    docs = corpus(spark, rows)
    actual = normalize_spelling(docs, group_variants(count_words(extract_words(docs))))[
        "doc_id", "text"
    ]
    assert_rows_equal(
        actual,
        [
            (doc_id, re.sub(r"\w+", lambda match: roots[match[0]], text))
            for doc_id, text in rows
        ],
    )
