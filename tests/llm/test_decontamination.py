import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardcensus.llm import postings
from cardcensus.llm.arrays import sizes_to_offsets
from cardcensus.llm.decontamination import measure_contamination, drop_contaminated
from cardcensus.llm.phrase_index import build_index, find_passages
from cardcensus.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SAMPLE,
    corpus,
    find_ngram_overlaps,
    random_text,
    collect_checked_rows,
    load_sample_texts,
    sha256,
)
from tests.support import assert_rows_equal, sample, read_stored_rows, to_tuples

ITEMS_SCHEMA = "item_id long, text string"


def contains_subsequence(words: list[int], phrase: list[int]) -> bool:
    remaining = iter(words)
    return all(term in remaining for term in phrase)


@given(st.lists(st.sets(st.integers(0, 2**30), min_size=1), min_size=1))
def test_postings_compression_round_trips(position_sets):
    positions = np.concatenate([sorted(members) for members in position_sets])
    offsets = sizes_to_offsets(list(map(len, position_sets)))
    restored = postings.decompress(postings.compress(positions, offsets))
    assert [array.tolist() for array in restored] == [
        positions.tolist(),
        offsets.tolist(),
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=30),
    st.lists(st.integers(0, 3), min_size=1, max_size=4),
    st.integers(0, 3),
)
def test_proximity_matches_are_minimal_ordered_spans(words, phrase, slop):
    terms, sizes = np.unique(words, return_counts=True)
    index = postings.Postings(
        terms,
        postings.compress(np.argsort(words, kind="stable"), sizes_to_offsets(sizes)),
    )
    actual = {
        (first, last)
        for batch in index.find(np.array([phrase]), slop)
        for _, first, last in batch.T.tolist()
    }
    assert actual == {
        (first, last)
        for first in range(len(words))
        for last in range(first, min(first + len(phrase) + slop, len(words)))
        if contains_subsequence(span := words[first : last + 1], phrase)
        and not contains_subsequence(span[1:], phrase)
        and not contains_subsequence(span[:-1], phrase)
    }


@pytest.mark.parametrize("window", [3, 10])
def test_contamination_matches_brute_force_ngram_scan(spark, as_if_large, window):
    rng = random.Random(window)
    items = [
        (item_id, random_text(rng, rng.randrange(3, 25), 6)) for item_id in range(25)
    ]
    items += [
        (30, None),
        (31, "..."),
        (None, "Delivered, TWICE"),
        (32, "字字"),
        (33, "äö"),
        items[3],
        (3, "share one"),
    ]
    rows = [
        (
            doc_id,
            f"{random_text(rng, 30, 6)} {rng.choice(items[:25])[1][:60].upper()}-w1",
        )
        for doc_id in range(150)
    ]
    rows += [*EDGE_CASE_ROWS, (200, random_text(rng, 60_000, 6))]
    actual = measure_contamination(
        build_index(corpus(spark, rows)),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        window,
    )
    expected = find_ngram_overlaps([text for _, text in rows], items, window)
    assert_rows_equal(
        to_tuples(actual, "doc_id", "n_words", "n_hit", "items"),
        [(r[0], *e) for r, e in zip(rows, expected)],
    )


@pytest.mark.parametrize(
    ("segment_words", "segments"), [(1000, range(3, 6)), (10**6, [1])]
)
def test_segment_accumulates_batches_until_full(
    spark, tiny_batches, segment_words, segments
):
    rng = random.Random(4)
    rows = [
        (doc_id, random_text(rng, 40, 300) if doc_id % 3 else "." * 600)
        for doc_id in range(150)
    ] + EDGE_CASE_ROWS
    items = [(item_id, rows[item_id][1][30:130]) for item_id in range(1, 150, 6)]
    index = build_index(corpus(spark, rows, partitions=1), segment_words=segment_words)
    assert index.select("segment").distinct().count() in segments
    actual = measure_contamination(index, spark.createDataFrame(items, ITEMS_SCHEMA))
    expected = find_ngram_overlaps([text for _, text in rows], items, 10)
    assert_rows_equal(
        to_tuples(actual, "doc_id", "n_words", "n_hit", "items"),
        [(r[0], *e) for r, e in zip(rows, expected)],
    )


def test_stored_index_finds_exact_and_near_matches_for_any_block_size(spark, tmp_path):
    texts = ["x a b c d e", "a b x x c d", "a b x x x c d", "y a b", "c d y", "d c b a"]
    build_index(corpus(spark, enumerate(texts), partitions=1), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    items = spark.createDataFrame(
        [(7, "a b c d e"), (8, "y"), (9, "never there")], ITEMS_SCHEMA
    )
    expected = [
        (0, "7", 1, 6, True),
        (1, "7", 0, 6, False),
        (3, "8", 0, 1, True),
        (4, "8", 2, 3, True),
    ]
    for block_bytes in (5, 1000):
        actual = find_passages(index, items, window=4, slop=2, block_bytes=block_bytes)
        assert_rows_equal(
            actual.select("key.doc_id", "item_id", "start", "end", "exact"), expected
        )


def test_drops_only_contaminated_rows(spark):
    item = random_text(random.Random(1), 30)
    short_overlap_row = (3, " ".join(item.split()[:9]))
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, f"as in {item[20:110]}"),
            (None, item),
            (9005, item),
            short_overlap_row,
        ],
    )
    clean_docs = drop_contaminated(
        docs, spark.createDataFrame([(1, item)], ITEMS_SCHEMA)
    )
    assert clean_docs.columns == docs.columns
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in collect_checked_rows(clean_docs)],
        [*EDGE_CASE_ROWS, short_overlap_row],
    )


def test_handles_empty_tables(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    items = spark.createDataFrame([(1, "word")], ITEMS_SCHEMA)
    assert to_tuples(
        measure_contamination(build_index(corpus(spark, [(1, "word")])), empty_items)
    ) == [(1, 1, 0, [], 0, [])]
    assert measure_contamination(build_index(corpus(spark, [])), items).count() == 0
    assert drop_contaminated(corpus(spark, [(1, None)]), items).count() == 1


def test_benchmark_overlap_query_on_sample_data(spark):
    texts = load_sample_texts()
    items = [
        (row["item_id"], row["text"])
        for row in read_stored_rows(sample(SAMPLE), "benchmark")
    ]
    expected = [
        (doc_id, n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in zip(
            texts, find_ngram_overlaps(list(texts.values()), items, 10)
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(benchmark_overlap(spark, sample(SAMPLE)).drop("n_near"), expected)
