import random
from fractions import Fraction

import pytest

from cardcensus.llm import jaccard_join, shingle_prefixes
from cardcensus.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_representatives,
    find_similar_pairs,
)
from cardcensus.llm.queries import near_duplicate_components
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SAMPLE,
    corpus,
    find_duplicate_clusters,
    links_between,
    random_text,
    collect_checked_rows,
    load_sample_texts,
    shingle_set,
)
from tests.support import assert_rows_equal, sample


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(shingle_prefixes, "_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingle_prefixes, "_BUCKET_BYTES", 30_000)
    monkeypatch.setattr(jaccard_join, "_HOLDERS_PER_SLICE", 3)
    monkeypatch.setattr(jaccard_join, "_FEW_OUTSIDERS", 10)


@pytest.fixture
def verified(monkeypatch):
    """Record the candidate pairs verified by the similarity join."""
    pairs = []
    original_verify = jaccard_join._SimilarityJoin._verify

    def verify_and_record(join, candidates):
        result = original_verify(join, candidates)
        pairs.extend(result.select("src", "dst").collect())
        return result

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "_verify", verify_and_record)
    return pairs


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate distinct texts by slightly editing earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randrange(1, 120), 12).split() for _ in range(15)]
    for _ in range(400):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randrange(3)] = random_text(
            rng, rng.randrange(3), 12
        ).split()
        texts.append(words)
    distinct = sorted(set(map(" ".join, texts)))
    return rng.sample(distinct, len(distinct))


@pytest.mark.parametrize(("size", "threshold"), [(3, "0.9"), (5, "0.8"), (2, "0.5")])
def test_similar_pairs_match_brute_force(spark, small_parts, size, threshold):
    texts = make_near_duplicate_texts(size)
    shingle_sets = [shingle_set(text, size) for text in texts]
    pairs = links_between(shingle_sets, Fraction(threshold))
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]
    assert any(
        Fraction(intersection, union) == Fraction(threshold)
        for _, _, intersection, union in expected
    )
    assert_rows_equal(
        find_similar_pairs(
            corpus(spark, enumerate(texts + texts[:50])), size, float(threshold)
        ),
        expected,
    )


def test_exact_duplicates_share_a_representative(spark):
    docs = corpus(
        spark, [(3, "a"), (1, "a"), (None, "a"), (2, "A"), (4, None), (5, "")]
    )
    assert_rows_equal(
        find_representatives(docs), [(3, 1), (1, 1), (None, 1), (2, 2), (4, 4), (5, 4)]
    )


def test_near_duplicate_groups_match_brute_force(spark, as_if_large, small_parts):
    texts = make_near_duplicate_texts(7)
    rows = [
        *enumerate(
            [
                *texts,
                *texts[:50],
                "A\tB",
                "a  b\n",
                "a b c",
                "ä b",
                "Ä b",
                "",
                "two TEXTS",
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, rows), 3, 0.9),
        find_duplicate_clusters(rows, 3, Fraction(9, 10)),
    )


def test_block_can_span_multiple_batches(spark, tiny_batches):
    rows = [*enumerate(make_near_duplicate_texts(8)), *EDGE_CASE_ROWS]
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, rows), 3, 0.9),
        find_duplicate_clusters(rows, 3, Fraction(9, 10)),
    )


def test_verification_count_is_linear_for_dense_cluster(spark, verified):
    text = random_text(random.Random(1), 100)
    groups = find_near_duplicate_groups(
        corpus(spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(1500)])
    )
    assert {row.component_id for row in groups.collect()} == {0}
    assert len(verified) == 1499


def test_verification_count_is_linear_for_cluster_without_hub(spark, verified):
    rng, rows = random.Random(1), []
    for doc_id in range(1200):
        # Two texts meet the threshold only if they share a replaced word position.
        replaced = rng.sample(range(20), 2)
        rows.append(
            (
                doc_id,
                " ".join(
                    f"{word}-{doc_id * (word in replaced) or ''}" for word in range(70)
                ),
            )
        )
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, rows[1:]), 1, 0.9),
        find_duplicate_clusters(rows[1:], 1, Fraction(9, 10)),
    )
    assert len(verified) == len(set(verified)) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(random.Random(1), 30_000)
    unrelated_text = random_text(random.Random(2), 50)
    docs = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (3, text),
            (2, f"{text} more"),
            (4, text),
            (None, text),
            (5, unrelated_text),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [*set(EDGE_CASE_ROWS), (2, f"{text} more"), (5, unrelated_text)]
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in collect_checked_rows(deduplicated)],
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpus_without_words(spark, rows):
    assert_rows_equal(
        find_near_duplicate_groups(corpus(spark, rows)),
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )


def test_near_duplicate_components_query_on_sample_data(spark):
    expected = find_duplicate_clusters(
        list(load_sample_texts().items()), 3, Fraction(9, 10)
    )
    assert_rows_equal(near_duplicate_components(spark, sample(SAMPLE)), expected)
