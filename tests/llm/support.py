"""Synthetic corpora and brute-force reference implementations of the operators."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import sample, read_stored_rows

SAMPLE = "sf0.01"

# Column names that the operators and their helpers use internally.
CONFLICTING_COLUMNS = "key note keys node digest count start end bits word row pattern _key _salt _slice _place a.b".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, "a row without an id"),
    (None, None),
    (9004, "a row that is delivered twice"),
    (9004, "a row that is delivered twice"),
    (9005, "two texts"),
    (9005, "that share one id"),
    (-(2**63), "ÄÖ 字字 😀 \x00 é\r\n"),
    (2**63 - 1, "x" * 70_000),
]


def corpus(spark, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus each column in ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        partitions
    )
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_checked_rows(result: DataFrame) -> list[dict]:
    """Collect the rows and assert that the extra columns added by ``corpus`` are preserved."""
    rows = result.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def load_sample_texts() -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(sample(SAMPLE), "documents")
    }


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def links_between(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    pairs = combinations([index for index, members in enumerate(sets) if members], 2)

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap * threshold.denominator >= threshold.numerator * (
            len(left) + len(right) - overlap
        )

    return [(a, b) for a, b in pairs if is_similar(sets[a], sets[b])]


def find_duplicate_clusters(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Return each row's id, its shingle count, and the minimum id in its connected component."""
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for a, b in links_between(shingle_sets, threshold):
        if clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            for member in list(clusters[b]):
                clusters[member] = clusters[a]
    cluster_doc_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, cluster_doc_ids)
    ]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def find_ngram_overlaps(
    texts: list[str | None], items: list[tuple], ngram_size: int
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, the number of words covered by item n-grams, and the matching item ids."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths, overlaps = set(map(len, ngram_index)), []
    for words in map(plain_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        overlaps.append(
            (len(words), len(matched_positions), sorted(map(str, matched_ids - {None})))
        )
    return overlaps


def letter_runs(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", _ascii_lower(text))


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if left == right or len(longer) > len(shorter) + 1:
        return False
    mismatch_index = next(
        (index for index, (a, b) in enumerate(zip(shorter, longer)) if a != b),
        len(shorter),
    )
    return (
        longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def find_spelling_variants(
    counts: dict[str, int], neighbors: dict[str, list[str]] | None = None
) -> list[tuple]:
    """Return (word, correction, root, count, neighbor count, correction count) rows. Compares all pairs by default."""
    neighbors = neighbors or {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
