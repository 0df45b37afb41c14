"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Each document is represented by its set of distinct ``shingle_words``-word shingles, after splitting on ASCII
whitespace and lowercasing A to Z. A text with fewer words is one shingle. A null text, or one
without words, has an empty set and matches nothing.

Identical texts are deduplicated first. Candidate pairs come from a join on prefix shingles (ordered rarest
first), pruned by the length, positional and suffix filters. Each remaining pair is verified once, against
the actual words.
"""

import math
from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardcensus.llm.arrays import to_utf8_bytes
from cardcensus.llm.corpus import (
    document_key,
    limit_batch_bytes,
    text_digest,
    sanitized_text,
)
from cardcensus.llm.shingle_prefixes import SUFFIX_COLUMNS, compute_rare_prefixes
from cardcensus.operators.graph import connected_components
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import (
    temp_column_name,
    split_by_bloom_filter,
    sparse_anti_join,
)
from cardcensus.sources.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Each prefix shingle's posting list is salted into slices of about this size for the join.
_HOLDERS_PER_SLICE = 500
# A shingle is a hot key while more than this many of its postings are outside its largest component.
_FEW_OUTSIDERS = 64
# With this many random candidates per node, a dense cluster almost surely becomes connected.
_CANDIDATES_PER_PASS = 3


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per row.

    Duplicate rows each get a result. Texts that share an id are grouped independently, and
    ``component_id`` is null if all ids in the group are null.
    """
    groups_df = _SimilarityJoin(docs, shingle_words, threshold).groups()
    return groups_df.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, plus all documents without words.

    Ties on id are broken by the lower text hash, and duplicate rows are reduced to one. Retained rows are unchanged.
    """
    key_counts = (
        _SimilarityJoin(docs, shingle_words, threshold)
        .groups()
        .filter(col("size") > 0)
        .groupBy("key", "leader")
        .count()
    )
    duplicates = materialize(
        key_counts.filter((col("key") != col("leader")) | (col("count") > 1))
    )
    retained_df = sparse_anti_join(
        docs,
        document_key(),
        duplicates.filter(col("key") != col("leader")).select("key"),
    )
    duplicate_leader_keys = duplicates.filter(col("key") == col("leader")).select("key")
    if duplicate_leader_keys.isEmpty():
        return retained_df
    key_col = temp_column_name()
    deduped_leaders = (
        docs.withColumn(key_col, document_key())
        .join(duplicate_leader_keys.toDF(key_col), key_col, "left_semi")
        .dropDuplicates([key_col])
    )
    return sparse_anti_join(retained_df, document_key(), duplicate_leader_keys).union(
        deduped_leaders.drop(key_col)
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``left_id``, ``right_id``, ``n_common`` and ``n_union`` for every similar pair of distinct texts.

    Identical texts appear under one id, given by ``find_representatives``. The number of pairs is quadratic in
    the size of a near-duplicate group; ``find_near_duplicate_groups`` finds the groups without enumerating them.
    """
    return _SimilarityJoin(docs, shingle_words, threshold).pairs()


def find_representatives(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``representative_id`` (the smallest id among rows with identical text) per row."""
    digests = materialize(docs.select("doc_id", text_digest().alias("digest")))
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("representative_id"))
    return lookup_join(digests, min_ids, ["digest"], "inner").drop("digest")


class _SimilarityJoin:
    """Holds a corpus prepared for the join: row digests, distinct shingle sets and their prefix postings."""

    def __init__(self, docs: DataFrame, shingle_words: int, threshold: float) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and a shingle needs a word."
            )
        limit_batch_bytes(docs.sparkSession)
        self._shingle_words = shingle_words
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = docs.select(
            document_key().alias("key"),
            text_digest().alias("digest"),
            sanitized_text().alias("text"),
        )
        self._rows = materialize(
            texts.select("key", "digest", (octet_length("text") + 64).alias("bytes"))
        )

        duplicate_digests = (
            self._rows.groupBy("digest")
            .count()
            .filter(col("count") > 1)
            .select("digest")
        )
        possible_duplicates, unique_texts = split_by_bloom_filter(
            texts.drop("key"), col("digest"), duplicate_digests
        )
        total_bytes = self._rows.agg(F.sum("bytes")).first()[0] or 0
        deduped_texts = possible_duplicates.distinct().union(unique_texts)
        self._sets = materialize(
            compute_rare_prefixes(
                deduped_texts, total_bytes, shingle_words, self._threshold
            )
        )

        # A pair is found via its first common shingle, which can't be one that always has the same predecessor.
        postings = self._sets.select("node", "size", inline("prefix"))
        predecessor_flags = postings.groupBy("shingle").agg(
            (F.min("previous") != F.max("previous")).alias("varied")
        )
        postings = split_by_bloom_filter(
            postings,
            col("shingle"),
            predecessor_flags.filter("varied").select("shingle"),
        )[0]
        posting_struct = struct("position", "node", "size", "previous", *SUFFIX_COLUMNS)
        self._postings = materialize(
            postings.select("shingle", "node", posting_struct.alias("holder"))
        )

    def pairs(self) -> DataFrame:
        shared_postings = _cross_component_postings(
            self._postings.withColumn("component", col("node"))
        )
        edges = self._verify(self._across(shared_postings)).filter("linked")
        min_ids = self._rows.groupBy("digest").agg(F.min("key.doc_id").alias("doc_id"))
        node_doc_ids = self._sets.join(min_ids, "digest").select("node", "doc_id")
        for endpoint in ("src", "dst"):
            edges = lookup_join(
                edges,
                node_doc_ids.toDF(endpoint, f"{endpoint}_id"),
                [endpoint],
                "inner",
            )
        sorted_ids = sort_array(array("src_id", "dst_id"))
        return edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "n_common",
            "n_union",
        )

    def groups(self) -> DataFrame:
        """Return ``key``, ``size`` and ``leader`` (the key of the group's representative) for every row."""
        sets = self._sets.select("digest", "node", "size")
        sets = materialize(
            _with_component_label(sets, "node", self._components(), "component")
        )
        rows = materialize(
            lookup_join(self._rows, sets, ["digest"], "inner").select(
                "key", "size", "component"
            )
        )
        min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
        with_leader = lookup_join(
            rows,
            rows.groupBy("component").agg(min_key.alias("leader")),
            ["component"],
            "inner",
        )
        return with_leader.withColumn(
            "leader", when(col("size") > 0, col("leader")).otherwise(col("key"))
        )

    def _components(self) -> DataFrame:
        """Return ``node`` and ``component`` for all matched texts, skipping pairs already in the same component.

        Each text is first compared with one hub per shingle, which connects most near duplicates. The remaining
        hot shingles get passes with a few random candidates per node, for as long as that shrinks them. Both
        stages take linear time. A final pass checks all cross-component candidates, so no edge can be missed.
        """
        checked_pairs = self._verify(self._with_hubs())
        labels = materialize(connected_components(checked_pairs.filter("linked")))
        n_unmerged = math.inf
        for iteration in count():
            postings = materialize(
                _cross_component_postings(
                    materialize(
                        _with_component_label(
                            self._postings, "node", labels, "component"
                        )
                    )
                )
            )
            hot_postings = postings.filter(col("outsiders") > _FEW_OUTSIDERS)
            prev_n_unmerged = n_unmerged
            n_unmerged = hot_postings.filter(col("component") != col("largest")).count()
            is_final_pass = not 0 < n_unmerged < 0.8 * prev_n_unmerged
            candidates = (
                self._across(postings)
                if is_final_pass
                else self._with_random_partners(hot_postings, iteration)
            )
            verified = self._verify(
                candidates.join(checked_pairs, ["src", "dst"], "left_anti")
            )
            checked_pairs = checked_pairs.union(verified)
            labels = _merge_components(labels, verified.filter("linked"))
            if is_final_pass:
                return labels

    def _with_hubs(self) -> DataFrame:
        """Generate candidates by pairing each posting with its shingle's hub, the text with the fewest rarer shingles."""
        hubs = self._postings.groupBy("shingle").agg(F.min("holder").alias("other"))
        return _distinct_edges(
            lookup_join(self._postings, hubs, ["shingle"], "inner").filter(
                self._may_link()
            )
        )

    def _with_random_partners(self, postings: DataFrame, seed: int) -> DataFrame:
        """Sample a few candidate pairs per node, from postings of other components in the same random slice."""
        salted = postings.withColumn(
            "slice", pmod(xxhash64("node", lit(seed)), "slices")
        )
        other_postings = salted.selectExpr(
            "shingle", "slice", "holder AS other", "component AS other_component"
        )
        is_cross_component = col("component") != col("other_component")
        candidates = salted.join(other_postings, ["shingle", "slice"]).filter(
            is_cross_component & self._may_link()
        )
        random_order = Window.partitionBy("node").orderBy(
            xxhash64("node", "other.node", lit(seed))
        )
        ranked = candidates.withColumn("nth", row_number().over(random_order))
        return _distinct_edges(ranked.filter(col("nth") <= _CANDIDATES_PER_PASS))

    def _across(self, postings: DataFrame) -> DataFrame:
        """Generate all candidate pairs between different components.

        Postings in a shingle's largest component are never joined with each other. Each posting list is
        salted into slices, and the postings outside that component are replicated to every slice.
        """
        salted = postings.withColumn("slice", pmod(xxhash64("node"), "slices"))
        replicated = postings.filter(col("component") != col("largest")).select(
            "shingle",
            explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
            col("holder").alias("other"),
            col("component").alias("other_component"),
        )
        is_canonical_order = (col("component") == col("largest")) | (
            col("component") < col("other_component")
        )
        return _distinct_edges(
            salted.join(replicated, ["shingle", "slice"]).filter(
                is_canonical_order & self._may_link()
            )
        )

    def _may_link(self) -> Column:
        """Check whether ``holder`` and ``other`` can reach the threshold with this as their first common shingle."""
        left, right = col("holder"), col("other")
        numerator = self._threshold.numerator
        denominator = self._threshold.denominator

        def is_within_bound(hamming_distance: Column) -> Column:
            return hamming_distance * (denominator + numerator) <= (
                left.size + right.size
            ) * (denominator - numerator)

        length_filter = (
            least(left.size, right.size) * denominator
            >= greatest(left.size, right.size) * numerator
        )
        prefix_mismatches = left.position + right.position
        positional_filter = is_within_bound(
            prefix_mismatches
            + F.abs((left.size - left.position) - (right.size - right.position))
        )
        # Each suffix bucket whose parity differs between the two sides has at least one unshared shingle.
        suffix_filter = is_within_bound(
            prefix_mismatches
            + sum(
                bit_count(left[name].bitwiseXOR(right[name])) for name in SUFFIX_COLUMNS
            )
        )
        return (
            (left.previous != right.previous)
            & length_filter
            & positional_filter
            & suffix_filter
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's exact ``n_common`` and ``n_union``, and set ``linked`` if it meets the threshold."""
        shingle_words = self._shingle_words

        @arrow_udf("array<long>")
        def compute_overlap(left: pa.Array, right: pa.Array) -> pa.Array:
            text_pairs = zip(to_utf8_bytes(left), to_utf8_bytes(right))
            return pa.array(
                [
                    _intersection_and_union_sizes(*text_pair, shingle_words)
                    for text_pair in text_pairs
                ],
                pa.list_(pa.int64()),
            )

        pairs, texts = materialize(pairs), self._sets.filter(
            col("text").isNotNull()
        ).select("node", "text")
        texts_by_endpoint = {
            endpoint: split_by_bloom_filter(texts, col("node"), pairs.select(endpoint))[
                0
            ]
            for endpoint in ("src", "dst")
        }
        for endpoint, endpoint_texts in texts_by_endpoint.items():
            pairs = lookup_join(
                pairs,
                endpoint_texts.toDF(endpoint, f"{endpoint}_text"),
                [endpoint],
                "inner",
            )
        sizes = compute_overlap("src_text", "dst_text")
        overlaps = materialize(
            pairs.select(
                "src", "dst", sizes[0].alias("n_common"), sizes[1].alias("n_union")
            )
        )
        meets_threshold = (
            col("n_common") * self._threshold.denominator
            >= col("n_union") * self._threshold.numerator
        )
        return overlaps.withColumn("linked", meets_threshold)


def _cross_component_postings(postings: DataFrame) -> DataFrame:
    """Keep the postings of shingles that span multiple components, adding ``largest``, ``outsiders`` and ``slices``."""
    counts_by_shingle = (
        postings.groupBy("shingle", "component").count().groupBy("shingle")
    )
    shingle_stats = counts_by_shingle.agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
        ceil(F.sum("count") / _HOLDERS_PER_SLICE).alias("slices"),
    )
    return lookup_join(
        postings, shingle_stats.filter(col("outsiders") > 0), ["shingle"], "inner"
    )


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated labels."""
    if edges.isEmpty():
        return labels
    merged = materialize(
        connected_components(
            _with_component_label(
                _with_component_label(edges, "src", labels, "src"), "dst", labels, "dst"
            )
        )
    )
    return materialize(
        _with_component_label(labels, "component", merged, "component")
        .unionByName(merged)
        .distinct()
    )


def _distinct_edges(candidates: DataFrame) -> DataFrame:
    node_cols = "holder.node", "other.node"
    return candidates.select(
        least(*node_cols).alias("src"), greatest(*node_cols).alias("dst")
    ).distinct()


def _with_component_label(
    df: DataFrame, node_col: str, labels: DataFrame, name: str
) -> DataFrame:
    """Set column ``name`` to the component of the node in ``node_col``. An isolated node is its own component."""
    joined = lookup_join(
        df,
        labels.select(col("node").alias(node_col), col("component").alias("label")),
        [node_col],
    )
    return joined.withColumn(name, coalesce("label", node_col)).drop("label")


def _intersection_and_union_sizes(
    left: bytes, right: bytes, shingle_words: int
) -> tuple[int, int]:
    def to_shingles(text: bytes) -> set[tuple]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(shingle_words)))) or {
            tuple(words)
        }

    left_set = to_shingles(left)
    right_set = to_shingles(right)
    n_common = len(left_set & right_set)
    return n_common, len(left_set) + len(right_set) - n_common
