"""Build contrastive training examples from the ids mined by ``hard_negatives``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    inline,
    lit,
    sort_array,
    struct,
)

from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import prefilter_by_keys
from cardcensus.sources.scratch import materialize

_PAIR_KEY_COLUMNS = ("anchor_id", "positive_id")


def build_training_examples(mined: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per anchor-positive pair in ``mined``, with the texts of the pair and its negatives.

    The columns are ``anchor_id``, ``positive_id``, ``anchor``, ``positive``, ``positive_score``, and the arrays
    ``negative_ids``, ``negatives`` and ``negative_scores``, hardest first. Texts are looked up by matching the
    vector id to ``doc_id``: null if there is no match, and the minimum if there are several. Texts are not
    truncated, duplicate rows count once, other columns are ignored, and empty input gives an empty result.

    All three roles share one join. It is salted, since a single row can be a hard negative of most anchors.
    """
    roles = [
        (lit(-1), col("anchor_id"), lit(None)),
        (lit(0), col("positive_id"), col("positive_score")),
        (col("rank"), col("negative_id"), col("negative_score")),
    ]
    role_structs = array(
        *(
            struct(*role).cast("struct<place: int, doc_id: long, score: long>")
            for role in roles
        )
    )
    members = materialize(
        mined.select(*_PAIR_KEY_COLUMNS, inline(role_structs)).distinct()
    )

    ids = members.select("doc_id").distinct()
    texts = docs.select(col("doc_id").cast("long"), "text")
    matched_texts = prefilter_by_keys(texts, ids, ["doc_id"]).join(
        ids, "doc_id", "left_semi"
    )
    enriched = lookup_join(
        members,
        materialize(matched_texts.groupBy("doc_id").agg(F.min("text").alias("text"))),
        ["doc_id"],
    )

    sorted_members = sort_array(
        collect_list(struct("place", "doc_id", "score", "text"))
    ).alias("members")
    anchor = col("members")[0]
    positive = col("members")[1]
    negatives = F.filter("members", lambda member: member.place > 0)
    return (
        enriched.groupBy(*_PAIR_KEY_COLUMNS)
        .agg(sorted_members)
        .select(
            *_PAIR_KEY_COLUMNS,
            anchor.text.alias("anchor"),
            positive.text.alias("positive"),
            positive.score.alias("positive_score"),
            negatives.doc_id.alias("negative_ids"),
            negatives.text.alias("negatives"),
            negatives.score.alias("negative_scores"),
        )
    )
