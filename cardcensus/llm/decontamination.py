"""Detect and remove training documents that overlap with a benchmark."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    when,
)

from cardcensus.llm.corpus import document_key
from cardcensus.llm.phrase_index import (
    build_index,
    find_passages,
    get_indexed_documents,
)
from cardcensus.operators.sparse_join import sparse_anti_join
from cardcensus.sources.scratch import materialize


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``n_near`` and ``near_items`` for every indexed row.

    ``n_hit`` counts the words covered by exact matches, and ``items`` lists the matched benchmark item ids,
    sorted as strings. ``n_near`` and ``near_items`` are the equivalents for proximity matches; see
    ``find_passages``. An item without an id contributes to the word counts but isn't listed. Rows with
    null or duplicate ids each get their own result.
    """
    passages = find_passages(index, benchmark, window, slop)
    preceding_rows = (
        Window.partitionBy("key", "exact")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_rows)), lit(0)
    )

    def aggregate_matches(
        condition: Column, count_alias: str, items_alias: str
    ) -> tuple[Column, Column]:
        return (
            coalesce(F.sum(when(condition, col("fresh"))), lit(0)).alias(count_alias),
            sort_array(collect_set(when(condition, col("item_id")))).alias(items_alias),
        )

    hits = passages.withColumn("fresh", newly_covered_words).groupBy("key")
    hits = hits.agg(
        *aggregate_matches(col("exact"), "n_hit", "items"),
        *aggregate_matches(~col("exact"), "n_near", "near_items")
    )
    defaults = {
        "n_hit": lit(0),
        "items": array(),
        "n_near": lit(0),
        "near_items": array(),
    }
    metric_cols = (
        coalesce(name, default).alias(name) for name, default in defaults.items()
    )
    return (
        get_indexed_documents(index)
        .join(hits, "key", "left")
        .select("key.doc_id", "n_words", *metric_cols)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match a window of any benchmark item. Other rows, including null and empty texts, are unchanged."""
    passages = find_passages(build_index(docs), benchmark, window, slop)
    return sparse_anti_join(
        docs, document_key(), materialize(passages.select("key").distinct())
    )
