from pyspark.sql.functions import array

from cardcensus.llm.corpus import document_key
from cardcensus.operators.sparse_join import sparse_left_join
from tests.llm.support import EDGE_CASE_ROWS, corpus, collect_checked_rows


def test_sparse_join_matches_rows_with_null_or_duplicate_ids(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    annotations = docs.select(
        document_key().alias("key"), array("text").alias("note")
    ).distinct()
    rows = collect_checked_rows(
        sparse_left_join(docs, document_key(), annotations, "echo")
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        row["echo"] == [row["text"]] for row in rows
    )
