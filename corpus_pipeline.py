"""Corpus pipeline: remove toxic text, repeated lines, near duplicates and benchmark contamination, then tokenize.

``sf_dir`` is a directory with ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage consumes
the previous stage's output and preserves every column. Null and empty texts pass all stages and produce
no token ids, unless the trained model classifies them as toxic. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from cardcensus.llm.bpe import Vocabulary
from cardcensus.llm.chunked_bpe import encode
from cardcensus.llm.corpus import read_table, sanitized_text
from cardcensus.llm.decontamination import drop_contaminated
from cardcensus.llm.jaccard_join import drop_near_duplicates
from cardcensus.llm.line_dedup import dedup_lines
from cardcensus.llm.toxicity import drop_toxic, train_toxicity
from cardcensus.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled ones. Without labels, nothing is dropped."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents emptied as a result."""
    return dedup_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster (Jaccard similarity of at least 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``reused_bytes``, ``n_tokens`` and ``round_trips`` (whether the ids decode to the text)."""
    encoded = encode(docs, Vocabulary.load(), round_trip=True)
    metrics = {
        "n_tokens": size("ids").cast("long"),
        "round_trips": col("decoded") == sanitized_text(),
    }
    return encoded.withColumns(metrics).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
