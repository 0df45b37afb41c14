"""Queries over a whole corpus: a directory with ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Text queries return one row per document. Large results are returned as digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from cardcensus.llm.bpe import Vocabulary
from cardcensus.llm.chunked_bpe import encode
from cardcensus.llm.corpus import read_table, sanitized_text
from cardcensus.llm.decontamination import measure_contamination
from cardcensus.llm.jaccard_join import find_near_duplicate_groups
from cardcensus.llm.line_dedup import dedup_lines
from cardcensus.llm.phrase_index import build_index
from cardcensus.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    NOVEL_KIND,
    format_spans,
    scan_secrets,
    expand_to_full_matches,
)
from cardcensus.llm.sharding import assign_shards, assign_slots
from cardcensus.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from cardcensus.llm.vector_approximation import build_approximations, search_top_k


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Count and locate the secrets in every document. The span of an assignment includes its keyword."""
    scanned = scan_secrets(_read_texts(spark, location)).withColumn(
        "secrets", expand_to_full_matches(col("secrets"))
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *map(count_secrets, KNOWN_SECRET_PATTERNS),
        sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != NOVEL_KIND)), 256
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_secrets(NOVEL_KIND),
        array_max("secrets.novelty").alias("max_novelty"),
    )


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score every document for toxicity. Labels for a fifth of the ids are held out from training."""
    docs = _read_texts(spark, location)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(
        docs, read_table(spark, location, "labels").filter(~held_out)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document; return each text and the characters removed."""
    docs = _read_texts(spark, location).withColumn(
        "chars_before", length(sanitized_text()).cast("long")
    )
    chars_removed = col("chars_before") - length(sanitized_text())
    return dedup_lines(docs, drop_emptied=False).select(
        "doc_id", "text", chars_removed.alias("chars_removed")
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count the words in every document that are covered by a 10-gram from a benchmark item."""
    return measure_contamination(
        build_index(_read_texts(spark, location)),
        read_table(spark, location, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def token_digests(
    spark: SparkSession, location: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document."""
    return encode(
        _read_texts(spark, location), Vocabulary.load(tokenizer), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def document_shards(spark: SparkSession, location: str, shards: int = 16) -> DataFrame:
    """Assign every document to one of 16 shards of nearly equal byte size."""
    sharded = assign_shards(read_table(spark, location, "documents"), shards)
    with_slots = assign_slots(
        sharded.select(
            "doc_id", "size", crc32(sanitized_text()).alias("text_crc32"), "shard"
        )
    )
    law_col = lit("bytes").alias("law")
    grown_shard_col = lit(None).cast("int").alias("grown_shard")
    return with_slots.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Group the documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return find_near_duplicate_groups(
        _read_texts(spark, location), shingle_words=3, threshold=0.9
    )


def nearest_neighbours(
    spark: SparkSession, location: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top five rows by integer inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, location, "embeddings")
    return search_top_k(
        build_approximations(embeddings),
        embeddings.filter(col("vec_id") % every == 0),
        k,
    )


def _read_texts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "documents").select("doc_id", "text")
