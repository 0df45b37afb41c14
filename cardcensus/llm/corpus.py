"""Helpers for reading a corpus and building document keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
    xxhash64,
)

# A worker needs about 15 times this much memory while splitting or encoding a batch.
BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(location).rstrip('/')}/{name}.parquet")


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at ``BATCH_BYTES``, unless the session already sets a limit.

    Spark reads the setting at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate ids. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used as a grouping key for identical texts."""
    return unhex(sha2(sanitized_text(), 256))
