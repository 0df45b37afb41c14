"""Many-to-one joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# Rows per salt is the average shuffle partition size, clamped to these limits. The setting overrides the upper limit.
MIN_ROWS_PER_SALT = 200
ROWS_PER_SALT = 10_000
ROWS_PER_SALT_SETTING = "spark.cardcensus.rowsPerSalt"
MAX_SALTS = 8192
# A key outside this many most frequent keys holds less than 0.01% of the rows and needs no salting.
MAX_HOT_KEYS = 10_000

# Range partitions are made smaller than the upper limit only to keep all cores busy.
MIN_ROWS_PER_RANGE = 5_000
ROWS_PER_RANGE = 100_000

MAX_DIMENSION_BYTES = 8 * 1024 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small enough; otherwise let Spark decide.

    A dimension table has so few keys that shuffling the fact table by them would leave most tasks idle.
    """
    return (
        broadcast(dimension)
        if estimate_size_bytes(dimension) <= MAX_DIMENSION_BYTES
        else dimension
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key; ``how`` is left, inner, left_semi or left_anti.

    A lookup under Spark's broadcast threshold uses a plain join, so ``df`` isn't shuffled at all.
    Otherwise the join keys are counted and each hot key is salted in proportion to its row count;
    only the lookup rows for hot keys are replicated. If ``df`` is expensive to compute, pass an
    upstream table as ``counted`` to count the keys there instead.
    """
    hot_keys = (
        None
        if fits_broadcast(lookup)
        else _find_hot_keys(df if counted is None else counted, keys)
    )
    if not hot_keys:
        return df.join(lookup, list(keys), how)

    salt_counts = broadcast(df.sparkSession.createDataFrame(hot_keys))
    # An int and a bigint hash differently, so cast the keys on both sides to their types in df.
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys)
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_key", key_hash)
            .join(salt_counts, "_key", "left")
            .fillna({"_salts": 1})
        )

    # The salt is deterministic because a retried task must send each row to the same partition. It
    # includes the partition id so that even exact duplicates are spread out.
    salt = pmod(xxhash64(*df.columns, spark_partition_id()), "_salts")
    salted = with_salt_count(df).withColumn("_salt", salt)
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    temp_columns = ("_key", "_salts")
    return (
        salted.drop(*temp_columns)
        .join(replicated.drop(*temp_columns), [*keys, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    threshold = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(lookup) <= threshold


def count_total_and_top_key(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the total row count and the row count of the most frequent key. Only key hashes are shuffled."""
    return tuple(
        df.groupBy(F.hash(*keys))
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )


def choose_range_partition_count(
    spark: SparkSession, total: int, largest: int
) -> int | None:
    """Return how many range partitions to use so that one task can sort each, or None if there is a hot key.

    ``total`` and ``largest`` are the counts returned by ``count_total_and_top_key``.
    """
    if largest > int(spark.conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT))):
        return None
    parallelism = min(
        spark.sparkContext.defaultParallelism, total // MIN_ROWS_PER_RANGE
    )
    return max(parallelism, total // ROWS_PER_RANGE + 1)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> pa.Table:
    conf = df.sparkSession.conf
    max_rows = int(conf.get(ROWS_PER_SALT_SETTING, str(ROWS_PER_SALT)))
    min_rows = min(MIN_ROWS_PER_SALT, max_rows)
    # The rollup adds the grand total under a null key.
    key_counts = df.select(xxhash64(*keys).alias("_key")).rollup("_key").count()
    top_keys = (
        key_counts.filter(col("count") > min_rows)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS + 1)
        .toArrow()
    )
    counts = top_keys["count"].to_numpy()
    rows_per_salt = np.clip(
        counts.max(initial=0) / int(conf.get("spark.sql.shuffle.partitions")),
        min_rows,
        max_rows,
    )
    salt_counts = np.minimum(np.ceil(counts / rows_per_salt), MAX_SALTS).astype(
        np.int64
    )
    return (
        pa.table({"_key": top_keys["_key"], "_salts": salt_counts})
        .filter(salt_counts > 1)
        .drop_null()
    )
