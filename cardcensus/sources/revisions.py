"""Merge-on-read revisions: a stored row is current until a later row with the same key updates or deletes it.

A change record holds the row's new values (its last values for a delete) plus three metadata columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, struct, when
from pyspark.sql.types import LongType, StringType, StructField

from cardcensus.operators.skew import fits_broadcast
from cardcensus.operators.sparse_join import (
    exceeds_max_bloom_size,
    split_by_bloom_filter,
)

# 'inserted', 'updated' or 'deleted'.
ACTION_COLUMN = "_action"
# The pre-image of an updated row, if it was available to the writer.
BEFORE = "_before"
# The table's write sequence number. Null for rows from a rewrite, which are older than all changes.
GENERATION_COLUMN = "_generation"

REVISION_METADATA_FIELDS = [
    StructField(ACTION_COLUMN, StringType()),
    StructField(GENERATION_COLUMN, LongType()),
]


def drop_superseded_rows(
    stored: DataFrame, revisions: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the ``stored`` rows that are still current, given the keys and generations in ``revisions``.

    Uses an anti join rather than an aggregation by key, so a reader's filters are pushed down to all files
    and the table isn't shuffled as long as the revisions are small enough to broadcast. Otherwise, a large
    table shuffles only the rows that pass a Bloom filter of the revised keys.
    """
    key_conditions = [
        col(f"own.{name}").eqNullSafe(col(f"later.{name}")) for name in key_columns
    ]
    is_older = coalesce(f"own.{GENERATION_COLUMN}", lit(0)) < col(
        f"later.{GENERATION_COLUMN}"
    )

    def anti_join_revisions(df: DataFrame) -> DataFrame:
        return df.alias("own").join(
            revisions.alias("later"), [*key_conditions, is_older], "left_anti"
        )

    non_deleted = stored.filter(~col(ACTION_COLUMN).eqNullSafe("deleted"))
    if fits_broadcast(revisions) or not exceeds_max_bloom_size(stored):
        return anti_join_revisions(non_deleted)
    maybe_revised, unrevised = split_by_bloom_filter(
        non_deleted, struct(*key_columns), revisions.select(struct(*key_columns))
    )
    return anti_join_revisions(maybe_revised).union(unrevised)


def to_signed_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` of the changes with a ``sign``: -1 for a pre-image and +1 for a post-image."""
    is_update = col(ACTION_COLUMN) == "updated"
    signs = (
        when(is_update, lit([1, -1]))
        .when(col(ACTION_COLUMN) == "deleted", lit([-1]))
        .otherwise(lit([1]))
    )
    is_update_preimage = is_update & (col("sign") < 0)
    values = (
        when(is_update_preimage, col(BEFORE)[name]).otherwise(col(name)).alias(name)
        for name in columns
    )
    return changes.withColumn("sign", explode(signs)).select(*values, "sign")
