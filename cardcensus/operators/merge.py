"""Batch upserts that give the same result as applying the records one by one.

A single aggregation first reduces the batch to one row per key, however many records a key has. For a table
that supports revisions, only the rows with those keys are read and only changed rows are written. For any
other table, the partitions that the batch touches are overwritten.

A clustered table needs another shuffle to cluster its changes. In that case the stored rows are shuffled to the
tasks that aggregate the batch, which match, number and write the rows in the same pass.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count_if,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from cardcensus.operators.ordered import (
    SortedRows,
    add_row_numbers,
    add_row_numbers_where,
)
from cardcensus.operators.skew import (
    estimate_size_bytes,
    count_total_and_top_key,
    choose_range_partition_count,
)
from cardcensus.operators.sparse_join import (
    build_pushdown_filter,
    exceeds_max_bloom_size,
    prefilter_by_cheap_keys,
)
from cardcensus.operators.stack import union_by_name
from cardcensus.sources.layouts import ClusteredLayout
from cardcensus.sources.revisions import ACTION_COLUMN, BEFORE
from cardcensus.sources.schemas import FLAG_DEFAULTS
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import Table, retry_on_conflict

# Temporary columns: the stored row for a key, the row number of a new row, and whether a row must be written.
_STORED = "_stored"
_NUMBER = "_number"
_DIFFERS = "_differs"

# Below this batch-to-table size ratio, reading the matching rows twice is cheaper than a second table scan.
_SMALL_BATCH_RATIO = 0.5


@dataclass(frozen=True)
class MergePolicy:
    """Per-column merge rules. Columns not listed keep their stored or default value.

    Attributes:
        keys: Merge keys that identify a row, compared null-safely.
        order: Columns that define the order in which records are applied.
        overwrite: Take the last record's value, even if it is null.
        patch: Take the last non-null value.
        if_supplied: Take the value of the last record that doesn't list the column in ``omitted``.
        insert_only: Take the first record's value on insert and are never updated. If ``id`` is
            included, ids come from the records instead of being generated.
        earliest: Take the minimum of the stored and incoming values.
        latest: Take the maximum of the stored and incoming values.
        stored_order: Overwritten columns that store ``order`` in the table. If set, a record older
            than the stored row overwrites nothing, so batches may arrive out of order.
        supplied_by: The equivalent for ``if_supplied``: a provenance struct holding, for each such column,
            the timestamp and id of the record that last supplied it. ``order`` must start with these two.
        replace: Delete and reinsert a matching row, with a new id and default values.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...] = ("scraped_at", "record_id")
    overwrite: tuple[str, ...] = ()
    patch: tuple[str, ...] = ()
    if_supplied: tuple[str, ...] = ()
    insert_only: tuple[str, ...] = ()
    earliest: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()
    stored_order: tuple[str, ...] = ()
    supplied_by: str | None = None
    replace: bool = False


class PreparedMerge:
    """A batch of records, aggregated by key and numbered, that is ready to be merged into a table.

    If the table has ids, new ids continue from the maximum stored id. They are assigned in key order, except in
    an initial load and in tables with their own partitioning or layout, where they follow the physical row order.
    """

    def __init__(self, table: Table, records: DataFrame, policy: MergePolicy) -> None:
        self._table = table
        self._policy = policy
        self._partitions = None
        self._last_id = None
        self._revises = table.takes_revisions
        is_clustered = (
            isinstance(table.layout, ClusteredLayout) and not table.partitioning
        )
        self._pairs = self._revises and is_clustered and not policy.replace
        if self._pairs:
            self._fold_and_pair(records)
        else:
            self._fold_then_look_up(records)

    def _fold_and_pair(self, records: DataFrame) -> None:
        """Aggregate records and match them to stored rows in one shuffle.

        Range partitioning keeps similar rows together, so they compress well. If a key has too many
        records for one task, hash partitioning with map-side aggregation is used instead.
        """
        table = self._table
        policy = self._policy
        is_new = col(BEFORE).isNull()
        total, top_key_count = count_total_and_top_key(records, policy.keys)
        num_ranges = choose_range_partition_count(table.spark, total, top_key_count)
        self._stored = candidates = table.read_or_empty()
        last_id = table.last_id() if self._gives_ids else 0
        if not table.is_blank:
            # The last id approximates the row count. Range partitioning rereads its input to sample the boundaries.
            is_small_batch = total < _SMALL_BATCH_RATIO * last_id
            should_materialize = is_small_batch and (
                num_ranges not in (None, 1) or table.has_many_revisions()
            )
            candidates = _read_candidate_rows(
                table, records, policy.keys, set_aside=should_materialize
            )
        combined = union_by_name(
            [records, candidates.select(*policy.keys, struct("*").alias(_STORED))]
        )
        if num_ranges:
            combined = combined.repartitionByRange(num_ranges, *policy.keys)
        paired = (
            _reduce_by_key(combined, policy)
            .filter(col("_records") > 0)
            .withColumn(_STORED, explode_outer(_STORED))
        )
        merged, insert_count = add_row_numbers_where(
            _build_merged_rows(paired, self._stored.schema, policy),
            _NUMBER,
            is_new,
            policy.keys,
        )
        if self._gives_ids:
            new_id = (col(_NUMBER) + last_id).cast(self._stored.schema["id"].dataType)
            merged = merged.withColumn("id", when(is_new, new_id).otherwise(col("id")))
            self._last_id = last_id + insert_count
        self._changes, self._concerned = merged.drop(_NUMBER), merged.filter(
            ~is_new
        ).select(f"{BEFORE}.*")

    def _fold_then_look_up(self, records: DataFrame) -> None:
        table, policy = self._table, self._policy
        self._changes = _reduce_by_key(records, policy)
        if not table.is_blank:
            self._changes = materialize(self._changes)
            self._partitions = table.partitions_of(self._changes)
        self._stored = self._concerned = table.read_or_empty(self._partitions)
        if self._revises and not table.is_blank:
            self._concerned = materialize(
                read_matching_rows(table, self._changes, policy.keys, self._partitions)
            )
        self._added = _build_added_rows(self._concerned, self._changes, policy)
        if self._gives_ids:
            last_id = table.last_id()
            inserts = self._added.drop("id")
            if table.exists and not (table.partitioning or table.layout):
                inserts = inserts.repartitionByRange(*policy.keys)
            numbered, insert_count = add_row_numbers(
                inserts.sortWithinPartitions(*policy.keys), "id"
            )
            self._added, self._last_id = (
                numbered.withColumn("id", col("id") + last_id),
                last_id + insert_count,
            )

    @property
    def _gives_ids(self) -> bool:
        return "id" in self._stored.columns and "id" not in self._policy.insert_only

    def apply(
        self,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
        metadata: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Write the merge and return the rows of the affected partitions, each with its ``action``.

        The action is inserted, updated, replaced or untouched. ``enrich`` may derive ``patch`` columns
        from the keys, which is cheaper on the aggregated batch than on the raw records. The ``metadata``
        columns are stored with each revision.
        """
        if self._pairs:
            merged = _finalize_patched_rows(enrich(self._changes), self._policy)
            return self._revise(
                merged.drop(_DIFFERS), merged.filter(_DIFFERS).drop(_DIFFERS), metadata
            )

        table = self._table
        existing = self._stored.limit(0)
        inserts = enrich(self._added)
        if not table.is_blank:
            existing = _merge_existing_rows(
                self._concerned, enrich(self._changes), self._policy
            )
        merged = union_by_name([existing, inserts])
        if not self._revises:
            table.replace(
                merged.drop(BEFORE), partitions=self._partitions, last_id=self._last_id
            )
            schema_with_action = StructType(list(table.stored_schema())).add(
                ACTION_COLUMN, "string"
            )
            return table.read(schema_with_action, self._partitions).withColumnRenamed(
                ACTION_COLUMN, "action"
            )

        if self._policy.replace:
            rows_by_action = {"deleted": self._concerned, "inserted": inserts}
            changed = union_by_name(
                df.withColumn(ACTION_COLUMN, lit(action))
                for action, df in rows_by_action.items()
            )
        elif table.is_blank:
            changed = merged
        else:
            is_unchanged = struct(*self._stored.columns).eqNullSafe(col(BEFORE))
            changed = _drop_previous_provenance(
                merged.filter(~is_unchanged), self._policy
            )
        return self._revise(merged, changed, metadata)

    def _revise(
        self,
        merged: DataFrame,
        changed: DataFrame,
        metadata: Mapping[str, Column] | None,
    ) -> DataFrame:
        """Write the ``changed`` rows as revisions and return all ``merged`` rows plus the untouched stored rows."""
        table = self._table
        table.revise(changed.withColumns(metadata or {}), last_id=self._last_id)
        untouched = anti_join_null_safe(
            self._stored, self._concerned, table.row_key
        ).withColumn(ACTION_COLUMN, lit("untouched"))
        if table.partitioning:
            merged = merged.withColumn(table.partitioning.name, table.partitioning.of())
        return union_by_name([untouched, merged.drop(BEFORE)]).withColumnRenamed(
            ACTION_COLUMN, "action"
        )


def merge_into(table: Table, records: DataFrame, policy: MergePolicy) -> DataFrame:
    """Upsert ``records`` into ``table`` and return the rows of the affected partitions, each with its ``action``."""
    return PreparedMerge(table, records, policy).apply()


def reduce_to_rows(
    records: DataFrame, schema: StructType, policy: MergePolicy
) -> DataFrame:
    """Return one row per key, as if ``records`` were merged into an empty table with the given ``schema``."""
    return _build_insert_rows(_reduce_by_key(records, policy), schema, policy).drop(
        ACTION_COLUMN
    )


def replace_rows(
    table: Table, df: DataFrame, keys: Sequence[str], batch_id: int | None = None
) -> None:
    """Upsert ``df``, fully replacing stored rows with the same keys. A row must not move to another partition."""
    if not table.exists:
        table.replace(df, batch_id)
        return
    df = materialize(df)
    partitions = table.partitions_of(df)
    untouched = anti_join_null_safe(table.read(partitions=partitions), df, keys)
    table.replace(
        union_by_name([untouched, df]).select(*df.columns), batch_id, partitions
    )


def insert_if_absent(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Insert each row whose key isn't in the table yet exactly once, even with concurrent writers.

    Rows that share a key must be exact duplicates, and the first key column must not be null. If that
    column increases over time, as arrival ids do, the table's older files are skipped.
    """

    def try_insert() -> None:
        new_rows = df.distinct()
        table.refresh()
        if table.exists:
            overlap = table.read().filter(
                col(keys[0]) >= df.agg(F.min(keys[0])).scalar()
            )
            new_rows = anti_join_null_safe(new_rows, overlap, keys)
        table.append(new_rows)

    retry_on_conflict(try_insert)


def read_matching_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
) -> DataFrame:
    """Read the stored rows whose key is in ``batch``, optionally limited to ``partitions``.

    Keys are compared null-safely, and ``batch`` is read several times. Non-matching rows aren't
    shuffled. For a small batch, a clustered table skips reading most of them.
    """
    batch_keys = batch.select(*keys)
    should_materialize = False
    if partitions is None and table.has_many_revisions():
        should_materialize = estimate_size_bytes(
            batch_keys
        ) < _SMALL_BATCH_RATIO * table.estimated_bytes_of(keys)
    return _join_null_safe(
        _read_candidate_rows(table, batch, keys, partitions, should_materialize),
        batch_keys,
        keys,
        "left_semi",
    )


def assign_new_ids(df: DataFrame, stored: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign consecutive ids to ``df`` in ``order``, starting after the maximum id in ``stored``."""
    last_id = coalesce(stored.agg(F.max("id")).scalar(), lit(0))
    other_columns = [name for name in df.columns if name != "id"]
    numbered = SortedRows(df.select(other_columns), order).numbered("id")
    return numbered.select((col("id") + last_id).alias("id"), *other_columns)


def anti_join_null_safe(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key isn't in ``other``, using null-safe equality."""
    return _join_null_safe(df, other.select(*keys), keys, "left_anti")


def _read_candidate_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
    set_aside: bool = False,
) -> DataFrame:
    """Read a superset of the stored rows whose key is in ``batch``, with few false positives for a large table.

    With ``set_aside``, a large table's candidates are materialized before revisions are applied, so the
    table is scanned only once however the result is used.
    """
    pushdown_columns = (
        set(keys) & set(table.layout.filtered)
        if isinstance(table.layout, ClusteredLayout)
        else ()
    )

    def prefilter(stored: DataFrame) -> DataFrame:
        for name in pushdown_columns:
            stored = stored.filter(build_pushdown_filter(name, batch.select(name)))
        candidates = prefilter_by_cheap_keys(stored, batch, keys)
        return (
            materialize(candidates)
            if set_aside and exceeds_max_bloom_size(stored)
            else candidates
        )

    return table.read(None, partitions, prefilter)


def _join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_condition = expr(" AND ".join(f"old.`{key}` <=> new.`{key}`" for key in keys))
    return left.alias("old").join(right.alias("new"), join_condition, how)


def _reduce_by_key(records: DataFrame, policy: MergePolicy) -> DataFrame:
    """Aggregate records to one row per key.

    A value that may be an explicit null is wrapped in a struct, after its record's ordering columns.
    The input may include stored rows in the ``_STORED`` column. These are collected into a list per
    key and excluded from the other aggregates.
    """
    is_record = col(_STORED).isNull() if _STORED in records.columns else lit(True)
    order = when(is_record, struct(*policy.order))

    def last_supplied(name: str) -> Column:
        is_omitted = (
            array_contains("omitted", name)
            if "omitted" in records.columns
            else lit(False)
        )
        return F.max(
            when(is_omitted | ~is_record, None).otherwise(struct(*policy.order, name))
        )

    aggregates = [count_if(is_record).alias("_records")]
    if _STORED in records.columns:
        aggregates.append(collect_list(_STORED).alias(_STORED))
    if policy.overwrite:
        aggregates.append(max_by(struct(*policy.overwrite), order).alias("_last"))
    if policy.insert_only:
        aggregates.append(min_by(struct(*policy.insert_only), order).alias("_first"))
    aggregates += [
        max_by(name, when(col(name).isNotNull(), order)).alias(name)
        for name in policy.patch
    ]
    aggregates += [last_supplied(name).alias(name) for name in policy.if_supplied]
    aggregates += [F.min(name).alias(name) for name in policy.earliest]
    aggregates += [F.max(name).alias(name) for name in policy.latest]
    return records.groupBy(*policy.keys).agg(*aggregates)


def _build_merged_rows(
    paired: DataFrame, schema: StructType, policy: MergePolicy
) -> DataFrame:
    """Merge each key's aggregated records with its stored row, if any, which is kept as ``BEFORE``.

    ``patch`` columns may still be enriched, so ``_DIFFERS`` ignores them until ``_finalize_patched_rows``.
    """
    updatable = {
        *policy.overwrite,
        *policy.if_supplied,
        policy.supplied_by,
        *policy.earliest,
        *policy.latest,
    }

    def merge_column(field: StructField) -> Column:
        # For most columns, an insert is equivalent to updating a null. Generating both expressions
        # for every column produces code that the JVM won't compile.
        value = _updated_value(field, lit(True), policy, _STORED)
        if field.name not in (*updatable, *policy.patch):
            value = when(
                col(_STORED).isNull(), _insert_value(field, paired.columns, policy)
            ).otherwise(value)
        return value.cast(field.dataType).alias(field.name)

    merged = paired.alias("new").select(
        *map(merge_column, schema), col(_STORED).alias(BEFORE)
    )
    is_changed = col(BEFORE).isNull() | _any_column_changed(
        [name for name in schema.names if name in updatable]
    )
    return _drop_previous_provenance(merged.withColumn(_DIFFERS, is_changed), policy)


def _finalize_patched_rows(merged: DataFrame, policy: MergePolicy) -> DataFrame:
    """Add the action to enriched ``_build_merged_rows`` output. Null ``patch`` columns keep their stored value."""
    patch_columns = [name for name in policy.patch if name in merged.columns]
    patched = merged.withColumns(
        {name: coalesce(name, col(BEFORE)[name]) for name in patch_columns}
    )
    action = when(col(BEFORE).isNull(), "inserted").otherwise("updated")
    return patched.withColumns(
        {
            ACTION_COLUMN: action,
            _DIFFERS: col(_DIFFERS) | _any_column_changed(patch_columns),
        }
    )


def _any_column_changed(columns: Sequence[str]) -> Column:
    return reduce(
        or_, (~col(name).eqNullSafe(col(BEFORE)[name]) for name in columns), lit(False)
    )


def _drop_previous_provenance(df: DataFrame, policy: MergePolicy) -> DataFrame:
    """Drop provenance from ``BEFORE``: change consumers need the previous values, but not their source records."""
    return (
        df.withColumn(BEFORE, col(BEFORE).dropFields(policy.supplied_by))
        if policy.supplied_by
        else df
    )


def _merge_existing_rows(
    stored: DataFrame, changes: DataFrame, policy: MergePolicy
) -> DataFrame:
    if policy.replace:
        return anti_join_null_safe(stored, changes, policy.keys).withColumn(
            ACTION_COLUMN, lit("untouched")
        )
    return _apply_updates(
        _join_null_safe(stored, changes, policy.keys, "left"), stored.schema, policy
    )


def _apply_updates(
    joined: DataFrame, schema: StructType, policy: MergePolicy
) -> DataFrame:
    """Update each stored row (alias ``old``) with the aggregated records for its key (alias ``new``)."""
    matched = col("new._records").isNotNull()
    return joined.select(
        *(_updated_value(field, matched, policy).alias(field.name) for field in schema),
        when(matched, "updated").otherwise("untouched").alias(ACTION_COLUMN),
        struct("old.*").alias(BEFORE),
    )


def _build_added_rows(
    stored: DataFrame, changes: DataFrame, policy: MergePolicy
) -> DataFrame:
    # Semi-join the stored keys to the batch first, to avoid shuffling a large table for a small batch.
    existing_keys = _join_null_safe(
        stored.select(*policy.keys), changes, policy.keys, "left_semi"
    )
    if not policy.replace:
        return _build_insert_rows(
            anti_join_null_safe(changes, existing_keys, policy.keys),
            stored.schema,
            policy,
        )
    replaced = existing_keys.distinct().withColumn(ACTION_COLUMN, lit("replaced"))
    return _join_null_safe(
        _build_insert_rows(changes, stored.schema, policy),
        replaced,
        policy.keys,
        "left",
    ).select(
        *(f"old.{name}" for name in stored.columns),
        coalesce(f"new.{ACTION_COLUMN}", f"old.{ACTION_COLUMN}").alias(ACTION_COLUMN),
    )


def _updated_value(
    field: StructField, matched: Column, policy: MergePolicy, stored_alias: str = "old"
) -> Column:
    name = field.name
    old = col(f"{stored_alias}.{name}")
    new = col(f"new.{name}")
    if name in policy.overwrite:
        if policy.stored_order:
            incoming_order = struct(
                *(col(f"new._last.{column}") for column in policy.stored_order)
            )
            matched &= incoming_order >= struct(
                *(col(f"{stored_alias}.{column}") for column in policy.stored_order)
            )
        return when(matched, col(f"new._last.{name}")).otherwise(old)
    if name in policy.patch:
        return coalesce(new, old)
    if name in policy.if_supplied:
        keep_old = new.isNull()
        if policy.supplied_by:
            keep_old |= _value_provenance(f"new.{name}", policy) < col(
                f"{stored_alias}.{policy.supplied_by}.{name}"
            )
        return when(keep_old, old).otherwise(new[name])
    if name == policy.supplied_by:
        return _merge_provenance(field, policy, "new.", old)
    if name in policy.earliest:
        return least(old, new)
    if name in policy.latest:
        return greatest(old, new)
    return old


def _build_insert_rows(
    changes: DataFrame, schema: StructType, policy: MergePolicy
) -> DataFrame:
    columns = (
        _insert_value(field, changes.columns, policy).alias(field.name)
        for field in schema
    )
    return changes.select(*columns, lit("inserted").alias(ACTION_COLUMN))


def _insert_value(
    field: StructField, batch_columns: Collection[str], policy: MergePolicy
) -> Column:
    name = field.name
    if name in policy.overwrite:
        value = col(f"_last.{name}")
    elif name in policy.insert_only:
        value = col(f"_first.{name}")
    elif name in policy.if_supplied:
        value = col(name)[name]
    elif name == policy.supplied_by:
        value = _merge_provenance(field, policy, "", lit(None).cast(field.dataType))
    else:
        value = col(name) if name in batch_columns else lit(FLAG_DEFAULTS.get(name))
    return value.cast(field.dataType)


def _value_provenance(column: str, policy: MergePolicy) -> Column:
    """Return the timestamp and id of an aggregated value's source record, in stored format, or null if it has none."""
    timestamp, record_id = (f"{column}.{name}" for name in policy.order[:2])
    return expr(
        f"CASE WHEN {column} IS NOT NULL THEN named_struct('scraped_at', {timestamp}, 'record_id', {record_id}) END"
    )


def _merge_provenance(
    field: StructField, policy: MergePolicy, prefix: str, stored: Column
) -> Column:
    """Build the updated ``supplied_by`` struct, taking the later of the stored and incoming provenance per field."""

    def latest_provenance(name: str) -> Column:
        is_updatable = name in policy.if_supplied
        return (
            greatest(stored[name], _value_provenance(prefix + name, policy))
            if is_updatable
            else stored[name]
        )

    return struct(
        *(latest_provenance(name).alias(name) for name in field.dataType.names)
    )
