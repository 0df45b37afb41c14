"""Merge the upsert feed into the warehouse's sport, year, set and card tables."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cardcensus.functions.conditions import Rules, violates_any
from cardcensus.operators import screening
from cardcensus.operators.merge import (
    MergePolicy,
    insert_if_absent,
    merge_into,
    assign_new_ids,
)
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.warehouse import entities
from cardcensus.plans.warehouse.entities import Entity
from cardcensus.session import map_concurrently, run_concurrently
from cardcensus.sources.schemas import FIRST_SEEN_COLUMNS
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

REJECTS_TABLE = "upsert_feed_rejects"

BULK_ENTITIES = (
    entities.CATEGORIES,
    entities.YEARS,
    entities.SETS,
    entities.CARDS,
    entities.POPULATION_REPORTS,
)


def load(
    warehouse: Warehouse, feed: DataFrame, *entity_types: Entity
) -> list[DataFrame]:
    """Merge the given entities' feed records into their tables and save the rejected records.

    Returns the ``merge_into`` result for each entity. The load is idempotent, so it can safely be
    rerun after a partial failure.
    """
    merges = [
        partial(
            merge_into,
            warehouse.table(entity.table),
            entity.accepted(feed),
            entity.policy,
        )
        for entity in entity_types
    ]
    *merged, _ = run_concurrently(
        warehouse.spark, *merges, lambda: append_rejects(warehouse, feed, *entity_types)
    )
    return merged


def append_rejects(
    warehouse: Warehouse, feed: DataFrame, *entity_types: Entity
) -> None:
    """Append the given entities' invalid records to the rejects table, with all columns and rejection reasons."""
    rejected = screening.rejected(feed, _combine_rules(entity_types))
    insert_if_absent(warehouse.table(REJECTS_TABLE), rejected, ["record_id"])


def upsert(
    warehouse: Warehouse,
    table: str,
    records: DataFrame,
    keys: Sequence[str],
    mode: str = "update",
) -> DataFrame:
    """Upsert records with ``scraped_at`` and ``record_id`` into a declared table, using the latest record per key.

    In 'update' mode, only the supplied columns of a matched row are updated. In 'replace' mode, the
    whole row is replaced and the remaining columns are reset to their defaults.
    """
    if mode not in ("update", "replace"):
        raise ValueError(f"mode must be 'update' or 'replace', not {mode!r}")
    target = warehouse.table(table)
    source = entities.with_timestamps(records)
    value_columns = [
        name
        for name in target.declared.names
        if name in source.columns and name not in ("id", *keys)
    ]
    policy = MergePolicy(
        tuple(keys),
        overwrite=tuple(
            name for name in value_columns if name not in FIRST_SEEN_COLUMNS
        ),
        insert_only=tuple(name for name in value_columns if name in FIRST_SEEN_COLUMNS),
        replace=mode == "replace",
    )
    return merge_into(target, source, policy)


def warehouse_bulk_load(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Load sports, years, sets, cards and population reports, and return load statistics per entity."""
    warehouse = Warehouse.branch(spark, location, out)
    feed = warehouse.read("upsert_feed")
    merge_counts = [
        merged.agg(
            lit(entity.name).alias("entity"),
            count_if(col("action") == "inserted").alias("inserted"),
            count_if(col("action") == "updated").alias("updated"),
        ).withColumn(
            "rows_after", warehouse.read(entity.table).agg(count("*")).scalar()
        )
        for entity, merged in zip(BULK_ENTITIES, load(warehouse, feed, *BULK_ENTITIES))
    ]
    input_counts = (
        feed.filter(col("entity").isin([entity.name for entity in BULK_ENTITIES]))
        .select(
            "entity",
            "record_id",
            violates_any(*_combine_rules(BULK_ENTITIES).values()).alias("refused"),
        )
        .distinct()
        .groupBy("entity")
        .agg(count("*").alias("records"), count_if("refused").alias("rejected"))
    )
    return input_counts.join(union_by_name(merge_counts), "entity", "right").fillna(0)


def upsert_sets(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Upsert sets under both null-handling policies and return the resulting rows for comparison.

    When an incoming metric is null, 'patch' keeps the existing value and 'overwrite' clears it. Each
    result is written to a subfolder of ``out`` named after its policy.
    """
    policies = {"patch": entities.PATCHED_SETS, "overwrite": entities.SETS}

    def load_with_policy(policy: str) -> DataFrame:
        warehouse = Warehouse.branch(spark, location, out and f"{out}/{policy}")
        (merged,) = load(warehouse, warehouse.read("upsert_feed"), policies[policy])
        return merged.select(
            lit(policy).alias("policy"),
            when(col("action") != "inserted", col("id")).alias("stored_id"),
            *(
                "year_id",
                "set_name",
                "category_id",
                "num_sets",
                "total_items",
                "is_active",
                "updated_at",
            ),
        )

    return union_by_name(map_concurrently(spark, load_with_policy, policies))


def upsert_cards(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Upsert the scraped cards and return the cards table with each row's merge action."""
    warehouse = Warehouse.branch(spark, location, out)
    (merged,) = load(warehouse, warehouse.read("upsert_feed"), entities.CARDS)
    return _move_uid_first(merged)


def replace_cards(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    details: Sequence[str] = ("card_number", "player"),
) -> DataFrame:
    """Upsert scraped cards in 'replace' mode with only the given detail columns, and return the cards table."""
    warehouse = Warehouse.branch(spark, location, out)
    records = entities.CARDS.accepted(warehouse.read("upsert_feed"))
    batch = records.select(
        "scraped_at", "record_id", "card_uid", *entities.CARD_PARENTS, *details
    )
    return _move_uid_first(
        upsert(warehouse, "cards", batch, ["card_uid"], mode="replace")
    )


def assign_record_ids(
    records: DataFrame, existing: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Add ``pos`` (input order), ``id`` and ``created`` (first record of a new key) to deduplicated records.

    Existing keys use their minimum id. New keys are assigned ids in order of first appearance.
    """
    keys = list(policy.keys)
    numbered = SortedRows(records, policy.order).numbered("pos")
    first_seen = numbered.groupBy(keys).agg(F.min("pos").alias("created_by"))
    new_ids = assign_new_ids(
        first_seen.join(existing, keys, "left_anti"), existing, ["created_by"]
    )
    id_lookup = union_by_name(
        [new_ids, existing.groupBy(keys).agg(F.min("id").alias("id"))]
    )
    created = col("pos").eqNullSafe(col("created_by"))
    return (
        lookup_join(numbered, id_lookup, keys, "inner")
        .withColumn("created", created)
        .drop("created_by")
    )


def resolve_card_ids(spark: SparkSession, location: str) -> DataFrame:
    """Return the warehouse id of each valid card record; new cards get ids in order of first appearance."""
    warehouse = Warehouse(spark, location)
    policy = entities.CARDS.policy
    records = (
        entities.CARDS.accepted(warehouse.read("upsert_feed"))
        .select("card_uid", *policy.order)
        .distinct()
    )
    resolved = assign_record_ids(records, warehouse.read("cards"), policy)
    return resolved.select(
        "record_id", "pos", "card_uid", col("id").alias("card_id"), "created"
    )


def resolve_bulk_ids(
    spark: SparkSession, location: str, out: str | None = None
) -> DataFrame:
    """Merge sports, years, sets and population reports, and return each record's row id and input position."""
    warehouse = Warehouse.branch(spark, location, out)
    feed = warehouse.read("upsert_feed")
    entity_types = [entity for entity in BULK_ENTITIES if entity is not entities.CARDS]

    def resolve_and_merge(entity: Entity) -> DataFrame:
        table = warehouse.table(entity.table)
        policy = entity.policy
        accepted = entity.accepted(feed)
        columns = [
            name
            for name in accepted.columns
            if name in ("entity", *policy.order, *table.declared.names)
        ]
        records = materialize(
            assign_record_ids(
                accepted.select(columns).distinct(), table.read_or_empty(), policy
            )
        )
        merge_into(
            table, records, replace(policy, insert_only=(*policy.insert_only, "id"))
        )
        return records.select(
            "record_id", "entity", "pos", col("id").alias("row_id"), "created"
        )

    merges = [partial(resolve_and_merge, entity) for entity in entity_types]
    *resolved, _ = run_concurrently(
        spark, *merges, lambda: append_rejects(warehouse, feed, *entity_types)
    )
    return union_by_name(resolved)


def _combine_rules(entity_types: Sequence[Entity]) -> Rules:
    """Combine the entities' validation rules so that a single scan of the feed checks them all."""
    conditions = defaultdict(list)
    for entity in entity_types:
        for name, condition in entity.rules.items():
            conditions[name].append(f"(entity <> '{entity.name}' OR ({condition}))")
    return {name: " AND ".join(clauses) for name, clauses in conditions.items()}


def _move_uid_first(cards: DataFrame) -> DataFrame:
    return cards.select("card_uid", *cards.drop("card_uid").columns)
