"""Sport, year and set totals, maintained incrementally from changes to cards and populations.

One table stores two kinds of tally: the copy count per card in the latest snapshot, and the card and copy counts
per set. When a card is added to or removed from a set, its stored tally is reused instead of reading populations.
When populations change, the latest snapshot is diffed against the card tallies, and only the changed cards are
looked up. A set's tally is kept even if the set is missing from the warehouse, since it may arrive late.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from cardcensus.operators.merge import read_matching_rows
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.reports import star
from cardcensus.plans.warehouse.deletes import delete_cascading
from cardcensus.plans.warehouse.entities import CARDS
from cardcensus.plans.warehouse.loading import load
from cardcensus.plans.warehouse.totals import store_totals, summed_totals
from cardcensus.sources.layouts import ClusteredLayout
from cardcensus.sources.revisions import ACTION_COLUMN, to_signed_changes
from cardcensus.sources.schemas import TableSpec
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import Table, retry_on_conflict
from cardcensus.sources.warehouse import Warehouse

# Card tallies have a null set_id and set tallies a null card_uid. This sort order lets reads skip the other kind.
_KEY = ("card_uid", "set_id")
_METRIC_COLUMNS = ("total_items", "total_graded")

TALLIES_TABLE = "hierarchy_tallies"
TALLIES_SPEC = TableSpec(
    "card_uid STRING, set_id BIGINT, total_items BIGINT, total_graded BIGINT",
    key=_KEY,
    row_key=_KEY,
    layout=ClusteredLayout(order=_KEY, filtered=("card_uid",)),
)

# The batch number encodes two checkpoints: this * cards generation + (snapshots + populations generations).
_CARD_GENERATION = 2**32


def update_hierarchy_totals(warehouse: Warehouse, updated_at: datetime) -> DataFrame:
    """Update the tallies, roll the set tallies up into the three totals tables, and return their union."""
    update_tallies(warehouse)
    return store_totals(
        warehouse,
        summed_totals(warehouse, _read_set_tallies(warehouse.table(TALLIES_TABLE))),
        updated_at,
    )


def update_tallies(warehouse: Warehouse) -> None:
    """Update the tallies with all changes to cards, snapshots and populations since the last update.

    Only changed tallies are written, in one atomic commit, so an update is safe to interrupt or rerun. A full
    recompute happens only on the first run, or if the cards were rewritten before their changes were processed.
    """

    def attempt_update() -> None:
        tallies = warehouse.table(TALLIES_TABLE, TALLIES_SPEC)
        cards = warehouse.table("cards")
        counts_generation = sum(
            warehouse.table(name).generation for name in ("snapshots", "populations")
        )
        batch_id = cards.generation * _CARD_GENERATION + counts_generation
        if tallies.has_applied(batch_id):
            return
        changes = (
            cards.changes_since(tallies.version.batch // _CARD_GENERATION)
            if tallies.exists
            else None
        )
        if changes is None:
            tallies.replace(
                _build_full_tallies(cards, _compute_card_tallies(warehouse)), batch_id
            )
            return
        set_deltas = [_set_membership_deltas(tallies, changes)]
        card_revisions = []
        if tallies.version.batch % _CARD_GENERATION != counts_generation:
            card_diffs = materialize(
                _diff_card_tallies(tallies, _compute_card_tallies(warehouse))
            )
            card_to_set = read_matching_rows(cards, card_diffs, ["card_uid"]).select(
                *_KEY
            )
            set_deltas.append(
                card_to_set.join(card_diffs, "card_uid").selectExpr(
                    "set_id", "step AS total_graded"
                )
            )
            card_revisions.append(card_diffs)
        revisions = union_by_name(
            [_build_set_revisions(tallies, union_by_name(set_deltas)), *card_revisions]
        )
        tallies.revise(
            revisions.select(*TALLIES_SPEC.schema.names, ACTION_COLUMN), batch_id
        )

    retry_on_conflict(attempt_update)


def hierarchy_totals_from_changes(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    at: datetime | None = None,
) -> DataFrame:
    """Upsert the scraped cards, delete the inactive ones, and incrementally update the sport, year and set totals.

    The result matches a full recompute by ``hierarchy_totals`` after the same changes.
    """
    warehouse = Warehouse.branch(spark, location, out)
    update_tallies(warehouse)
    load(warehouse, warehouse.read("upsert_feed"), CARDS)
    delete_cascading(warehouse, {"cards": "NOT is_active"})
    return update_hierarchy_totals(warehouse, at or datetime.now(UTC))


def _read_set_tallies(tallies: Table) -> DataFrame:
    return tallies.read().filter(col("card_uid").isNull())


def _compute_card_tallies(warehouse: Warehouse) -> DataFrame:
    """Compute card tallies from the current populations, omitting cards with no copies."""
    per_card = star.aggregate_per_card(star.current_populations(warehouse))
    return per_card.filter("card_uid IS NOT NULL AND total <> 0").selectExpr(
        "card_uid", "total AS total_graded"
    )


def _build_full_tallies(cards: Table, card_tallies: DataFrame) -> DataFrame:
    set_members = (
        cards.read()
        .selectExpr(*_KEY, "1 AS total_items")
        .join(card_tallies, "card_uid", "left")
    )
    return union_by_name([card_tallies, _sum_by_set(set_members)]).select(
        TALLIES_SPEC.schema.names
    )


def _sum_by_set(df: DataFrame) -> DataFrame:
    sums = (coalesce(F.sum(name), lit(0)).alias(name) for name in _METRIC_COLUMNS)
    return df.dropna(subset="set_id").groupBy("set_id").agg(*sums)


def _set_membership_deltas(tallies: Table, changes: DataFrame) -> DataFrame:
    """Compute the set delta for each card added to or removed from a set, using the card's stored tally."""
    net_changes = (
        to_signed_changes(changes, _KEY)
        .groupBy(*_KEY)
        .agg(F.sum("sign").alias("total_items"))
    )
    membership_changes = materialize(net_changes.filter(col("total_items") != 0))
    stored = read_matching_rows(tallies, membership_changes, ["card_uid"]).selectExpr(
        "card_uid", "total_graded AS copies"
    )
    joined = membership_changes.join(stored, "card_uid", "left")
    return joined.selectExpr(
        "set_id", "total_items", "total_items * copies AS total_graded"
    )


def _diff_card_tallies(tallies: Table, new_tallies: DataFrame) -> DataFrame:
    """Return the revisions that turn the stored card tallies into ``new_tallies``, with each delta in ``step``."""
    retractions = (
        tallies.read()
        .dropna(subset="card_uid")
        .selectExpr("card_uid", "-total_graded AS step")
    )
    combined = union_by_name(
        [new_tallies.withColumn("step", col("total_graded")), retractions]
    ).fillna(0)
    aggregated = combined.groupBy("card_uid").agg(
        *(F.sum(name).alias(name) for name in ("total_graded", "step"))
    )
    return aggregated.filter(col("step") != 0).withColumn(
        ACTION_COLUMN, _action(col("total_graded"), col("step"))
    )


def _build_set_revisions(tallies: Table, deltas: DataFrame) -> DataFrame:
    """Return the revisions produced by applying ``deltas`` to the set tallies."""
    net_deltas = _sum_by_set(deltas).filter(greatest(*map(F.abs, _METRIC_COLUMNS)) > 0)
    joined = net_deltas.select("set_id", struct(*_METRIC_COLUMNS).alias("move")).join(
        _read_set_tallies(tallies), "set_id", "left"
    )
    updated = joined.withColumns(
        {name: coalesce(name, lit(0)) + col("move")[name] for name in _METRIC_COLUMNS}
    )
    return updated.withColumn(
        ACTION_COLUMN, _action(col("total_items"), col("move.total_items"))
    ).drop("move")


def _action(new_value: Column, delta: Column) -> Column:
    """Derive a tally's change type from its ``new_value`` and the ``delta`` just applied. Zero tallies are deleted."""
    return (
        when(new_value == 0, "deleted")
        .when(new_value == delta, "inserted")
        .otherwise("updated")
    )
