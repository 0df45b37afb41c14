"""Star-schema joins shared by the reports.

Populations are by far the largest input, so reports filter them to a snapshot and aggregate them to
one row per card before joining to cards. The sport, year, grade and snapshot dimensions are broadcast
after a size check. Sets and cards keep growing, and cards can be heavily skewed toward one set, so
they are joined with ``lookup_join``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by

from cardcensus.functions.times import utc_month
from cardcensus.operators.skew import broadcast_if_small, lookup_join
from cardcensus.sources.warehouse import Warehouse


def grades(warehouse: Warehouse) -> DataFrame:
    return _read_dimension(
        warehouse, "grades", "grade_id", "grade_label", "grade_value"
    )


def snapshots(warehouse: Warehouse) -> DataFrame:
    return _read_dimension(
        warehouse,
        "snapshots",
        "snapshot_id",
        "captured_at",
        utc_month("captured_at").alias("month"),
    )


def sports(warehouse: Warehouse) -> DataFrame:
    return _read_dimension(
        warehouse, "categories", "category_id", col("name").alias("sport")
    )


def years(warehouse: Warehouse) -> DataFrame:
    return _read_dimension(
        warehouse, "category_years", "year_id", "year", "category_id"
    )


def sets(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("card_sets").select(
        col("id").alias("set_id"), "set_name", "year_id", "category_id"
    )


def sets_with_year(warehouse: Warehouse) -> DataFrame:
    """Return sets with their ``year`` and that year's ``category_id``."""
    return sets(warehouse).drop("category_id").join(years(warehouse), "year_id")


def sets_with_sport_of_year(warehouse: Warehouse) -> DataFrame:
    """Return sets with their ``year`` and the ``sport`` referenced by the year's ``category_id``."""
    return (
        sets_with_year(warehouse)
        .join(sports(warehouse), "category_id")
        .drop("category_id", "year_id")
    )


def sets_with_own_sport(warehouse: Warehouse) -> DataFrame:
    """Return sets with their ``year`` and the ``sport`` referenced by the set's own ``category_id``."""
    with_year = sets(warehouse).join(years(warehouse).drop("category_id"), "year_id")
    return with_year.join(sports(warehouse), "category_id").drop(
        "category_id", "year_id"
    )


def cards_in_sets(
    cards: DataFrame, selected_sets: DataFrame, *columns: str
) -> DataFrame:
    """Inner-join cards to ``selected_sets``, keeping ``card_uid``, ``columns`` and all set columns."""
    return lookup_join(
        cards.select("card_uid", "set_id", *columns), selected_sets, ["set_id"], "inner"
    )


def population_history(warehouse: Warehouse) -> DataFrame:
    """Return the populations of all known snapshots, with ``captured_at`` and its ``month``."""
    return warehouse.read("populations").join(snapshots(warehouse), "snapshot_id")


def current_populations(warehouse: Warehouse) -> DataFrame:
    """Return the latest snapshot's populations. The snapshot id filter is pushed down to the Parquet scan."""
    latest_snapshot_id = (
        warehouse.read("snapshots").agg(max_by("id", "captured_at")).scalar()
    )
    return warehouse.read("populations").filter(
        col("snapshot_id") == latest_snapshot_id
    )


def aggregate_per_card(populations: DataFrame, *group_cols: str) -> DataFrame:
    """Compute partial aggregates of ``count`` per card: ``total``, ``rows``, ``least`` and ``most``."""
    return populations.groupBy("card_uid", *group_cols).agg(
        F.sum("count").alias("total"),
        count("*").alias("rows"),
        F.min("count").alias("least"),
        F.max("count").alias("most"),
    )


def current_cards(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return one row per card in the latest snapshot, with its partial aggregates, set, year and sport."""
    cards = warehouse.read("cards").select("card_uid", "set_id", *columns)
    # Join cards to populations before sets, while any bucketing on both sides is still preserved.
    card_populations = aggregate_per_card(current_populations(warehouse)).join(
        cards, "card_uid"
    )
    return lookup_join(
        card_populations,
        sets_with_own_sport(warehouse),
        ["set_id"],
        "inner",
        counted=cards,
    )


def monthly_means(warehouse: Warehouse) -> DataFrame:
    """Return ``avg_population`` for each known card and each ``month`` in which it was observed."""
    means = (
        population_history(warehouse)
        .groupBy("card_uid", "month")
        .agg(avg("count").alias("avg_population"))
    )
    return means.join(warehouse.read("cards").select("card_uid"), "card_uid")


def mean_count() -> Column:
    """Compute the mean ``count`` of the underlying rows from ``aggregate_per_card`` partial aggregates."""
    return F.sum("total") / F.sum("rows")


def _read_dimension(
    warehouse: Warehouse, table: str, key: str, *columns: Column | str
) -> DataFrame:
    return broadcast_if_small(
        warehouse.read(table).select(col("id").alias(key), *columns)
    )
