"""Detection of duplicate keys and duplicate card listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, posexplode

from cardcensus.functions.values import extract_digits, has_text
from cardcensus.operators.graph import connected_components
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.quality.subjects import TableReader, read_subject
from cardcensus.sources.schemas import COPY_KEY, CORE_TABLES, TABLES
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

UNIQUE_KEYS = {
    name: TABLES[name].key for name in (*CORE_TABLES, "audit_logs", "totals_rollups")
} | {"grade_rows": COPY_KEY}


def count_duplicate_keys(read_table: TableReader, table: str) -> DataFrame:
    """Return a single row of duplicate key statistics for a table.

    As with a UNIQUE constraint, keys containing a null are ignored. The exception is the rollups
    table, where null marks a field below the rollup's scope.
    """
    keys_df = read_subject(read_table, table).select(*UNIQUE_KEYS[table])
    key_counts_df = (
        (keys_df if table == "totals_rollups" else keys_df.dropna())
        .groupBy(keys_df.columns)
        .count()
    )
    return key_counts_df.agg(
        count("*").alias("distinct_keys"),
        count_if(col("count") > 1).alias("repeated_keys"),
        F.sum(col("count") - 1).alias("surplus_rows"),
        F.max("count").alias("largest_group"),
    ).fillna(0)


def duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate statistics for every declared unique key, comparing composite keys on all their columns."""
    read_table = Warehouse(spark, location).read
    stats_dfs = (
        count_duplicate_keys(read_table, table).select(
            lit(table).alias("table_name"), "*"
        )
        for table in UNIQUE_KEYS
    )
    return union_by_name(stats_dfs)


def duplicate_card_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Assign each card to a cluster of cards connected by shared detail URLs or certificate digits.

    Cards that share a value are linked to one representative rather than pairwise, so a value shared
    by n cards produces n edges. A cluster is identified by its minimum ``card_uid``.
    """
    cards_df = Warehouse(spark, location).read("cards")
    match_keys_df = cards_df.select(
        col("card_uid").alias("src"),
        posexplode(array("detail_url", extract_digits("cert_number"))).alias(
            "kind", "value"
        ),
    ).filter(has_text("value"))
    shared_keys_df = (
        match_keys_df.groupBy("kind", "value")
        .agg(F.min("src").alias("dst"), count("*").alias("cards"))
        .filter(col("cards") > 1)
    )
    components_df = materialize(
        connected_components(
            lookup_join(match_keys_df, shared_keys_df, ["kind", "value"], "inner")
        )
    )
    clusters_df = components_df.groupBy("component").agg(
        F.min("node").alias("cluster_uid"), count("*").alias("cluster_size")
    )
    card_clusters_df = lookup_join(
        components_df, clusters_df, ["component"]
    ).withColumnRenamed("node", "card_uid")
    return cards_df.join(card_clusters_df, "card_uid", "left").select(
        "card_uid",
        coalesce("cluster_uid", "card_uid").alias("cluster_uid"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )
