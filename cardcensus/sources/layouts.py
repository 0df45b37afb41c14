"""Physical layouts for Parquet tables: clustering for data skipping, and bucketing for shuffle-free joins."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Row groups are skipped using Bloom filters and dictionaries, and pages using min/max statistics.
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.row.count.limit": "16384",
    "parquet.page.row.count.limit": "1024",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": "65536",
}
# Low enough that a lookup of hundreds of values still skips most row groups.
_BLOOM_FILTER_FPP = "0.0001"

# Prefix of the randomly named catalog tables used to access bucketed files. Each is dropped right after use.
TEMP_TABLE_PREFIX = "cardcensus_buckets_"


@dataclass(frozen=True)
class ClusteredLayout:
    """Files range-partitioned by ``order``, with small row groups and a Bloom filter on each ``filtered`` column.

    Parquet predicate pushdown only works on stored values, so the ``derived`` columns (SQL expressions) are
    materialized alongside the table's own columns, for readers that request them.
    """

    order: Sequence[str]
    filtered: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    def with_derived(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(expr) for name, expr in self.derived.items()}
        )

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        sort_columns = [*partition_by, *map(F.expr, self.order)]
        bloom_options = {
            f"parquet.bloom.filter.enabled#{name}": "true" for name in self.filtered
        }
        bloom_options |= {
            f"parquet.bloom.filter.fpp#{name}": _BLOOM_FILTER_FPP
            for name in self.filtered
        }
        clustered = self.with_derived(
            df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
        )
        writer = clustered.write.options(**_DATA_SKIPPING_OPTIONS, **bloom_options)
        writer.parquet(path, partitionBy=partition_by or None, compression="zstd")


@dataclass(frozen=True)
class BucketedLayout:
    """Native Spark bucketing: ``count`` files hash-partitioned by ``column``, each sorted by ``order``.

    Joins and aggregations on the bucket column need no shuffle. The column should have few rows per value.
    """

    column: str
    count: int
    order: Sequence[str]

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
        writer = (
            df.repartition(self.count, self.column)
            .write.bucketBy(self.count, self.column)
            .sortBy(*self.order)
        )
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", partitionBy=partition_by or None, path=path
            )

    def read(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read the given ``folders`` under ``root`` as a single bucketed table."""
        location = f"{root}/{{{','.join(folders)}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_catalog_table(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({self.column}) INTO {self.count} BUCKETS"
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION '{location}'"
            )
            return spark.table(table_name)


Layout = ClusteredLayout | BucketedLayout


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, as bucketing requires the catalog. Dropping the table keeps its files."""
    table_name = f"{TEMP_TABLE_PREFIX}{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
