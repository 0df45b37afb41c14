"""Access to the tables in a warehouse folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.formats import PARQUET, FileFormat
from cardcensus.sources.schemas import TABLES, HashPartitioning, TableSpec
from cardcensus.sources.scratch import scratch_path
from cardcensus.sources.table import Table, TableVersion

# Config key for the bucket count of hash-partitioned tables. Existing tables keep their original count.
BUCKETS_SETTING = "spark.cardcensus.keyBuckets"


class Warehouse:
    """The tables under ``location``.

    A table not yet written here is initialized from ``source`` (``location`` by default),
    where it may be plain Parquet named ``<table>.parquet``. The source is treated as read-only.
    """

    def __init__(
        self, spark: SparkSession, location: str, source: str | None = None
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.source = HadoopFolder(spark, source or location)

    @classmethod
    def branch(
        cls, spark: SparkSession, source: str, output_path: str | None = None
    ) -> "Warehouse":
        """Create a branch of ``source`` that writes its changes to ``output_path`` or a scratch folder."""
        return cls(spark, output_path or scratch_path(spark, "warehouse"), source)

    def table(
        self,
        name: str,
        spec: TableSpec | None = None,
        file_format: FileFormat = PARQUET,
    ) -> Table:
        """Open a table. Pass ``spec`` for job-specific tables."""
        spec = spec or TABLES.get(name)
        path = f"{self.location}/{name}"
        if spec is None:
            return Table(self.spark, path, file_format=file_format)
        partitioning = spec.partitioning
        if isinstance(partitioning, HashPartitioning) and (
            num_buckets := self.spark.conf.get(BUCKETS_SETTING, None)
        ):
            partitioning = replace(partitioning, count=int(num_buckets))
        table = Table(
            self.spark,
            path,
            spec.schema,
            partitioning,
            file_format,
            spec.row_key,
            spec.layout,
        )
        if not table.exists and name in TABLES:
            self._start_from_source(table, name)
        return table

    def possible_names(self) -> set[str]:
        """Return candidate table names: the declared tables plus the warehouse's folders."""
        return {*TABLES, *HadoopFolder(self.spark, self.location).names("*")}

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with its stored schema, regardless of the declared schema."""
        table = self.table(name)
        return table.read(table.stored_schema())

    def _start_from_source(self, table: Table, name: str) -> None:
        if self.source.path != self.location and self.source.has(name):
            source_table = Table(self.spark, self.source.uri_of(name))
            if source_table.exists:
                table.version = replace(
                    source_table.version, folders=source_table.paths, batch=None
                )
                table.partitioning, table.layout = (
                    source_table.partitioning,
                    source_table.layout,
                )
                return
        if self.source.has(f"{name}.parquet"):
            table.version = TableVersion(adopted=self.source.uri_of(f"{name}.parquet"))
