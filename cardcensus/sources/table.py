"""Versioned tables with atomic commits.

Spark's overwrite mode deletes before writing, so a concurrent read or a crash can expose a partial table. Here
each write goes to a new folder and is committed by a manifest listing the folders that make up the table:

    cards/write=w3f9.../part-*.parquet
    cards/write=w81c.../revises=true/part-*.parquet
    cards/_versions/0000000007.json

Nothing is ever deleted; ``superseded`` lists unreferenced folders and files for a retention job to clean up.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import groupby
from pathlib import PurePosixPath
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.types import StructField, StructType

from cardcensus.operators.skew import estimate_size_bytes, fits_broadcast
from cardcensus.sources import revisions
from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.formats import FORMATS, PARQUET, FileFormat
from cardcensus.sources.layouts import BucketedLayout, ClusteredLayout, Layout
from cardcensus.sources.revisions import ACTION_COLUMN, BEFORE, GENERATION_COLUMN
from cardcensus.sources.schemas import HashPartitioning, TimePartitioning

# Column added by ``read_with_files``, holding the last two segments of each row's file path.
FILE_COLUMN = "_file"

MAX_WRITE_ATTEMPTS = 10

# Updates and deletes are written separately from inserts, so that readers can find them without a scan.
_REVISES_MARKER = "revises"

Result = TypeVar("Result")


class MissingTable(LookupError):
    """The table has never been written."""


class ConcurrentWrite(RuntimeError):
    """Another job modified the table after this job read it. The job is safe to retry."""


def retry_on_conflict(operation: Callable[[], Result]) -> Result:
    """Run ``operation``, retrying on write conflicts. It must re-read its tables on every attempt."""
    for _ in range(MAX_WRITE_ATTEMPTS - 1):
        with suppress(ConcurrentWrite):
            return operation()
    return operation()


@dataclass(frozen=True)
class TableVersion:
    """The manifest for one version of a table.

    ``adopted`` is the path of externally written Parquet data included in the table.
    ``batch`` is the last micro-batch or arrival id applied, used to detect replayed input.
    ``last_id`` is the maximum id, if known to the writer.
    ``retired`` lists logically deleted files within the folders.
    ``generation`` counts the writes that changed rows. Those after ``rewritten`` have only appended folders.
    """

    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    adopted: str | None = None
    batch: int | None = None
    last_id: int | None = None
    retired: list[str] = field(default_factory=list)
    generation: int = 0
    rewritten: int = 0


class Table:
    """A table handle, pinned to the version it last loaded or committed.

    ``partitioning``, ``file_format`` and ``layout`` apply to new tables; existing tables use their manifest.
    A table with a ``row_key`` can be updated with ``revise``; a revised row must stay in its partition. Columns
    prefixed with '_' are writer metadata: they are stored, but excluded from the table's schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        declared_schema: StructType | None = None,
        partitioning: TimePartitioning | HashPartitioning | None = None,
        file_format: FileFormat = PARQUET,
        row_key: Sequence[str] = (),
        layout: Layout | None = None,
    ) -> None:
        self.spark = spark
        self.folder = HadoopFolder(spark, path)
        self.declared = declared_schema
        self.partitioning = partitioning
        self.file_format = file_format
        self.row_key = row_key
        self.layout = self._declared_layout = layout
        self.version: TableVersion | None = None
        self._number = 0
        self.refresh()

    @property
    def exists(self) -> bool:
        return self.version is not None

    @property
    def is_blank(self) -> bool:
        """Whether the table has never contained any rows."""
        return not (
            self.generation or self.paths or self.exists and self.version.adopted
        )

    @property
    def generation(self) -> int:
        return self.version.generation if self.exists else 0

    @property
    def takes_revisions(self) -> bool:
        return bool(self.row_key) and not isinstance(
            self.partitioning, HashPartitioning
        )

    @property
    def paths(self) -> list[str]:
        """Paths of the data folders listed in the manifest."""
        folders = self.version.folders if self.version else []
        return [
            f"{self.folder.path}/{name}" if name.startswith("write=") else name
            for name in folders
        ]

    def refresh(self) -> bool:
        """Load the latest version. Return False if this handle is already up to date."""
        manifest_name = self.folder.last_name("_versions/*.json")
        version_number = (
            int(manifest_name.removesuffix(".json")) if manifest_name else 0
        )
        if version_number <= self._number:
            return False
        manifest = json.loads(self.folder.read_text(f"_versions/{manifest_name}"))
        partitioning = manifest.pop("partitioning")
        layout = manifest.pop("layout", None)
        self.partitioning = partitioning and (
            HashPartitioning if "keys" in partitioning else TimePartitioning
        )(**partitioning)
        self.layout = layout and (
            BucketedLayout if "count" in layout else ClusteredLayout
        )(**layout)
        self.file_format, self.row_key = (
            FORMATS[manifest.pop("format")],
            manifest.pop("row_key", ()) or self.row_key,
        )
        self.version, self._number = TableVersion(**manifest), version_number
        return True

    def read(
        self,
        schema: StructType | None = None,
        partitions: Collection[str] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table with ``schema``, or its own by default. Any time partition column comes last.

        If ``partitions`` is given, the rest are pruned before file listing. ``row_filter`` must evaluate each row
        independently. It runs before revisions are applied, so the rows it drops are never shuffled.
        """
        schema = schema or self._own_schema()
        if revision_paths := self._revising_paths(partitions):
            revision_schema = StructType([*schema, *revisions.REVISION_METADATA_FIELDS])
            revised_keys_df = self._union(
                self._load(revision_schema, revision_paths), revision_schema
            ).select(*self.row_key, GENERATION_COLUMN)
            stored_df = row_filter(self._scan(revision_schema, partitions))
            return revisions.drop_superseded_rows(
                stored_df, revised_keys_df, self.row_key
            ).drop(ACTION_COLUMN, GENERATION_COLUMN)
        return row_filter(self._scan(schema, partitions))

    def read_or_empty(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame with the declared schema if it doesn't exist."""
        return (
            self.read(None, partitions)
            if self.exists
            else self._union([], self.declared)
        )

    def read_with_derived(self, layout: ClusteredLayout | None = None) -> DataFrame:
        """Read with the derived columns of ``layout`` (default: the declared one), computing them if not stored."""
        layout = layout or self._declared_layout
        if isinstance(self.layout, ClusteredLayout) and not self._current().adopted:
            return self.read(
                layout.with_derived(self._no_rows(self._own_schema())).schema
            )
        return layout.with_derived(self.read())

    def read_with_files(self) -> DataFrame:
        """Read a table that has no revisions, adding ``FILE_COLUMN``. Filters on that column prune files."""
        return self._scan(self._own_schema(), with_files=True)

    def changes_since(
        self, generation: int, *metadata_fields: StructField
    ) -> DataFrame | None:
        """Return changes after ``generation`` with revision metadata, or None if a rewrite discarded that history."""
        if generation < self._current().rewritten:
            return None
        paths_by_write = [
            list(paths) for _, paths in groupby(self.paths, _parse_write_id)
        ]
        recent_paths = [
            path
            for paths in paths_by_write[
                len(paths_by_write) - (self.generation - generation) :
            ]
            for path in paths
        ]
        table_schema = self._own_schema()
        schema = StructType(
            [
                *table_schema,
                *revisions.REVISION_METADATA_FIELDS,
                StructField(BEFORE, table_schema),
                *metadata_fields,
            ]
        )
        return self._union(self._load(schema, recent_paths), schema).fillna(
            {ACTION_COLUMN: "inserted"}
        )

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partition values in ``df``, or None (meaning the whole table) if unpartitioned."""
        if self.partitioning:
            return {
                partition
                for (partition,) in df.select(self.partitioning.of())
                .distinct()
                .collect()
            }
        return None

    def partitions_from(self, start: str) -> set[str] | None:
        """Return the stored time partitions at or after ``start``, or None if unpartitioned."""
        return (
            {name for name in map(_parse_partition_value, self.paths) if name >= start}
            if self.partitioning
            else None
        )

    def last_id(self) -> int:
        """Return the maximum id, or 0 if empty. The table is scanned only if the last writer didn't record it."""
        if not self.exists:
            return 0
        recorded_id = self.version.last_id
        return (
            (self.read().agg(F.max("id")).first()[0] or 0)
            if recorded_id is None
            else recorded_id
        )

    def revised_share(self, partitions: Collection[str] | None = None) -> float:
        """Return the fraction of stored rows that are updates or deletes, without reading any columns."""
        schema = self._own_schema()
        revision_count = sum(
            df.count() for df in self._load(schema, self._revising_paths(partitions))
        )
        return (
            revision_count / self._scan(schema, partitions).count()
            if revision_count
            else 0.0
        )

    def has_many_revisions(self) -> bool:
        """Return whether there are too many revised keys to broadcast, making ``read`` scan a large table twice."""
        revision_schema = StructType(
            [*self._own_schema(), *revisions.REVISION_METADATA_FIELDS]
        )
        paths = self._revising_paths(None)
        revisions_df = self._union(self._load(revision_schema, paths), revision_schema)
        return bool(paths) and not fits_broadcast(
            revisions_df.select(*self.row_key, GENERATION_COLUMN)
        )

    def estimated_bytes_of(self, columns: Sequence[str]) -> int:
        """Return Spark's size estimate for ``columns`` in bytes, without reading any rows."""
        return estimate_size_bytes(self._scan(self._own_schema()).select(*columns))

    def folders_per_partition(self) -> Counter[str]:
        return Counter(map(_parse_partition_value, self.paths))

    def stored_schema(self) -> StructType:
        """Return the schema of the stored data, regardless of the declared schema."""
        version = self._current()
        if version.schema is None:
            return (
                self.spark.read.option("mergeSchema", "true")
                .parquet(version.adopted)
                .schema
            )
        return StructType.fromJson(version.schema)

    def has_applied(self, batch: int) -> bool:
        return (
            self.exists
            and self.version.batch is not None
            and self.version.batch >= batch
        )

    def superseded(self) -> list[str]:
        """List folders and files left by earlier versions or failed writes. Call only while no job is writing."""
        version = self._current()
        active_folders = [name for name in version.folders if name.startswith("write=")]
        retired_files = set(version.retired)
        parents = {
            str(parent)
            for name in active_folders
            for parent in PurePosixPath(name).parents[:-1]
        }
        subfolders = {
            f"{parent}/{name}"
            for parent in parents
            for name in self.folder.names(f"{parent}/*=*")
        }
        unreferenced = {*self.folder.names("write=*"), *subfolders} - {
            *active_folders,
            *parents,
        }
        files = (
            f"{name}/{file}"
            for name in active_folders
            if retired_files
            for file in self.folder.names(f"{name}/part-*")
        )
        unreferenced.update(
            file for file in files if "/".join(file.split("/")[-2:]) in retired_files
        )
        return [f"{self.folder.path}/{name}" for name in sorted(unreferenced)]

    def create(self) -> None:
        """Commit the first version if needed: the initial data, or an empty table with the declared schema."""
        if self._number == 0:
            self._commit(self.version or TableVersion(self.declared.jsonValue()))

    def replace(
        self,
        df: DataFrame,
        batch: int | None = None,
        partitions: Collection[str] | None = None,
        last_id: int | None = None,
    ) -> None:
        """Overwrite the table with ``df``. If ``partitions`` is given, all other partitions are preserved.

        ``df`` may be derived from the table itself.
        """
        base_version = TableVersion(
            batch=batch, last_id=last_id, generation=self.generation + 1
        )
        if partitions is not None and self.exists:
            if self.version.adopted:
                retained_df = self.read().filter(
                    ~self.partitioning.of().isin(*partitions)
                )
                df = df.unionByName(retained_df, allowMissingColumns=True)
            else:
                retained_folders = [
                    name
                    for name in self.version.folders
                    if _parse_partition_value(name) not in partitions
                ]
                base_version = replace(
                    base_version, folders=retained_folders, retired=self.version.retired
                )
        self._rewrite(df, base_version)

    def compact(self, layout: Layout | None = None) -> None:
        """Rewrite the table into fewer files with revisions applied, switching to ``layout`` if given."""
        df, self.layout = self.read(), layout or self.layout
        self._rewrite(
            df, TableVersion(last_id=self.version.last_id, generation=self.generation)
        )

    def compact_partitions(self, partitions: Collection[str]) -> None:
        """Compact only the given partitions. A table with adopted files is rewritten in full."""
        if self._current().adopted:
            return self.compact()
        retained_folders = [
            name
            for name in self.version.folders
            if _parse_partition_value(name) not in partitions
        ]
        self._rewrite(
            self.read(None, partitions), replace(self.version, folders=retained_folders)
        )

    def replace_files(self, files: Collection[str], df: DataFrame) -> None:
        """Replace ``files``, named as in ``read_with_files``, with the rows of ``df``."""
        retired_files = [*self.version.retired, *files]
        self._rewrite(
            df,
            replace(
                self.version, retired=retired_files, generation=self.generation + 1
            ),
        )

    def append(
        self, df: DataFrame, batch: int | None = None, blind: bool = False
    ) -> None:
        """Append ``df`` without rewriting existing files.

        Rows that depend on a read of the table are only valid for that version, so the append fails
        on a concurrent write. ``blind`` appends don't depend on a read and may run concurrently.
        """
        folders = self._write(self._stamped(df) if self.takes_revisions else df)
        while True:
            try:
                return self._add(df, folders, batch, None)
            except ConcurrentWrite:
                if not (blind and self.refresh()):
                    raise

    def revise(
        self,
        changes_df: DataFrame,
        batch: int | None = None,
        last_id: int | None = None,
    ) -> None:
        """Insert, update or delete rows according to ``ACTION_COLUMN``. Only the changes are written."""
        folders = self._write(
            self._stamped(changes_df).withColumn(
                _REVISES_MARKER, col(ACTION_COLUMN) != "inserted"
            ),
            _REVISES_MARKER,
        )
        if folders or not self._number or batch not in (None, self.version.batch):
            self._add(changes_df, folders, batch, last_id)

    def note_applied(self, batch: int) -> None:
        """Mark a batch as applied without changing any rows."""
        if not self.has_applied(batch):
            self._commit(replace(self._current(), batch=batch))

    def _current(self) -> TableVersion:
        if self.version is None:
            raise MissingTable(f"There is no table at {self.folder.path}.")
        return self.version

    def _own_schema(self) -> StructType:
        return (
            self.declared if self._current().schema is None else None
        ) or self.stored_schema()

    def _paths_in(self, partitions: Collection[str] | None) -> list[str]:
        return [
            path
            for path in self.paths
            if partitions is None or _parse_partition_value(path) in partitions
        ]

    def _revising_paths(self, partitions: Collection[str] | None) -> list[str]:
        return [
            path
            for path in self._paths_in(partitions)
            if f"{_REVISES_MARKER}=true" in _parse_subfolders(path)
        ]

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn(GENERATION_COLUMN, lit(self.generation + 1).cast("long"))

    def _add(
        self, df: DataFrame, folders: list[str], batch: int | None, last_id: int | None
    ) -> None:
        base_version = self.version or TableVersion()
        new_version = replace(
            base_version,
            folders=base_version.folders + folders,
            generation=base_version.generation + bool(folders),
        )
        self._commit(
            replace(
                new_version,
                schema=base_version.schema or self._schema_of(df),
                batch=batch,
                last_id=last_id,
            )
        )

    def _rewrite(self, df: DataFrame, base_version: TableVersion) -> None:
        if not (base_version.folders or base_version.adopted):
            # No existing files are retained, so the table can migrate to its currently declared layout.
            self.layout = self.layout or self._declared_layout
            self.partitioning = (
                None if self.row_key and not self.takes_revisions else self.partitioning
            )
        folders = base_version.folders + self._write(df)
        self._commit(
            replace(
                base_version,
                schema=self._schema_of(df),
                folders=folders,
                rewritten=base_version.generation,
            )
        )

    def _commit(self, version: TableVersion) -> None:
        if version.batch is None and self.exists:
            version = replace(version, batch=self.version.batch)
        storage_config = {
            "format": self.file_format.name,
            "partitioning": self.partitioning,
            "layout": self.layout,
        }
        manifest_json = json.dumps(
            asdict(version) | storage_config | {"row_key": self.row_key}, default=asdict
        )
        if not self.folder.publish_text(
            f"_versions/{self._number + 1:010d}.json", manifest_json
        ):
            raise ConcurrentWrite(
                f"Another job has changed {self.folder.path} in the meantime."
            )
        self.version, self._number = version, self._number + 1

    def _write(self, df: DataFrame, *partition_by: str) -> list[str]:
        write_folder = f"write=w{uuid.uuid4().hex}"
        if self.partitioning:
            partition_by = (*partition_by, self.partitioning.name)
            # Rebalance to avoid small files and to split partitions that are too large for one task.
            df = self._with_partition(df).hint("rebalance", *partition_by)
        if self.layout:
            self.layout.write(df, self.folder.uri_of(write_folder), partition_by)
        else:
            writer = df.write.format(self.file_format.name).options(
                **self.file_format.write_options
            )
            writer.save(
                f"{self.folder.path}/{write_folder}", partitionBy=partition_by or None
            )
        folders = [write_folder]
        for _ in partition_by:
            folders = [
                f"{folder}/{subfolder}"
                for folder in folders
                for subfolder in self.folder.names(f"{folder}/*=*")
            ]
        return folders

    def _scan(
        self,
        schema: StructType,
        partitions: Collection[str] | None = None,
        with_files: bool = False,
    ) -> DataFrame:
        version = self._current()
        dfs = self._load(schema, self._paths_in(partitions))
        if version.adopted:
            adopted_df = self._with_partition(
                self.spark.read.schema(schema).parquet(version.adopted)
            )
            dfs.append(
                adopted_df
                if partitions is None
                else adopted_df.filter(self.partitioning.of().isin(*partitions))
            )
        if not (with_files or version.retired):
            return self._union(dfs, schema)
        dfs_with_file = [
            df.withColumn(FILE_COLUMN, substring_index("_metadata.file_path", "/", -2))
            for df in dfs
        ]
        combined_df = self._union(
            dfs_with_file, StructType(list(schema)).add(FILE_COLUMN, "string")
        )
        active_df = combined_df.filter(~col(FILE_COLUMN).isin(version.retired))
        return active_df if with_files else active_df.drop(FILE_COLUMN)

    def _load(self, schema: StructType, paths: list[str]) -> list[DataFrame]:
        def get_root_and_depth(path: str) -> tuple[str, int]:
            # Spark's partition discovery requires all paths to have the same depth.
            return path.rpartition("/write=")[0], (
                len(_parse_subfolders(path)) if self.partitioning else 0
            )

        path_groups = groupby(
            sorted(paths, key=lambda path: (get_root_and_depth(path), path)),
            get_root_and_depth,
        )
        return [
            self._read_folders(schema, root, list(group))
            for (root, _), group in path_groups
        ]

    def _read_folders(
        self, schema: StructType, root: str, paths: list[str]
    ) -> DataFrame:
        if isinstance(self.layout, BucketedLayout):
            relative_paths = [path.removeprefix(f"{root}/") for path in paths]
            return self.layout.read(
                self.spark,
                schema,
                HadoopFolder(self.spark, root).uri_of("."),
                relative_paths,
            )
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        if not self.partitioning:
            return reader.schema(schema).load(paths)
        partitioned_schema = StructType(list(schema)).add(
            self.partitioning.name, "string"
        )
        return (
            reader.schema(partitioned_schema)
            .option("basePath", root)
            .load(paths)
            .drop("write", _REVISES_MARKER)
        )

    def _union(self, dfs: list[DataFrame], schema: StructType) -> DataFrame:
        df = reduce(DataFrame.unionByName, dfs) if dfs else self._no_rows(schema)
        return (
            df.drop(self.partitioning.name)
            if isinstance(self.partitioning, HashPartitioning)
            else df
        )

    def _schema_of(self, df: DataFrame) -> dict:
        data_df = df.drop(self.partitioning.name) if self.partitioning else df
        return StructType(
            [column for column in data_df.schema if not column.name.startswith("_")]
        ).jsonValue()

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(self.partitioning.name, self.partitioning.of())
            if self.partitioning
            else df
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = [
            lit(None).cast(column.dataType).alias(column.name) for column in schema
        ]
        return self._with_partition(self.spark.range(1).select(columns).limit(0))


def _parse_write_id(path: str) -> str:
    return path.rpartition("write=")[2].partition("/")[0]


def _parse_subfolders(path: str) -> list[str]:
    return path.rpartition("write=")[2].split("/")[1:]


def _parse_partition_value(path: str) -> str:
    return path.rpartition("=")[2]
