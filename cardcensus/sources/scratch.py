"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardcensus.sources.files import HadoopFolder

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir`` that is deleted when the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch paths on exit, so that they don't accumulate in streaming jobs."""
    with HadoopFolder(spark, _get_application_folder(spark)).temporary(
        "scope"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Writing Parquet instead of an RDD checkpoint allows downstream column pruning and lets
    Spark choose join strategies from the actual data size. ``compression``
    defaults to the session's codec.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.gettempdir()
    cache_key = sc.applicationId, checkpoint_dir
    if cache_key not in _application_folders:
        _application_folders[cache_key] = HadoopFolder(
            spark, checkpoint_dir
        ).make_temporary("cardcensus")
    return _application_folders[cache_key]
