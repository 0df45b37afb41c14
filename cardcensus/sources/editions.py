"""Publish plain files at stable paths, for tools that don't support versioned tables.

New files are staged and then swapped in, so a failed job leaves the previous output in place.
Replaced files aren't deleted, but archived outside the published paths for a retention job:

    cards/parquet/part-*.parquet
    _editions/3f9.../replaced/cards/parquet/part-*.parquet
"""

import uuid

from pyspark.sql import SparkSession

from cardcensus.sources.files import HadoopFolder


class OutputVersion:
    """Stages and publishes one run's outputs under ``root``. Use only one writer per output name."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = HadoopFolder(spark, root)
        self._home = f"_editions/{uuid.uuid4().hex}"

    def draft(self, name: str) -> str:
        """Return the staging path for the output ``name``."""
        return f"{self.root.path}/{self._home}/draft/{name}"

    def publish(self, name: str, staged_name: str | None = None) -> str:
        """Swap in the staged output and return its published path. If nothing is staged, ``name`` is unpublished."""
        staging_path = f"{self._home}/draft/{staged_name or name}"
        if self.root.has(name):
            self.root.move(name, f"{self._home}/replaced/{name}")
        if self.root.has(staging_path):
            self.root.move(staging_path, name)
        return f"{self.root.path}/{name}"

    def finish_earlier(self, pattern: str) -> None:
        """Complete any swaps left unfinished by an interrupted run, for output names that match a glob."""
        for uri in self.root.uris(f"_editions/*/draft/{pattern}"):
            version_id, _, name = uri.rpartition("/_editions/")[2].split("/", 2)
            if self.root.has(
                f"_editions/{version_id}/replaced/{name}"
            ) and not self.root.has(name):
                self.root.move(f"_editions/{version_id}/draft/{name}", name)
