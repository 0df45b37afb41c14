"""Read a landing directory as a stream, and apply each micro-batch to warehouse tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cardcensus.session import session_settings
from cardcensus.sources.files import HadoopFolder
from cardcensus.sources.schemas import TABLES
from cardcensus.sources.scratch import scratch_scope
from cardcensus.sources.table import MissingTable
from cardcensus.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# RocksDB keeps state on executor disks rather than the heap; changelog checkpointing uploads only a batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """File source and trigger options for a stream.

    Attributes:
        landing: The directory to watch for Parquet files. Defaults to the source's ``<feed>.parquet``.
        max_files: The maximum number of files per batch, read oldest first.
        every: A processing-time trigger interval such as '1 minute'. By default the stream processes
            the available new files and then stops, which suits scheduled runs.
    """

    landing: str | None = None
    max_files: int | None = None
    every: str | None = None

    def read(self, warehouse: Warehouse, feed: str) -> DataFrame:
        reader = warehouse.spark.readStream.schema(TABLES[feed].schema)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        feed_version = warehouse.table(feed).version
        landing = self.landing or (feed_version and feed_version.adopted)
        if not landing:
            raise MissingTable(
                f"There is no {feed}.parquet to follow; name a landing folder."
            )
        # Use a glob so the path can be either a single file or a directory.
        parent, slash, name = landing.rstrip("/").rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")

    def run(
        self,
        warehouse: Warehouse,
        table_name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
    ) -> None:
        """Pass each batch of new or updated rows from ``stream_df`` to ``handler``.

        The checkpoint is stored inside the warehouse, under the name of the target table.
        """
        checkpoint_dir = HadoopFolder(
            warehouse.spark, f"{warehouse.location}/_streams/{table_name}"
        )
        if warehouse.table(table_name).has_applied(0) and not checkpoint_dir.has(
            "offsets"
        ):
            raise RuntimeError(
                f"{checkpoint_dir.path} is lost, so new batches would be taken for ones already applied."
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(warehouse.spark):
                handler(batch, batch_id)

        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(
                **(
                    {"processingTime": self.every}
                    if self.every
                    else {"availableNow": True}
                )
            )
            .foreachBatch(process_batch)
        )
        with session_settings(warehouse.spark, STATE_STORE_SETTINGS):
            query = writer.start()
        query.awaitTermination()
