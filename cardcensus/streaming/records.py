"""Streaming ingestion of scraped records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from cardcensus.functions.values import has_text
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.warehouse.entities import POPULATION_REPORTS
from cardcensus.plans.warehouse.history import REPORT_COLUMNS
from cardcensus.plans.warehouse.lifecycle import compact_fragmented_partitions
from cardcensus.plans.warehouse.loading import load
from cardcensus.sources.schemas import COPY_KEY, TableSpec
from cardcensus.sources.warehouse import Warehouse
from cardcensus.streaming.runner import Arrivals

NEW_COPIES_TABLE = "new_copies"
NEW_COPIES_SPEC = TableSpec(
    """sport STRING, year STRING, set_title STRING, card_name STRING, cert_number STRING, record_id BIGINT,
    scraped_at TIMESTAMP, grade STRING""",
    key=COPY_KEY,
)


def stream_population_ingest(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Upsert incoming population reports into the monthly history, and return the history.

    The upsert compares each record with the stored one, so late and replayed batches are safe. A batch writes
    only the reports it changes, and a monthly partition is compacted once many batches have fragmented it.
    """
    warehouse = Warehouse.branch(spark, location, out)
    feed = POPULATION_REPORTS.records(arrivals.read(warehouse, "upsert_feed"))

    def upsert_batch(batch: DataFrame, _: int) -> None:
        load(warehouse, batch, POPULATION_REPORTS)
        compact_fragmented_partitions(warehouse, POPULATION_REPORTS.table)

    arrivals.run(warehouse, POPULATION_REPORTS.table, feed, upsert_batch)
    return (
        warehouse.table(POPULATION_REPORTS.table)
        .read_or_empty()
        .select(*REPORT_COLUMNS, "created_at", "updated_at")
    )


def stream_cert_dedup(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Deduplicate graded copies, appending the first-seen record of each to ``new_copies``.

    ``dropDuplicates`` would keep an arbitrary record within a batch, so the first is selected by aggregation.
    A copy is new if its cumulative record count in the state store equals its count in this batch.
    """
    warehouse = Warehouse.branch(spark, location, out)
    table = warehouse.table(NEW_COPIES_TABLE, NEW_COPIES_SPEC)
    records = arrivals.read(warehouse, "grade_rows").filter(has_text("cert_number"))
    copy_state = records.groupBy(*COPY_KEY).agg(
        F.min(struct("record_id", "scraped_at", "grade")).alias("first"),
        count("*").alias("ever"),
    )

    def append_new_copies(batch: DataFrame, batch_id: int) -> None:
        is_new = F.max("ever") == count_if(col("ever").isNull())
        copies = batch.groupBy(*COPY_KEY).agg(
            F.max("first").alias("first"), is_new.alias("is_new")
        )
        if table.has_applied(batch_id):
            # A replayed batch must still be evaluated so that its state is committed.
            batch.write.format("noop").mode("append").save()
        else:
            table.append(copies.filter("is_new").select(*COPY_KEY, "first.*"), batch_id)

    arrivals.run(
        warehouse,
        NEW_COPIES_TABLE,
        union_by_name([copy_state, records.select(*COPY_KEY)]),
        append_new_copies,
    )
    return table.read_or_empty()
