"""Per-host request rate limiting across all crawlers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, timestamp_micros, unix_micros

from cardcensus.functions.times import MICROS_PER_SECOND, seconds_between
from cardcensus.functions.urls import extract_request_host
from cardcensus.operators.ordered import SortedRows
from cardcensus.plans.crawl.site import FETCH_ORDER
from cardcensus.sources.warehouse import Warehouse


def host_request_schedule(
    spark: SparkSession, location: str, gap_seconds: float = 1.0
) -> DataFrame:
    """Schedule requests to each host at least ``gap_seconds`` apart; 0 or less disables the limit.

    Sending a request at least one gap after the previous one is equivalent to sending it at least n gaps
    after the nth preceding request, for every n. That is a running maximum, so even a single host's
    requests can be processed in parallel across tasks.
    """
    fetches = Warehouse(spark, location).read("page_fetches")
    requests = fetches.select(
        extract_request_host("url").alias("host"), *FETCH_ORDER
    ).distinct()
    send_at = col("requested_at")
    if gap_seconds > 0:
        offset_micros = col(SortedRows.POSITION) * round(
            gap_seconds * MICROS_PER_SECOND
        )
        requests = SortedRows(requests, FETCH_ORDER, ["host"]).with_earlier(
            maxima={"queue_start": unix_micros("requested_at") - offset_micros}
        )
        send_at = greatest(
            send_at, timestamp_micros(col("queue_start") + offset_micros)
        )
    wait_seconds = seconds_between("requested_at", send_at)
    return requests.select(
        "fetch_id", "host", send_at.alias("send_at"), wait_seconds.alias("wait_seconds")
    )
