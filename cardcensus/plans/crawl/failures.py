"""Classify fetches that produced no data as failures or empty pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exists, size, when

from cardcensus.functions import pages
from cardcensus.functions.values import has_text
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import deduplicate_by_id
from cardcensus.plans.crawl.extract import LISTING_KINDS, item_name, year_name
from cardcensus.plans.crawl.site import SITE, Site
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import retry_on_conflict
from cardcensus.sources.warehouse import Warehouse

# This table tracks the last processed fetch_id as its high-water mark.
FAILURES_TABLE = "failed_pages"
COUNTS_TABLE = "page_error_counts"


def with_failure_reason(fetches: DataFrame, site: Site = SITE) -> DataFrame:
    """Replace ``html`` with the first matching ``reason`` a fetch produced no data, or null if it produced data.

    The reasons are 'timeout', 'http_error', 'no_body', 'unknown_kind', 'parse_error' and 'no_content'. All
    but the last count as ``failed``. For a parse error, ``error_type`` names the error that was raised.
    The response body is parsed regardless of the HTTP status code.
    """
    kind = col("page_kind")
    has_body = has_text("html")
    is_known_kind = kind.isin(*LISTING_KINDS, "card_details")

    def has_content(page: pages.Page) -> Column:
        def is_item(entry: Column) -> Column:
            return (
                when(kind == "years", year_name(entry["name"]))
                .otherwise(item_name(entry["name"]))
                .isNotNull()
            )

        has_card = coalesce(*page.header()).isNotNull() | (size(page.copy_rows()) > 0)
        return when(kind == "card_details", has_card).otherwise(
            exists(page.entries(site.link_marker), is_item)
        )

    parse_result = col("read")
    reason = (
        when(col("html").isNull() & col("status_code").isNull(), "timeout")
        .when(~has_body & (col("status_code") >= 400), "http_error")
        .when(~has_body, "no_body")
        .when(~is_known_kind, "unknown_kind")
        .when(parse_result.error_type.isNotNull(), "parse_error")
        .when(~parse_result.value, "no_content")
    )
    parsed = fetches.withColumn(
        "read", pages.try_parse_page(when(is_known_kind, col("html")), has_content)
    )
    failure_columns = {
        "reason": reason,
        "failed": reason != "no_content",
        "error_type": parse_result.error_type,
    }
    return parsed.withColumns(failure_columns).drop("html", "read")


def record_failures(warehouse: Warehouse, site: Site = SITE) -> DataFrame:
    """Append new fetches with no data to ``failed_pages``, recompute the counts by type, and return all its rows."""

    def update_failure_tables() -> DataFrame:
        table = warehouse.table(FAILURES_TABLE)
        counts_table = warehouse.table(COUNTS_TABLE)
        fetches = warehouse.read("page_fetches")
        max_fetch_id = fetches.agg(F.max("fetch_id")).first()[0]
        if table.exists and table.version.batch is not None:
            fetches = fetches.filter(col("fetch_id") > table.version.batch)
        if (
            not table.exists
            or max_fetch_id is not None
            and not table.has_applied(max_fetch_id)
        ):
            classified = materialize(
                with_failure_reason(deduplicate_by_id(fetches, "fetch_id"), site)
            )
            table.append(classified.dropna(subset="reason"), max_fetch_id)
        failures = table.read()
        counts_table.replace(
            failures.groupBy("page_kind", "reason", "error_type", "failed").agg(
                count("*").alias("pages")
            )
        )
        return failures

    return retry_on_conflict(update_failure_tables)


def page_failures(
    spark: SparkSession, location: str, out: str | None = None, site: Site = SITE
) -> DataFrame:
    """Record and return the fetches that produced no data, with the reason and a failure flag.

    ``reason_count`` is the number of fetches with the same crawl, page kind and reason.
    """
    failures = record_failures(Warehouse.branch(spark, location, out), site)
    group_keys = ["crawl_id", "page_kind", "reason"]
    counts = materialize(
        failures.groupBy(group_keys).agg(count("*").alias("reason_count"))
    )
    return lookup_join(failures, counts, group_keys).select(
        "fetch_id",
        "crawl_id",
        "page_kind",
        "url",
        "status_code",
        "reason",
        "failed",
        "reason_count",
    )
