"""Detect pages that need JavaScript rendering and route their requests to a browser."""

import re
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    count,
    lit,
    lower,
    struct,
    when,
)

from cardcensus.operators.skew import lookup_join
from cardcensus.plans.crawl.site import FETCH_ORDER
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

SCRIPT_URLS_TABLE = "script_urls"

# Pages with fewer characters are assumed to have no static content.
MIN_STATIC_LENGTH = 1000

# Patterns that indicate scripts or front-end frameworks.
SCRIPT_PATTERNS = (
    r"<script[^>]*>.*?</script>",
    r"ng-",
    r"v-",
    r"data-react",
    r"__NEXT_DATA__",
    r"window\.__INITIAL_STATE__",
    r"<noscript>",
    r'class="loading"',
    r'id="app"',
)

# Patterns that indicate static content: a table, a card container or a list.
CONTENT_PATTERNS = (
    r"<table[^>]*>.*?</table>",
    r'<div[^>]*class="[^"]*card[^"]*"[^>]*>',
    r"<ul[^>]*>.*?</ul>",
)


def with_javascript_signals(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``too_short``, ``signals``, ``has_content`` and the derived ``needs_js`` flag."""

    def matches_pattern(pattern: str) -> Column:
        # Searching the lowercased page for the pattern's literal prefix is several times faster.
        prefix = re.match(r"[^\\\[]*", pattern)[0]
        contains_prefix = col("lowered").contains(prefix.lower())
        return (
            contains_prefix
            if prefix == pattern
            else contains_prefix & col("lowered").rlike(f"(?s){pattern.lower()}")
        )

    signal_columns = {
        "too_short": char_length("html") < MIN_STATIC_LENGTH,
        "signals": reduce(
            add, (matches_pattern(pattern).cast("int") for pattern in SCRIPT_PATTERNS)
        ),
        "has_content": reduce(or_, map(matches_pattern, CONTENT_PATTERNS)),
    }
    needs_js = col("too_short") | (col("signals") > 0) | ~col("has_content")
    with_signals = pages.withColumn("lowered", lower("html")).withColumns(
        signal_columns
    )
    return with_signals.drop("html", "lowered").withColumn("needs_js", needs_js)


def page_needs_javascript(spark: SparkSession, location: str) -> DataFrame:
    """Return whether each stored page needs JavaScript rendering, with the signals used to decide."""
    stored_pages = (
        Warehouse(spark, location).read("page_fetches").filter(col("html").isNotNull())
    )
    return with_javascript_signals(stored_pages.select("fetch_id", "html")).distinct()


def render_routing(
    spark: SparkSession, location: str, out: str | None = None, force: bool = False
) -> DataFrame:
    """Route each request to the static fetcher or the browser, and write each crawl's URLs that need JavaScript.

    A crawl renders a URL when it is already 'known' to need JavaScript, when that is first 'detected',
    as a 'fallback' after a failed request, or always if 'forced'.
    """
    warehouse = Warehouse.branch(spark, location, out)
    fetches = with_javascript_signals(warehouse.read("page_fetches"))
    requests = materialize(
        fetches.select("crawl_id", "url", *FETCH_ORDER, "needs_js").distinct()
    )

    script_urls = warehouse.table(SCRIPT_URLS_TABLE)
    order = struct(*FETCH_ORDER)
    script_urls.replace(
        requests.filter("needs_js")
        .groupBy("crawl_id", "url")
        .agg(F.min(order).alias("detected_by"))
    )
    url_counts = script_urls.read().groupBy("crawl_id").agg(count("*").alias("js_urls"))

    reason = (
        when(lit(force), "forced")
        .when(col("detected_by") < order, "known")
        .when(col("needs_js").isNull(), "fallback")
        .when(col("needs_js"), "detected")
        .otherwise("plain")
    )
    routed = lookup_join(
        lookup_join(requests, script_urls.read(), ["crawl_id", "url"]),
        url_counts,
        ["crawl_id"],
    )
    return routed.select(
        "fetch_id",
        "crawl_id",
        "url",
        when(reason == "plain", "static").otherwise("render").alias("route"),
        reason.alias("reason"),
        coalesce("js_urls", lit(0)).alias("js_urls"),
    )
