"""Extract rows from stored HTML pages. Each page is parsed once, in the task that processes its partition."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    count,
    count_if,
    get,
    inline,
    max_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    upper,
    when,
)

from cardcensus.functions import pages
from cardcensus.functions.urls import extract_authority
from cardcensus.functions.values import has_text, is_digits, parse_unsigned_int
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.sparse_join import deduplicate_by_id
from cardcensus.plans.crawl.site import FETCH_ORDER, SITE, Site
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

LISTING_KINDS = ("categories", "years", "sets", "cards")
HEADLINE_METRICS = ("num_sets", "total_items", "total_graded")


def item_name(text: Column) -> Column:
    """Return the sport, set or card name, or null for empty entries and the site's TOTALS row."""
    return when((text != "") & (upper(text) != "TOTALS"), text)


def year_name(text: Column) -> Column:
    """Return the year with leading zeros stripped, or null for non-numeric entries."""
    return when(is_digits(text), regexp_replace(text, r"\A0+(?=[0-9])", ""))


def parse_listing_entry(page_kind: str, entry: Column, site: Site = SITE) -> Column:
    """Parse a ``page_kind`` listing entry into a struct whose first field is its name, or null if it is skipped."""
    cells = entry["cells"]
    # An entry has metrics only if at least two cells follow its name.
    metrics = {
        name: when(size(cells) >= 2, parse_unsigned_int(get(cells, i)))
        for i, name in enumerate(HEADLINE_METRICS)
    }
    name_field, fields = {
        "categories": ("name", {"image_url": entry["image_url"], **metrics}),
        "years": ("year", metrics),
        "sets": ("set_name", {"grades": array_remove(cells, "")}),
        "cards": ("card_name", {"card_url": site.absolute(entry["href"])}),
    }[page_kind]
    name = (year_name if page_kind == "years" else item_name)(entry["name"])
    return when(
        name.isNotNull(),
        struct(
            name.alias(name_field), *(value.alias(key) for key, value in fields.items())
        ),
    )


def register_sql_functions(spark: SparkSession, site: Site = SITE) -> None:
    """Register the ``report_links(html)`` SQL UDF, e.g. ``SELECT inline(report_links(html)) FROM t``."""
    spark.udf.register("report_links", pages.make_anchors_udf(site.link_marker))


def extract_categories(
    spark: SparkSession, location: str, site: Site = SITE
) -> DataFrame:
    """Extract the sports from each stored root page, with their image and headline metrics."""
    return _extract_listing_items(Warehouse(spark, location), "categories", site)


def extract_years(spark: SparkSession, location: str, site: Site = SITE) -> DataFrame:
    """Extract the years from each stored sport page, with their headline metrics."""
    return _extract_listing_items(Warehouse(spark, location), "years", site)


def extract_sets(spark: SparkSession, location: str, site: Site = SITE) -> DataFrame:
    """Extract the sets from each stored year page, with their non-empty grade cells."""
    return _extract_listing_items(Warehouse(spark, location), "sets", site)


def extract_cards(spark: SparkSession, location: str, site: Site = SITE) -> DataFrame:
    """Extract the cards from each stored set page, with the absolute URL of their detail page."""
    return _extract_listing_items(Warehouse(spark, location), "cards", site)


def extract_card_details(spark: SparkSession, location: str) -> DataFrame:
    """Extract each card page's player, image, subset and copy count; ``parsed`` is false if it has no content."""
    fetches = _read_distinct_pages(Warehouse(spark, location), "card_details")
    summaries = fetches.select(
        "fetch_id", pages.extract_card_summary("html").alias("card")
    )
    return summaries.select(
        "fetch_id", col("card").isNotNull().alias("parsed"), "card.*"
    )


def extract_grade_rows(spark: SparkSession, location: str) -> DataFrame:
    """Extract the raw rows of the graded copies table on each card page."""
    fetches = _read_distinct_pages(Warehouse(spark, location), "card_details")
    return _explode_with_position(fetches, pages.extract_graded_copies("html"))


def extract_links(spark: SparkSession, location: str, site: Site = SITE) -> DataFrame:
    """Extract population report links from every stored page, with their absolute URL and host."""
    links = _explode_with_position(
        _read_distinct_pages(Warehouse(spark, location)),
        pages.extract_anchors("html", site.link_marker),
    )
    return links.select(
        "fetch_id",
        "pos",
        "href",
        col("text").alias("link_text"),
        site.absolute("href").alias("link_url"),
    ).withColumn("host", extract_authority("link_url"))


def card_detail_enrichment(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each card with the details from its latest stored page and its set's fetch success ratio.

    ``outcome`` is 'ok', 'error' if no request for the page succeeded, or 'unfetched' if none was made.
    """
    warehouse = Warehouse(spark, location)
    cards = (
        warehouse.read("cards")
        .selectExpr("card_uid", "set_id", "detail_url AS url")
        .filter(has_text("url"))
    )
    latest_html = max_by("html", when(has_text("html"), struct(*FETCH_ORDER)))
    details = materialize(
        warehouse.read("page_fetches")
        .groupBy("url")
        .agg(latest_html.alias("html"))
        .join(cards.select("url").distinct(), "url", "left_semi")
        .select(
            "url",
            has_text("html").alias("loaded"),
            pages.extract_card_summary("html").alias("card"),
        )
    )
    # Wrap set_id in a struct to make the join key null-safe.
    enriched = lookup_join(cards, details, ["url"]).withColumn("set", struct("set_id"))
    ratios = enriched.groupBy("set").agg(
        (count_if("loaded") / count("*")).alias("set_success_ratio")
    )
    outcome = (
        when(col("loaded"), "ok").when(~col("loaded"), "error").otherwise("unfetched")
    )
    return lookup_join(enriched, ratios, ["set"]).select(
        "card_uid", "set_id", outcome.alias("outcome"), "card.*", "set_success_ratio"
    )


def _read_distinct_pages(
    warehouse: Warehouse, page_kind: str | None = None
) -> DataFrame:
    fetches = warehouse.read("page_fetches")
    if page_kind:
        fetches = fetches.filter(col("page_kind") == page_kind)
    return deduplicate_by_id(fetches.select("fetch_id", "html"), "fetch_id")


def _explode_with_position(fetches: DataFrame, items: Column) -> DataFrame:
    exploded = fetches.select("fetch_id", posexplode(items).alias("index", "item"))
    return exploded.select("fetch_id", (col("index") + 1).alias("pos"), "item.*")


def _extract_listing_items(
    warehouse: Warehouse, page_kind: str, site: Site
) -> DataFrame:
    entries = posexplode(pages.extract_listing_entries("html", site.link_marker)).alias(
        "index", "entry"
    )
    exploded = _read_distinct_pages(warehouse, page_kind).select("fetch_id", entries)
    item = inline(
        array_compact(array(parse_listing_entry(page_kind, col("entry"), site)))
    )
    return exploded.select("fetch_id", (col("index") + 1).alias("pos"), item)
