"""Change detection that distinguishes page content changes from markup-only edits."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, md5, sha2, struct, transform, when

from cardcensus.functions import json_text, pages
from cardcensus.operators.merge import MergePolicy, merge_into
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.sparse_join import deduplicate_by_id
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.crawl.extract import LISTING_KINDS, parse_listing_entry
from cardcensus.plans.crawl.site import FETCH_ORDER, SITE, Site, loaded
from cardcensus.sources.schemas import TableSpec
from cardcensus.sources.scratch import materialize
from cardcensus.sources.warehouse import Warehouse

_PAGE_KEY = ("page_kind", "url")

# The checksum table tracks the last ingested fetch_id as a high-water mark.
CHECKSUM_TABLE = "fetch_checksums"
CONTENT_TABLE = "page_contents"
CONTENT_SPEC = TableSpec(
    "page_kind STRING, url STRING, requested_at TIMESTAMP, fetch_id BIGINT, content STRING, checksum STRING",
    key=_PAGE_KEY,
    row_key=_PAGE_KEY,
)

_LATEST_WINS_POLICY = MergePolicy(
    _PAGE_KEY,
    FETCH_ORDER,
    overwrite=(*FETCH_ORDER, "content", "checksum"),
    stored_order=FETCH_ORDER,
)


def extracted_content_changes(
    spark: SparkSession, location: str, out: str | None = None, site: Site = SITE
) -> DataFrame:
    """Compute a checksum of each loaded page's extracted content and compare it with the page's previous fetch.

    ``change`` is 'new', 'changed', 'cosmetic' (only the markup differs) or 'unchanged'. Each page's
    latest content is stored in ``page_contents`` as the JSON used to compute the checksum. All checksums
    are persisted in ``fetch_checksums``, so each run parses only the fetches added since the previous run.
    """
    warehouse = Warehouse.branch(spark, location, out)
    history = SortedRows(_update_checksums(warehouse, site), FETCH_ORDER, _PAGE_KEY)
    change_type = (
        when(col("previous").isNull(), "new")
        .when(col("previous.checksum") != col("checksum"), "changed")
        .when(col("previous.html_digest") != col("html_digest"), "cosmetic")
        .otherwise("unchanged")
    )
    with_previous = history.with_earlier(
        maxima={"previous": struct(SortedRows.POSITION, "checksum", "html_digest")}
    )
    return with_previous.select(
        "fetch_id", *_PAGE_KEY, "checksum", change_type.alias("change")
    )


def _update_checksums(warehouse: Warehouse, site: Site) -> DataFrame:
    """Ingest new fetches incrementally. Checksums are written last, so an interrupted run is safe to retry."""
    checksum_table = warehouse.table(CHECKSUM_TABLE)
    fetches = warehouse.read("page_fetches")
    last_fetch_id = fetches.agg(F.max("fetch_id")).first()[0]
    if checksum_table.exists and checksum_table.version.batch == last_fetch_id:
        return checksum_table.read()
    if checksum_table.exists and checksum_table.version.batch is not None:
        fetches = fetches.filter(col("fetch_id") > checksum_table.version.batch)
    new_pages = loaded(fetches).select(*_PAGE_KEY, *FETCH_ORDER, "html")
    contents = materialize(
        union_by_name(
            _extract_contents(new_pages, kind, site)
            for kind in (*LISTING_KINDS, "card_details")
        )
    )
    merge_into(
        warehouse.table(CONTENT_TABLE, CONTENT_SPEC), contents, _LATEST_WINS_POLICY
    )
    checksum_table.append(contents.drop("content"), last_fetch_id)
    return checksum_table.read()


def _extract_contents(fetches: DataFrame, page_kind: str, site: Site) -> DataFrame:
    unique_fetches = deduplicate_by_id(
        fetches.filter(col("page_kind") == page_kind), "fetch_id"
    )
    extracted = unique_fetches.withColumns(
        {"content": _content_column(page_kind, site), "html_digest": sha2("html", 256)}
    )
    content_json = json_text.to_canonical_json(
        col("content"), extracted.schema["content"].dataType
    )
    return (
        extracted.drop("html")
        .withColumn("content", content_json)
        .withColumn("checksum", md5("content"))
    )


def _content_column(page_kind: str, site: Site) -> Column:
    if page_kind not in LISTING_KINDS:
        return pages.extract_card_content("html")
    entries = pages.extract_listing_entries("html", site.link_marker)
    return array_compact(
        transform(entries, lambda entry: parse_listing_entry(page_kind, entry, site))
    )
