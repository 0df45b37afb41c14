"""Maintain the crawl cache table, apply TTL expiry and report hit rates."""

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    instr,
    lit,
    max_by,
    md5,
    octet_length,
    sort_array,
    split,
    struct,
    substr,
    unix_micros,
    when,
)

from cardcensus.functions.times import MICROS_PER_SECOND, seconds_between, utc_datetime
from cardcensus.functions.values import has_text
from cardcensus.operators.admission import admitted
from cardcensus.operators.latest import latest
from cardcensus.operators.merge import read_matching_rows
from cardcensus.operators.ordered import SortedRows
from cardcensus.operators.skew import lookup_join
from cardcensus.operators.stack import union_by_name
from cardcensus.plans.crawl.site import (
    FETCH_ORDER,
    SITE,
    Site,
    last_request_time,
    get_latest_pages,
    loaded,
)
from cardcensus.sources.revisions import ACTION_COLUMN
from cardcensus.sources.schemas import TableSpec
from cardcensus.sources.scratch import materialize
from cardcensus.sources.table import Table
from cardcensus.sources.warehouse import Warehouse

# The table tracks the last ingested fetch_id as a high-water mark, so evicted entries are not re-ingested.
CACHE_TABLE = "crawl_cache"
CACHE_SPEC = TableSpec(
    """cache_key STRING, page_kind STRING, url STRING, cached_at TIMESTAMP, fetch_id BIGINT, html STRING,
    key_hash STRING, checksum STRING, size_bytes BIGINT""",
    key=("cache_key",),
    row_key=("cache_key",),
)

# Pages higher in the site hierarchy change less often, so they get longer TTLs.
TTL_SECONDS_BY_KIND = {
    "categories": 86_400,
    "years": 43_200,
    "sets": 21_600,
    "cards": 7_200,
}
DEFAULT_TTL_SECONDS = 3_600

BYTES_PER_MB = 1_048_576

# Maximum requests per page to replay as a single array; pages with more are handled as hot keys.
LOOKUPS_PER_LIST = 1000

_PAGE_KEY = ["page_kind", "url"]
_ENTRY_ORDER = ["cached_at", "fetch_id"]


def ttl_for_page_kind(lifetimes: Mapping[str, int] = TTL_SECONDS_BY_KIND) -> Column:
    """Return the TTL in seconds for each row's ``page_kind``."""
    ttl_cases = (
        when(col("page_kind") == kind, seconds) for kind, seconds in lifetimes.items()
    )
    return coalesce(*ttl_cases, lit(DEFAULT_TTL_SECONDS)).cast("bigint")


def is_expired(
    now: Column, lifetimes: Mapping[str, int] = TTL_SECONDS_BY_KIND
) -> Column:
    """Return whether an entry has reached its TTL, based on ``page_kind`` and ``cached_at``."""
    return seconds_between("cached_at", now) >= ttl_for_page_kind(lifetimes)


def cache_key(site: Site = SITE) -> Column:
    """Build the crawlers' cache key from ``page_kind`` and ``url``, e.g. 'cards:cards_Sport_1989_Set'."""
    kind = col("page_kind")
    url = col("url")
    marker = site.link_marker
    path = when(
        url.contains(marker), substr(url, instr(url, marker) + len(marker))
    ).otherwise(url)
    suffix = (
        when(kind == "categories", "all")
        .when(kind == "card_details", md5(url))
        .otherwise(array_join(split(path, "/", 3), "_"))
    )
    return concat(kind, lit(":"), kind, lit("_"), suffix)


def cache_build(
    spark: SparkSession, location: str, out: str | None = None, site: Site = SITE
) -> DataFrame:
    """Upsert new fetches into the cache table by key, and return the metadata of all entries.

    Only new or updated entries are written, and no cached HTML is read.
    """
    warehouse = Warehouse.branch(spark, location, out)
    cache = warehouse.table(CACHE_TABLE, CACHE_SPEC)
    if not cache.takes_revisions:
        cache.compact()
    new_pages, last_fetch_id = _get_uncached_pages(warehouse, cache, site)
    entries = _with_digests(latest(new_pages, CACHE_SPEC.key, _ENTRY_ORDER)).withColumn(
        ACTION_COLUMN, lit("inserted")
    )
    if cache.exists:
        new_order = struct(*_ENTRY_ORDER)
        existing_order = col("held_order")
        existing = read_matching_rows(
            cache,
            materialize(new_pages.select(*CACHE_SPEC.key).distinct()),
            CACHE_SPEC.key,
        )
        joined = entries.join(
            existing.select(*CACHE_SPEC.key, new_order.alias("held_order")),
            "cache_key",
            "left",
        )
        action = when(existing_order.isNull(), "inserted").when(
            new_order > existing_order, "updated"
        )
        entries = (
            joined.withColumn(ACTION_COLUMN, action)
            .dropna(subset=ACTION_COLUMN)
            .drop("held_order")
        )
    cache.revise(entries, last_fetch_id)
    return cache.read().select(
        "cache_key", "key_hash", "page_kind", "cached_at", "checksum", "size_bytes"
    )


def look_up(
    requests: DataFrame, entries: DataFrame, now: Column, content: str = "html"
) -> DataFrame:
    """Join requests to cache entries on ``page_kind`` and ``url``; duplicate requests match the same entry.

    Each request gets an ``outcome`` of 'hit', 'expired' or 'miss'. The ``content`` column is populated only for hits.
    """
    labelled = entries.withColumn(
        "outcome", when(is_expired(now), "expired").otherwise("hit")
    )
    content_if_hit = when(col("outcome") == "hit", col(content)).alias(content)
    cache_results = labelled.select(*_PAGE_KEY, "outcome", "cached_at", content_if_hit)
    return lookup_join(requests, cache_results, _PAGE_KEY).fillna({"outcome": "miss"})


def card_page_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up each card's page in the cache, returning the outcome and, for hits, the checksum.

    Falls back to the stored fetches if the cache table has not been built yet.
    """
    warehouse = Warehouse(spark, location)
    cache = warehouse.table(CACHE_TABLE)
    fetches = warehouse.read("page_fetches")
    cards = warehouse.read("cards").filter(has_text("detail_url"))
    requests = cards.selectExpr(
        "card_uid", "'card_details' AS page_kind", "detail_url AS url"
    )
    latest_pages = get_latest_pages(fetches, _PAGE_KEY, md5("html").alias("checksum"))
    entries = (
        cache.read()
        if cache.exists
        else latest_pages.withColumnRenamed("requested_at", "cached_at")
    )
    results = look_up(requests, entries, last_request_time(fetches), "checksum")
    return results.select("card_uid", "url", "outcome", "cached_at", "checksum")


def cache_invalidate(
    spark: SparkSession,
    location: str,
    out: str | None = None,
    sports: Collection[str] = ("Baseball",),
    kinds: Collection[str] = ("sets",),
    entries: Collection[tuple[str, str]] = (),
    site: Site = SITE,
) -> DataFrame:
    """Rewrite the cache to evict the specified and expired entries, and return the action taken for each entry.

    ``sports`` invalidates each sport's year listing, ``kinds`` clears entire page kinds, and ``entries``
    invalidates individual (page kind, URL) pairs.
    """
    warehouse = Warehouse.branch(spark, location, out)
    invalidated_keys = [
        *entries,
        *(("years", f"{site.root}/{sport}") for sport in sports),
    ]
    is_invalidated = array(*_PAGE_KEY).isin(
        [array(lit(kind), lit(url)) for kind, url in invalidated_keys]
    )
    action = (
        when(is_invalidated, "invalidated")
        .when(col("page_kind").isin(*kinds), "cleared")
        .when(is_expired(last_request_time(warehouse.read("page_fetches"))), "expired")
        .otherwise("kept")
    )
    cache = warehouse.table(CACHE_TABLE, CACHE_SPEC)
    new_pages, last_fetch_id = _get_uncached_pages(warehouse, cache, site)
    # An entry is retained iff any fetch of its page is, so filter before deduplicating to avoid shuffling evicted HTML.
    labelled = new_pages.union(
        cache.read_or_empty().select(new_pages.columns)
    ).withColumn("action", action)
    retained_entries = latest(
        labelled.filter(col("action") == "kept").drop("action"), _PAGE_KEY, _ENTRY_ORDER
    )
    cache.replace(_with_digests(retained_entries), last_fetch_id)
    return (
        labelled.groupBy(_PAGE_KEY)
        .agg(F.max("cached_at").alias("cached_at"))
        .withColumn("action", action)
    )


def cache_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return valid and expired entry counts and total size per page kind.

    ``valid_default`` counts the entries that would be valid if every kind used the default TTL.
    """
    fetches = Warehouse(spark, location).read("page_fetches")
    entries = (
        get_latest_pages(fetches, _PAGE_KEY, octet_length("html").alias("size_bytes"))
        .withColumnRenamed("requested_at", "cached_at")
        .withColumn("now", last_request_time(fetches))
    )
    return entries.groupBy("page_kind").agg(
        count("*").alias("total_entries"),
        count_if(~is_expired(col("now"))).alias("valid_entries"),
        count_if(is_expired(col("now"))).alias("invalid_entries"),
        count_if(~is_expired(col("now"), lifetimes={})).alias("valid_default"),
        (F.sum("size_bytes") / BYTES_PER_MB).alias("size_mb"),
    )


def cache_hit_rate(
    spark: SparkSession,
    location: str,
    lifetimes: Mapping[str, int] = TTL_SECONDS_BY_KIND,
) -> DataFrame:
    """Simulate a cache shared by all crawls and return the hit rate per crawl and page kind.

    A request is a hit if the page's entry is within its TTL. Hits do not refresh the TTL; a miss that
    loads the page writes a new entry.
    """
    lookups = materialize(
        Warehouse(spark, location)
        .read("page_fetches")
        .select(
            *_PAGE_KEY,
            "crawl_id",
            unix_micros("requested_at").alias("at"),
            col("fetch_id").alias("id"),
            has_text("html").alias("loaded"),
        )
        .distinct()
    ).withColumn("window", ttl_for_page_kind(lifetimes) * MICROS_PER_SECOND)
    hot_keys = materialize(
        lookups.groupBy(_PAGE_KEY).count().filter(col("count") > LOOKUPS_PER_LIST)
    )
    outcomes = _replay_with_array_fold(
        lookup_join(lookups, hot_keys, _PAGE_KEY, "left_anti")
    )
    if not hot_keys.isEmpty():
        outcomes = outcomes.union(
            _replay_with_rate_limiter(
                lookup_join(lookups, hot_keys, _PAGE_KEY, "left_semi")
            )
        )
    hit_counts = outcomes.groupBy("crawl_id", "page_kind").agg(
        count("*").alias("lookups"), count_if("hit").alias("hits")
    )
    return hit_counts.withColumn("hit_rate", col("hits") / col("lookups"))


def page_changes(
    spark: SparkSession, location: str, split_at: datetime = utc_datetime(2025, 3, 29)
) -> DataFrame:
    """Classify each URL as new, changed, unchanged or vanished.

    Compares the latest checksum before ``split_at`` with the latest one at or after it.
    """

    def get_latest_checksum(in_period: Column) -> Column:
        return max_by("checksum", when(in_period, struct(*FETCH_ORDER)))

    is_before_split = col("requested_at") < split_at
    old_checksum = col("old_checksum")
    new_checksum = col("new_checksum")
    change_type = (
        when(old_checksum.isNull(), "new")
        .when(new_checksum.isNull(), "vanished")
        .when(old_checksum == new_checksum, "unchanged")
    )
    return (
        loaded(Warehouse(spark, location).read("page_fetches"))
        .select("url", *FETCH_ORDER, md5("html").alias("checksum"))
        .groupBy("url")
        .agg(
            get_latest_checksum(is_before_split).alias("old_checksum"),
            get_latest_checksum(~is_before_split).alias("new_checksum"),
        )
        .withColumn("change", change_type.otherwise("changed"))
    )


def _replay_with_array_fold(lookups: DataFrame) -> DataFrame:
    """Return ``page_kind``, ``crawl_id`` and ``hit`` per request by folding over each page's sorted requests."""

    def make_state(entry_at: Column, hits: Column) -> Column:
        return struct(entry_at.alias("entry_at"), hits.alias("hits"))

    def update_state(acc: Column, lookup: Column) -> Column:
        is_hit = coalesce(lookup.at - acc.entry_at < col("window"), lit(False))
        entry_at = when(lookup.loaded & ~is_hit, lookup.at).otherwise(acc.entry_at)
        return make_state(entry_at, concat(acc.hits, array(is_hit)))

    sorted_lookups = sort_array(collect_list(struct("at", "id", "loaded", "crawl_id")))
    pages = lookups.groupBy(*_PAGE_KEY, "window").agg(sorted_lookups.alias("lookups"))
    hits = aggregate(
        "lookups",
        make_state(lit(None).cast("long"), array().cast("array<boolean>")),
        update_state,
    )["hits"]
    return pages.select(
        "page_kind",
        inline(arrays_zip("lookups.crawl_id", hits)).alias("crawl_id", "hit"),
    )


def _replay_with_rate_limiter(lookups: DataFrame) -> DataFrame:
    """Compute hits for any number of requests per page by modelling cache writes as a rate limit of one per TTL."""
    cache_writes = admitted(lookups.filter("loaded"), _PAGE_KEY, limit=1).withColumn(
        "stored_at", col("at")
    )
    # Each cache write sorts immediately after the lookup that triggered it, whose stored_at is null.
    events = SortedRows(
        union_by_name([lookups, cache_writes]), ["at", "id", "stored_at"], _PAGE_KEY
    )
    requests = events.with_earlier(maxima={"entry_at": col("stored_at")}).filter(
        col("stored_at").isNull()
    )
    return requests.select(
        "page_kind",
        "crawl_id",
        (col("at") - col("entry_at") < col("window")).alias("hit"),
    )


def _get_uncached_pages(
    warehouse: Warehouse, cache: Table, site: Site
) -> tuple[DataFrame, int | None]:
    """Return cache entries for pages loaded after the high-water mark, and the highest new ``fetch_id``."""
    fetches = warehouse.read("page_fetches")
    if cache.exists and cache.version.batch is not None:
        fetches = fetches.filter(col("fetch_id") > cache.version.batch)
    entries = loaded(fetches).select(
        cache_key(site).alias("cache_key"),
        *_PAGE_KEY,
        col("requested_at").alias("cached_at"),
        "fetch_id",
        "html",
    )
    return entries, fetches.agg(F.max("fetch_id")).first()[0]


def _with_digests(entries: DataFrame) -> DataFrame:
    return entries.withColumns(
        {
            "key_hash": md5("cache_key"),
            "checksum": md5("html"),
            "size_bytes": octet_length("html").cast("long"),
        }
    )
