"""Compare extraction and traversal results with a sequential reference crawler over the stored pages."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from cardcensus import Warehouse
from cardcensus.plans.audit.entries import audit_rows_from_crawls
from cardcensus.plans.crawl import cache, content, extract, figures, rendering
from cardcensus.plans.crawl.links import site_link_depth
from cardcensus.plans.crawl.politeness import host_request_schedule
from tests import sequential
from tests.sequential import ROOT
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    crash_at_write,
    read_stored_rows,
    to_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def fetches(location):
    return list(
        {
            fetch["fetch_id"]: fetch
            for fetch in read_stored_rows(location, "page_fetches")
        }.values()
    )


@pytest.fixture(scope="module")
def crawls(fetches):
    by_crawl = defaultdict(list)
    for fetch in fetches:
        by_crawl[fetch["crawl_id"]].append(fetch)
    return by_crawl


def sports_on(html):
    return [
        (pos, name, e.first_value("img", "src"), *sequential.figures(e))
        for pos, name, e in sequential.items(html)
    ]


def years_on(html):
    return [
        (pos, year, *sequential.figures(entry))
        for pos, year, entry in sequential.years(html)
    ]


def sets_on(html):
    return [
        (pos, name, list(filter(None, entry.cells[1:])))
        for pos, name, entry in sequential.items(html)
    ]


def cards_on(html):
    return [(pos, name, entry.link) for pos, name, entry in sequential.items(html)]


def details_on(html):
    return [(bool(html), *sequential.card(html))]


def copies_on(html):
    return [(pos, *copy) for pos, copy in enumerate(sequential.copies(html), 1)]


def links_on(html):
    anchors = enumerate(sequential.report_links(html), 1)
    return [
        (pos, a.attributes["href"], a.text, a.link, urlsplit(a.link).netloc or None)
        for pos, a in anchors
    ]


@pytest.mark.parametrize(
    ("job", "kind", "rows_on"),
    [
        (extract.extract_categories, "categories", sports_on),
        (extract.extract_years, "years", years_on),
        (extract.extract_sets, "sets", sets_on),
        (extract.extract_cards, "cards", cards_on),
        (extract.extract_card_details, "card_details", details_on),
        (extract.extract_grade_rows, "card_details", copies_on),
        (extract.extract_links, None, links_on),
    ],
)
def test_extraction(result_of, location, fetches, job, kind, rows_on):
    pages = [fetch for fetch in fetches if kind in (None, fetch["page_kind"])]
    assert_rows_equal(
        result_of(job),
        [(page["fetch_id"], *row) for page in pages for row in rows_on(page["html"])],
    )


def test_enrichment(result_of, location, fetches):
    pages = sequential.get_latest_pages(fetches)
    requested_urls = {fetch["url"] for fetch in fetches}
    cards = [
        (c["card_uid"], c["set_id"], c["detail_url"])
        for c in read_stored_rows(location, "cards")
        if c["detail_url"]
    ]
    set_sizes = Counter(card[1] for card in cards)
    fetched_counts = Counter(card[1] for card in cards if card[2] in pages)
    expected = []
    for uid, set_id, url in cards:
        outcome = (
            "ok" if url in pages else "error" if url in requested_urls else "unfetched"
        )
        details = sequential.card(pages.get(url, {}).get("html"))
        expected.append(
            (uid, set_id, outcome, *details, fetched_counts[set_id] / set_sizes[set_id])
        )
    assert_rows_equal(result_of(extract.card_detail_enrichment), expected)


def reference_dry_run(crawls, crawl_filter):
    for crawl_id, crawl in crawls.items():
        pages = sequential.get_latest_pages(crawl)
        for kind, path, url in sequential.find_reachable_pages(
            crawl,
            crawl_filter.sports,
            (crawl_filter.years, crawl_filter.sets, crawl_filter.cards),
        ):
            if kind == "card_details":
                yield crawl_id, *path, url, (
                    len(sequential.copies(pages[url]["html"])) if url in pages else None
                )


def test_audit_entries_for_listing_pages(result_of, crawls):
    expected = []
    for crawl in crawls.values():
        pages = sequential.get_latest_pages(crawl)
        url_by_path = {
            path: url for _, path, url in sequential.find_reachable_pages(crawl)
        }
        item_counts = Counter(path[:-1] for path in url_by_path if path)
        for path in (
            path for path, url in url_by_path.items() if len(path) < 4 and url in pages
        ):
            page = pages[url_by_path[path]]
            context = dict(zip(("sport", "year", "set_name"), path))
            for operation, extra_context in (
                ("SCRAPING_START", {}),
                ("SCRAPING_COMPLETE", {"items_found": item_counts[path]}),
            ):
                context_json = json.dumps(
                    context | extra_context, ensure_ascii=False, separators=(",", ":")
                )
                expected.append(
                    (
                        f"fetch-{page['fetch_id']}",
                        f"Operation: {operation}",
                        context_json,
                        page["requested_at"],
                    )
                )
    assert_rows_equal(
        to_tuples(
            result_of(audit_rows_from_crawls),
            "run_id",
            "message",
            "context",
            "created_at",
        ),
        expected,
    )


def test_loads_latest_metrics_images_and_grade_cells(result_of, crawls):
    observations_by_path = defaultdict(list)
    for crawl in crawls.values():
        pages = sequential.get_latest_pages(crawl)
        for _, path, url in sequential.find_reachable_pages(crawl):
            if len(path) < 3 and (page := pages.get(url)):
                for pos, name, *values in (sports_on, years_on, sets_on)[len(path)](
                    page["html"]
                ):
                    observations_by_path[*path, name].append(
                        (page["requested_at"], page["fetch_id"], pos, values)
                    )
    expected = []
    for path, observations in observations_by_path.items():
        newest_first, scope = [obs[3] for obs in sorted(observations, reverse=True)], (
            "sport",
            "year",
            "set",
        )[len(path) - 1]
        if scope == "set":
            details = (
                None,
                None,
                None,
                None,
                next((cells for (cells,) in newest_first if cells), []),
            )
        else:
            metrics = next(
                (values[-3:] for values in newest_first if values[-3:] != [None] * 3),
                [None] * 3,
            )
            details = *metrics, newest_first[0][0] if scope == "sport" else None, None
        if scope == "sport" or len(path[1]) == 4:
            expected.append(
                (scope, *(*path, None, None)[:3], *details, max(observations)[0])
            )
    assert_rows_equal(result_of(figures.crawl_figures_load), expected)


def extract_page_content(kind: str, html: str) -> object:
    def rows_to_dicts(field_names: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(field_names.split(), row[1:])) for row in rows]

    if kind == "card_details":
        header = dict(
            zip(("player_name", "card_image_url", "subset_name"), sequential.card(html))
        )
        return header | {
            "table_rows": rows_to_dicts(
                "rank grade completed cert_number", copies_on(html)
            )
        }
    field_names, extract_rows = {
        "categories": ("name image_url num_sets total_items total_graded", sports_on),
        "years": ("year num_sets total_items total_graded", years_on),
        "sets": ("set_name grades", sets_on),
        "cards": ("card_name card_url", cards_on),
    }[kind]
    return rows_to_dicts(field_names, extract_rows(html))


def test_content_checksums_and_changes(result_of, fetches):
    expected, previous = [], {}
    for fetch in sorted(
        fetches, key=lambda fetch: (fetch["requested_at"], fetch["fetch_id"])
    ):
        page_key = (fetch["page_kind"], fetch["url"])
        html = fetch["html"]
        if html and page_key[0] in (*extract.LISTING_KINDS, "card_details"):
            checksum = hashlib.md5(
                json.dumps(
                    extract_page_content(page_key[0], html), sort_keys=True
                ).encode()
            ).hexdigest()
            old_checksum, old_html = previous.get(page_key, (None, None))
            change = (
                "changed"
                if checksum != old_checksum
                else "cosmetic" if html != old_html else "unchanged"
            )
            expected.append(
                (fetch["fetch_id"], *page_key, checksum, change if old_html else "new")
            )
            previous[page_key] = checksum, html
    assert_rows_equal(result_of(content.extracted_content_changes), expected)


def test_link_depth(result_of, location, fetches):
    stored_urls = set(sequential.get_latest_pages(fetches))
    anchors = (
        (fetch["url"], anchor.link)
        for fetch in fetches
        for anchor in sequential.page(fetch["html"]).all("a")
    )
    edges = {(url, link.partition("#")[0]) for url, link in anchors if link}
    depths = sequential.depths(edges, ROOT)
    urls = {ROOT, *stored_urls, *(target for _, target in edges)}
    assert_rows_equal(
        result_of(site_link_depth),
        [(url, depths.get(url), url in stored_urls) for url in urls],
    )


def make_small_site_crawl(
    root: str = ROOT, grade: str = "9.5", start: int = 0
) -> list[dict]:
    """Build the fetch records for one crawl of a synthetic site with two sets and two cards."""

    def make_listing_html(*names: str) -> str:
        return "".join(f'<a href="{root}/card/{name}">{name}</a>' for name in names)

    pages = {
        "": make_listing_html("Polo", "TOTALS"),
        "/Polo": make_listing_html("2001", "89"),
        "/Polo/2001": make_listing_html("Gold", "Tin"),
        "/Polo/2001/Gold": make_listing_html("Ann", "Bo"),
        "/Polo/2001/Tin": make_listing_html("Ann"),
        "/card/Ann": f"<table><tr><td>1<td>{grade}<td>May<td>K1<tr><td>2<td>N/A<td>May<td>K2</table>",
    }
    return [
        {
            "fetch_id": fetch_id,
            "crawl_id": start,
            "url": root + path,
            "html": html,
            "requested_at": at(fetch_id),
        }
        for fetch_id, (path, html) in enumerate(pages.items(), start)
    ]


def test_metrics_and_content_are_stored_without_duplicates(spark, tmp_path):
    pages = {
        "": "<img src=p.png>Polo<td>2<td>1,234",
        "/Polo": "2001<td>1<td>5<td>7",
        "/Polo/2001": "Gold<td><td>9",
    }
    fetches = [
        {
            "crawl_id": 1,
            "page_kind": kind,
            "url": ROOT + path,
            "html": f"<table><tr><td>{cells}",
        }
        for kind, (path, cells) in zip(extract.LISTING_KINDS, pages.items())
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, page_fetches=fetches))
    for job in (
        figures.crawl_figures_load,
        figures.crawl_figures_load,
        content.extracted_content_changes,
    ):
        job(spark, tmp_path, tmp_path)
    rollups = to_tuples(warehouse.read("totals_rollups"), "scope", "metrics")
    assert sorted(
        (scope, *json.loads(metrics_json).values()) for scope, metrics_json in rollups
    ) == [
        ("sport", 2, None, None),
        ("year", 1, 5, 7),
    ]
    assert to_tuples(warehouse.read("sets_per_year"), "set_title", "metrics") == [
        ("Gold", '{"grades":["9"]}')
    ]
    assert to_tuples(warehouse.read("categories"), "name", "image_url") == [
        ("Polo", "p.png")
    ]
    assert ('[{"grades": ["9"], "set_name": "Gold"}]',) in to_tuples(
        warehouse.read(content.CONTENT_TABLE), "content"
    )


def test_change_detection_is_incremental_and_handles_late_arriving_fetches(
    spark, tmp_path
):
    def make_fetch(fetch_id: int, second: int, html: str) -> dict:
        return {
            "fetch_id": fetch_id,
            "page_kind": "card_details",
            "url": "u",
            "html": html,
            "requested_at": at(second),
        }

    def detect_changes(*fetches: dict) -> dict:
        location = write_tables(tmp_path, page_fetches=fetches)
        return dict(
            to_tuples(
                content.extracted_content_changes(spark, location, location),
                "fetch_id",
                "change",
            )
        )

    assert detect_changes(
        make_fetch(1, 10, "<h1>Ann</h1>"), make_fetch(2, 30, "<h1>Bo</h1>")
    ) == {1: "new", 2: "changed"}
    # The old pages are deliberately blanked: parsing them again would change the result.
    all_fetches = (
        make_fetch(1, 10, "?"),
        make_fetch(2, 30, "?"),
        make_fetch(3, 20, "<h1><b>Bo</b></h1>"),
    )
    with crash_at_write(content.CHECKSUM_TABLE), pytest.raises(SimulatedCrash):
        detect_changes(*all_fetches)
    assert (
        detect_changes(*all_fetches)
        == detect_changes(*all_fetches)
        == {1: "new", 3: "changed", 2: "cosmetic"}
    )
    assert to_tuples(
        Warehouse(spark, tmp_path).read(content.CONTENT_TABLE), "fetch_id"
    ) == [(2,)]


def test_links_can_be_extracted_in_sql(spark):
    extract.register_sql_functions(spark)
    links_df = spark.sql(
        "SELECT inline(report_links(body)) FROM VALUES ('<a href=/pop-report/x>X</a>'), (NULL) t(body)"
    )
    assert to_tuples(links_df) == [("/pop-report/x", "X")]


def test_cache_entries_are_upserted_and_invalidated(spark, tmp_path):
    def make_fetches(second: int, *urls: str) -> list[dict]:
        page = {"page_kind": "years", "html": f"v{second}", "requested_at": at(second)}
        return [
            page | {"fetch_id": fetch_id, "url": url}
            for fetch_id, url in enumerate(urls, second)
        ]

    def read_cache() -> dict:
        return dict(
            to_tuples(Warehouse(spark, tmp_path).read(cache.CACHE_TABLE), "url", "html")
        )

    location = write_tables(tmp_path, page_fetches=make_fetches(0, "stale", "a"))
    polo_url = f"{ROOT}/Polo"
    cache.cache_build(spark, location, location)
    write_tables(tmp_path, page_fetches=make_fetches(43200, "a", "b", polo_url))
    cache.cache_build(spark, location, location)
    assert read_cache() == {
        "stale": "v0",
        "a": "v43200",
        "b": "v43200",
        polo_url: "v43200",
    }

    actions_df = cache.cache_invalidate(
        spark, location, location, sports=["Polo"], kinds=[], entries=[("years", "b")]
    )
    expected = {
        "stale": "expired",
        "a": "kept",
        "b": "invalidated",
        polo_url: "invalidated",
    }
    assert dict(to_tuples(actions_df, "url", "action")) == expected
    assert read_cache() == {"a": "v43200"}


def test_invalidated_entry_is_a_cache_miss_until_refetched(spark, tmp_path):
    def run_job_and_lookup(job, **options) -> tuple:
        job(spark, tmp_path, tmp_path, **options)
        return to_tuples(
            cache.card_page_lookup(spark, tmp_path), "outcome", "cached_at"
        )[0]

    page = {"page_kind": "card_details", "url": "u", "html": "page"}
    write_tables(tmp_path, cards=[{"detail_url": "u"}], page_fetches=[page])
    assert run_job_and_lookup(cache.cache_build) == ("hit", at(1))
    assert run_job_and_lookup(cache.cache_invalidate, kinds=["card_details"]) == (
        "miss",
        None,
    )
    assert run_job_and_lookup(cache.cache_build) == ("miss", None)
    for late_fetches in ([], [page | {"requested_at": at(0)}]):
        write_tables(tmp_path, page_fetches=[page, page, *late_fetches])
        assert run_job_and_lookup(cache.cache_build) == ("hit", at(2))


def test_cache_hit_rate_matches_sql_with_hot_keys(
    spark, as_if_large, hostile, monkeypatch
):
    monkeypatch.setattr(cache, "LOOKUPS_PER_LIST", 3)
    assert_matches_sql(
        cache.cache_hit_rate(spark, hostile), cache.cache_hit_rate, hostile
    )


def test_script_urls_are_written_and_rendering_can_be_forced(spark, tmp_path):
    static_html = "<ul></ul>" + "." * 1000
    fetches = [
        {"crawl_id": 1, "url": "shell", "html": "<p>"},
        {"crawl_id": 1, "url": "list", "html": static_html},
    ]
    location = write_tables(tmp_path, page_fetches=fetches)
    routes_df = rendering.render_routing(spark, location, location, force=True)
    assert set(to_tuples(routes_df, "route", "reason")) == {("render", "forced")}
    assert to_tuples(
        Warehouse(spark, location).read(rendering.SCRIPT_URLS_TABLE), "crawl_id", "url"
    ) == [(1, "shell")]


@pytest.mark.parametrize(
    ("gap", "waits"), [(2.5, [0, 2.5, 4, 0, 2]), (0, [0] * 5), (-1, [0] * 5)]
)
def test_requests_are_rate_limited_per_host(spark, as_if_large, tmp_path, gap, waits):
    fetches = [
        {"url": "https://a.example/x", "requested_at": at(second)}
        for second in (0, 0, 1, 20, 20.5)
    ]
    schedule_df = host_request_schedule(
        spark, write_tables(tmp_path, page_fetches=fetches), gap
    )
    assert_rows_equal(
        schedule_df.select("fetch_id", "wait_seconds"), enumerate(map(float, waits), 1)
    )
