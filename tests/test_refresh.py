"""Tests for the scheduled job and the tracking of failed or empty pages."""

from collections import Counter

import pytest

from cardcensus import Warehouse
from cardcensus.functions.times import utc_datetime
from cardcensus.plans.crawl import failures
from tests import sequential
from tests.support import assert_rows_equal, read_stored_rows, to_tuples, write_tables


def expected_reason(fetch: dict) -> str | None:
    html = fetch["html"]
    status = fetch["status_code"]
    kind = fetch["page_kind"]
    if not html:
        return (
            "timeout"
            if html is None and status is None
            else "http_error" if (status or 0) >= 400 else "no_body"
        )
    if kind == "card_details":
        return "no_content" if sequential.card(html) == (None, None, None, 0) else None
    if kind in ("categories", "years", "sets", "cards"):
        return (
            None
            if (sequential.years if kind == "years" else sequential.items)(html)
            else "no_content"
        )
    return "unknown_kind"


def test_failure_reasons_match_sequential_reference(result_of, location):
    fetches = {
        fetch["fetch_id"]: fetch for fetch in read_stored_rows(location, "page_fetches")
    }.values()
    columns = ("fetch_id", "crawl_id", "page_kind", "url", "status_code")
    rows = [
        (*map(fetch.get, columns), reason)
        for fetch in fetches
        if (reason := expected_reason(fetch))
    ]
    group_counts = Counter((*row[1:3], row[-1]) for row in rows)
    expected = [
        (*row, row[-1] != "no_content", group_counts[*row[1:3], row[-1]])
        for row in rows
    ]
    assert_rows_equal(result_of(failures.page_failures), expected)


def test_parse_errors_are_recorded_and_counted(spark, tmp_path):
    # Synthetic page designed to make the parser fail: each paragraph reopens all earlier formatting tags.
    malformed_html = "".join(f"<p><b id={i}>x" for i in range(2000))
    responses = [
        (malformed_html, 200),
        ("<p>Nothing yet", 200),
        ("<a href=/pop-report/a>Ann", 500),
        (None, None),
        ("", 503),
    ]
    fetches = [
        {"crawl_id": 1, "page_kind": "cards", "html": html, "status_code": status}
        for html, status in responses
    ]
    for input_fetches in (fetches[:2], fetches, fetches):
        failures_df = failures.page_failures(
            spark, write_tables(tmp_path, page_fetches=input_fetches), tmp_path
        )
    expected = [
        (1, "parse_error", True),
        (2, "no_content", False),
        (4, "timeout", True),
        (5, "http_error", True),
    ]
    assert_rows_equal(failures_df["fetch_id", "reason", "failed"], expected)
    warehouse = Warehouse(spark, tmp_path)
    assert to_tuples(
        warehouse.read(failures.FAILURES_TABLE).dropna(subset="error_type"), "fetch_id"
    ) == [(1,)]
    counts = to_tuples(warehouse.read(failures.COUNTS_TABLE))
    assert (
        len(counts) == 4
        and ("cards", "parse_error", "RunawayMarkup", True, 1) in counts
    )
