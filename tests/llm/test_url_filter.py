import random

import pytest
from pyspark.sql.functions import lit

from cardcensus.llm.url_filter import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.support import CONFLICTING_COLUMNS, collect_checked_rows
from tests.support import assert_rows_equal, at

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"


def run_url_filter(spark, captures: list[tuple], entries: list[tuple]) -> list[dict]:
    indexed_captures = [(index, *capture) for index, capture in enumerate(captures)]
    captures_df = spark.createDataFrame(
        indexed_captures, "number int, url string, fetched_at timestamp"
    )
    captures_df = captures_df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, "rule"])
    )
    rows = collect_checked_rows(
        classify_captures(captures_df, spark.createDataFrame(entries, ENTRIES_SCHEMA))
    )
    return sorted(rows, key=lambda row: row["number"])


def find_deciding_entry(
    host: str, path: str, as_of, entries: list[tuple]
) -> tuple | None:
    """Replay list entries up to ``as_of`` and return the highest-priority active match, if any."""
    latest_entries = {}
    for entry in sorted(
        entries,
        key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4] or at(10**6)),
    ):
        if entry[3] <= as_of:
            latest_entries[entry[:2]] = entry
    active_matches = []
    for list_name, pattern, action, _, expires_at in latest_entries.values():
        domain, slash, path_prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{path_prefix}/"
        )
        if (
            is_match
            and action != "remove"
            and (expires_at is None or as_of < expires_at)
        ):
            active_matches.append(
                (
                    len(domain),
                    len(path_prefix),
                    ACTIONS.index(action),
                    list_name,
                    pattern,
                    action,
                )
            )
    return max(active_matches)[3:] if active_matches else None


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("ads", "HTTPS://Ads.Example:443/", "block", at(10), None),
        ("ads", "ads.example", "block", at(10), at(12)),
        ("ads", "ads.example", "remove", at(10), None),
        ("ads", "ads.example.", "REMOVE", at(20), None),
        ("ads", "ads.example", "allow", at(30), at(35)),
        ("ads", "ads.example", "block", at(40), None),
        (None, "ads.example//x/", "block", at(5), None),
        ("ads", "expired.example", "block", at(9), at(9)),
        ("ads", None, "block", at(1), None),
        ("ads", "/only/a/path", "block", at(1), None),
        ("ads", "ads.example", None, at(15), None),
        ("ads", "ads.example", "ponder", at(15), None),
        ("ads", "ads.example", "allow", None, None),
    ]
    assert_rows_equal(
        build_validity_intervals(spark.createDataFrame(entries * 2, ENTRIES_SCHEMA)),
        [
            ("ads", "ads.example", "block", at(10), at(20)),
            ("ads", "ads.example", "allow", at(30), at(35)),
            ("ads", "ads.example", "block", at(40), None),
            ("", "ads.example/x", "block", at(5), None),
        ],
    )


def test_classification_matches_sequential_replay(spark, as_if_large):
    rng = random.Random(1)
    hosts = ["hot.example"] * 5 + [
        "www.hot.example",
        "nothot.example",
        "a.b.cold.example",
        "cold.example",
    ]
    paths = ["", "/a", "/ab", "/a/b", "/a/b/c"]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(hosts) + rng.choice(paths[:4]),
            rng.choice(ACTIONS),
            at(start),
            expires_at,
        )
        for start in rng.choices(range(60), k=150)
        for expires_at in [rng.choice([None, at(start + rng.randrange(9))])]
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), at(rng.randrange(-2, 70)))
        for _ in range(1000)
    ]
    actual = run_url_filter(
        spark,
        [(f"http://{host}{path}", fetched_at) for host, path, fetched_at in captures],
        entries,
    )
    expected = [find_deciding_entry(*capture, entries) for capture in captures]
    assert [
        row["rule"] and tuple(row["rule"].values())[:3] for row in actual
    ] == expected
    assert [row["blocked"] for row in actual] == [
        bool(rule) and rule[2] == "block" for rule in expected
    ]


def test_edge_case_urls(spark):
    expected = {
        " HTTPS://user:pw@WWW.Bad.Example.:8080//Sp%61m/x?q=1#top": True,
        "bad.example/spam": True,
        "bad.example/../ham/%2e%2e/./spam": True,
        "bad.example/spam/../ham": False,
        "//bad.example/spam/%zz": True,
        "http://[::1]:80/": True,
        "http://" + "a." * 5000 + "bad.example/spam" + "/x" * 50_000: True,
        "http://bad.example@good.example/spam": False,
        "http://bad.example.good.example/spam": False,
        "http://bad.example/spammer": False,
        "http://bad.example?/spam": False,
        "/spam": False,
        "": False,
        None: False,
    }
    entries = [
        ("list", pattern, "block", at(0), None)
        for pattern in ("bad.example/spam", "[::1]")
    ]
    actual = run_url_filter(
        spark,
        [(url, at(1)) for url in expected] + [("bad.example/spam", None)],
        entries,
    )
    assert [row["blocked"] for row in actual] == [*expected.values(), False]


def test_url_parsing_matches_browsers(spark):
    expected = {
        "https://bad.example\\x": True,
        "https://bad.example\\@ok.example/": True,
        "https://ok.example\\@bad.example/": False,
        "https:\\\\bad.example": True,
        "https:bad.example": True,
        "https:///bad.example": True,
        "\thttps://bad.example/": True,
        "https://bad.example\n": True,
        "\x01 ht\ttps://b\r\nad.example \x00": True,
        "https://ｂａｄ。example/": True,
        "https://b\N{SOFT HYPHEN}ad.example/": True,
        "https://xn--bcher-kva.example/": True,
        "https://www.BÜCHER.example/": True,
        "https://b%C3%BCcher.example/": True,
        "https://bu\N{COMBINING DIAERESIS}cher.example/": True,
        "https://bucher.example/": False,
        "https://straße.example/": True,
        "https://strasse.example/": False,
    }
    blocked_hosts = ("bad.example", "bücher.example", "xn--strae-oqa.example")
    actual = run_url_filter(
        spark,
        [(url, at(1)) for url in expected],
        [("list", host, "block", at(0), None) for host in blocked_hosts],
    )
    assert dict(zip(expected, (row["blocked"] for row in actual))) == expected


def test_entry_with_query_string_requires_matching_parameters(spark):
    expected = {
        "tube.example/watch?v=bad": True,
        "m.tube.example/watch?t=9&v=b%61d#top": True,
        "tube.example/watch?v=good": False,
        "tube.example/watch?v=badge": False,
        "tube.example/watch?q=x%26v=bad": False,
        "tube.example/watch%3Fv=bad": False,
        "tube.example/watch": False,
        "tube.example/watch/later?v=bad": False,
        "tube.example/watch?v=bad&t=9&cut=1": False,
        "tube.example/list?b=22&c=3&a=1": True,
        "tube.example/list?b=22": False,
    }
    actions = {
        "watch?v=bad": "block",
        "watch?v=bad&cut=1": "allow",
        "list?a=1&b=22": "block",
    }
    entries = [
        ("list", f"tube.example/{path}", action, at(0), None)
        for path, action in actions.items()
    ]
    actual = run_url_filter(spark, [(url, at(1)) for url in expected], entries)
    assert dict(zip(expected, (row["blocked"] for row in actual))) == expected


@pytest.mark.parametrize("captures", [[], [("http://a.example", at(1))]])
def test_empty_tables(spark, captures):
    entries = [] if captures else [("list", "a.example", "block", at(0), None)]
    actual = run_url_filter(spark, captures, entries)
    assert [(row["blocked"], row["rule"]) for row in actual] == [(False, None)] * len(
        captures
    )
