import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from cardcensus.functions import json_text, times, urls, values
from cardcensus.functions.conditions import GRADE_FORMAT, YEAR_FORMAT, violates_any
from cardcensus.session import create_literal_df
from tests.support import to_tuples


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression evaluates to the expected value for each input."""

    def assert_expression(expression, expected: dict, schema: str = "x STRING") -> None:
        df = create_literal_df(spark, zip(expected), schema)
        assert dict(to_tuples(df.select("*", expression.alias("result")))) == expected

    return assert_expression


def test_links_resolve_against_the_origin(check):
    check(
        urls.resolve_url("x", "https://a.example"),
        {
            "g": "https://a.example/g",
            "./g/": "https://a.example/g/",
            "/Sky Sagas/星?q=é#top": "https://a.example/Sky Sagas/星?q=é#top",
            "../../g": "https://a.example/g",
            "/a/b/../c/./d": "https://a.example/a/c/d",
            "/a/b/..": "https://a.example/a/",
            "/a//b/.": "https://a.example/a//b/",
            "..": "https://a.example/",
            "g..": "https://a.example/g..",
            "g?y/../x": "https://a.example/g?y/../x",
            "?y": "https://a.example?y",
            "#s": "https://a.example#s",
            "//b.example:8443/x/../y": "https://b.example:8443/y",
            "http://b.example": "http://b.example",
            "mailto:desk@a.example": "mailto:desk@a.example",
            "a/b:c\nd": "https://a.example/a/b:c\nd",
            None: None,
        },
    )


def test_host_extraction_preserves_port_and_case(check):
    check(
        urls.extract_authority("x"),
        {"https://A.example:81/x": "A.example:81", "mailto:x@y": None, "file:///x": ""},
    )
    check(
        urls.extract_request_host("x"),
        {"https://A.example:81?x/y": "A.example:81", "a://b#c://d": "b", "no host": ""},
    )


def test_parse_unsigned_int_accepts_only_ascii_digits(check):
    expected = {"12": 12, "007": 7, "0" * 30 + "5": 5, "9223372036854775807": 2**63 - 1}
    invalid_inputs = [
        "1,234",
        "-3",
        "+3",
        "1.0",
        " 1",
        "1\n",
        "１",
        "",
        "9223372036854775808",
        None,
    ]
    check(values.parse_unsigned_int(col("x")), expected | dict.fromkeys(invalid_inputs))


def test_format_rules_require_full_match_and_allow_nulls(check):
    check(
        violates_any(*YEAR_FORMAT.values()),
        {"1989": False, None: False, "89": True, "1989\n": True},
        "year STRING",
    )
    invalid_grades = dict.fromkeys(
        ["", "9.25", "9.", "AUTH", " 9.0", "9.0\n", "８"], True
    )
    check(
        violates_any(*GRADE_FORMAT.values()),
        {"9": False, "10.0": False, None: False} | invalid_grades,
        "grade STRING",
    )


def test_date_functions_use_utc(check):
    last_instant = datetime(2024, 2, 29, 23, 59, 59, 999999, UTC)
    before_epoch = datetime(1969, 12, 31, 1, tzinfo=UTC)
    check(
        times.utc_date("x"),
        {last_instant: date(2024, 2, 29), before_epoch: date(1969, 12, 31)},
        "x TIMESTAMP",
    )
    check(
        times.utc_midnight(times.utc_month("x")),
        {last_instant: times.utc_datetime(2024, 2, 1), None: None},
        "x TIMESTAMP",
    )


def test_format_duration(check):
    check(
        times.format_duration(col("x")),
        {0.9: "0:00:00", 3661.0: "1:01:01", 9e4: "25:00:00", None: None},
        "x DOUBLE",
    )


# Synthetic inputs that are not valid JSON objects.
INVALID_JSON_OBJECTS = [
    None,
    "",
    "null",
    '"a"',
    '[{"a":1}]',
    '{"a":1',
    '{"a":1} x',
    '{"a":1},{}',
    "{'a':1}",
    '{"a":1,"b":NaN}',
]


def test_has_key_matches_only_top_level_keys_of_valid_objects(check):
    present = [
        '{"a":null}',
        ' {"b":[],"a":{"c":1,"c":2}}\n',
        '{"\\u0061":1}',
        '{"a":1,"a":2}',
    ]
    absent = [
        "{}",
        '{"A":1}',
        '{"ab":1}',
        '{"b":{"a":1}}',
        '{"b":"a"}',
        *INVALID_JSON_OBJECTS,
    ]
    check(
        json_text.has_key("x", "a").eqNullSafe(True),
        dict.fromkeys(present, True) | dict.fromkeys(absent, False),
    )


def test_contains_compares_nested_values_and_types(check):
    matching = [
        '{"a":1,"b":{"c":"x"}}',
        '{ "z":[1], "b":{"d":0,"c":"\\u0078"}, "a":1 }',
    ]
    non_matching = [
        '{"a":"1","b":{"c":"x"}}',
        '{"a":1,"b":"x"}',
        '{"a":1,"b":[{"c":"x"}]}',
        '{"a":1}',
        *INVALID_JSON_OBJECTS,
    ]
    condition = json_text.contains("x", {"a": 1, "b": {"c": "x"}}).eqNullSafe(True)
    check(condition, dict.fromkeys(matching, True) | dict.fromkeys(non_matching, False))


def test_canonical_json_matches_json_dumps(spark):
    strings = [
        None,
        "",
        "plain $1",
        "".join(map(chr, range(300))),
        '\\u0041 "😀" \u2028\ufeff',
    ]
    schema = "v struct<b: array<string>, a: long, c: array<int>>"
    df = spark.createDataFrame([((strings, -1, []),), ((None, None, [None]),)], schema)
    actual = df.select(
        "v", json_text.to_canonical_json(col("v"), df.schema["v"].dataType)
    ).collect()
    assert all(
        text == json.dumps(value.asDict(), sort_keys=True) for value, text in actual
    )
