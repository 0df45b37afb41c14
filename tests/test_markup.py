"""Tests for the HTML parser. The markup is synthetic, and much of it is intentionally malformed."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardcensus.functions.markup import get_attribute, flatten_tree, parse, text_of


def extract_texts(html: str, tag: str) -> list[str]:
    return [text_of(element) for element in parse(html).iter(tag)]


def cells(html: str) -> list[list[str]]:
    return [
        [text_of(cell) for cell in row.iter("td")] for row in parse(html).iter("tr")
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<a> Ann <b> Lee </b>\n#1&nbsp;</a>", ["AnnLee#1"]),
        ("<a>x <!-- note --> y</a>", ["xy"]),
        ("<a>x </span> y</a>", ["x  y"]),
        ("<a>1 < 2 &lt; 3 &amp 4 &#x27;</a>", ["1 < 2 < 3 & 4 '"]),
        ("<A>one<a>two</A>three", ["one", "two"]),
        ("<!-- <a>old</a> --><!--><a>new</a><!-- <a>cut", ["new"]),
        (
            "<script>'<a>x</a>'</SCRIPT ><style><a></style><title><a></title><textarea><a></textarea><a>y</a>",
            ["y"],
        ),
        (
            "<noscript><a>shown</a></noscript><template><a>hidden</a></template>",
            ["shown"],
        ),
        ('<a title="a>b">text</a>', ["text"]),
        ('<a>whole</a><a href="cut', ["whole"]),
        ("<a>two\r\nlines", ["two\nlines"]),
        ("<a>cut</", ["cut</"]),
        (
            "<a><p><b id=1><b id=2><b id=3><b id=4></p>x</b></b></b>Ann </b> Lee</a>",
            ["xAnnLee"],
        ),
        (
            "<a><p><b id=1><b ID='1'><b id=1 id=2><b id=&#49;></p>x</b></b></b>Ann </b> Lee</a>",
            ["xAnn  Lee"],
        ),
    ],
)
def test_extracts_anchor_text(html, expected):
    assert extract_texts(html, "a") == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<table><tr><th>h<tr><td>1<td><b>2<tr><td>3</table>after",
            [[], ["1", "2"], ["3"]],
        ),
        ("<table><td>1<td>2</tr><td>3", [["1", "2"], ["3"]]),
        ("<tr><td>no table</td></tr>", []),
        (
            "<table><thead><tr><td>1<tbody><td>2</tbody><tfoot><tr><td>3",
            [["1"], ["2"], ["3"]],
        ),
        (
            "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>",
            [["abc", "b", "d"], ["b"]],
        ),
        ("<div><table><tr><td>1</div>2<td>3</table>", [["12", "3"]]),
        ("<table><tr><td><p>1<td><ul><li>2</td></td><td>3</th>4", [["1", "2", "34"]]),
    ],
)
def test_rows_and_cells(html, expected):
    assert cells(html) == expected


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<ul><li><a href=a>A<li>B<li><a href=c>C</a></ul>",
            [("a", "A"), ("a", "B"), ("c", "C")],
        ),
        ("<b><a href=a>Ann</b> Lee</a> and", [("a", "Ann"), ("a", "Lee")]),
        ("<a href=a>Ann </br> Lee </p> Jr</a>", [("a", "AnnLeeJr")]),
        ("<p><a href=a>A</p><script>x</script><p><img></p>", [("a", "A"), ("a", "")]),
        ("<a href=a>1<i><div>2<p>3</a>4</div>", [("a", "1"), ("a", "2"), ("a", "3")]),
        ("<b>1<a href=a>2<div>3</b>4</div>5", [("a", "2"), ("a", "345")]),
        ("<table><tr><td><a href=a>A<td><b>B</table>C", [("a", "A")]),
        ("<p><a href=a>A</p><table> <tr><td><i>B</table>C", [("a", "A"), ("a", "C")]),
        ("<a href=a>A<table></a><tr><td>B</a>C</table>D", [("a", "ABCD")]),
    ],
)
def test_misnested_and_unclosed_anchors(html, expected):
    assert [
        (get_attribute(anchor, "href"), text_of(anchor))
        for anchor in parse(html).iter("a")
    ] == expected


@pytest.mark.parametrize("items", [600, 5000])
def test_parses_deeply_nested_listing(items):
    html = "".join(f"<div><a>Ann <b>#{number}</b></a>" for number in range(items))
    assert extract_texts(html, "a") == [f"Ann#{number}" for number in range(items)]


def test_parses_table_inside_deeply_nested_unclosed_tags():
    assert (
        cells("<font>" * 520 + "<table>" + "<tr><td>1<td><b>9</b><td>May" * 5)
        == [["1", "9", "May"]] * 5
    )


def test_misplaced_table_content_is_moved_before_table():
    html = "<table><tr><td><a>inside</a></td>loose<a>astray</a></tr></table>"
    assert extract_texts(html, "a") == ["astray", "inside"]
    assert extract_texts(html, "tr") == ["inside"]


def test_table_start_tag_outside_cell_closes_open_table():
    assert extract_texts("<table><tr><td>1</td></tr><table><tr><td>2", "table") == [
        "1",
        "2",
    ]


def test_flatten_tree_records_descendant_and_text_ranges():
    elements, text = flatten_tree(
        parse("é <p id=1>a<i> b <a>c</a></i> d <b ID=2 x></b></p> e"), {"a"}
    )
    assert text.decode() == "éabcde"
    assert [element[:2] for element in elements] == [
        ("p", {"id": "1"}),
        ("a", None),
        ("b", {"id": "2", "x": ""}),
    ]
    assert [element[2:] for element in elements] == [
        (0, 2, 2, 6),
        (1, 4, 1, 5),
        (2, 6, 2, 6),
    ]


def test_omitted_end_tags():
    assert extract_texts("<p>one<p>two<div>three</div>", "p") == ["one", "two"]
    assert extract_texts("<ul><li>one<ul><li>two</ul><li>three</ul>", "li") == [
        "onetwo",
        "two",
        "three",
    ]
    assert extract_texts("<h1>one</h2>rest<h1>two<h2>three", "h1") == ["one", "two"]


@pytest.mark.parametrize(
    ("tag", "href"),
    [
        ("<a HREF=/x/y/>", "/x/y/"),
        ("<a class=go href = '/it\"s'>", '/it"s'),
        ('<a href="1" href="2">', "1"),
        ('<a data-href="1" title="href=2">', None),
        ("<a href>", ""),
        ('<a href="?a&amp;b&copy=1&notes&#38;c&lt">', "?a&b&copy=1&notes&c<"),
    ],
)
def test_attributes(tag, href):
    assert get_attribute(next(parse(tag).iter("a")), "href") == href


@pytest.mark.parametrize(
    "entity", ["&#" + "9" * 5000, "&#" + "0" * 5000 + "65;", "&#xD800;", "&#0;", "&#x;"]
)
def test_handles_invalid_and_oversized_entities(entity):
    anchor = next(parse(f'<a href="{entity}">{entity}</a>').iter("a"))
    assert text_of(anchor).encode() == get_attribute(anchor, "href").encode() != b""


TAG_NAMES = (
    "table tr td th tbody caption template a p li h1 div b img script title".split()
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAG_NAMES for slash in ("", "/")),
                *"<>\"'=&x ",
                "<!--",
            ]
        )
    )
)
def test_parses_arbitrary_markup_without_error(fragments):
    text_of(parse("<b>" * 505 + "".join(fragments)))
    text_of(parse("".join(fragments)))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *(f"<{slash}{tag}>" for tag in TAG_NAMES[:-2] for slash in ("", "/")),
                *"xxx",
            ]
        )
    )
)
def test_error_recovery_does_not_drop_or_duplicate_text(fragments):
    visible_fragments = [fragment for fragment in fragments if fragment != "<template>"]
    assert text_of(parse("".join(visible_fragments))) == "x" * visible_fragments.count(
        "x"
    )


MALFORMED_FRAGMENTS = [
    "<b></i>",
    "<table><td>",
    "<a ",
    "<script ",
    "<!--",
    "x</i>",
    "<template><table>x",
]
MALFORMED_FRAGMENTS += [
    "<div><span></li>",
    "<b><div></b>",
    "<a><div>",
    "<p><i>x",
    "<b id={}>x",
]


@pytest.mark.parametrize("piece", MALFORMED_FRAGMENTS)
def test_parses_pathological_markup_in_linear_time(piece):
    def measure_parse_time(repeats: int) -> float:
        start = time.process_time()
        flatten_tree(parse("".join(map(piece.format, range(repeats)))), ())
        return time.process_time() - start

    assert measure_parse_time(40_000) < 25 * measure_parse_time(5_000) + 0.2
