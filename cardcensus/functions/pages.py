"""HTML parsing with column expressions.

Repairing nested markup is the only step that Spark's built-in functions cannot do. An Arrow UDF handles it and
returns the page as a flat list of elements. Anchors, rows, cells and headers are then extracted in Spark.
"""

import logging
import sys
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    flatten,
    get,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from cardcensus.functions import markup
from cardcensus.functions.markup import get_attribute, flatten_tree, parse, text_of
from cardcensus.functions.values import bind_once

# Pickle these modules by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_POSITION_FIELDS = [
    (name, pa.int32()) for name in ("position", "text_start", "last_below", "text_stop")
]
_ELEMENT_TYPE = pa.struct(
    [
        ("tag", pa.string()),
        ("attributes", pa.map_(pa.string(), pa.string())),
        *_POSITION_FIELDS,
    ]
)
_PAGE_TYPE = pa.struct([("elements", pa.list_(_ELEMENT_TYPE)), ("text", pa.binary())])
_ANCHORS_TYPE = pa.list_(pa.struct([("href", pa.string()), ("text", pa.string())]))

# Flush results to Spark once their input pages total this many characters.
_MAX_BATCH_CHARS = 256 * 1024
# Crawls contain many duplicate pages, so each task keeps an LRU cache of results for short pages.
_PAGE_CACHE_SIZE = 512
_SHORT_PAGE_CHARS = 16 * 1024

# Tags that are retained even when they have no attributes.
_BARE_TAGS = frozenset({"a", "h1", "img", "table", "tr", "td"})

# Site-specific markup conventions for card pages.
_PLAYER_CLASSES = ("player-name", "card-title")
_SUBSET_CLASSES = ("subset", "variation")
_CARD_IMAGE_HINT = "card"
_GRADED_COPY_FIELDS = ("rank", "grade", "completed", "cert_number")


class Page(NamedTuple):
    """The ``elements`` and ``text`` from ``markup.flatten_tree`` as columns, with methods to query them."""

    elements: Column
    text: Column

    def all(self, tag: str, root: Column | None = None) -> Column:
        """Return the elements with ``tag``, from the whole page or from ``root`` and its descendants."""
        if root is None:
            return F.filter(self.elements, lambda element: element.tag == tag)
        subtree = transform(
            sequence(root.position, root.last_below),
            lambda position: self.elements[position],
        )
        return F.filter(subtree, lambda element: element.tag == tag)

    def text_of(self, element: Column) -> Column:
        return substring(
            self.text, element.text_start + 1, element.text_stop - element.text_start
        ).cast("string")

    def links(self, href_substring: str) -> Column:
        """Return the anchors whose href is non-empty and contains ``href_substring``."""

        def is_link(element: Column) -> Column:
            href = element.attributes["href"]
            return (element.tag == "a") & (href != "") & href.contains(href_substring)

        return F.filter(self.elements, is_link)

    def entries(self, link_marker: str) -> Column:
        """Return the entries of a listing page as ``array<struct<name, href, image_url, cells>>``.

        Entries are the anchors whose href contains ``link_marker``, falling back to table rows if there are
        none. If an entry has cells, the first one is its ``name`` and ``cells`` holds the rest.
        """

        def parse_entry(element: Column) -> Column:
            def to_struct(cells: Column) -> Column:
                return struct(
                    coalesce(get(cells, 0), self.text_of(element)).alias("name"),
                    get(self.all("a", element), 0).attributes["href"].alias("href"),
                    get(self.all("img", element), 0)
                    .attributes["src"]
                    .alias("image_url"),
                    F.slice(cells, 2, size(cells)).alias("cells"),
                )

            return bind_once(
                transform(self.all("td", element), self.text_of), to_struct
            )

        entry_elements = bind_once(
            self.links(link_marker),
            lambda links: when(size(links) > 0, links).otherwise(self.all("tr")),
        )
        return transform(entry_elements, parse_entry)

    def copy_rows(self) -> Column:
        """Return the cells of each row in the first table, skipping rows with fewer than three cells."""

        def extract_rows(table: Column) -> Column:
            return transform(self.all("tr", table), lambda row: self.all("td", row))

        rows = flatten(transform(F.slice(self.all("table"), 1, 1), extract_rows))
        return F.filter(rows, lambda cells: size(cells) >= 3)

    def copies(self) -> Column:
        """Return the graded copies on a card page as ``array<struct<rank, grade, completed, cert_number>>``."""

        def parse_copy(cells: Column) -> Column:
            return struct(
                *(
                    self.text_of(get(cells, i)).alias(name)
                    for i, name in enumerate(_GRADED_COPY_FIELDS)
                )
            )

        return transform(self.copy_rows(), parse_copy)

    def header(self) -> list[Column]:
        """Return the ``player_name``, ``card_image_url`` and ``subset_name`` columns of a card page."""

        def find_first(predicate: Callable[[Column], Column]) -> Column:
            return get(F.filter(self.elements, predicate), 0)

        def has_class(element: Column, class_names: Collection[str]) -> Column:
            return element.attributes["class"].rlike(
                rf"(?U)(?<!\S)({'|'.join(class_names)})(?!\S)"
            )

        def is_card_image(element: Column) -> Column:
            src_matches, alt_matches = (
                element.attributes[name].contains(_CARD_IMAGE_HINT)
                for name in ("src", "alt")
            )
            return (element.tag == "img") & (src_matches | alt_matches)

        player = find_first(
            lambda element: (element.tag == "h1") | has_class(element, _PLAYER_CLASSES)
        )
        subset = find_first(lambda element: has_class(element, _SUBSET_CLASSES))
        return [
            bind_once(player, self.text_of).alias("player_name"),
            find_first(is_card_image).attributes["src"].alias("card_image_url"),
            bind_once(subset, self.text_of).alias("subset_name"),
        ]


def try_parse_page(
    html: Column | str,
    extractor: Callable[[Page], Column],
    tags: Collection[str] = _BARE_TAGS,
) -> Column:
    """Parse a page into ``struct<value, error_type>``: the result of ``extractor``, or the parse error's type.

    Both fields are null for null and empty pages. Elements without attributes are kept only if listed in ``tags``.
    """

    def build_result(parsed: Column) -> Column:
        # Bind the text once, because Spark copies a binary field every time it is read from a struct.
        value = bind_once(
            parsed.value.text, lambda text: extractor(Page(parsed.value.elements, text))
        )
        return struct(
            when(parsed.value.isNotNull(), value).alias("value"),
            parsed.error_type.alias("error_type"),
        )

    def page_elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _try_parse_batches(
            batches, lambda text: flatten_tree(parse(text), tags), _PAGE_TYPE
        )

    return bind_once(
        arrow_udf(page_elements, from_arrow_type(_result_type(_PAGE_TYPE)))(html),
        build_result,
    )


def extract_anchors(html: Column | str, href_substring: str = "") -> Column:
    """Return the anchors whose non-empty href contains ``href_substring``, as ``array<struct<href, text>>``."""

    def extract(page: Page) -> Column:
        def to_struct(anchor: Column) -> Column:
            return struct(
                anchor.attributes["href"].alias("href"),
                page.text_of(anchor).alias("text"),
            )

        return transform(page.links(href_substring), to_struct)

    return try_parse_page(html, extract, tags=()).value


def extract_listing_entries(html: Column | str, link_marker: str) -> Column:
    """See ``Page.entries``. Like the functions below, returns null for null, empty and unparseable pages."""
    return try_parse_page(html, partial(Page.entries, link_marker=link_marker)).value


def extract_graded_copies(html: Column | str) -> Column:
    """See ``Page.copies``."""
    return try_parse_page(html, Page.copies).value


def extract_card_summary(html: Column | str) -> Column:
    """Return ``struct<player_name, card_image_url, subset_name, row_count>`` for a card page."""
    return try_parse_page(
        html,
        lambda page: struct(*page.header(), size(page.copy_rows()).alias("row_count")),
    ).value


def extract_card_content(html: Column | str) -> Column:
    """Return ``struct<player_name, card_image_url, subset_name, table_rows>``; rows match ``extract_graded_copies``."""
    return try_parse_page(
        html, lambda page: struct(*page.header(), page.copies().alias("table_rows"))
    ).value


def make_anchors_udf(href_substring: str = "") -> Callable[[Column | str], Column]:
    """Build ``extract_anchors`` as a single UDF, because a column function cannot be registered in SQL."""

    def parse_anchors(html: str) -> list[tuple]:
        anchors = (
            (get_attribute(anchor, "href"), anchor) for anchor in parse(html).iter("a")
        )
        return [
            (href, text_of(anchor))
            for href, anchor in anchors
            if href and href_substring in href
        ]

    def page_anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            results.flatten()[0]
            for results in _try_parse_batches(batches, parse_anchors, _ANCHORS_TYPE)
        )

    return arrow_udf(page_anchors, from_arrow_type(_ANCHORS_TYPE))


def _result_type(value_type: pa.DataType) -> pa.DataType:
    return pa.struct([("value", value_type), ("error_type", pa.string())])


def _try_parse_batches(
    batches: Iterator[pa.Array],
    parser: Callable[[str], object],
    value_type: pa.DataType,
) -> Iterator[pa.Array]:
    """Parse each page and yield the results in small batches. A failure on one page does not affect the others.

    A page takes many times its raw size as Python objects, so only one is held in that form at a time.
    """
    result_type = _result_type(value_type)

    def try_parse(html: str) -> pa.Array:
        try:
            result = parser(html) if html else None, None
        except Exception as error:
            logging.getLogger(__name__).exception(
                "A page of %d characters could not be read", len(html)
            )
            result = None, type(error).__name__
        return pa.array([result], result_type)

    try_parse_cached = lru_cache(_PAGE_CACHE_SIZE)(try_parse)
    for pages in batches:
        results, buffered_chars = [], 0
        for count, page in enumerate(pages, start=1):
            html = page.as_py() or ""
            results.append(
                try_parse_cached(html)
                if len(html) <= _SHORT_PAGE_CHARS
                else try_parse(html)
            )
            buffered_chars += len(html)
            if buffered_chars >= _MAX_BATCH_CHARS or count == len(pages):
                yield pa.concat_arrays(results)
                results, buffered_chars = [], 0
