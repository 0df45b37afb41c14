"""Parse a possibly malformed HTML page into an element tree, with browser-style error recovery.

The parser handles the cases that affect a page's links, rows and cells: comments, raw text, omitted
end tags, misnested or unclosed formatting tags, misplaced table content (foster parenting) and
truncated pages. There is no limit on nesting depth.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5
from itertools import islice
from sys import intern
from xml.etree.ElementTree import Element, SubElement

# Element categories from the HTML standard.
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW_TEXT_TAGS = "script style xmp iframe noembed noframes title textarea".split()
_ESCAPABLE_RAW_TEXT_TAGS = frozenset({"title", "textarea"})
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hr li main menu nav ol p pre section summary table ul".split()
)
_CELL_TAGS = frozenset({"td", "th"})
_ROW_PARENT_TAGS = frozenset({"table", "thead", "tbody", "tfoot"})
_TABLE_STRUCTURE_TAGS = _ROW_PARENT_TAGS | {"tr"}
_TABLE_PART_TAGS = _TABLE_STRUCTURE_TAGS | _CELL_TAGS | {"caption"}
_SCOPE_TAGS = _CELL_TAGS | {"table", "caption", "template"}
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS
_LIST_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}
_IMPLIED_TAGS = frozenset({"html", "head", "body", "colgroup"})
# A formatting element that is implicitly closed by another tag is reopened for subsequent inline content.
_FORMATTING_TAGS = frozenset("a b big code em font i nobr s small strike strong tt u".split())
_FORMATTING_SCOPE_TAGS = _SCOPE_TAGS - {"table"}
_NON_INLINE_TAGS = _BLOCK_TAGS | {*_RAW_TEXT_TAGS, *"base col link meta param source template track".split()}
# The HTML standard reopens only the last three formatting elements with the same tag and attributes.
_MAX_IDENTICAL_REOPENED_TAGS = 3

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# A token is a plain-text cell (the bulk of most pages), a raw text element, a tag, or
# ignored markup: a comment, a truncated tag or a declaration.
_TOKEN_RE = re.compile(
    r"<(?:(t[dh])>([^<]*+)(?:</\1>|(?=<t[dhr]>))"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>])({_ATTRIBUTE_LIST_PATTERN})>(.*?)(?=</\3[\s/>]|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>"
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|/?[a-z].*|(?:[!?]|/(?=.))[^>]*>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII)
_ENTITY_RE = re.compile(r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))", re.ASCII)
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class RunawayMarkup(ValueError):
    """Raised when error recovery would create far more elements than the page has characters, which could exhaust memory."""


def parse(html: str) -> Element:
    """Parse ``html`` into a document tree. Any input is accepted unless it triggers ``RunawayMarkup``."""
    builder = _TreeBuilder(most_reopened=100_000 + len(html))
    html, offset = html.replace("\r\n", "\n").replace("\r", "\n"), 0
    for token in _TOKEN_RE.finditer(html):
        if text := html[offset : token.start()]:
            builder.add_text(_decode_entities(text))
        offset = token.end()
        cell_tag, cell_text, raw_tag, raw_attributes, raw_text, closing_slash, tag, attributes = token.groups()
        if cell_tag:
            builder.add_cell(intern(cell_tag.lower()), _decode_entities(cell_text))
        elif closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(intern(tag.lower()), attributes)
        elif raw_tag:
            builder.start(raw_tag.lower(), raw_attributes)
            builder.add_text(_decode_entities(raw_text) if raw_tag.lower() in _ESCAPABLE_RAW_TEXT_TAGS else raw_text)
        else:
            SubElement(builder.open[-1], "#comment")
    if text := html[offset:]:
        builder.add_text(_decode_entities(text))
    return builder.open[0]


def text_of(element: Element) -> str:
    """Return an element's descendant text nodes, each stripped of whitespace and joined without a separator."""
    return "".join(map(str.strip, element.itertext()))


def parse_attributes(element: Element) -> dict[str, str]:
    """Parse and decode an element's attributes, which are stored raw until needed. For duplicates, the first wins."""
    raw = element.get("raw", "")
    attributes = {name.lower(): double_quoted or single_quoted or unquoted for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE_RE.findall(raw)[::-1]}
    return {name: _ENTITY_RE.sub(_decode_attribute_entity, value) for name, value in attributes.items()} if "&" in raw else attributes


def get_attribute(element: Element, name: str) -> str | None:
    return parse_attributes(element).get(name)


def flatten_tree(root: Element, always_included_tags: Collection[str]) -> tuple[list[tuple], bytes]:
    """Return a tree's elements in document order, and its ``text_of`` encoded as UTF-8.

    Each element is a tuple of (tag, attributes, position, text start offset, last descendant position,
    text end offset). Elements without attributes are included only if their tag is in ``always_included_tags``.
    The traversal destroys the tree, so that a large page isn't held in memory twice.
    """
    elements, text, stack = [], bytearray(), [root]
    while stack:
        node = stack.pop()
        if isinstance(node, Element):
            position, text_start, raw_attributes = len(elements), len(text), node.get("raw")
            if node.text:
                text += node.text.strip().encode()
            if is_included := raw_attributes or node.tag in always_included_tags:
                elements.append((node.tag, parse_attributes(node) if raw_attributes else None, position, text_start, position, len(text)))
            if len(node):
                stack += (node, position if is_included else None), *node[::-1]
                del node[:]
                continue
        else:
            # All descendants of this element have been visited.
            node, position = node
            if position is not None:
                elements[position] = *elements[position][:4], len(elements) - 1, len(text)
        if node.tail:
            text += node.tail.strip().encode()
    return elements, bytes(text)


def _decode_entities(text: str) -> str:
    # Truncate long numeric entities: Python rejects integers with thousands of digits, and eight already exceed the maximum code point.
    return unescape(_LONG_NUMERIC_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _decode_attribute_entity(entity: re.Match) -> str:
    # Unlike in text, only complete entity names are decoded: '?a=1&copy=2' must remain a query string.
    return _decode_entities(entity[0]) if entity[1].startswith("#") or entity[1] in html5 else entity[0]


class _TreeBuilder:
    """Builds an element tree incrementally from HTML tokens.

    Attributes:
        open: The stack of open elements, outermost first.
        depths: The positions of each tag in ``open``, so that lookups don't have to scan the stack.
        formatting: The active formatting elements (not yet closed by an end tag) for the page and each open cell.
    """

    def __init__(self, most_reopened: int) -> None:
        self.open = [Element("#document")]
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.depth_of: dict[Element, int] = {}
        self.formatting: list[list[Element]] = [[]]
        self.before_table: dict[Element, Element] = {}
        self.times_started: Counter[tuple] = Counter()
        self.most_reopened = most_reopened

    def start(self, tag: str, attributes: str) -> None:
        if tag in _TABLE_PART_TAGS and tag != "table":
            self._start_table_part(tag, attributes)
        elif tag not in _IMPLIED_TAGS:
            self._end_implied_by(tag)
            if tag not in _NON_INLINE_TAGS:
                self._reopen()
            element = Element(tag, raw=attributes)
            if tag == "table":
                self.before_table[element] = SubElement(self._parent(), "#astray")
            if tag != "template":
                self._parent().append(element)
            if tag in _FORMATTING_TAGS:
                self._start_formatting(element)
            if tag not in _VOID_TAGS:
                self._push(element)

    def end(self, tag: str) -> None:
        if tag in _FORMATTING_TAGS and (active_element := next(self._active(tag), None)) is not None:
            self._end_formatting(active_element)
        elif self.open[-1].tag == tag:
            self._pop_to(len(self.open) - 1)
        elif tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag == "br":
            self.start(tag, "")
        elif tag == "p" and not self._find({tag}, _SCOPE_TAGS):
            SubElement(self._parent(), tag)
        else:
            self._close(_HEADING_TAGS if tag in _HEADING_TAGS else {tag}, _SCOPE_TAGS if tag in _STRUCTURAL_TAGS else _STRUCTURAL_TAGS)

    def add_cell(self, tag: str, text: str) -> None:
        if self.open[-1].tag == "tr":
            SubElement(self.open[-1], tag).text = text
        else:
            self.start(tag, "")
            self.add_text(text)
            self.end(tag)

    def add_text(self, text: str) -> None:
        current_tag = self.open[-1].tag
        if self.formatting[-1] and current_tag not in _RAW_TEXT_TAGS and (text.strip(" \t\n\f") if current_tag in _TABLE_STRUCTURE_TAGS else text):
            self._reopen()
        parent = self._parent()
        if len(parent):
            parent[-1].tail = (parent[-1].tail or "") + text
        else:
            parent.text = (parent.text or "") + text

    def _start_table_part(self, tag: str, attributes: str) -> None:
        depth = self._find(_TABLE_STRUCTURE_TAGS if tag in _CELL_TAGS else _ROW_PARENT_TAGS if tag == "tr" else {"table"})
        if depth:
            self._pop_to(depth + 1)
            if tag in _CELL_TAGS and self.open[-1].tag != "tr":
                self._start_table_part("tr", "")
            elif tag == "tr" and self.open[-1].tag == "table":
                self._start_table_part("tbody", "")
            self._push(SubElement(self.open[-1], tag, raw=attributes))

    def _end_implied_by(self, tag: str) -> None:
        if tag == "a":
            for anchor in list(self._active(tag)):
                self._end_formatting(anchor)
                self.formatting[-1] = [element for element in self.formatting[-1] if element is not anchor]
        elif tag in _BLOCK_TAGS:
            if tag == "table":
                self._close({"table"}, _SCOPE_TAGS)
            elif tag in ("li", "dd", "dt"):
                self._close({"li"} if tag == "li" else {"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)
            self._close({"p"}, _SCOPE_TAGS)
            if tag in _HEADING_TAGS and self.open[-1].tag in _HEADING_TAGS:
                self._pop_to(len(self.open) - 1)

    def _active(self, tag: str) -> Iterator[Element]:
        """Iterate over the active formatting elements with the given tag, most recent first."""
        return (element for element in reversed(self.formatting[-1]) if element.tag == tag)

    def _start_formatting(self, element: Element) -> None:
        active_elements = self.formatting[-1]
        active_elements.append(element)
        if element.tag != "a":
            attributes = parse_attributes(element)
            element_key = element.tag, frozenset(attributes.items())
            self.times_started[element_key] += 1
            if self.times_started[element_key] > _MAX_IDENTICAL_REOPENED_TAGS:
                duplicates = (other for other in self._active(element.tag) if parse_attributes(other) == attributes)
                if (excess_element := next(islice(duplicates, _MAX_IDENTICAL_REOPENED_TAGS, None), None)) is not None:
                    active_elements.remove(excess_element)

    def _reopen(self, subset: Collection[Element] | None = None) -> None:
        """Open a clone of each formatting element that is closed but still active, limited to ``subset`` if given."""
        active_elements = self.formatting[-1]
        start_index = len(active_elements)
        while start_index and active_elements[start_index - 1] not in self.depth_of:
            start_index -= 1
        self.most_reopened -= len(active_elements) - start_index
        if self.most_reopened < 0:
            raise RunawayMarkup(f"{len(active_elements)} formatting elements are reopened again and again.")
        for index, element in enumerate(active_elements[start_index:], start_index):
            if subset is None or element in subset:
                active_elements[index] = SubElement(self._parent(), element.tag, element.attrib)
                self._push(active_elements[index])

    def _end_formatting(self, element: Element) -> None:
        """Close a formatting element, moving its open blocks out and wrapping their current content in clones of it."""
        depth = self.depth_of.get(element, len(self.open))
        if depth < self._innermost(("table",)):
            return
        self.formatting[-1].remove(element)
        open_descendants, container, intermediate_nodes = self.open[depth + 1 :], element, []
        self._pop_to(depth)
        for node in open_descendants:
            if node.tag in _BLOCK_TAGS:
                del container[-1]
                self._reopen(intermediate_nodes)
                container, intermediate_nodes = Element(element.tag, element.attrib), []
                container.text, container[:] = node.text, node[:]
                node.text, node[:] = None, [container]
                self._parent().append(node)
                self._push(node)
            else:
                container = node
                intermediate_nodes.append(node)

    def _parent(self) -> Element:
        """Return the parent for new content. Table content outside a cell goes before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS:
            return self.before_table[self.open[self.depths["table"][-1]]]
        return self.open[-1]

    def _push(self, element: Element) -> None:
        self.depths[element.tag].append(len(self.open))
        self.depth_of[element] = len(self.open)
        self.open.append(element)
        if element.tag in _FORMATTING_SCOPE_TAGS:
            self.formatting.append([])

    def _pop_to(self, depth: int) -> None:
        while len(self.open) > depth:
            element = self.open.pop()
            self.depths[element.tag].pop()
            del self.depth_of[element]
            if element.tag in _FORMATTING_SCOPE_TAGS:
                self.formatting.pop()

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if depth := self._find(tags, boundary_tags):
            self._pop_to(depth)

    def _find(self, tags: Collection[str], boundary_tags: Collection[str] = ("template",)) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is found before a scope boundary."""
        depth = self._innermost(tags)
        return depth if depth in (0, len(self.open) - 1) or depth >= self._innermost(boundary_tags) else 0

    def _innermost(self, tags: Collection[str]) -> int:
        return max([depths[-1] for tag in tags if (depths := self.depths[tag])] or [0])
