"""Naive reference implementations of logic that SQL cannot express. They share no code with the library."""

from collections import defaultdict, deque
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser
from urllib.parse import urljoin

ORIGIN = "https://slabs.example"
ROOT = f"{ORIGIN}/pop-report"


def rate_limit(requests, limit, window):
    """Yield each time-ordered ``(client, time, id)``, whether it is admitted, and its window's prior grant and attempt counts."""
    grants = defaultdict(list)
    attempts = defaultdict(list)
    for client, time, request_id in requests:
        n_grants, n_attempts = (
            sum(time - prior_time < window for prior_time in log[client])
            for log in (grants, attempts)
        )
        yield client, time, request_id, n_grants < limit, n_grants, n_attempts
        attempts[client].append(time)
        if n_grants < limit:
            grants[client].append(time)


def depths(edges, start):
    adjacency = defaultdict(list)
    depth_by_node = {start: 0}
    queue = deque([start])
    for source, target in edges:
        adjacency[source].append(target)
    while queue:
        node = queue.popleft()
        for target in adjacency[node]:
            if target not in depth_by_node:
                depth_by_node[target] = depth_by_node[node] + 1
                queue.append(target)
    return depth_by_node


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    text: str = ""
    below: list = field(default_factory=list)

    def all(self, tag):
        return [node for node in self.below if node.tag == tag]

    def first_value(self, tag, attribute):
        return next(
            (
                node.attributes.get(attribute)
                for node in [self, *self.below]
                if node.tag == tag
            ),
            None,
        )

    @property
    def cells(self):
        return [cell.text for cell in self.all("td")]

    @property
    def name(self):
        return (self.cells or [self.text])[0]

    @property
    def link(self):
        href = self.first_value("a", "href")
        return urljoin(ORIGIN, href) if href else None


class _ReferenceHtmlParser(HTMLParser):
    """Minimal HTML parser. Does not support nested tables or lists."""

    ENDS = {
        "td": ("td", "th"),
        "th": ("td", "th"),
        "tr": ("tr",),
        "li": ("li",),
        "p": ("p",),
    }

    def __init__(self):
        super().__init__()
        self.open = [Node("page", {})]

    def handle_starttag(self, tag, attributes):
        for tag_to_close in self.ENDS.get(tag, ()):
            self.handle_endtag(tag_to_close)
        node = Node(tag, dict(attributes))
        for ancestor in self.open:
            ancestor.below.append(node)
        if tag not in ("img", "meta"):
            self.open.append(node)

    def handle_endtag(self, tag):
        if any(node.tag == tag for node in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        # Browsers move text out of a table when it is not inside a cell (foster parenting).
        is_outside_cell = self.open[-1].tag in ("table", "tr")
        for node in self.open:
            if is_outside_cell and node.tag == "table":
                break
            node.text += data.strip()


@cache
def page(html):
    parser = _ReferenceHtmlParser()
    # Pad with spaces to flush text ending in an incomplete entity. A truncated tag stays unparsed.
    parser.feed((html or "") + " " * 40)
    if parser.rawdata.strip() == "</":
        parser.handle_data("</")
    return parser.open[0]


def report_links(html):
    return [
        anchor
        for anchor in page(html).all("a")
        if "/pop-report/" in (anchor.attributes.get("href") or "")
    ]


def entries(html):
    return report_links(html) or page(html).all("tr")


def items(html):
    """Return ``(position, name, entry)`` for each sport, set or card on a page."""
    return [
        (pos, e.name, e)
        for pos, e in enumerate(entries(html), 1)
        if e.name and e.name.upper() != "TOTALS"
    ]


def years(html):
    return [
        (pos, str(int(name)), entry)
        for pos, name, entry in items(html)
        if name.isascii() and name.isdigit()
    ]


def figures(entry):
    cells = [*entry.cells, ""][1:4] if len(entry.cells) >= 3 else [""] * 3
    return [
        int(cell) if cell.isascii() and cell.isdigit() and int(cell) < 2**63 else None
        for cell in cells
    ]


def copies(html):
    rows = [row for table in page(html).all("table")[:1] for row in table.all("tr")]
    return [(*row.cells, None)[:4] for row in rows if len(row.cells) >= 3]


def card(html):
    if not html:
        return None, None, None, None
    nodes = page(html).below

    def find_first_text(tag, *classes):
        matches = (
            n
            for n in nodes
            if n.tag == tag
            or set(classes) & set((n.attributes.get("class") or "").split())
        )
        return next((node.text for node in matches), None)

    images = [image.attributes for image in page(html).all("img")]
    image_src = next(
        (i.get("src") for i in images if "card" in f"{i.get('src')} {i.get('alt')}"),
        None,
    )
    player = find_first_text("h1", "player-name", "card-title")
    subset = find_first_text(None, "subset", "variation")
    return player, image_src, subset, len(copies(html))


def get_latest_pages(fetches):
    """Map each URL to its latest fetch with non-empty HTML."""
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["requested_at"], fetch["fetch_id"])
    )
    return {fetch["url"]: fetch for fetch in sorted_fetches if fetch["html"]}


def find_reachable_pages(fetches, sports=(), level_filters=((), (), ())):
    """Return the set of ``(page kind, path of names, URL)`` tuples reachable in a single crawl."""
    pages = defaultdict(
        str, {url: fetch["html"] for url, fetch in get_latest_pages(fetches).items()}
    )
    reachable = {("categories", (), ROOT)}

    def filter_items(page_items, level):
        return [
            (name, entry)
            for _, name, entry in page_items
            if not level_filters[level] or name in level_filters[level]
        ]

    for sport in (
        [s for s in sports if s.upper() != "TOTALS"]
        if sports
        else [i[1] for i in items(pages[ROOT])]
    ):
        reachable.add(("years", (sport,), f"{ROOT}/{sport}"))
        for year, _ in filter_items(years(pages[f"{ROOT}/{sport}"]), 0):
            reachable.add(("sets", (sport, year), f"{ROOT}/{sport}/{year}"))
            for set_name, _ in filter_items(items(pages[f"{ROOT}/{sport}/{year}"]), 1):
                reachable.add(
                    (
                        "cards",
                        (sport, year, set_name),
                        f"{ROOT}/{sport}/{year}/{set_name}",
                    )
                )
                for card_name, entry in filter_items(
                    items(pages[f"{ROOT}/{sport}/{year}/{set_name}"]), 2
                ):
                    reachable.add(
                        ("card_details", (sport, year, set_name, card_name), entry.link)
                    )
    return reachable
