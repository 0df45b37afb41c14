"""A small synthetic warehouse with ties, nulls, boundary values, hot keys and corrupted text.

All values are fictional. Columns are sampled from short lists, so keys collide often.
"""

import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

from cardcensus.plans.crawl.site import SITE
from cardcensus.sources.schemas import OPTIONAL_COPY_FIELDS
from tests.support import write_tables

MICROSECOND = timedelta(microseconds=1)
NOW = datetime(2025, 3, 30, tzinfo=UTC)
LARGE_INT = 2**62

TEXTS = [
    None,
    "",
    " padded ",
    'a "quoted", text',
    "two\nlines",
    "back\\slash",
    "星 é 𝄞",
    "\\N",
    "null",
    "x" * 5000,
]
SPORTS = ["Baseball", "Baseball", "Hockey", "hockey", "Curling", "Track/Field"]
YEARS = ["1987", "1989", "1989", "89", "1989\n", "１９８９", "0000", "2101"]
SETS = ["Zorvane", "Brelmoor", "Kestrova", "Home/Away", ""]
PLAYERS = [
    "Orvel Tazkin",
    "Orvel Tazkin",
    "ORVEL TAZKIN",
    " Orvel Tazkin",
    "Mav Tazkin",
    "Ｚ",
    "𝄞",
    "",
    None,
]
CARD_URLS = [f"{SITE.root}/card/c{number:010d}" for number in range(120, 135)]
UIDS = [f"card-{number}" for number in range(60)]
GRADES = ["9.0", "9.0", "10.0", "8.5", "9", "AUTH", "9.25", "8,5", "9.0\n", "", None]
JSON_STRINGS = [
    None,
    "",
    "{}",
    "null",
    '["checkpoint", "total_cards"]',
    '{"checkpoint": "parsed", "total_cards": null}',
    '{"checkpoint": "parsed", "total_cards": 1',
    '{"checkpoint": "saved"} trailing',
    "{'checkpoint': 1, 'total_cards': 1, 'error_code': 'DB_ERROR'}",
    ' {"request": {"page_kind": "card_details"}, "error_code": "DB_ERROR"} ',
    '{"request": "card_details", "error_code": "DB_ERROR"}',
    '{"request": [{"page_kind": "card_details"}], "error_code": ["DB_ERROR"]}',
    '{"cause": {"error_code": "DB_ERROR", "total_cards": 2}, "Checkpoint": 1, "Error_Code": "DB_ERROR"}',
]
# Timestamps at, and one microsecond either side of, the cutoffs that jobs use.
BOUNDARY_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) + offset * MICROSECOND
    for day in [
        (2023, 11, 5),
        (2024, 1, 1),
        (2024, 3, 31),
        (2024, 4, 15),
        (2024, 7, 1),
        (2024, 12, 31),
        (2025, 3, 31),
    ]
    for offset in (-1, 0, 1)
]
AGES_SECONDS = [0, 0, 10, 300, 600, 3600, 4200, 7200, 21600, 43200, 86400, 90000]
RECENT_TIMESTAMPS = [
    NOW - timedelta(seconds=age) - offset * MICROSECOND
    for age in AGES_SECONDS
    for offset in (0, 0, 1, 1500)
]


def write_edge_case_warehouse(folder: Path, seed: int = 1) -> str:
    return write_tables(folder, **_EdgeCaseGenerator(seed).tables())


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            **self.hierarchy(),
            "grade_rows": self.grade_rows(),
            "upsert_feed": self.upsert_feed(),
            "page_fetches": self.page_fetches(),
            "audit_logs": self.audit_logs(),
            "metric_samples": self.metric_samples(),
        }

    def draw(self, num_rows: int, /, **column_choices) -> list[dict]:
        return [
            {
                name: self.random.choice(choices)
                for name, choices in column_choices.items()
            }
            for _ in range(num_rows)
        ]

    def numbered(self, rows: list[dict]) -> list[dict]:
        return [row | {"id": row_id} for row_id, row in enumerate(rows, start=1)]

    def delivered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Assign large non-contiguous ids, duplicate some rows (one of them many times), and shuffle."""
        rows = [
            row | {id_column: LARGE_INT + 7 * index} for index, row in enumerate(rows)
        ]
        rows += self.random.sample(rows, len(rows) // 10) + [rows[3]] * 40
        self.random.shuffle(rows)
        return rows

    def hierarchy(self) -> dict[str, list[dict]]:
        flags = [True, True, False]
        sport_ids = [1, 1, 1, 2, 3, 99, None]
        year_ids = [1, 1, 2, 2, 3, 4, 5, 6, 99, None]
        years = [
            {"category_id": 1, "year": 1987},
            {"category_id": 1, "year": 1989},
            {"category_id": 2, "year": 2000},
        ]
        years += self.draw(
            9,
            category_id=sport_ids,
            year=[-5, 1799, 1800, 1979, 1980, 1999, 2020, 2100, 2101],
        )
        sets = [
            {"category_id": 1, "year_id": year_id, "set_name": name}
            for year_id, name in zip((2, 1, 1), SETS)
        ]
        sets += self.draw(
            17,
            category_id=sport_ids,
            year_id=year_ids,
            set_name=SETS,
            set_description=TEXTS,
            num_sets=[None, -1, 0, 5],
            total_items=[None, -1, 7],
            is_active=flags,
        )
        cards = self.draw(
            50,
            category_id=sport_ids,
            year_id=year_ids,
            set_id=[1] * 9 + [*range(1, 21), 99, None],
            card_number=[None, "1", "10", "2"],
            player=PLAYERS,
            detail_url=[*CARD_URLS, *["", None] * 8],
            variation=TEXTS,
            cert_number=[
                "12345",
                "#12-345",
                "012345",
                "K7",
                "7",
                "８",
                "n/a",
                *["", None] * 6,
            ],
            is_active=flags,
            updated_at=BOUNDARY_TIMESTAMPS,
        )
        grade_scale = {
            "10.0": Decimal("10.0"),
            "AUTH": None,
            "9.0": Decimal("9.0"),
            "8.5": Decimal("8.5"),
            "1.0": Decimal(1),
        }
        snapshot_times = self.random.sample(BOUNDARY_TIMESTAMPS, 12)
        keys = self.random.sample(
            list(product(range(1, 15), UIDS[:52], [1, 2, 3, 4, 99])), 1500
        )
        populations = self.draw(
            len(keys),
            count=[-1, 0, 1, 1, 2, 3, 50, 2**31 - 1, -(2**31)],
            total_graded=[None, 0, 60],
        )
        for row, key in zip(populations, keys):
            row.update(zip(("snapshot_id", "card_uid", "grade_id"), key))
        return {
            "categories": self.numbered(
                [{"name": name, "is_active": name != "hockey"} for name in SPORTS[1:]]
            ),
            "category_years": self.numbered(years),
            "card_sets": self.numbered(sets),
            "cards": [
                card | {"id": LARGE_INT + index, "card_uid": UIDS[index]}
                for index, card in enumerate(cards)
            ],
            "grades": self.numbered(
                [
                    {"grade_label": label, "grade_value": value}
                    for label, value in grade_scale.items()
                ]
            ),
            "snapshots": self.numbered(
                [
                    {"captured_at": t, "is_complete": self.random.choice(flags)}
                    for t in snapshot_times
                ]
            ),
            "populations": populations,
        }

    def grade_rows(self) -> list[dict]:
        rows = self.draw(
            1500,
            scraped_at=BOUNDARY_TIMESTAMPS[:9],
            sport=SPORTS[:3],
            year=YEARS[:5],
            set_title=SETS[::4],
            card_name=["One", "ONE", ""],
            card_url=[*CARD_URLS[:6], f"{CARD_URLS[0]}?view=all?x", "?", ""],
            cert_number=["K1", "K1", "K2", " ", "", None],
            grade=GRADES,
            rank=[None, "1", "2"],
            report_url=TEXTS,
            completed_date_iso=[None, NOW],
            omitted=[
                None,
                [],
                [None],
                ["rank", None],
                ["grade", "card_url"],
                list(OPTIONAL_COPY_FIELDS),
            ],
        )
        return self.delivered(rows, "record_id")

    def upsert_feed(self) -> list[dict]:
        count_values = [None, None, None, 0, 5, 5, 5, 9, -1]
        entities = """categories years sets cards category_totals year_totals set_totals population_reports
            population_reports years_index sets_per_year cards_per_set totals_rollups Cards""".split()
        rows = self.draw(
            4000,
            scraped_at=BOUNDARY_TIMESTAMPS[6:15],
            entity=entities,
            name=[*SPORTS, "Polo", "", None],
            category_id=[1, 2, 99, None],
            year_id=[1, 2, 3, 98, None],
            set_id=[*range(1, 30), None],
            set_name=[*SETS, None],
            card_uid=[*UIDS[45:], "", None],
            player=PLAYERS,
            variation=TEXTS,
            image_url=[None, "a.png", "b.png"],
            **dict.fromkeys(
                [
                    "num_sets",
                    "num_cards",
                    "total_items",
                    "total_graded",
                    "population_count",
                ],
                count_values,
            ),
            grade_label=["9.0", "9.0", "", None],
            snapshot_date=[*BOUNDARY_TIMESTAMPS, None],
            scope=["sport", "year", "set", "card", "Card", None],
            sport=[*SPORTS[:3], "Polo", None],
            year=[*YEARS, None],
            set_title=[*SETS[::2], None],
            card_name=["One", "", None],
            page_url=["a", "b", "", None],
            urls=[
                None,
                [],
                [None],
                [CARD_URLS[3], None, CARD_URLS[3]],
                [CARD_URLS[3].upper()],
            ],
            metrics=JSON_STRINGS,
        )
        return self.delivered(rows, "record_id")

    def audit_logs(self) -> list[dict]:
        statements = [
            "select 1;",
            "Drop x -- INSERT, drop",
            "updated_at éDELETE DELETE9",
            "'truncate'",
            "𝄞" * 1000,
        ]
        rows = self.draw(
            2500,
            level=["INFO", "ERROR", "ERROR", "error", " INFO", "NOTICE", ""],
            component=[None, "", "a.b.c", "plain", "ends."],
            operation=["API_QUERY"] * 4 + ["api_query", "SCRAPE", None],
            status=[
                "STARTED",
                "STARTED",
                "SUCCESS",
                "FAILURE",
                "PARTIAL",
                "success",
                "",
                None,
            ],
            error_message=[*TEXTS[:7], "unique constraint failed", "Constraint"],
            context=JSON_STRINGS,
            message=[*statements, "x" * 1001, ""],
            ip_address=["192.0.2.1"] * 5 + ["192.0.2.2", "", None],
            execution_time_ms=[None, -3, 0, 12, 2**31 - 1],
            created_at=RECENT_TIMESTAMPS,
            run_id=[
                *(f"run-{number}" for number in range(400)),
                *["hot", None] * 200,
                "",
            ],
        )
        return self.delivered(rows, "id")

    def metric_samples(self) -> list[dict]:
        label_names = "method status_code endpoint operation_type table_name item_type status error_type component".split()
        rows = self.draw(
            1200,
            ts=RECENT_TIMESTAMPS,
            kind=["http", "db", "item", "error", "gauge", "profile", "profile", "HTTP"],
            name=["fetch", "Fetch", "100%", ""],
            value=[
                None,
                math.nan,
                math.inf,
                -math.inf,
                -1.0,
                0.0,
                0.005,
                0.0129996,
                0.25,
                10.0,
                1e6,
                2e6,
            ],
            labels=[
                None,
                *self.draw(12, **dict.fromkeys(label_names, [None, "", "a", "A"])),
            ],
        )
        rows += self.draw(
            1200,
            ts=RECENT_TIMESTAMPS[:12],
            kind=["gauge"],
            name=["busy"],
            value=[*map(float, range(9))],
        )
        return self.delivered(rows, "sample_id")

    def page_fetches(self) -> list[dict]:
        sports = ["Baseball", "Hockey", "Track/Field"]
        years = ["1987", "1989", "89"]
        sets = ["Zorvane", "Home/Away"]
        pages = [("categories", SITE.root, sports)] * 3
        pages += [
            ("years", f"{SITE.root}/{sport}", [*years, "01989", "1989-90"])
            for sport in sports
        ] * 2
        pages += [
            ("sets", "/".join([SITE.root, *path]), sets)
            for path in product(sports, years)
        ]
        pages += [
            ("cards", "/".join([SITE.root, *path]), ["One", "Two"])
            for path in product(sports, years, sets)
        ]
        pages += [
            ("card_details", url, None)
            for url in [*CARD_URLS[:8], "https://mirror.example:8443?c", "no host"]
        ]
        rows = []
        for crawl_id, (kind, url, names) in product([1, 1, 2, 3], pages):
            body = self.listing(names) if names else self.card_page()
            bodies = (
                [body] * 6
                + [body + "<p>Filler.</p>" * 80] * 4
                + [body[: len(body) * 2 // 3], "<p>Busy", "", None]
            )
            kinds = [kind] * 9 + ["other"]
            num_attempts = self.random.choice([0, 1, 1, 1, 2, 3])
            rows += self.draw(
                num_attempts,
                crawl_id=[crawl_id],
                page_kind=kinds,
                url=[url],
                html=bodies,
                requested_at=RECENT_TIMESTAMPS,
            )
        rows += self.draw(
            2,
            crawl_id=[4, 5],
            page_kind=["card_details"],
            url=CARD_URLS[:1],
            requested_at=[NOW],
        )
        return self.delivered(rows, "fetch_id")

    def listing(self, names: list[str]) -> str:
        choice = self.random.choice
        names = self.random.sample([*names, names[0], " Totals ", ""], len(names) + 2)
        links = [
            (choice(CARD_URLS[:10]).replace(SITE.origin, choice(["", ".."])), name)
            for name in names
        ]
        if self.random.random() < 0.6:
            return (
                "<ul>"
                + "".join(
                    f'<li><a href="{href}"><b>{name}</b></a>' for href, name in links
                )
                + "</ul>"
            )
        cells = [
            choice([name, f"<A HREF={href.lstrip('./')}>{name}</A>"])
            for href, name in links
        ]
        return (
            "<table><tr><th>Name"
            + "".join(f"<tr><td>{cell}<td>12<td>1,234<td>" for cell in cells)
            + "</table>"
        )

    def card_page(self) -> str:
        certs = ["<td>K1", "<td>K2", "<td>", ""]
        copies = self.draw(
            5, rank="123", grade=GRADES[:-1], day=["05/18/2023", ""], cert=certs
        )
        rows = "".join(
            "<tr><td>{rank}<td>{grade}<td>{day}{cert}".format(**copy) for copy in copies
        )
        return f'<h1>A &amp; B</h1><img alt="card" src="a.png"><a href="/help#top">Help</a><table>{rows}</table>'
