"""Tests that parsing holds only one page in memory at a time. All pages are synthetic test data."""

import tracemalloc
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql.functions import col

from cardcensus.functions import pages
from cardcensus.functions.markup import flatten_tree, parse
from cardcensus.session import create_literal_df
from tests.support import assert_rows_equal


def card_page(card_number: int, row_count: int) -> str:
    row_template = (
        "<tr><td>{0}</td><td>9.5</td><td>01/02/2003</td><td>K{1}-{0}</td></tr>"
    )
    return f"<h1>Player {card_number}</h1><table>{''.join(row_template.format(i, card_number) for i in range(row_count))}</table>"


def read(html: str) -> tuple:
    return flatten_tree(parse(html), {"h1", "tr", "td"})


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_peak_memory_does_not_grow_with_batch_size():
    def measure_batch_peak(page_count: int) -> int:
        batch = pa.array([card_page(i, 20) for i in range(page_count)])
        sizes = []
        parsed_batches = pages._try_parse_batches(iter([batch]), read, pages._PAGE_TYPE)
        python_bytes = measure_peak_bytes(
            lambda: sizes.extend((chunk.nbytes, len(chunk)) for chunk in parsed_batches)
        )
        assert sum(row_count for _, row_count in sizes) == page_count
        return python_bytes + max(sizes)[0]

    assert measure_batch_peak(3000) < 1.5 * measure_batch_peak(600)


def test_large_page_is_not_duplicated_in_memory():
    html = card_page(1, 10_000)
    assert measure_peak_bytes(lambda: read(html)) < 18 * len(html)


def test_large_duplicate_and_missing_pages_preserve_row_alignment(spark):
    row_counts = {i: 5000 if i % 400 == 1 else i % 50 for i in range(1000) if i % 7}
    rows = [
        (i, card_page(i % 50, row_counts[i]) if i in row_counts else [None, ""][i % 2])
        for i in range(1000)
    ]
    cards_df = create_literal_df(spark, rows, "id INT, html STRING").select(
        "id", pages.extract_card_summary("html").alias("card")
    )
    expected = [
        (i, f"Player {i % 50}" if i in row_counts else None, row_counts.get(i))
        for i in range(1000)
    ]
    assert_rows_equal(
        cards_df.select("id", col("card.player_name"), col("card.row_count")), expected
    )
