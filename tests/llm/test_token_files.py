import random
from pathlib import Path

import numpy as np
import pytest

from cardcensus.llm.token_files import END_OF_TEXT, count_tokens, write_token_files
from tests.llm.support import EDGE_CASE_ROWS, corpus
from tests.support import assert_rows_equal, to_tuples

SEPARATOR_ID = 0x0101


def find_document_spans(token_ids: list[int]) -> list[tuple]:
    spans, offset = [], 0
    for position, token_id in enumerate(token_ids):
        if token_id == SEPARATOR_ID:
            spans.append((len(spans), offset, position - offset, True))
            offset = position + 1
    return spans + [(len(spans), offset, len(token_ids) - offset, False)] * (
        offset < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 64)]
)
def test_token_counts_match_sequential_scan(
    spark, as_if_large, tmp_path, id_type, block_tokens
):
    rng = random.Random(block_tokens)
    files = {
        # When adjacent, the other IDs contain the separator's bytes at an unaligned offset.
        "mixed 100%.bin": rng.choices([SEPARATOR_ID, 0x0100, 0x0001], [1, 4, 4], k=700),
        "one_long.bin": [5] * 400 + [SEPARATOR_ID],
        "never_ended.bin": [5] * 130,
        "separators.bin": [SEPARATOR_ID] * 14,
        "empty.bin": [],
    }
    for name, token_ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(token_ids, id_type).tobytes() + b"\1" * (name == "one_long.bin")
        )
    actual = to_tuples(
        count_tokens(spark, str(tmp_path), SEPARATOR_ID, id_type, block_tokens)
    )
    expected = [
        (name, *span)
        for name, token_ids in files.items()
        for span in find_document_spans(token_ids)
    ]
    assert_rows_equal([(Path(file).name, *rest) for file, *rest in actual], expected)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, f"before{END_OF_TEXT}after")], []]
)
def test_documents_round_trip_through_token_files(
    spark, tmp_path, vocabulary, tokenizer, rows
):
    path = str(tmp_path / "token files")
    written_df = write_token_files(corpus(spark, rows), path, vocabulary)
    counts_df = count_tokens(
        spark, path, vocabulary.specials[END_OF_TEXT], block_tokens=1000
    )
    actual = []
    for row in counts_df.join(written_df, ["file", "ordinal"], "full").collect():
        token_ids = np.fromfile(
            Path(path, Path(row.file).name), "<u2", row.n_tokens, offset=2 * row.offset
        )
        actual.append((row.doc_id, tokenizer.decode(token_ids.tolist())))
    assert_rows_equal(actual, [(doc_id, text or "") for doc_id, text in rows])
    with pytest.raises(FileExistsError):
        write_token_files(corpus(spark, rows), path, vocabulary)
