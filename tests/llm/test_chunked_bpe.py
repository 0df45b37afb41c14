import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count_if

from cardcensus.llm.bpe import BpeCodec, Vocabulary, decode_id_lists
from cardcensus.llm.chunked_bpe import (
    find_chunk_boundaries,
    decode,
    encode,
    merge_encoded_chunks,
    find_duplicate_chunks,
)
from cardcensus.llm.corpus import document_key
from cardcensus.llm.queries import token_digests
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SAMPLE,
    corpus,
    random_text,
    collect_checked_rows,
    load_sample_texts,
    sha256,
)
from tests.support import assert_rows_equal, get_physical_plan, sample

# Fragments whose pre-tokenization boundaries depend on the surrounding text.
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "l",
    "a",
    "the",
    "ing",
    "1",
    "23",
    "!",
]
EDGE_CASE_FRAGMENTS += ["é", "字", "😀", "<|endoftext|>", "<|", "<"]


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


def encode_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    st.lists(st.integers(0, 50), max_size=8),
)
def test_merged_chunks_match_tokenizer_for_any_split(
    codec, tokenizer, text, split_points
):
    bounds = [0, *sorted(split_points), None]
    chunks = [
        codec.encode(text[start:end].encode()) for start, end in zip(bounds, bounds[1:])
    ]
    assert merge_encoded_chunks(codec, chunks).tolist() == encode_token_ids(
        tokenizer, text
    )


def test_character_classes_match_tokenizers_library(codec, tokenizer):
    characters = [chr(code) for code in range(0x33500) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{char}'s\n\n{char}" for char in characters[start::64])
        for start in range(64)
    ]
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert [codec.encode(text.encode()).tolist() for text in texts] == expected


@pytest.mark.parametrize("length", [999, 1000, 1001, 1002, 2000, 1_100_000])
def test_encodes_long_whitespace_runs(codec, tokenizer, length):
    text = "\n" * length + "a" + "\n" * (length % 5000)
    assert codec.encode(text.encode()).tolist() == encode_token_ids(tokenizer, text)


@given(
    st.lists(
        st.lists(st.integers(0, 400) | st.integers(50_250, 50_300), max_size=12),
        min_size=1,
    )
)
def test_decode_matches_tokenizer_on_invalid_sequences_and_unknown_ids(
    vocabulary, tokenizer, id_lists
):
    decoded = decode_id_lists(
        pa.array(vocabulary.pieces), pa.array(id_lists, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]


def test_chunk_boundaries_are_content_defined():
    text = random_text(random.Random(1), 5000).encode()
    boundaries = find_chunk_boundaries(text, 256)
    assert len(boundaries) > 50
    assert {boundary + 7 for boundary in boundaries[1:]} <= set(
        find_chunk_boundaries(b"prefix " + text, 256)
    )


def test_reuses_duplicate_chunks_without_changing_token_ids(
    spark, as_if_large, vocabulary, tokenizer
):
    rng = random.Random(2)
    passages = [
        random_text(rng, 200),
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=400)),
        "".join(rng.choices("天地玄黄宇宙洪荒", k=400)),
    ]
    rows = [
        (doc_id, f"{random_text(rng, 9)}{rng.choice(passages)}{doc_id}")
        for doc_id in range(60)
    ]
    docs = corpus(spark, rows + EDGE_CASE_ROWS)
    actual = collect_checked_rows(
        encode(docs, vocabulary, chunk_bytes=32).withColumn(
            "back", decode("ids", vocabulary)
        )
    )
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    assert all(
        row["ids"] == encode_token_ids(tokenizer, row["text"])
        and row["back"] == (row["text"] or "")
        for row in actual
    )
    assert all(
        row["reused_bytes"] > 0.7 * len(row["text"].encode())
        for row in actual
        if row["doc_id"] in range(60)
    )

    chunks = find_duplicate_chunks(docs.select(document_key().alias("key"), "text"), 32)
    assert {
        row[1] for row in chunks.groupBy("digest").agg(count_if("is_first")).collect()
    } == {1}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, vocabulary, rows):
    encoded = encode(corpus(spark, rows), vocabulary)
    assert_rows_equal(
        encoded.select("ids", decode("ids", vocabulary)), [([], "")] * len(rows)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_token_digests_query_on_sample_data(spark, tokenizer):
    expected = [
        (doc_id, encode_token_ids(tokenizer, text), text)
        for doc_id, text in load_sample_texts().items()
    ]
    actual = token_digests(spark, sample(SAMPLE)).drop("reused_bytes")
    assert get_physical_plan(actual).count("assemble(") == 1
    assert_rows_equal(
        actual,
        [
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for doc_id, ids, text in expected
        ],
    )
