"""Tests for the corpus pipeline. The toxic term is a made-up word injected into the test data."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, corpus, random_text, collect_checked_rows
from tests.support import assert_rows_equal


def write_corpus(
    spark, data_dir, rows: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    corpus(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, tmp_path, tokenizer
):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    unique_text = random_text(rng, 80)
    clean = [(doc_id, random_text(rng, 120)) for doc_id in range(200)]
    toxic = [
        (doc_id, f"{random_text(rng, 60)} snarg {random_text(rng, 60)}")
        for doc_id in range(200, 250)
    ]
    injected = [
        (300, clean[0][1]),
        (301, f"{unique_text}\n{clean[1][1]}"),
        (302, f"{clean[2][1]} slightly longer"),
        (303, f"{random_text(rng, 50)} {benchmark_text} {random_text(rng, 50)}"),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id in range(50, 240)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean + toxic + injected + EDGE_CASE_ROWS,
        labels,
        [(1, benchmark_text)],
    )

    rows = collect_checked_rows(corpus_pipeline.run(spark, data_dir))
    assert_rows_equal(
        [(row["doc_id"], row["text"]) for row in rows],
        [*clean, (301, unique_text), *set(EDGE_CASE_ROWS)],
    )
    for row in rows:
        assert (
            row["ids"]
            == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["round_trips"] and row["n_tokens"] == len(row["ids"])


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, tmp_path, name):
    docs = corpus(spark, [])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(spark, tmp_path, [], [], [])
    )
    assert result.count() == 0
    assert result.dtypes[: len(docs.columns)] == docs.dtypes and (
        name == "bpe" or result.columns == docs.columns
    )
