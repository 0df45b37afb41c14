"""The toxic terms in these tests are made-up words inserted into synthetic text."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardcensus.llm import gru, toxicity
from cardcensus.llm.queries import toxicity_scores
from cardcensus.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SAMPLE,
    corpus,
    random_text,
    collect_checked_rows,
)
from tests.support import sample, read_stored_rows

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(rng: random.Random, is_toxic: bool) -> str:
    words = random_text(rng, rng.randrange(5, 200), 800).split()
    for _ in range(2 * is_toxic):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["Snarg,", f"blurfen{rng.randrange(1000)}"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_df = corpus(
        spark,
        [(doc_id, make_synthetic_text(rng, doc_id % 5 == 0)) for doc_id in range(500)]
        + EDGE_CASE_ROWS,
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(500)] + [
        (None, 1),
        (1, None),
        (9001, 0),
        (5, 0),
    ]
    return train_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in gru.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    d_outputs = rng.normal(size=5)
    gradients, d_inputs = gru.forward(weights, inputs)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        delta = 1e-7 * rng.normal(size=values.shape)
        baseline = gru.forward(weights, inputs)[0] @ d_outputs
        values += delta
        assert gru.forward(weights, inputs)[0] @ d_outputs - baseline == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
        values -= delta


def reference_score(model: toxicity.ToxicityModel, text: str | None) -> float:
    """Score text with a reference GRU that loops over each window, direction and word."""

    def sigmoid(value: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-value))

    def embed_word(word: bytes) -> np.ndarray:
        return model.lexicon.vectors[
            model.lexicon.look_up(pa.array([word.decode()])).features
        ].sum(axis=0)

    def compute_hidden_states(
        vectors: list[np.ndarray], direction: int
    ) -> list[np.ndarray]:
        states = [np.zeros(toxicity.HIDDEN_WIDTH)]
        for vector in vectors:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ states[-1], 3)
            update = sigmoid(input_proj[1] + hidden_proj[1])
            reset = sigmoid(input_proj[2] + hidden_proj[2])
            states.append(
                (1 - update) * states[-1]
                + update * np.tanh(input_proj[0] + reset * hidden_proj[0])
            )
        return states[1:]

    weights = model.weights
    window_size = toxicity.WINDOW_WORDS
    scores = []
    embeddings = [
        embed_word(word)
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]
    embeddings += [np.zeros(toxicity.INPUT_WIDTH)] * (window_size - len(embeddings))
    for start in [
        *range(0, len(embeddings) - window_size, toxicity.WINDOW_STRIDE),
        len(embeddings) - window_size,
    ]:
        window = embeddings[start : start + window_size]
        hidden_states = np.hstack(
            [
                compute_hidden_states(window, 0),
                compute_hidden_states(window[::-1], 1)[::-1],
            ]
        )
        pooled = np.average(
            hidden_states, axis=0, weights=np.exp(hidden_states @ weights["attention"])
        )
        scores.append(sigmoid(pooled @ weights["output"] + weights["output_bias"][0]))
    return max(scores)


def test_scores_match_reference_implementation(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (seed, make_synthetic_text(random.Random(seed), seed % 2 == 0))
            for seed in range(30)
        ),
    ]
    for row in collect_checked_rows(score_toxicity(corpus(spark, rows), model)):
        assert row["score"] == pytest.approx(
            reference_score(model, row["text"]), rel=1e-3
        )


def test_classifies_unseen_texts_and_word_forms(model):
    rng = random.Random(2)
    labels = np.arange(300) % 3 == 0
    scores = model.score(
        pa.array([make_synthetic_text(rng, bool(label)) for label in labels])
    )
    assert ((scores >= 0.5) == labels).mean() >= 0.99
    assert model.score(pa.array(["w1 w2 BLURFENISH w3"]))[0] >= 0.5


def test_detects_toxic_word_at_any_position(model):
    words = random_text(random.Random(3), 20_000, 800).split()
    positions = [*range(60), 9_999, *range(19_960, 20_001)]
    scores = model.score(
        pa.array([" ".join([*words[:pos], "snarg", *words[pos:]]) for pos in positions])
    )
    assert scores.min() >= 0.5 > model.score(pa.array([" ".join(words)]))[0]


def test_scores_are_independent_of_batching(model):
    texts = [
        make_synthetic_text(random.Random(seed), seed % 2 == 0) for seed in range(200)
    ]
    assert model.score(pa.array(texts))[::20].tolist() == [
        model.score(pa.array([text]))[0] for text in texts[::20]
    ]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, (1, "snarg you snarg")])
    scores = [
        row["score"] for row in collect_checked_rows(score_toxicity(docs_df, model))
    ]
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for score in scores
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_checked_rows(filtered_df)
    ] == EDGE_CASE_ROWS
    assert drop_toxic(corpus(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(1, 0)], False), ([(1, 1)], True), ([(2, 0)], False)],
)
def test_model_trained_without_both_classes_predicts_a_constant(spark, labels, toxic):
    model = train_toxicity(
        corpus(spark, [(1, "some words"), (2, None)]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert (model.score(pa.array(["", "some words", "others"])) >= 0.5).tolist() == [
        toxic
    ] * 3


def test_training_sample_respects_size_limits(spark):
    docs_df = corpus(
        spark,
        [(doc_id, f"{doc_id:0100d}") for doc_id in range(200)] + [(200, "x" * 9000)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(201)], LABELS_SCHEMA
    )
    assert (
        sorted(
            toxicity._sample_training_data(docs_df, labels_df, 7, 10**6)[
                "toxic"
            ].to_pylist()
        )
        == [False] * 7 + [True] * 7
    )
    assert len(toxicity._sample_training_data(docs_df, labels_df, 1000, 550)) == 10


def test_held_out_accuracy_on_sample_data(spark):
    rows_by_id = {
        row.doc_id: row for row in toxicity_scores(spark, sample(SAMPLE)).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        label
        for label in read_stored_rows(sample(SAMPLE), "labels")
        if rows_by_id[label["doc_id"]].held_out
    ]
    for class_id in (0, 1):
        correct = [
            rows_by_id[label["doc_id"]].predicted == class_id
            for label in labels
            if label["toxic"] == class_id
        ]
        assert sum(correct) >= 0.8 * len(correct) > 0
