"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

A text's score is the maximum over its windows. Labels are document-level, so training alternates
between selecting each document's highest-scoring window and training on those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from cardcensus.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    ragged_indices,
    with_memory_release,
    split_words,
)
from cardcensus.llm.corpus import limit_batch_bytes, sanitized_text
from cardcensus.llm.gru import Adam, Weights, forward, init_weights, sigmoid
from cardcensus.llm.lexicon import INPUT_WIDTH, Lexicon, Spellings
from cardcensus.operators.sparse_join import temp_column_name
from cardcensus.session import create_literal_df

THRESHOLD = 0.5
# Windows overlap by eight words, so any phrase of up to nine words is fully contained in one window.
WINDOW_WORDS, WINDOW_STRIDE = 32, 24
HIDDEN_WIDTH = 8

_WINDOWS_PER_PASS = 512
_SEARCHES, _STEPS_PER_SEARCH = 4, 60
_TOXIC_PER_STEP, _CLEAN_PER_STEP = 16, 64
_NETWORK_RATE, _LEXICON_RATE = 0.02, 0.05
# Assumed probability that a clean text is mislabelled as toxic. Keeps the model from overfitting to such labels.
_LABEL_NOISE = 0.02


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, NON_ALPHANUMERIC)
        windows, offsets = _build_windows(words)
        logits = self.window_logits(self.lexicon.look_up(words.vocabulary), windows)
        return sigmoid(np.maximum.reduceat(logits, offsets[:-1]).astype(np.float64))

    def window_logits(self, spellings: Spellings, windows: np.ndarray) -> np.ndarray:
        vectors = self.lexicon.embed(spellings, np.arange(len(spellings.bounds) - 1))
        logits = np.empty(len(windows), np.float32)
        for start in range(0, len(windows), _WINDOWS_PER_PASS):
            batch = windows[start : start + _WINDOWS_PER_PASS]
            # Pad to a fixed size so that rounding, and hence a text's score, doesn't depend on the rest of its batch.
            padded = np.resize(batch, (_WINDOWS_PER_PASS, WINDOW_WORDS))
            logits[start : start + len(batch)] = forward(
                self.weights, _to_time_major(vectors[padded])
            )[0][: len(batch)]
        return logits


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 16 * 1024 * 1024,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents that have a row in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training uses a hash-based sample of untruncated texts, capped at ``max_documents`` and ``max_bytes``,
    with half of each budget per class. Null ids and null labels are ignored, conflicting labels resolve
    to toxic, and identical texts are deduplicated. If only one class is present, the model predicts that
    class for every text; with no examples, it predicts non-toxic.
    """
    sample = _sample_training_data(
        docs, labels, max_documents // 2, max_bytes // 2
    ).sort_by("text")
    return _fit(sample["text"], sample["toxic"].to_numpy(), np.random.default_rng(seed))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add a toxicity score from 0 to 1: the maximum over all of the text's windows.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text is
    scored as a single window of padding.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in with_memory_release(batches):
            yield pa.array(model.score(texts))

    return docs.withColumn(output_col, toxicity_udf(sanitized_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, docs_per_class: int, bytes_per_class: int
) -> pa.Table:
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    doc_sizes = docs.groupBy("doc_id").agg(
        F.sum(octet_length(sanitized_text())).alias("size")
    )
    labelled = doc_sizes.join(doc_labels, "doc_id").orderBy(
        xxhash64("doc_id"), "doc_id"
    )
    candidates = (
        labelled.filter("toxic")
        .limit(docs_per_class)
        .union(labelled.filter("NOT toxic").limit(docs_per_class))
    )
    selected = []
    remaining_bytes = {True: bytes_per_class, False: bytes_per_class}
    for _, doc_id, size, toxic in sorted(
        candidates.select(xxhash64("doc_id"), "*").collect()
    ):
        if size <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= size
            selected.append((doc_id, toxic))
    selected_df = broadcast(
        create_literal_df(docs.sparkSession, selected, "doc_id long, toxic boolean")
    )
    texts = docs.select("doc_id", "text").join(selected_df, "doc_id")
    return (
        texts.groupBy(sanitized_text().alias("text"))
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
    )


def _fit(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, rng: np.random.Generator
) -> ToxicityModel:
    words = split_words(texts, NON_ALPHANUMERIC)
    model = ToxicityModel(
        Lexicon.learn(words, is_toxic, rng),
        init_weights(INPUT_WIDTH, HIDDEN_WIDTH, rng),
    )
    if is_toxic.all() or not is_toxic.any():
        model.weights["output"][:] = 0
        model.weights["output_bias"][:] = 10 if is_toxic.any() else -10
        return model

    spellings = model.lexicon.look_up(words.vocabulary)
    windows, offsets = _build_windows(words)
    text_idx = ragged_indices(np.diff(offsets))[0]
    optimizer = Adam(model.weights, _NETWORK_RATE)
    strata = (np.flatnonzero(is_toxic), _TOXIC_PER_STEP), (
        np.flatnonzero(~is_toxic),
        _CLEAN_PER_STEP,
    )
    for iteration in range(_SEARCHES):
        if iteration:
            window_scores = model.window_logits(spellings, windows)
        else:
            # The network is still untrained, so rank the windows by the lexicon's initial log odds.
            window_scores = (
                model.lexicon.embed(spellings, np.arange(len(words.vocabulary) + 1))
                .sum(1)[windows]
                .max(1)
            )
        top_windows = windows[np.lexsort((window_scores, text_idx))[offsets[1:] - 1]]
        for _ in range(_STEPS_PER_SEARCH):
            batch_idx = np.concatenate(
                [rng.choice(indices, count) for indices, count in strata]
            )
            _train_step(
                model, optimizer, spellings, top_windows[batch_idx], is_toxic[batch_idx]
            )
    return model


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    spellings: Spellings,
    windows: np.ndarray,
    is_toxic: np.ndarray,
) -> None:
    """Take one gradient descent step on the mean cross-entropy loss of these windows."""
    codes = windows.ravel()
    vectors = model.lexicon.embed(spellings, codes).reshape(*windows.shape, INPUT_WIDTH)
    logits, backward = forward(model.weights, _to_time_major(vectors))
    scores = sigmoid(logits)
    soft_labels = is_toxic * scores / (scores + _LABEL_NOISE * (1 - scores))
    gradients, d_inputs = backward((scores - soft_labels) / len(is_toxic))
    optimizer.step(gradients)
    model.lexicon.descend(
        spellings,
        codes,
        _LEXICON_RATE * d_inputs.transpose(2, 0, 1).reshape(-1, INPUT_WIDTH),
    )


def _build_windows(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the word codes of all windows, padded to a fixed length, and the offsets of each text's windows."""
    last_start = np.maximum(np.diff(words.bounds) - WINDOW_WORDS, 0)
    counts = 1 + (last_start + WINDOW_STRIDE - 1) // WINDOW_STRIDE
    text_idx, window_idx = ragged_indices(counts)
    positions = (
        words.bounds[text_idx]
        + np.minimum(window_idx * WINDOW_STRIDE, last_start[text_idx])
    )[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= words.bounds[text_idx + 1, None]] = len(words.codes)
    return np.append(words.codes, np.int32(len(words.vocabulary)))[
        positions
    ], sizes_to_offsets(counts)


def _to_time_major(vectors: np.ndarray) -> np.ndarray:
    """Transpose (window, word, feature) to the network's (word, feature, window) layout."""
    return np.ascontiguousarray(vectors.transpose(1, 2, 0))
