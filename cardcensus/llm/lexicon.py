"""Input embeddings for the toxicity network: a word vector and a character n-gram vector for each word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardcensus.llm.arrays import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_strings,
    ragged_indices,
    mix64,
    sorted_distinct,
    unpack_binary,
)

CHANNEL_WIDTH = 4
INPUT_WIDTH = 2 * CHANNEL_WIDTH

# Character n-gram lengths in bytes: prefixes, suffixes, and n-grams at any offset in the word.
_PREFIX_SIZES = (3, 4, 5, 6, 7, 8)
_SUFFIX_SIZES = (4, 6)
_INNER_SIZE = 5
_NUM_COMMON_WORDS = 256
_MAX_INFORMATIVE_FEATURES = 20_000


@dataclass
class Lexicon:
    """The network's feature hashes and their embedding vectors.

    Whole words use the first half of a vector and character n-grams the second, as given by the ``channels`` mask.
    """

    features: np.ndarray
    vectors: np.ndarray
    channels: np.ndarray

    @classmethod
    def learn(
        cls, words: TokenizedTexts, toxic: np.ndarray, rng: np.random.Generator
    ) -> "Lexicon":
        """Select the most frequent words and the features significantly associated with toxic texts.

        Document-level labels are weak supervision, so a network that included every rare word would
        overfit. Each informative feature is initialized from its log odds ratio.
        """
        pairs = sorted_distinct(
            ragged_indices(np.diff(words.bounds))[0] << 32 | words.codes
        )
        text_ids, codes = pairs >> 32, pairs & 0xFFFFFFFF
        doc_freq = np.bincount(codes)
        toxic_doc_freq = np.bincount(codes, toxic[text_ids])
        word_codes, hashes = _extract_features(words.vocabulary)
        features, feature_ids = np.unique(hashes, return_inverse=True)
        counts = np.bincount(feature_ids, doc_freq[word_codes])
        toxic_counts = np.bincount(feature_ids, toxic_doc_freq[word_codes])

        base_rate = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)
        llr = _log_likelihood_ratio(toxic_counts, counts, base_rate)
        top_features = np.argsort(-llr, kind="stable")[:_MAX_INFORMATIVE_FEATURES]
        informative = top_features[llr[top_features] > np.log(len(features) + 1)]
        whole_words = feature_ids[: len(words.vocabulary)]
        selected = np.union1d(
            informative,
            whole_words[np.argsort(-doc_freq, kind="stable")[:_NUM_COMMON_WORDS]],
        )

        is_word = np.isin(selected, whole_words)
        channels = is_word[:, None] == (np.arange(INPUT_WIDTH) < CHANNEL_WIDTH)
        rate = (toxic_counts[selected] + base_rate) / (counts[selected] + 1)
        log_odds = np.log(rate / (1 - rate) * (1 - base_rate) / base_rate)
        vectors = rng.normal(0, 0.02, channels.shape) * channels
        vectors[np.arange(len(selected)), np.where(is_word, 0, CHANNEL_WIDTH)] += (
            np.isin(selected, informative) * log_odds / 8
        )
        return cls(features[selected], vectors.astype(np.float32), channels)

    def look_up(self, vocabulary: pa.Array) -> "Spellings":
        word_codes, hashes = _extract_features(vocabulary)
        feature_ids = (
            pc.index_in(hashes, pa.array(self.features)).fill_null(-1).to_numpy()
        )
        word_codes = word_codes[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        sizes = np.bincount(word_codes, minlength=len(vocabulary) + 1)
        return Spellings(
            feature_ids[np.argsort(word_codes, kind="stable")], sizes_to_offsets(sizes)
        )

    def embed(self, spellings: "Spellings", codes: np.ndarray) -> np.ndarray:
        """Embed each word as the sum of its known features' vectors."""
        positions, feature_ids = spellings.of(codes)
        sums = [
            np.bincount(positions, column, len(codes))
            for column in self.vectors[feature_ids].T
        ]
        return np.stack(sums, axis=1).astype(np.float32)

    def descend(
        self, spellings: "Spellings", codes: np.ndarray, steps: np.ndarray
    ) -> None:
        """Apply each word's gradient descent step to its feature vectors."""
        positions, feature_ids = spellings.of(codes)
        np.subtract.at(
            self.vectors, feature_ids, steps[positions] * self.channels[feature_ids]
        )


@dataclass
class Spellings:
    """The known features of each vocabulary word. An extra code with no features represents padding."""

    features: np.ndarray
    bounds: np.ndarray

    def of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of positions in ``codes`` and the feature ids of the words at those positions."""
        positions, offsets = ragged_indices(self.bounds[codes + 1] - self.bounds[codes])
        return positions, self.features[self.bounds[codes[positions]] + offsets]


def _extract_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word codes and feature hashes. Whole-word features come first, in order."""
    lowercased = pc.utf8_lower(vocabulary)
    data, bounds = unpack_binary(lowercased, np.uint8)
    sizes = np.diff(bounds)
    uint64_windows = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_ngrams(starts: np.ndarray, size: int, kind: int) -> np.ndarray:
        return mix64(uint64_windows[starts] & np.uint64(256**size - 1)) + np.uint64(
            kind
        )

    features = [(np.arange(len(lowercased)), hash_strings(lowercased))]
    for size in _PREFIX_SIZES:
        codes = np.flatnonzero(sizes >= size)
        features.append((codes, hash_ngrams(bounds[codes], size, 1)))
    for size in _SUFFIX_SIZES:
        codes = np.flatnonzero(sizes >= size)
        features.append((codes, hash_ngrams(bounds[codes + 1] - size, size, 2)))
    codes, offsets = ragged_indices(np.maximum(sizes - _INNER_SIZE + 1, 0))
    features.append((codes, hash_ngrams(bounds[codes] + offsets, _INNER_SIZE, 3)))
    word_codes, hashes = zip(*features)
    return np.concatenate(word_codes, dtype=np.int32), np.concatenate(hashes)


def _log_likelihood_ratio(
    hits: np.ndarray, trials: np.ndarray, rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio against ``rate``: 0 unless hits exceed the expected count."""
    misses = trials - hits
    hit_term = hits * np.log(np.maximum(hits, 1) / (trials * rate))
    miss_term = misses * np.log(np.maximum(misses, 1) / (trials * (1 - rate)))
    return np.where(hits > trials * rate, hit_term + miss_term, 0)
