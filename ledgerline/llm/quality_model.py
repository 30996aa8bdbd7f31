"""Quality score: learned vectors of words, word pairs and character n-grams, averaged per text.

Every feature is hashed to a bucket with a small vector. The mean vector of a text feeds a softmax over
the two labels; vectors and softmax are trained together by stochastic gradient descent. As the mean
and the softmax's input are both linear, a trained model needs just one number per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.labelled import LEARNING_BYTES, SAMPLE_ROWS, keep_texts, labelled_sample, score_texts, sigmoid
from ledgerline.llm.words import char_grams, find_words, mix, sums_per_text, text_slices

GRAM_SIZES = (3, 4)
PAIR_DISTANCES = (1, 2, 3, 4)
BUCKET_BITS = 18
MOST_COUNTED = (1 << 32 - BUCKET_BITS) - 1  # of one feature in one training text
VECTOR_SIZE = 8
PASSES = 5
RATE = 2.0
VECTOR_RATE = 20.0  # a bucket's share in the mean is small, so its step is larger
THRESHOLD = 0.3


def _features(data: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of buckets with their bounds per text; bucket 0 means no feature."""
    words = find_words(data, bounds)
    hashes, text_of = words.hashes(), words.text_of_word()
    groups = [(hashes, words.first)]
    for distance in PAIR_DISTANCES:
        # The pair's hash ignores the order, so a word next to itself is the same feature for all words.
        pairs = np.zeros(len(hashes), np.uint64)
        same = text_of[distance:] == text_of[:-distance]
        pairs[distance:][same] = mix((hashes[distance:] ^ hashes[:-distance])[same] + np.uint64(1))
        groups.append((pairs, words.first))
    grams, chars = char_grams(data, bounds, GRAM_SIZES)
    groups += [(runs, chars) for runs in grams]
    return [((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), ends) for hashes, ends in groups]


@dataclass
class QualityModel:
    """``weights`` per bucket: its vector times the difference of the softmax's two rows."""

    weights: np.ndarray
    bias: float

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        total, count = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
        for buckets, ends in _features(data, bounds):
            total += sums_per_text(self.weights[buckets], ends)
            count += sums_per_text(buckets > 0, ends)
        return sigmoid(self.bias + total / np.maximum(count, 1))


def fit(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Learn from texts and their labels (1: good)."""
    # All features lie in one growing buffer: thousands of small arrays would leave holes that the process keeps afterwards.
    packed, sizes = bytearray(), []
    for low, high, data, bounds in text_slices(texts, LEARNING_BYTES):
        groups = _features(data, bounds)
        for i in range(high - low):
            buckets = np.concatenate([b[ends[i] : ends[i + 1]] for b, ends in groups])
            buckets, counts = np.unique(buckets[buckets > 0], return_counts=True)
            # One number per feature halves the memory: its bucket, and above that how often it occurs.
            packed += (np.minimum(counts, MOST_COUNTED) << BUCKET_BITS | buckets).astype(np.uint32).tobytes()
            sizes.append(len(buckets))
    found = np.split(np.frombuffer(packed, np.uint32), np.cumsum(sizes)[:-1]) if sizes else []
    random = np.random.default_rng(0)
    vectors = (random.random((1 << BUCKET_BITS, VECTOR_SIZE), dtype=np.float32) - 0.5) / VECTOR_SIZE
    output, bias, step = np.zeros((2, VECTOR_SIZE), np.float32), np.zeros(2, np.float32), 0
    for _ in range(PASSES):
        for i in random.permutation(len(found)):
            buckets, counts = found[i] & ((1 << BUCKET_BITS) - 1), found[i] >> BUCKET_BITS
            shares = (counts / max(1, counts.sum())).astype(np.float32)
            mean = shares @ vectors[buckets]
            scores = output @ mean + bias
            slope = np.exp(scores - scores.max())
            slope /= slope.sum()
            slope[labels[i]] -= 1
            rate = RATE * (1 - step / (PASSES * len(found)))
            back = output.T @ slope
            output -= rate * np.outer(slope, mean)
            bias -= 0.1 * rate * slope
            vectors[buckets] -= rate * VECTOR_RATE * np.outer(shares, back)
            step += 1
    weights = vectors @ (output[1] - output[0])
    weights[0] = 0
    return QualityModel(weights, float(bias[1] - bias[0]))


def learn(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """A model of at most ``rows`` texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) has."""
    sample = labelled_sample(docs, labels, "quality", rows)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with a model of ``labels`` (doc_id, quality).

    Returns doc_id, held_out, score (0 to 1) and predicted; a null text counts as an empty one, which
    gets the score of the bias. Without labels, every score is one half.
    """
    return score_texts(docs, learn(docs, labels, rows), threshold)


def keep_good(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that ``quality`` predicts to be good, with all their columns."""
    return keep_texts(docs, learn(docs, labels, rows), threshold)
