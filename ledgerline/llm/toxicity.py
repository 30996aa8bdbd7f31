"""Toxicity score: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A feature is whether an n-gram of lower-cased characters occurs in a text. Its value is the log of how
much likelier it is in toxic training texts than in others; n-grams that are rare or about as likely
in both are left out. Logistic regression then learns a weight for each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.labelled import LEARNING_BYTES, SAMPLE_ROWS, labelled_sample, score_texts, sigmoid
from ledgerline.llm.words import char_grams, text_slices

GRAM_SIZES = (4, 6)
BUCKET_BITS = 20
LEAST_TEXTS = 3
LEAST_RATIO = 1.5
PASSES = 12
RATE = 0.5
DECAY = 1e-5


def present_grams(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct wanted buckets of each text, and their bounds per text."""
    grams, chars = char_grams(data, bounds, GRAM_SIZES, lower=True)
    pairs = []
    for runs in grams:
        buckets = (runs >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        at = np.flatnonzero(wanted[buckets] & (runs > 0))
        pairs.append((np.searchsorted(chars, at, "right") - 1 << BUCKET_BITS) | buckets[at])
    pairs = np.unique(np.concatenate(pairs))
    return pairs & ((1 << BUCKET_BITS) - 1), np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(bounds)))


@dataclass
class ToxicityModel:
    """``weights`` per bucket (ratio times learned weight) and the score of a text without features."""

    weights: np.ndarray
    bias: float

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        buckets, ends = present_grams(data, bounds, self.weights != 0)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        return sigmoid(self.bias + (sums[ends[1:]] - sums[ends[:-1]]) / np.sqrt(np.maximum(np.diff(ends), 1)))


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Learn from texts and their labels (1: toxic). Without both labels every score is the same."""
    everything, found = np.ones(1 << BUCKET_BITS, bool), []
    for _, _, data, bounds in text_slices(texts, LEARNING_BYTES):
        buckets, ends = present_grams(data, bounds, everything)
        buckets = buckets.astype(np.int32)
        found += [buckets[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    counts = np.zeros((2, 1 << BUCKET_BITS))
    for buckets, label in zip(found, labels, strict=True):
        counts[label][buckets] += 1
    texts_of = np.bincount(labels, minlength=2) + 1.0
    bias = float(np.log(texts_of[1] / texts_of[0]))
    if texts_of.min() < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), bias)
    ratios = np.log((counts[1] + 1) / (texts_of[1] + 1)) - np.log((counts[0] + 1) / (texts_of[0] + 1))
    ratios[(counts.sum(0) < LEAST_TEXTS) | (np.abs(ratios) < LEAST_RATIO)] = 0
    found = [buckets[ratios[buckets] != 0] for buckets in found]
    values = [ratios[buckets] / np.sqrt(max(1, len(buckets))) for buckets in found]
    weights, order, step = np.zeros(1 << BUCKET_BITS), np.random.default_rng(0), 0
    for _ in range(PASSES):
        for i in order.permutation(len(found)):
            buckets, value = found[i], values[i]
            error = sigmoid(bias + value @ weights[buckets]) - labels[i]
            rate = RATE * (1 - step / (PASSES * len(found)))
            weights[buckets] -= rate * (error * value + DECAY * weights[buckets])
            bias -= 0.1 * rate * error
            step += 1
    return ToxicityModel((weights * ratios).astype(np.float32), float(bias))


def toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, threshold: float = 0.5) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) with a model of ``labels`` (doc_id, toxic).

    Learns from at most ``rows`` labelled rows. Returns doc_id, held_out, score (0 to 1) and predicted;
    a text without characters gets the score of the bias.
    """
    sample = labelled_sample(docs, labels, "toxic", rows)
    return score_texts(docs, fit(sample["text"].combine_chunks(), sample["label"].to_numpy()), threshold)
