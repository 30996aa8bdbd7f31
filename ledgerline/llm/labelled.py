"""Fit a text classifier on a bounded sample of labelled rows and score every row with it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices

SAMPLE_ROWS = 4_000
SAMPLE_CHARS = 40_000  # longer texts are scored, but not learned from
LEARNING_BYTES = 200_000  # of text at once, which bounds the memory of features in the making

Scorer = Callable[[np.ndarray, np.ndarray], np.ndarray]  # texts' bytes and bounds to scores from 0 to 1


def is_held_out(key: Column) -> Column:
    """A fifth of all keys, the same in every run: they are scored, never learned from."""
    return F.crc32(key.cast("string")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, key: str = "doc_id", text: str = "text") -> pa.Table:
    """Up to ``rows`` texts with their labels (0 or 1), for training.

    The rows are drawn by a hash of the key, without held-out ones, ones with a null key, label or
    text, and texts of over ``SAMPLE_CHARS`` characters. The bound keeps the sample small enough for
    one machine, however large the corpus.
    """
    known = labels.select(F.col(key).alias("sample_key"), F.col(label).cast("int").alias("label"))
    known = known.where(F.col("label").isin(0, 1) & ~is_held_out(F.col("sample_key"))).distinct()
    drawn = known.orderBy(F.xxhash64("sample_key"), "sample_key", "label").limit(rows)
    # Broadcast: at most ``rows`` pairs of numbers.
    sample = docs.select(F.col(key).alias("text_key"), F.col(text).alias("text")).where(F.length("text") <= SAMPLE_CHARS).join(
        F.broadcast(drawn), F.col("text_key") == F.col("sample_key")
    )
    # Repeated keys give one text each, so that the sample stays bounded.
    return sample.groupBy("sample_key", "label").agg(F.min("text").alias("text")).toArrow().sort_by([("sample_key", "ascending"), ("text", "ascending"), ("label", "ascending")])


def score_texts(docs: DataFrame, scorer: Scorer, threshold: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: the key, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    A null text counts as an empty one. Repeated rows stay. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)  # its size depends on the model only

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value(data, bounds) for _, _, data, bounds in text_slices(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else np.empty(0))], names=[key, "score"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(score, f"`{key}` {kind}, score double").select(
        key, F.coalesce(is_held_out(F.col(key)), F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_texts(docs: DataFrame, scorer: Scorer, threshold: float, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    at = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in text_slices(batch.column(at)):
                yield batch.slice(low, high - low).filter(pa.array(shared.value(data, bounds) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -50, 50)))
