"""Draw the documents that look most like a target text collection.

1. Words and word pairs are hashed into a fixed number of buckets, which are counted over all documents and over the
   target. A bucket's gain says how much more often the target has it. The gains are one small array.
2. A document's weight is the mean gain of its features. Keyed Gumbel noise turns the highest scores into a random draw
   that favours heavy documents and is the same in every run.
3. The documents are ranked by a distributed radix sort: one stable counting pass per digit of the key, the lowest
   digit first. Counts per chunk and digit, added up in front of each chunk, give every row its next place, so no task
   ever holds more than some chunks.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import text_slices
from ledgerline.plans.stored import stored
from ledgerline.session import storage_root
from ledgerline.sources.storage import remove_own_folder

BUCKETS = 10_000
LEAST_WORDS = 20
DIGIT_BITS = 12
CHUNK_ROWS = 1_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")  # letters, digits and all characters outside ASCII


def features(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the buckets of its words and pairs of neighbouring words."""
    words = _WORD.findall(text.lower())
    ones = list(map(crc32, words))
    twos = map(crc32, [b" " + word for word in words[1:]], ones)  # goes on from the first word's sum
    return len(words), np.fromiter((*ones, *twos), np.int64, max(0, 2 * len(words) - 1)) % BUCKETS


def _texts(column: pa.Array) -> Iterator[bytes]:
    for low, high, data, bounds in text_slices(column):
        whole = data.tobytes()
        for i in range(high - low):
            yield whole[bounds[i] : bounds[i + 1]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in _texts(batch.column(0)):
            counts += np.bincount(features(text)[1], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], names=["bucket", "n"])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    found = texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier the target has it, rounded down; both counts start at 1."""
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def _radix_pass(rows: DataFrame, digit: Column, chunk_rows: int) -> DataFrame:
    """Move each row to the place it has when all are sorted by ``digit``, equal ones in their present order."""
    rows = rows.withColumn("digit", digit.cast("int"))
    counts = rows.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
    starts = np.zeros((1 << DIGIT_BITS) + 1, np.int64)
    for value, n in counts.groupBy("digit").agg(F.sum("n")).collect():  # at most one row per value of a digit
        starts[value + 1] = n
    starts = starts.cumsum()
    before = F.sum("n").over(Window.partitionBy("digit").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("chunk", "digit", F.coalesce(before, F.lit(0)).alias("before"))

    def deal(chunk: pa.Table, offsets: pa.Table) -> pa.Table:
        place = chunk.column("place").to_numpy()
        order = np.empty(len(place), np.int64)
        order[place - place.min()] = np.arange(len(place))  # the places in a chunk have no gaps
        digits = chunk.column("digit").to_numpy()[order].astype(np.uint16)
        ahead = starts[:-1].copy()
        ahead[offsets.column("digit").to_numpy()] += offsets.column("before").to_numpy()
        sizes = np.bincount(digits, minlength=len(ahead))
        by_digit = np.argsort(digits, kind="stable")  # a counting sort
        within = np.empty(len(digits), np.int64)
        within[by_digit] = np.arange(len(digits)) - np.repeat(sizes.cumsum() - sizes, sizes)
        moved = np.empty(len(digits), np.int64)
        moved[order] = ahead[digits] + within
        chunk = chunk.set_column(chunk.schema.get_field_index("place"), "place", pa.array(moved))
        return chunk.set_column(chunk.schema.get_field_index("chunk"), "chunk", pa.array(moved // chunk_rows)).drop_columns("digit")

    return rows.groupBy("chunk").cogroup(offsets.groupBy("chunk")).applyInArrow(deal, rows.drop("digit").schema)


def radix_ranks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``rank``, from 1 on, by ascending ``keys`` (long columns without nulls), the first one first.

    Rows with equal keys get successive ranks.
    """
    spark, folder = rows.sparkSession, storage_root(rows.sparkSession)

    def written(state: DataFrame, name: str) -> DataFrame:
        state.write.parquet(f"{folder}/{name}")
        return spark.read.schema(state.schema).parquet(f"{folder}/{name}")

    place = F.monotonically_increasing_id()  # without gaps in a partition, whose number is in the upper bits
    state = written(rows.withColumn("place", place).withColumn("chunk", F.shiftright("place", 33)), "start")
    spans = state.agg(F.count("*"), *[f(key) for key in keys for f in (F.min, F.max)]).first()
    n, spans = spans[0], spans[1:]
    if n == 0:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    # At least one chunk for each partition, so that all tasks have work; many more for many rows.
    chunk_rows = min(CHUNK_ROWS, n // int(spark.conf.get("spark.sql.shuffle.partitions")) + 1)
    previous = "start"
    for i in reversed(range(len(keys))):
        least, most = spans[2 * i], spans[2 * i + 1]
        for shift in range(0, max((most - least).bit_length(), i == 0), DIGIT_BITS):  # one pass at least, which closes all gaps
            digit = F.shiftright(F.col(keys[i]) - F.lit(least), shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))
            name = f"{keys[i]}-{shift}"
            state = written(_radix_pass(state, digit, chunk_rows), name)
            remove_own_folder(spark, f"{folder}/{previous}")
            previous = name
    return state.select(*rows.columns, (F.col("place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Per row of ``docs``: doc_id, n_features, weight, score, and rank where it is drawn.

    Drawn are ``percent`` per cent of the documents with at least ``LEAST_WORDS`` words, those with the highest scores;
    of equal scores the smaller doc_id comes first. ``target`` has the texts to resemble in its column ``text``.

    A null or empty text has no features and weight 0. Rows without a doc_id have no score and are never drawn; rows that
    repeat one are ranked one by one. An empty table gives no rows, and an empty target weighs all features by the
    documents alone. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))  # one number per bucket

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in _texts(batch.column(1)):
                n_words, buckets = features(text)
                found.append((n_words, len(buckets), int(shared.value[buckets].sum()) // max(1, len(buckets))))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], names=["doc_id", "n_words", "n_features", "weight"])

    digest = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    chance = (F.conv(digest, 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "scores")

    may_be_drawn = (F.col("n_words") >= LEAST_WORDS) & F.col("doc_id").isNotNull()
    candidates = scored.where(may_be_drawn)
    drawn = candidates.count() * percent // 100
    ranked = radix_ranks(candidates.withColumn("descending", -F.col("score")), ["descending", "doc_id"])
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")).union(
        scored.where(~may_be_drawn).select(*columns, F.lit(None).cast("long"))
    )
