"""What each text filter removes, in every order in which the filters could be applied.

Each document gets a mask of the filters that it fails. For each mask there is one wide integer with a
64-bit counter per order and step, set to 1 where a document with that mask is removed. Adding up the
integers of all documents of a part thus counts all 600 steps at once, and no counter can run over into
the next one. All reported figures are read from these sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"  # few words, few distinct words, many capitals, symbols, repeated text
REPEATED = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = len(FILTERS)
FIELD_BYTES = 8
PARTS_AT_ONCE = 2_000  # parts whose sums a task holds before it passes them on

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"
_SUMS = ("every", "good", "toxic")
_RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def removals(mask: int) -> int:
    """The wide integer of a document: field ``STEPS * order + step`` is 1 where it is removed; a last field counts it."""
    total = 1 << 8 * FIELD_BYTES * STEPS * len(ORDERS)
    for i, order in enumerate(ORDERS if mask else []):
        step = next(k for k, name in enumerate(order) if mask >> FILTERS.index(name) & 1)
        total |= 1 << 8 * FIELD_BYTES * (STEPS * i + step)
    return total


def failures_within(text: str) -> int:
    """The mask of the filters A to D that a text fails by itself."""
    data = text.encode()
    words = data.split()  # at ASCII blanks only
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * (len(data) - len(data.translate(None, _CAPITALS))) > 2 * len(text)) << 2
        | (len(data) > len(data.translate(None, _SYMBOLS))) << 3
    )


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks, prints = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            masks.append(failures_within(text))
            prints.append(blake2b(text.encode(), digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(masks, pa.int32()), pa.array(prints, pa.binary())], names=["doc_id", "part", "mask", "print"]
        )


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per part of this task, the sums of the wide integers of all, of good and of toxic documents."""
    packed = [removals(mask) for mask in range(1 << STEPS)]
    sums: dict[str, list[int]] = {}

    def passed_on() -> pa.RecordBatch:
        columns = [pa.array([_to_bytes(total[i]) for total in sums.values()], pa.binary()) for i in range(len(_SUMS))]
        return pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), *columns], names=["part", *_SUMS])

    for batch in batches:
        for row in batch.to_pylist():
            first, later = row["n_first"], row["n"] - row["n_first"]
            one = first * packed[row["mask"]] + later * packed[row["mask"] | REPEATED]
            total = sums.setdefault(row["part"], [0] * len(_SUMS))
            for i, counts in enumerate((True, row["good"], row["toxic"])):
                total[i] += one if counts else 0
        if len(sums) >= PARTS_AT_ONCE:
            yield passed_on()
            sums = {}
    if sums:
        yield passed_on()


def _to_bytes(total: int) -> bytes:
    return total.to_bytes(FIELD_BYTES * (STEPS * len(ORDERS) + 1), "little")


def _report(sums: pa.Table) -> pa.Table:
    """The 600 rows of a part, read from the fields of its sums."""
    fields = [np.frombuffer(_to_bytes(sum(int.from_bytes(x.as_py(), "little") for x in sums.column(name))), "<i8") for name in _SUMS]
    removed, good, toxic = (values[:-1].reshape(len(ORDERS), STEPS) for values in fields)
    filters = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    fails, alone, shapley = (np.zeros(STEPS, np.int64) for _ in range(3))
    fails[filters[:, 0]] = removed[:, 0]  # a first filter removes all that fail it
    alone[filters[:, -1]] = removed[:, -1]  # a last one only those that no other filter removes
    np.add.at(shapley, filters, removed)
    return pa.table({
        "part": pa.array([sums.column("part")[0].as_py()] * removed.size, pa.string()),
        "filter_order": pa.array(np.repeat(ORDERS, STEPS)),
        "step": pa.array(np.tile(np.arange(1, STEPS + 1, dtype=np.int32), len(ORDERS))),
        "kept": (fields[0][-1] - removed.cumsum(axis=1)).ravel(),
        "removed": removed.ravel(),
        "redundant": (fails[filters] - removed).ravel(),
        "unique_fails": alone[filters].ravel(),
        "good_lost": good.ravel(),
        "toxic_lost": toxic.ravel(),
        "shapley": shapley[filters].ravel(),
    })


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the five filters and step: how many documents the step keeps and removes, and which.

    A document fails A with under 200 words, B if under half of its words are distinct, C if over 2% of its characters
    are capitals A to Z, D if it holds one of ``#$%&*|``, and E if a smaller doc_id has the same text, in any source.
    ``redundant`` counts those that fail the filter but are gone before, ``unique_fails`` those that fail no other filter,
    ``good_lost`` and ``toxic_lost`` the removed ones so labelled, ``shapley`` what the filter removes over all orders.

    A null text counts as an empty one, a null source as the empty string. Rows without a doc_id come after all others
    in E and have no labels; rows that repeat a doc_id and its text are no copies of each other. A doc_id with several
    labels is good (or toxic) if one of them says so. An empty table gives no rows. Other columns are not read.
    """
    facts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")), "text").mapInArrow(
        _judge, "doc_id long, part string, mask int, print binary"
    )
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    kind = ["print", "part", "mask", "good", "toxic"]
    rows = facts.join(known, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "part", "mask", "print",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    # Copies of one text shrink to a row per source and labels before they meet.
    copies = (
        rows.groupBy(*kind, "doc_id").agg(F.count("*").alias("n"))
        .groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    )
    is_first = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("print"))
    counted = copies.select("part", "mask", "good", "toxic", "n", F.when(is_first, F.col("first.n")).otherwise(F.lit(0)).alias("n_first"))
    sums = counted.mapInArrow(_add_up, "part string, every binary, good binary, toxic binary")
    return sums.groupBy("part").applyInArrow(_report, _RESULT)
