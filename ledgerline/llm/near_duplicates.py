"""Groups of near copies, found through an inverted index of MinHash signatures.

1. A text is its set of distinct five-word shingles. Texts with the same set are one class from here on.
2. Every class is posted under each (coordinate, value) pair of its signature. Values that no other
   class has are dropped. Two classes similar enough agree in at least ``m`` coordinates (but for a
   chance below ``MISS``), so a class with fewer shared values has no partner, and for the others it
   is enough to post the values that remain after leaving out their ``m - 1`` most frequent ones.
   Passages that many texts share make frequent values, which are thus hardly ever posted.
3. In each posting list, the classes are compared with the few that agree with most others. Pairs with
   enough collisions are confirmed on their full shingle sets and joined to components.
4. Lists that still hold several components are worked off completely: every class outside the list's
   largest component meets all others, and only confirmed links come out. In long lists, such as those of
   pages from one template, it meets those that share one of its rarest shingles; all similar ones do.

So a large group of copies costs a few comparisons per text, and no link is lost to a cap.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import find_words, mix, shingles, text_slices
from ledgerline.plans.components import connected_components
from ledgerline.plans.stored import stored

COORDINATES = 32
MISS = 2e-5  # chance that a pair just similar enough agrees in fewer coordinates than asked for
PIVOTS = 3
LIST = 512  # classes of one list compared with each other at once; longer lists are split by rare shingles
DIGEST = 8  # 64-bit numbers that show in how many shingles two sets differ at least

_FACTORS = np.random.default_rng(7).integers(1, 2**62, COORDINATES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, print_1 long, print_2 long, signature array<int>"


def least_matches(similarity: float) -> int:
    """The most coordinates in which all but a share ``MISS`` of pairs of this similarity agree."""
    below, m = 0.0, 0
    while (below := below + comb(COORDINATES, m) * similarity**m * (1 - similarity) ** (COORDINATES - m)) <= MISS:
        m += 1
    return max(1, m)


def shingle_sets(column: pa.Array) -> Iterator[list[np.ndarray]]:
    """The sorted distinct shingles of each text, slice by slice."""
    for low, high, data, bounds in text_slices(column):
        words = find_words(data, bounds)
        runs, ends = shingles(words, words.hashes(lower=True))
        yield [np.unique(runs[ends[i] : ends[i + 1]]) for i in range(high - low)]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = 0
        for sets in shingle_sets(batch.column(1)):
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            signature, prints = np.empty((len(filled), COORDINATES), np.int32), np.zeros((2, len(sets)), np.uint64)
            if len(filled):
                values, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
                for k, factor in enumerate(_FACTORS):
                    signature[:, k] = np.minimum.reduceat((values * factor) >> np.uint64(32), starts).astype(np.uint32).view(np.int32)
                prints[0, filled], prints[1, filled] = np.add.reduceat(values, starts), np.add.reduceat(mix(values + np.uint64(1)), starts)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, len(sets)), pa.array(sizes, pa.int64()), pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)), pa.ListArray.from_arrays(offsets, signature.ravel()),
                ],
                names=["doc_id", "n_shingles", "print_1", "print_2", "signature"],
            )
            low += len(sets)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        low = 0
        for sets in shingle_sets(batch.column(1)):
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, len(sets)), pa.array([s.tobytes() for s in sets])], names=["rep", "shingles"])
            low += len(sets)


def _similar_enough(common: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (left + right - common)


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(bool(_similar_enough(common, len(a), len(b), percent)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    left, right = sets.toDF("src", "left_set"), sets.toDF("dst", "right_set")
    return pairs.join(left, "src").join(right, "dst").select("src", "dst", "left_set", "right_set").mapInArrow(confirm, "src long, dst long")


def _links_in_short_lists(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components in each list: those outside the largest one with all others.

    ``members`` has key, rep, label and largest, the label of most of the list, and at most ``LIST`` rows a key.
    """

    def compare(members: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.column("shingles")]
        reps, labels, largest = (members.column(c).to_numpy() for c in ("rep", "label", "largest"))
        sizes, asks = np.array([len(s) for s in sets]), np.flatnonzero(labels != largest)
        values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of one class alone cannot be common ones.
        place = np.cumsum(counts > 1) - 1
        row, held = np.repeat(np.arange(len(sets)), sizes), counts[column] > 1
        row, column = row[held], place[column[held]]
        common = np.zeros((len(asks), len(sets)), np.float32)
        for low in range(0, int((counts > 1).sum()), 4096):
            some, holds = (column >= low) & (column < low + 4096), np.zeros((len(sets), 4096), np.float32)
            holds[row[some], column[some] - low] = 1
            common += holds[asks] @ holds.T
        linked = _similar_enough(common, sizes[asks][:, None], sizes[None, :], percent) & (labels[asks][:, None] != labels[None, :])
        left, right = np.nonzero(linked)
        return pa.table({"src": reps[asks[left]], "dst": reps[right]})

    return members.join(sets, "rep").groupBy("key").applyInArrow(compare, "src long, dst long")


def _links_by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of ``members`` (rep, label), found through their rarest shingles.

    With all shingles in one order, rarest first, the first one that two sets have in common stands early in both: behind
    it, each set still needs all others that they must share. The smaller set must share the larger part of its own, so
    fewer of its shingles are posted for sets that are no smaller. Pages that share a template but are not similar enough
    differ in at least as many shingles as that, and are never compared.

    Edited copies of one text meet in the same few shingles. Each set has a digest, whose bits tell whether an odd number of
    its shingles fall on them. Two sets differ in at least as many shingles as their digests differ in bits, so most pairs
    that differ too much are left out before their full sets are read.
    """

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, own in enumerate(batch.column(2)):
                own = np.frombuffer(own.as_buffer(), np.int64)
                rep, label = (np.full(len(own), batch.column(k)[i].as_py()) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rep, label, np.full(len(own), len(own)), own)], names=["rep", "label", "size", "shingle"])

    rows = members.join(sets, "rep").select("rep", "label", "shingles").mapInArrow(single, "rep long, label long, size long, shingle long")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    bits = [f"bits_{k}" for k in range(DIGEST)]
    digest = [F.coalesce(F.expr(f"bit_xor(shiftleft(1L, int(shingle & 63))) FILTER (WHERE shiftrightunsigned(shingle, 6) % {DIGEST} = {k})"), F.lit(0)).alias(b) for k, b in enumerate(bits)]
    own = F.col("size") - F.size("held")  # shingles of this set alone come first in the order
    first = F.col("size") + 1 - F.ceil(percent * F.col("size") / 100) - own
    first_of_smaller = F.col("size") + 1 - F.ceil(2 * percent * F.col("size") / (100 + percent)) - own
    posts = stored(
        rows.join(shared, "shingle").groupBy("rep", "label", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("held"), *digest)
        .select("rep", "label", "size", own.alias("own"), *bits, first_of_smaller.alias("first"), F.posexplode(F.slice("held", F.lit(1), F.greatest(first, F.lit(0)).cast("int"))))
        .select("rep", "label", "size", "own", *bits, (F.col("pos") < F.col("first")).alias("as_smaller"), F.col("col.shingle").alias("key")),
        "rare-shingles",
    )
    posts = posts.join(_mixed_lists(posts), "key").select("key", "rep", "label", "size", "own", *bits, "as_smaller", (F.col("label") != F.col("largest")).alias("asks"))
    asking = posts.where("asks").select("key", *[F.col(c).alias(f"asking_{c}") for c in ("rep", "label", "size", "own", *bits, "as_smaller")])
    posted = (F.col("as_smaller") & (F.col("size") <= F.col("asking_size"))) | (F.col("asking_as_smaller") & (F.col("asking_size") <= F.col("size")))
    fits = 100 * F.least("size", "asking_size") >= percent * F.greatest("size", "asking_size")
    differ = F.col("own") + F.col("asking_own")
    for b in bits:
        differ += F.bit_count(F.col(b).bitwiseXOR(F.col(f"asking_{b}")))
    alike = (100 + percent) * differ <= (100 - percent) * (F.col("size") + F.col("asking_size"))
    pairs = posts.join(asking, "key").where((F.col("label") != F.col("asking_label")) & posted & fits & alike)
    return _confirm(pairs.select(F.greatest("rep", "asking_rep").alias("src"), F.least("rep", "asking_rep").alias("dst")).distinct(), sets, percent)


def _mixed_lists(members: DataFrame) -> DataFrame:
    """The lists (key) with members of several components: their length and the label that most have."""
    per_label = members.groupBy("key", "label").agg(F.count("*").alias("n"))
    lists = per_label.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("largest"), F.sum("n").alias("length"), F.count("*").alias("labels"))
    return lists.where("labels > 1").drop("labels")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Texts are linked if the sets of their five-word shingles (A to Z in lower case) have a Jaccard similarity of at
    least ``percent`` per cent. A text with one to four words has its whole sequence as one shingle; a
    null text or one without words has none and is linked with nothing. ``component_id`` is the smallest
    doc_id that can be reached over links, and ``kept`` marks the document that has it. Other columns are
    not read. Rows without a doc_id get the component of their text but are never kept.
    """
    matches = least_matches(percent / 100)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    sketches = stored(docs.mapInArrow(_sketch, _SKETCH), "sketches")
    same = ["print_1", "print_2", "n_shingles"]
    classes = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"))
    posts = classes.select("rep", "n_shingles", F.posexplode("signature")).select(
        "rep", "n_shingles", F.shiftleft(F.col("pos").cast("long"), 32).bitwiseOR(F.col("col").cast("long").bitwiseAND(F.lit(0xFFFFFFFF))).alias("key")
    )
    shared = posts.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    keys = F.sort_array(F.collect_list(F.struct("n", "key")))  # at most one per coordinate
    lists = stored(
        posts.join(shared, "key").groupBy("rep", "n_shingles").agg(keys.alias("keys"), F.sum("n").alias("agrees"))
        .where(F.size("keys") >= matches)
        .select("rep", "n_shingles", "agrees", F.transform("keys", lambda k: k["key"]).alias("keys"), F.explode(F.slice("keys", F.lit(1), F.size("keys") - (matches - 1))).alias("post"))
        .select("rep", "n_shingles", "agrees", "keys", "post.key"),
        "lists",
    )
    members = lists.select(F.col("rep").alias("doc_id")).distinct()
    sets = stored(docs.join(members, "doc_id", "left_semi").mapInArrow(_sets, "rep long, shingles binary"), "sets")

    central = Window.partitionBy("key").orderBy(F.desc("agrees"), "rep")
    pivots = lists.withColumn("place", F.row_number().over(central)).where(F.col("place") <= PIVOTS).select(
        "key", F.col("rep").alias("pivot"), F.col("n_shingles").alias("pivot_size"), F.col("keys").alias("pivot_keys")
    )
    fits = 100 * F.least("n_shingles", "pivot_size") >= percent * F.greatest("n_shingles", "pivot_size")
    pairs = (
        lists.join(pivots, "key").where((F.col("rep") != F.col("pivot")) & fits)
        .where(F.size(F.array_intersect("keys", "pivot_keys")) >= matches)
        .select(F.greatest("rep", "pivot").alias("src"), F.least("rep", "pivot").alias("dst")).distinct()
    )
    found = stored(connected_components(_confirm(pairs, sets, percent)).toDF("rep", "label"), "labels")
    labelled = lists.select("key", "rep").join(found, "rep", "left").select("key", "rep", F.coalesce("label", "rep").alias("label"))
    mixed = stored(labelled.join(_mixed_lists(labelled), "key"), "mixed-lists")
    late, long = _links_in_short_lists(mixed.where(F.col("length") <= LIST), sets, percent), mixed.where(F.col("length") > LIST)
    if not long.isEmpty():
        late = late.union(_links_by_rare_shingles(long.select("rep", "label").distinct(), sets, percent))
    label_of = found.toDF("node", "component")
    for end in ("src", "dst"):
        late = late.join(label_of, F.col(end) == F.col("node"), "left").withColumn(end, F.coalesce("component", end)).drop("node", "component")
    merged = connected_components(late).toDF("label", "component")
    components = classes.select(*same, "rep").join(found, "rep", "left").withColumn("label", F.coalesce("label", "rep")).join(merged, "label", "left").select(
        *same, F.coalesce("component", "label").alias("component_id")
    )
    return sketches.select("doc_id", *same).join(components, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "doc_id") == F.col("doc_id"), F.lit(False)).alias("kept"),
    )
