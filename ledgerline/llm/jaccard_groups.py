"""Documents whose sets of word n-grams are nearly equal, found through groups of similar sets.

1. Texts with the same set are one class. Each class posts its rarest n-grams: as many as may be missing from a partner,
   and one more. Two sets similar enough then share a posted n-gram, however the rest is spread. A class whose posted
   n-grams are all its own has no partner and is done. This is first done with a part of all n-grams (by their hash), which
   is cheap and leaves few classes; sets with too few of those post from all of their n-grams as well. Then it is done with
   all n-grams of the classes left.
2. The remaining classes are partitioned into groups of bounded size with a common n-gram. Inside a group, all sets are
   compared. The union of its n-grams is stored beside it.
3. A set that shares a posted n-gram with a group is first held against the union: what the union lacks, no member has.
   Only groups that pass are opened, and their members compared one by one.

Only links between sets that are not yet known to be connected are looked for. First one member of each connected part of
a group asks the most central group for each of its n-grams, which joins large families of copies; then all that are
still apart from most others ask every group left. So no link is lost, and a large family costs a few questions per set.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import find_words, mix, shingles, text_slices
from ledgerline.plans.components import connected_components
from ledgerline.plans.stored import stored

WORDS = 3
GROUP_SETS = 256
GROUP_SHINGLES = 200_000
ASKS = 1_024  # sets that one task holds against a group
POSTED = 2.5  # part of all n-grams posted at first, as a multiple of the part that may be missing from a partner
_ONE = np.uint64(1)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text."""
    for low, high, data, bounds in text_slices(column):
        words = find_words(data, bounds)
        runs, ends = shingles(words, words.hashes(lower=True), WORDS)
        for i in range(high - low):
            yield np.unique(runs[ends[i] : ends[i + 1]])


def _set_id(values: np.ndarray) -> int:
    return int(mix(mix(values + _ONE).sum(keepdims=True) + np.uint64(len(values))).view(np.int64)[0])


def _least_common(size, percent: int):
    """How many shingles a set of this size shares at least with any set similar enough."""
    return -(-percent * size // 100)


def _profiles(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    posted_below = np.uint64(min(2**64 - 1, int(POSTED * (100 - percent) / 100 * 2**64)))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, posted, keys = [], [], [], []
            for values in _shingle_sets(batch.column(1)):
                some = values[: np.searchsorted(values, posted_below)]
                # The last bit tells n-grams of that part from those of sets that post from all.
                parts = [some & ~_ONE]
                if len(some) <= len(values) - _least_common(len(values), percent):
                    parts.append(values | _ONE)
                ids.append(_set_id(values))
                sizes.append(len(values))
                posted.append(len(some))
                keys.append(np.concatenate(parts).view(np.int64))
            ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(keys) if keys else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(posted, pa.int64()), lists],
                names=["doc_id", "id", "n", "n_posted", "keys"],
            )

    return profile


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values in _shingle_sets(batch.column(0)):
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(values)]), pa.array([values.view(np.int64)], pa.list_(pa.int64()))], names=["id", "shingles"])


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [x.values.to_numpy().view(np.uint64) for x in column]


class _Members:
    """Sets that others are compared with."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.sizes, self.percent = np.array([len(s) for s in sets]), percent
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(sets)), self.sizes)[order]

    def similar_to(self, asked: np.ndarray) -> np.ndarray:
        """The numbers of the sets that are similar enough to ``asked``."""
        low, high = np.searchsorted(self.values, asked, "left"), np.searchsorted(self.values, asked, "right")
        counts = high - low
        at = np.repeat(low - counts.cumsum() + counts, counts) + np.arange(counts.sum())
        common = np.bincount(self.owners[at], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= self.percent * (self.sizes + len(asked) - common))


def _summary(percent: int) -> Callable[[pa.Table], pa.Table]:
    def summarise(group: pa.Table) -> pa.Table:
        """The union of a group's sets, and for each member the smallest id that it reaches inside the group."""
        ids, sets = group.column("id").to_numpy(), _arrays(group.column("shingles"))
        members, labels, open_ = _Members(sets, percent), ids.copy(), np.ones(len(ids), bool)
        for start in np.argsort(ids):
            front = [start] if open_[start] else []
            open_[start] = False
            while front:
                near = members.similar_to(sets[front.pop()])
                near = near[open_[near]]
                open_[near], labels[near] = False, ids[start]
                front.extend(near)
        return pa.table({
            "group": group.column("group")[:1], "n_least": members.sizes.min(keepdims=True),
            "union": pa.array([np.unique(members.values).view(np.int64)]),
            "ids": pa.array([ids]), "labels": pa.array([labels]),
        })

    return summarise


def _links(asks: DataFrame, members: DataFrame, unions: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between the sets of ``asks`` (id, group) and members of those groups."""

    def bound(asks: pa.Table, unions: pa.Table) -> pa.Table:
        union, least = _arrays(unions.column("union"))[0], unions.column("n_least")[0].as_py()
        fits = []
        for asked in _arrays(asks.column("shingles")):
            at = np.searchsorted(union, asked)
            held = int((union[np.minimum(at, len(union) - 1)] == asked).sum())
            fits.append(held >= _least_common(max(len(asked), least), percent))
        return asks.filter(pa.array(fits, pa.bool_()))

    def look(asks: pa.Table, members: pa.Table) -> pa.Table:
        inside, ids = _Members(_arrays(members.column("shingles")), percent), members.column("id").to_numpy()
        near = [inside.similar_to(asked) for asked in _arrays(asks.column("shingles"))]
        found = ids[np.concatenate(near)] if near else np.empty(0, np.int64)
        return pa.table({"src": np.repeat(asks.column("id").to_numpy(), [len(n) for n in near]), "dst": found})

    # At most about ``ASKS`` sets ask a group in one task.
    asks = stored(asks, "asks")
    blocks = asks.groupBy("group").agg(F.ceil(F.count("*") / ASKS).cast("int").alias("blocks"))
    dealt = asks.join(blocks, "group").join(members.select("id", "shingles"), "id").select(
        "group", F.pmod("id", "blocks").cast("int").alias("block"), "id", "shingles"
    )

    def spread(held: DataFrame) -> DataFrame:
        return held.join(blocks, "group").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).groupBy("group", "block")

    qualified = stored(dealt.groupBy("group", "block").cogroup(spread(unions)).applyInArrow(bound, dealt.schema), "qualified")
    opened = members.join(qualified.select("group").distinct(), "group", "left_semi")
    return qualified.groupBy("group", "block").cogroup(spread(opened)).applyInArrow(look, "src long, dst long")


def _merge(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (id, label) after joining the parts that ``links`` connect."""
    for end in ("src", "dst"):
        links = links.join(labels.toDF(end, f"{end}_label"), end)
    merged = connected_components(links.select(F.col("src_label").alias("src"), F.col("dst_label").alias("dst")))
    return stored(labels.join(merged.toDF("label", "component"), "label", "left").select("id", F.coalesce("component", "label").alias("label")), "labels")


def _rare_posts(posts: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """The rarest n-grams (id, n, key, tight) of each set, without those that no other set has.

    ``posts`` has id and key, ``sizes`` has id, n and n_posted, the number of its keys with a last bit of 0; those with
    1 are a choice of their own, from all n-grams. Of two similar sets, the smaller one finds the other by its ``tight``
    posts already: it may lack less than the larger one.
    """
    # Copies of a set post the same keys; the least and greatest id tell whether another set has the key.
    shared = posts.groupBy("key").agg(F.count("*").alias("found"), F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key", "found")
    rarest = F.sort_array(F.collect_set(F.struct("found", "key")))  # at most the n-grams of one text
    from_all = F.col("key").bitwiseAND(F.lit(1)) == 1
    own = F.when(F.col("from_all"), F.col("n")).otherwise(F.col("n_posted")) - F.size("shared")
    return (
        posts.join(shared, "key").groupBy("id", from_all.alias("from_all")).agg(rarest.alias("shared")).join(sizes, "id")
        .withColumn("room", (F.expr(f"n - ({percent} * n + 99) DIV 100") + 1 - own).cast("int"))
        .withColumn("tight", F.expr(f"n - (2 * {percent} * n + {99 + percent}) DIV {100 + percent}") + 1 - own).where("room > 0")
        .select("id", "n", "tight", F.posexplode(F.slice("shared", F.lit(1), F.col("room"))).alias("place", "post"))
        .select("id", "n", "post.key", (F.col("place") < F.col("tight")).alias("tight"))
    )


def jaccard_groups(docs: DataFrame, percent: int = 90) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Texts are linked if their sets of three-word shingles (A to Z in lower case) have a Jaccard similarity of at least
    ``percent`` per cent; ``component_id`` is the smallest doc_id that can be reached over links, itself included. A text
    with one or two words has its whole sequence as one shingle; a null text or one without words has none and is linked
    with nothing. Rows without a doc_id get the component of their text, but give none their id; rows that repeat a
    doc_id are judged by their own texts. An empty table gives no rows. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(docs.mapInArrow(_profiles(percent), "doc_id long, id long, n long, n_posted long, keys array<long>"), "profiles")
    filled = profiles.where("n > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("id").agg(F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("n_posted").alias("n_posted"))

    likely = _rare_posts(filled.select("id", F.explode("keys").alias("key")), classes, percent).select("id").distinct()
    # Stored, so that Spark knows its size: only many of them are worth a shuffle of the texts.
    reps = stored(classes.join(likely, "id", "left_semi").select(F.col("rep").alias("doc_id")).distinct(), "likely")
    texts = docs.join(reps, "doc_id", "left_semi").select("text")
    sets = stored(texts.mapInArrow(_sets, "id long, shingles array<long>").groupBy("id").agg(F.first("shingles").alias("shingles")), "sets")
    every = sets.select("id", F.explode("shingles").alias("key")).withColumn("key", F.col("key").bitwiseAND(F.lit(-2)))
    lists = stored(_rare_posts(every, sets.select("id", F.size("shingles").cast("long").alias("n")).withColumn("n_posted", F.col("n")), percent), "lists")

    homes = lists.groupBy("id", "n").agg(F.min("key").alias("home"))
    crowds = homes.groupBy("home").agg(F.ceil(F.greatest(F.sum("n") / GROUP_SHINGLES, F.count("*") / GROUP_SETS)).alias("parts"))
    places = homes.join(crowds, "home").select("id", "n", F.xxhash64("home", F.pmod("id", "parts")).alias("group"))
    members = stored(places.join(sets, "id").select("group", "id", "n", "shingles"), "members")
    groups = stored(members.groupBy("group").applyInArrow(_summary(percent), "group long, n_least long, union array<long>, ids array<long>, labels array<long>"), "groups")
    unions = groups.select("group", "n_least", "union")
    labels = groups.select(F.explode(F.arrays_zip("ids", "labels")).alias("member")).select(F.col("member.ids").alias("id"), F.col("member.labels").alias("label"))

    placed = lists.join(members.select("id", "group"), "id")
    crowded = placed.groupBy("key", "group").agg(F.count("*").alias("found"))
    central = crowded.groupBy("key").agg(F.max_by("group", F.struct("found", "group")).alias("central"))
    speakers = placed.join(labels.where("id = label"), "id", "left_semi")
    pairs = speakers.join(central, "key").where("central != group").select("id", F.col("central").alias("group")).distinct()
    labels = _merge(labels, _links(pairs, members, unions, percent))

    placed = placed.join(labels, "id")
    largest = placed.groupBy("key", "label").agg(F.count("*").alias("found")).groupBy("key").agg(
        F.max_by("label", F.struct("found", "label")).alias("largest"), F.count("*").alias("labels")
    )
    hosts = placed.groupBy("key", "group").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.min("n").alias("n_least"), F.max("n").alias("n_most"), F.max("tight").alias("host_tight")
    ).withColumnRenamed("group", "host")
    apart = placed.join(largest.where("labels > 1"), "key").where("label != largest").select("key", "id", "n", "group", "label", "tight")
    pairs = (
        apart.join(hosts, "key").where("host != group AND NOT (low = label AND high = label)")
        .where(f"(tight OR host_tight) AND 100 * n >= {percent} * n_least AND 100 * n_most >= {percent} * n")
        .select("id", F.col("host").alias("group")).distinct()
    )
    labels = _merge(labels, _links(pairs, members, unions, percent))

    named = classes.select("id", "rep").join(labels, "id", "left").select("id", "rep", F.coalesce("label", "id").alias("label"))
    components = named.join(named.groupBy("label").agg(F.min("rep").alias("component_id")), "label").select("id", "component_id")
    return profiles.select("doc_id", "id", F.col("n").alias("n_shingles")).join(components, "id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
