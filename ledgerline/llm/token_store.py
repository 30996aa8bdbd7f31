"""Token ids stored as directly addressable codes.

Ids are cut into chunks of eight bits. Level 0 holds the lowest chunk of every id and a bitmap that
tells which ids go on; level 1 holds the next chunk of those only, and so on. A rank directory
counts the set bits before every 64th position, so any token is found by one step per level,
without decoding what stands before it.

The store is a Parquet folder. A row is a segment of at most ``SEGMENT_TOKENS`` ids: its shard and
place, the documents that lie in it, and its levels. Shards follow each other in ascending order of
document id; a second small table says how many tokens precede each shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.pieces import piece_encoder

SEGMENT_TOKENS = 1_000_000

_LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()), ("first_doc", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())), ("levels", pa.list_(_LEVEL)),
])
_SEGMENT_DDL = (
    "shard int, first_token long, n_tokens long, first_doc long, doc_ids array<long>, doc_starts array<int>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of a run of ids."""
    levels = []
    ids = ids.astype("<u4")
    while len(ids):
        more = ids > 255
        bits = np.packbits(more, bitorder="little")
        words = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
        ranks = np.cumsum(np.bitwise_count(words), dtype="<u4") - np.bitwise_count(words)
        levels.append({"chunks": (ids & 255).astype(np.uint8).tobytes(), "more": words.tobytes(), "ranks": ranks.astype("<u4").tobytes()})
        ids = ids[more] >> 8
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment in order, level by level."""
    ids, goes_on = np.zeros(0, "<u4"), None
    for k, level in enumerate(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        if goes_on is None:
            ids, goes_on = chunks, np.arange(len(chunks))
        else:
            ids[goes_on] |= chunks << np.uint32(8 * k)
        goes_on = goes_on[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").view(bool)]
    return ids


def ids_at(levels: list[dict[str, bytes]], at: np.ndarray) -> np.ndarray:
    """The ids at any positions of a segment, each found by itself."""
    ids, wanted, at = np.zeros(len(at), "<u4"), np.arange(len(at)), np.asarray(at, np.int64)
    for k, level in enumerate(levels):
        ids[wanted] |= np.frombuffer(level["chunks"], np.uint8)[at].astype("<u4") << np.uint32(8 * k)
        word, bit = np.frombuffer(level["more"], "<u8")[at >> 6], (at & 63).astype(np.uint64)
        goes_on = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        at = (np.frombuffer(level["ranks"], "<u4")[at >> 6] + below)[goes_on].astype(np.int64)
        wanted = wanted[goes_on]
        if not len(wanted):
            break
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and store the ids under ``path``.

    ``end_id`` closes each document. A null text counts as an empty one and has only that id.
    Rows with the same doc_id are ordered by text and each stored; a null doc_id comes first. A
    document may span segments, so its length is not bounded by memory for one row. ``path`` must be
    new and on storage that all executors share.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = piece_encoder(tokenizer_path), TaskContext.get().partitionId()
        runs: list[bytes] = []
        doc_ids: list[int] = []
        doc_starts: list[int] = []
        held, first_token, first_doc = 0, 0, 0

        def segment(ids: np.ndarray) -> pa.RecordBatch:
            row = {
                "shard": shard, "first_token": first_token, "n_tokens": len(ids), "first_doc": first_doc,
                "doc_ids": doc_ids, "doc_starts": doc_starts, "levels": pack(ids),
            }
            return pa.RecordBatch.from_pylist([row], schema=_SEGMENT)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                doc_ids.append(doc_id)
                doc_starts.append(held)
                runs.append(encoder(text.as_py() or "") + end)
                held += len(runs[-1]) // 4
                while held >= SEGMENT_TOKENS:
                    ids = np.frombuffer(b"".join(runs), "<u4")
                    yield segment(ids[:SEGMENT_TOKENS])
                    first_token, held = first_token + SEGMENT_TOKENS, held - SEGMENT_TOKENS
                    first_doc += len(doc_ids) - bool(held)  # the last document goes on in the next segment
                    runs, doc_ids, doc_starts = ([ids[SEGMENT_TOKENS:].tobytes()], doc_ids[-1:], [0]) if held else ([], [], [])
        if held:
            yield segment(np.frombuffer(b"".join(runs), "<u4"))

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, _SEGMENT_DDL).write.parquet(f"{path}/segments")
    stored = docs.sparkSession.read.schema(_SEGMENT_DDL).parquet(f"{path}/segments")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    sizes.select("shard", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("tokens_before")).write.parquet(f"{path}/shards")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it. The checksum covers the ids as little-endian
    unsigned 32-bit integers; those of a document's parts in several segments are joined.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(one["levels"])
                starts = np.array(one["doc_starts"], np.int64)
                ends = np.append(starts[1:], one["n_tokens"])
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(len(starts), one["shard"], np.int32),
                    "doc": one["first_doc"] + np.arange(len(starts)),
                    "doc_id": pa.array(one["doc_ids"], pa.int64()),
                    "at": one["first_token"] + starts,
                    "n": ends - starts,
                    "crc": np.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)], np.int64),
                })

    @F.pandas_udf("long")
    def joined(parts_of_doc):
        def join(parts: list[dict] | None) -> int:
            total = 0
            for part in parts if parts is not None else []:
                blank = bytes(4 * part["n"])
                # CRC-32 is affine: this moves the sum so far past the next part, then adds that part.
                total = zlib.crc32(blank, total) ^ zlib.crc32(blank) ^ part["crc"]
            return total

        return parts_of_doc.map(join)

    found = spark.read.schema(_SEGMENT_DDL).parquet(f"{path}/segments").mapInArrow(parts, "shard int, doc long, doc_id long, at long, n long, crc long")
    spans = found.groupBy("shard", "doc").agg(
        F.first("doc_id").alias("doc_id"), F.min("at").alias("at"), F.sum("n").alias("n_tokens"),
        F.max("crc").alias("crc"), F.sort_array(F.collect_list(F.struct("at", "n", "crc"))).alias("parts"),
    )
    crc = F.when(F.size("parts") == 1, F.col("crc")).otherwise(joined(F.when(F.size("parts") > 1, F.col("parts"))))
    shards = spark.read.schema("shard int, tokens_before long").parquet(f"{path}/shards")
    return spans.join(shards, "shard").select(
        "doc_id", (F.col("tokens_before") + F.col("at")).alias("start"), "n_tokens", crc.alias("ids_crc32"),
    )


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The ids at any places of the whole store, found without decoding their neighbours.

    ``positions`` has one column, ``position``, counted from 0 over all documents; repeated ones are
    answered once, and those outside the store are left out. Returns position and token_id.
    """

    def look_up(key: tuple, wanted: pa.Table, segment: pa.Table) -> pa.Table:
        if not segment.num_rows or not wanted.num_rows:
            return pa.table({"position": pa.array([], pa.int64()), "token_id": pa.array([], pa.int64())})
        at = wanted.column("position").to_numpy()
        ids = ids_at(segment.column("levels")[0].as_py(), at - segment.column("from")[0].as_py())
        return pa.table({"position": at, "token_id": ids.astype(np.int64)})

    shards = spark.read.schema("shard int, tokens_before long").parquet(f"{path}/shards")
    stored = spark.read.schema(_SEGMENT_DDL).parquet(f"{path}/segments").join(shards, "shard")
    start = F.col("tokens_before") + F.col("first_token")
    # A segment lies in at most two runs of SEGMENT_TOKENS places, which makes this an equi-join.
    run = F.explode(F.sequence(F.floor(F.col("from") / SEGMENT_TOKENS), F.floor((F.col("to") - 1) / SEGMENT_TOKENS)))
    places = stored.select(start.alias("from"), (start + F.col("n_tokens")).alias("to")).withColumn("run", run)
    asked = positions.select("position").distinct().withColumn("run", F.floor(F.col("position") / SEGMENT_TOKENS))
    located = asked.join(places, "run").where((F.col("position") >= F.col("from")) & (F.col("position") < F.col("to"))).select("from", "position")
    segments = stored.select(start.alias("from"), "levels").join(located.select("from").distinct(), "from", "left_semi")
    return located.groupBy("from").cogroup(segments.groupBy("from")).applyInArrow(look_up, "position long, token_id long")
