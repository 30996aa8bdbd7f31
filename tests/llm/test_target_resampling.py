"""Drawn documents and their ranks against the definitions worked out by hand."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from ledgerline.llm import target_resampling as module
from ledgerline.llm.target_resampling import radix_ranks, resample


def buckets(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:], strict=False)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def drawn_by_hand(docs, target):
    s, t = (Counter(b for text in texts for b in buckets(text)[1]) for texts in (docs.values(), target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    found, candidates = {}, []
    for doc_id, text in docs.items():
        n_words, own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        found[doc_id] = [len(own), weight, score, None]
        if n_words >= 20:
            candidates.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(candidates)[: len(candidates) // 4], 1):
        found[doc_id][3] = rank
    return found


def made_up_texts(n):
    rng = random.Random(6)
    words = ["Ägäis", "x", "Y2", "the", "of", "it's", "a_b", "ÉTÉ", *[f"w{i}" for i in range(60)]]
    return {rng.randrange(10**9): " ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(n)}


def test_drawn_documents(spark):
    docs = made_up_texts(400) | {5: None, 6: "", -7: "long " * 100_000, -(2**40): "word " * 20, 2**50: "word " * 19}
    target = list(made_up_texts(30).values()) + [None]
    found = resample(
        spark.createDataFrame([(k, t, 0) for k, t in docs.items()], "doc_id long, text string, score long").repartition(6),
        spark.createDataFrame([(t, 0) for t in target], "text string, doc_id long"),
    ).collect()
    assert len(found) == len(docs)
    assert {r.doc_id: list(r[1:]) for r in found} == drawn_by_hand(docs, target)


@pytest.mark.parametrize("chunk_rows", [7, 1_000_000])
def test_radix_ranks(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(module, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(2)
    rows = [(rng.choice([-(2**33), -1, 0, 5, 2**20]), rng.randrange(-(10**5), 10**5), i) for i in range(500)]
    found = radix_ranks(spark.createDataFrame(rows, "a long, b long, c long").repartition(7), ["a", "b"]).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 501))
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r["rank"])] == sorted((a, b) for a, b, _ in rows)


def test_equal_keys_empty_tables_and_rows_without_id(spark):
    equal = radix_ranks(spark.createDataFrame([(1, 1)] * 9, "a long, b long").repartition(4), ["a", "b"])
    assert sorted(r["rank"] for r in equal.collect()) == list(range(1, 10))
    schema = "doc_id long, text string"
    empty = spark.createDataFrame([], schema)
    assert resample(empty, empty).count() == 0
    text = "one two three four five " * 4
    found = resample(spark.createDataFrame([(None, text), (3, text), (3, text), (4, text), (5, text)], schema), empty).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found if r["rank"] or not r.doc_id)[0] == (0, 0)
    assert sum(r["rank"] is not None for r in found) == 1
