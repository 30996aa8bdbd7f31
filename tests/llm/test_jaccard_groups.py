"""Groups of nearly equal shingle sets against all pairs compared by hand."""

from __future__ import annotations

import random

import pytest
from test_near_duplicates import groups_by_hand, made_up_texts

from ledgerline.llm import jaccard_groups as module
from ledgerline.llm.jaccard_groups import jaccard_groups


def components(rows):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def by_hand(texts, percent):
    return {k: v[:2] for k, v in groups_by_hand(texts, percent, size=3).items()}


@pytest.mark.parametrize("percent", [80, 90])
def test_groups(spark, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, component_id string")
    found = jaccard_groups(docs, percent).collect()
    assert len(found) == len(texts)
    assert components(found) == by_hand(texts, percent)


def test_short_texts(spark):
    """Sets of one to twelve shingles, where hardly any n-gram may be missing."""
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices("abcd", k=rng.randrange(1, 15))) for i in range(300)}
    texts |= {1000 + i: " ".join(f"{c}" for c in range(i, i + rng.randrange(10, 16))) for i in range(0, 100)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert components(jaccard_groups(docs, 70).collect()) == by_hand(texts, 70)


def test_large_families_in_small_groups(spark, monkeypatch):
    """Chains and families of copies that are split over many groups, whose sets ask in several blocks."""
    monkeypatch.setattr(module, "GROUP_SETS", 4)
    monkeypatch.setattr(module, "ASKS", 3)
    rng, texts = random.Random(5), {}
    for _ in range(3):
        words = [f"w{rng.randrange(10_000)}" for _ in range(120)]
        for _ in range(60):
            texts[len(texts)] = " ".join(words)
            changed = list(words)
            changed[rng.randrange(120)] = f"w{rng.randrange(10_000)}"
            words = changed if rng.random() < 0.7 else words
    # Pages of one template: they share most words, but no two are similar enough.
    template = [f"t{i}" for i in range(100)]
    for i in range(60):
        texts[1000 + i] = " ".join(template + [f"own{i}-{k}" for k in range(8)])
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert components(jaccard_groups(docs).collect()) == by_hand(texts, 90)


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert jaccard_groups(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b"), (None, None), (4, "a b"), (4, "a b"), (4, "c d"), (2, "c d")]
    found = jaccard_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 0, 0), (0, 1, 4), (2, 1, 2), (4, 1, 2), (4, 1, 4), (4, 1, 4)]
