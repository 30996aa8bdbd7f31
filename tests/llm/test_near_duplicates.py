"""Groups of near copies against all pairs compared by hand."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm import near_duplicates as module
from ledgerline.llm.near_duplicates import near_duplicates


def shingle_set(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_hand(texts, percent, size=5):
    sets, parent = {k: shingle_set(t, size) for k, t in texts.items()}, {k: k for k in texts}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    keys = sorted(texts)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {k: (len(sets[k]), root(k), root(k) == k) for k in keys}


def made_up_texts():
    """Random words with copies, small edits, chains of edits and a passage that all share."""
    rng, texts = random.Random(4), {}
    vocabulary = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=30))
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randrange(30, 200))
        for _ in range(rng.randrange(1, 7)):
            texts[len(texts) * 7 + 3] = " ".join(words) + " " + shared
            words = list(words)
            for _ in range(rng.randrange(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
    odd = [None, "", " \n\t", "one", "ONE", "one two three four", "One  two\nthree four", "one two three four five", "é É", "é é"]
    return texts | {-1 - i: t for i, t in enumerate(odd)}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups(spark, percent):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, component_id string")
    found = near_duplicates(docs, percent).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_by_hand(texts, percent)


def templated_pages(pages, rng):
    """Made-up pages that share a template; a few of them in versions that differ by more and more words."""
    template, texts = [f"t{i}" for i in range(150)], {}
    for page in range(pages):
        words = template + [f"p{page}x{i}" for i in range(rng.randrange(22, 40))]
        for version in range(1 if page % 7 else 4):
            texts[len(texts)] = " ".join(words)
            words = words[: -2 - version] + [f"v{version}", f"p{page}"]
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_long_lists_of_pages_from_one_template(spark, monkeypatch, percent):
    monkeypatch.setattr(module, "LIST", 4)
    texts = templated_pages(90, random.Random(5)) | {k + 1000: t for k, t in made_up_texts().items()}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_by_hand(texts, percent)


def test_rare_shingles_are_left_alone_without_long_lists(spark, monkeypatch):
    monkeypatch.setattr(module, "_links_by_rare_shingles", lambda *_: pytest.fail("there is no long list"))
    texts = {k: t for k, t in made_up_texts().items() if k < 200}
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups_by_hand(texts, 80)


def test_empty_table_and_rows_without_id(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    found = near_duplicates(spark.createDataFrame([(None, "a b"), (None, None), (4, "a b"), (4, "a b")], schema)).collect()
    assert sorted((r.doc_id is None, r.component_id or 0, r.kept) for r in found) == [(False, 4, True), (False, 4, True), (True, 0, False), (True, 4, False)]
