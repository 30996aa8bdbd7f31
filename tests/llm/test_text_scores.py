"""Learned scores on held-out labels, and counts of the quality rules by hand."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from ledgerline.llm.fertility import judge_texts
from ledgerline.llm.licences import licence_notices
from ledgerline.llm.quality_model import keep_good, quality
from ledgerline.llm.toxicity import toxicity

# Made-up rows: missing, blank, repeated and very long texts.
ODD = [(1, None, "en", 0), (2, "", None, 0), (3, " \n ", "en", 0), (4, "one line\none line\n\n\none line", "en", 0), (5, "a b c d e " * 4000, "en", 0), (5, "é" * 9, "xx", 0)]
ODD_SCHEMA = "doc_id long, text string, lang string, kept int"


def chance_of_order(scores):
    """How often a row with label 1 scores above one with label 0."""
    good, bad = [s for s, label in scores if label], [s for s, label in scores if not label]
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize(("score", "label", "least"), [(quality, "quality", 0.85), (toxicity, "toxic", 0.85)])
def test_held_out_labels(spark, medium_dir, score, label, least):
    docs, labels = spark.read.parquet(f"{medium_dir}/documents.parquet"), spark.read.parquet(f"{medium_dir}/labels.parquet")
    found = score(docs, labels)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"] and found.count() == docs.count()
    rows = found.where("held_out").join(labels.where(f"{label} IS NOT NULL").dropDuplicates(["doc_id"]), "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert chance_of_order([(r.score, r[label]) for r in rows]) >= least


@pytest.mark.parametrize(("score", "label"), [(quality, "quality"), (toxicity, "toxic")])
def test_scores_of_odd_rows(spark, score, label):
    docs = spark.createDataFrame(ODD, ODD_SCHEMA)
    for known in ([], [(1, 1), (2, None), (3, 0), (3, 1), (5, 1), (None, 0)]):
        found = score(docs, spark.createDataFrame(known, f"doc_id long, {label} int")).collect()
        assert len(found) == len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert score(docs.limit(0), spark.createDataFrame([], f"doc_id long, {label} int")).count() == 0
    assert keep_good(docs, spark.createDataFrame([], "doc_id long, quality int")).columns == docs.columns


def counts_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_rule_counts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang").union(spark.createDataFrame(ODD, ODD_SCHEMA).drop("kept"))
    found = judge_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    counts = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert counts == Counter((r.doc_id, *counts_by_hand(r.text)) for r in docs.collect())
    assert not any(r.kept and r.base_failed for r in found)


def test_garbled_texts_are_rejected_and_clean_ones_kept(spark, medium_dir):
    docs, labels = spark.read.parquet(f"{medium_dir}/documents.parquet"), spark.read.parquet(f"{medium_dir}/labels.parquet")
    found = judge_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).where("NOT base_failed")
    kept = {label: [r.kept for r in found.join(labels.where(f"quality = {label}").select("doc_id").distinct(), "doc_id").collect()] for label in (0, 1)}
    assert sum(kept[0]) < 0.5 * len(kept[0]) and sum(kept[1]) > 0.97 * len(kept[1])


def test_a_garbled_text_alone_in_its_group_is_rejected(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang")
    rng = random.Random(4)
    # Made-up texts of random signs, one in a language without other texts and one longer than all others.
    garbled = [" ".join("".join(rng.choices("xqzj7$%&#~^", k=8)) for _ in range(n)) for n in (300, 30_000)]
    found = judge_texts(docs.union(spark.createDataFrame([(-1, garbled[0], "xx"), (-2, garbled[1], "en")], docs.schema)), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert [(r.base_failed, r.kept) for r in found.where("doc_id < 0").collect()] == [(False, False)] * 2


def test_licence_notices(spark):
    texts = {
        1: "Some prose about rivers.\nReleased under the MIT License.\nMore prose.", 2: "He renewed his driving licence. It was cheap.", 3: None, 4: "",
        5: "Licensed under the Apache License, Version 2.0.\nLicensed under the Apache License, Version 2.0.",
    }
    found = {r.doc_id: r for r in licence_notices(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {k: r.families for k, r in found.items()} == {1: ["MIT"], 2: [], 3: [], 4: [], 5: ["Apache"]}
    notice = found[1].notices[0]
    assert texts[1][notice.start : notice.end].startswith("Released under the MIT License")


def test_licence_notices_inside_longer_lines(spark):
    # Made-up sentences around usual wordings, and some that only sound alike.
    texts = [
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software "
         "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
         "persons to whom the Software is furnished to do so, subject to the following conditions:", ["MIT"]),
        ("This small tool for keeping track of books was written by two students and is released under the MIT License.", ["MIT"]),
        ("Text is available under the Creative Commons Attribution-ShareAlike License; additional terms may apply.", ["CC-BY"]),
        ("Copyright 2019 Northern Press Ltd, all rights reserved.", ["Proprietary"]),
        ("The parser is released under the MIT License, while the much older printer module is licensed under the Apache License, Version 2.0.", ["Apache", "MIT"]),
        ("The lecture notes of our department are available under CC BY-NC-SA 4.0 and can be printed at home.", ["CC-BY-NC"]),
        ("The programme was released under the new minister in spring and the terms of the deal were kept.", []),
        ("Permission is hereby refused to any person who arrives late, with or without a copy of this letter.", []),
    ]
    found = licence_notices(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.families for r in found} == {i: families for i, (_, families) in enumerate(texts)}
    notice = next(r for r in found if r.doc_id == 1).notices[0]
    assert texts[1][0][notice.start : notice.end] == "released under the MIT License"


def test_licence_families_and_wordings(spark):
    """Notices made up for this test, most in wordings that the classifier has not learned."""
    texts = [
        ("Licensed under the ISC License.", ["ISC"]), ("Licensed under the EUPL", ["EUPL"]), ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("Distributed under the Boost Software License, Version 1.0.", ["Boost"]), ("SPDX-License-Identifier: AGPL-3.0-only", ["AGPL"]),
        ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.', ["MIT"]),
        ("This is not released under the MIT License.", []), ("The tool isn't licensed under the GNU General Public License any more.", []),
        ("You can use this library under the terms of the GNU Lesser General Public License.", ["LGPL"]), ("The European Union published a report on public health.", []),
        ("All files here are covered by the Mozilla Public License 2.0 unless noted.", ["MPL"]), ("He gave the software to the authors of the report without a fee.", []),
    ]
    found = licence_notices(spark.createDataFrame([(i, text, "clash") for i, (text, _) in enumerate(texts)], "doc_id long, text string, families string")).collect()
    assert {texts[r.doc_id][0]: r.families for r in found} == dict(texts)


def test_licence_notices_of_empty_and_very_long_texts(spark):
    schema = "doc_id long, text string"
    assert licence_notices(spark.createDataFrame([], schema)).count() == 0
    text = "plain words without any end " * 60_000 + "\nReleased under the MIT License."
    found = licence_notices(spark.createDataFrame([(1, text)], schema)).first()
    assert found.families == ["MIT"] and text[found.notices[0].start : found.notices[0].end] == "Released under the MIT License"
