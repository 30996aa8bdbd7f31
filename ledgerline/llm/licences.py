"""Licence notices in documents, found by a trained paragraph classifier and confirmed against templates.

A paragraph is a line, cut further at sentence ends. Its words and word pairs feed a sparse logistic
regression over the licence families and the class "no licence". It learns from pieces of the families' own
notices, varied at random, and from paragraphs of the corpus. Its probabilities are calibrated on sentences and
paragraphs it has not learned from. Only a confident paragraph that also shares most of its word pairs with the
templates of the family counts. In a paragraph that says other things too, the same is asked of each stretch
that reads like a template; it must name the licence or hold most of a notice. A paragraph that says that a work is not
released under a licence is no notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, find_words, mix, text_slices

# Names of public licences, per family.
LICENCES = {
    "MIT": ["MIT License", "MIT license (MIT)"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0"],
    "BSD": ["BSD License", "3-Clause BSD License", "BSD-3-Clause", "BSD-2-Clause"],
    "ISC": ["ISC License", "ISC"],
    "Boost": ["Boost Software License, Version 1.0", "Boost Software License", "BSL-1.0"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "GPL": ["GNU General Public License, version 3", "GNU General Public License", "GNU GPL v2", "GPL-3.0-or-later", "GPL-2.0-only"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL v2.1", "LGPL-3.0-or-later", "LGPL-2.1-only"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "MPL": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "EPL": ["Eclipse Public License 2.0", "Eclipse Public License, v. 2.0", "EPL-2.0"],
    "EUPL": ["European Union Public Licence", "EUPL", "EUPL-1.2"],
    "CC-BY": ["CC BY 4.0", "CC BY-SA 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0": ["CC0 1.0 Universal", "CC0-1.0"],
}

# Sentences around a name. Those of the second list are not learned; they show how sure the classifier may be.
FRAMES = ["Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This project is licensed under the terms of the {}.", "This work is licensed under a {}.", "Text is available under {}.", "SPDX-License-Identifier: {}"]
UNSEEN_FRAMES = ["Distributed under the {}.", "You may use the code under the terms of the {}.", "Published by its authors under {}.", "License: {}"]

# Usual wording of the licences themselves and of notices without a name.
TEXTS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software.",
    ],
    "Apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Boost": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "EUPL": ["Licensed under the EUPL, Version 1.2 or as soon they will be approved by the European Commission, subsequent versions of the EUPL."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "This work is dedicated to the public domain."],
    "Proprietary": ["Copyright, all rights reserved.", "All rights reserved. No part of this publication may be reproduced without the prior written permission of the publisher."],
}


def _framed(frames: list[str]) -> dict[str, list[str]]:
    return {family: [frame.format(name) for name in LICENCES.get(family, ()) for frame in frames] for family in [*LICENCES, "Proprietary"]}


NOTICES = {family: notices + TEXTS.get(family, []) for family, notices in _framed(FRAMES).items()}

# Word pairs that name a family, so that a few words around them make a notice.
NAMES = {
    "MIT": ["mit license"], "Apache": ["apache license", "apache 2"], "BSD": ["bsd license", "bsd 3", "bsd 2"], "ISC": ["isc license", "identifier isc"], "Boost": ["boost software", "bsl 1"],
    "Unlicense": ["the unlicense", "identifier unlicense"], "GPL": ["gnu general", "gnu gpl", "gpl 3", "gpl 2"], "LGPL": ["gnu lesser", "gnu lgpl", "lgpl 3", "lgpl 2"],
    "AGPL": ["gnu affero", "gnu agpl", "agpl 3"], "MPL": ["mozilla public", "mpl 2"], "EPL": ["eclipse public", "epl 2"], "EUPL": ["european union", "the eupl", "eupl 1"],
    "CC-BY": ["creative commons", "cc by"], "CC-BY-NC": ["creative commons", "cc by"], "CC0": ["cc0 1", "public domain"], "Proprietary": ["rights reserved"],
}

# A notice that says the opposite.
DENIED = re.compile(r"(?:\b(?:not|never|no longer)|n t) (?:\w+ ){0,2}?(?:released|licensed|distributed|available|published|covered|offered|subject|under)\b")

# Invented sentences that use words of licence notices for something else.
OTHER_SENTENCES = [
    "She renewed her driving licence in the spring.", "The restaurant lost its license to serve wine.", "The general public is free to visit the garden.",
    "The software was released in version 3 last week.", "This work is free of charge for any person.", "Apache helicopters flew under the bridge.",
    "The terms of the contract were published by the foundation.", "A common source of creative work is the public library.", "All visitors have reserved rooms.",
]

NONE = "none"
FAMILIES = [NONE, *NOTICES]
BUCKET_BITS = 18
VARIANTS = 600  # training pieces per family
SENTENCE_VARIANTS = 150  # and per sentence without a licence
CORPUS_DOCUMENTS = 1_000  # about so many documents show what other paragraphs look like
PASSES = 6
RATE = 1.0
LEAST_PROBABILITY = 0.8
LEAST_OVERLAP = 0.6
MOST_FOREIGN = 3  # word pairs in a row that no template has, inside one notice
LEAST_NAMED = 3  # known word pairs of a stretch that names its licence

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[list(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")] = 32
_NOTICE = "array<struct<start: bigint, end: bigint, family: string, probability: double, overlap: double>>"


def paragraphs(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where paragraphs begin: at texts, after line breaks, and after a full stop, ! or ? with a blank."""
    ends = data == 10
    ends[1:] |= (data[1:] == 32) & np.isin(data[:-1], [33, 46, 63])
    return np.unique(np.concatenate([bounds, np.flatnonzero(ends) + 1]))


def _features(data: np.ndarray, cuts: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, and a bucket for each word and for each pair with the next one (0 at a paragraph's end)."""
    words = find_words(_PLAIN[data], cuts)
    hashes, shift = words.hashes(lower=True), np.uint64(64 - BUCKET_BITS)
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[:-1] = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    last = words.first[1:][words.counts > 0] - 1
    pairs[last] = 0
    return words, (hashes >> shift).astype(np.int64), (pairs >> shift).astype(np.int64)


@dataclass
class LicenceModel:
    """``weights`` has a row per known feature and a column per family; ``row`` leads from buckets to rows.

    Row 0 stands for all features that no notice has.
    """

    row: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0

    def sums(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[r].sum(0) / np.sqrt(len(r)) for r in rows])

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        powers = np.exp(self.sharpness * (sums - sums.max(1, keepdims=True)))
        return powers / powers.sum(1, keepdims=True)


def _varied(notice: str, random: np.random.Generator) -> str:
    """A piece of a notice with some words left out, as line breaks and edits make them."""
    words = notice.split()
    if len(words) > 8 and random.random() < 0.6:
        size = random.integers(6, len(words) + 1)
        start = random.integers(0, len(words) - size + 1)
        words = words[start : start + size]
    kept = [w for w in words if random.random() > 0.05] or words
    extra = ["files", "this", "data", "page", "code", "text"]
    return " ".join([extra[random.integers(len(extra))]] * int(random.random() < 0.2) + kept)


def _rows(texts: list[str], row: np.ndarray) -> list[np.ndarray]:
    """The known features of each text, taken as one paragraph; row 0 once for all others."""
    found = []
    for _, _, data, bounds in text_slices(pa.array(texts, pa.string())):
        words, single, pairs = _features(data, bounds)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            found.append(np.unique(np.append(row[np.concatenate([single[a:b], pairs[a:b]])], 0)))
    return found


def fit(corpus: list[str]) -> LicenceModel:
    """Learn the families from their notices, and the class without licence from paragraphs of the corpus."""
    random = np.random.default_rng(5)
    pieces = [(_varied(notices[i % len(notices)], random), FAMILIES.index(family)) for family, notices in NOTICES.items() for i in range(VARIANTS)]
    notices = [n for family in NOTICES.values() for n in family]
    row = np.zeros(1 << BUCKET_BITS, np.int64)
    for _, _, data, bounds in text_slices(pa.array(notices)):
        _, single, pairs = _features(data, bounds)
        known = np.unique(np.concatenate([single, pairs]))
        row[known[known > 0]] = np.arange(1, np.count_nonzero(known) + 1)
    # Notices inside the corpus would teach the wrong class.
    share = [(np.count_nonzero(r) / max(1, 2 * len(re.findall(r"\w+", t)) - 1)) for t, r in zip(corpus, _rows(corpus, row), strict=True)]
    others = [(t, 0) for t, s in zip(corpus, share, strict=True) if s < 0.5]
    unseen = [(n, FAMILIES.index(family)) for family, notices in _framed(UNSEEN_FRAMES).items() for n in notices] + others[::5]
    pieces += [piece for i, piece in enumerate(others) if i % 5] + [(t, 0) for t in OTHER_SENTENCES for _ in range(SENTENCE_VARIANTS)]
    learned, tested = np.arange(len(pieces)), np.arange(len(pieces), len(pieces) + len(unseen))
    found, labels = _rows([t for t, _ in pieces + unseen], row), np.array([label for _, label in pieces + unseen])
    model = LicenceModel(row, np.zeros((row.max() + 1, len(FAMILIES))))
    for step in range(PASSES):
        for i in random.permutation(learned):
            slope = model.probabilities(model.sums([found[i]]))[0]
            slope[labels[i]] -= 1
            model.weights[found[i]] -= RATE * (1 - step / PASSES) / np.sqrt(len(found[i])) * slope
    # The sharpness that makes the labels of the untouched ones likeliest.
    sums = model.sums([found[i] for i in tested])

    def likelihood(sharpness: float) -> float:
        model.sharpness = sharpness
        return float(np.log(model.probabilities(sums)[np.arange(len(tested)), labels[tested]] + 1e-12).sum())

    model.sharpness = max((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=likelihood)
    return model


def _pairs(text: str) -> list[tuple[str, str]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], strict=False))


_WHOLE = {family: [set(_pairs(n)) for n in notices] for family, notices in NOTICES.items()}
_TEMPLATES = {family: set().union(*notices) for family, notices in _WHOLE.items()}


def _runs(known: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the parts of ``known`` with few gaps, cut where they are fullest."""
    low, high, total = 0, -1, 0.0
    for k in np.flatnonzero(known).tolist():
        total -= LEAST_OVERLAP * (k - high)
        if high < 0 or k - high > MOST_FOREIGN or total < 0:
            if high > 0:
                yield low, high
            low, total = k, 0.0
        total += 1 - LEAST_OVERLAP
        high = k + 1
    if high > 0:
        yield low, high


def _is_notice(own: list[tuple[str, str]], family: str) -> bool:
    """Whether a stretch names its licence or holds most of a notice."""
    held = set(own)
    named = any(tuple(name.split()) in held for name in NAMES[family])
    if named and len(held & _TEMPLATES[family]) >= LEAST_NAMED:
        return True
    return any(len(held & notice) >= LEAST_OVERLAP * len(notice) for notice in _WHOLE[family])


def _notices(model: LicenceModel, data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, dict]]:
    """Text and description of each licence notice."""
    cuts = paragraphs(data, bounds)
    words, single, pairs = _features(data, cuts)

    def judge(a: int, b: int) -> tuple[str, float]:
        """The likeliest family of the words from a to b."""
        rows = np.unique(np.append(model.row[np.concatenate([single[a:b], pairs[a : b - 1]])], 0))
        chances = model.probabilities(model.sums([rows]))[0]
        return FAMILIES[int(chances.argmax())], float(chances.max())

    def denied(k: int, a: int, b: int) -> bool:
        """Whether the words from a to b of paragraph k, or the few before them, deny the licence."""
        a = max(int(words.first[k]), a - 4)
        return DENIED.search(" ".join(re.findall(r"[^\W_]+", data[words.start[a] : words.end[b - 1]].tobytes().decode("utf-8", "replace").lower()))) is not None

    # Places of known word pairs, and stretches of them without long gaps; no notice reaches beyond one.
    at = np.flatnonzero(model.row[pairs] > 0)
    paragraph = np.searchsorted(words.first, at, "right") - 1
    begins = np.flatnonzero(np.append(True, (np.diff(at) > MOST_FOREIGN + 1) | (np.diff(paragraph) > 0))[: len(at)])
    ends = np.append(begins[1:], len(at))[: len(begins)]
    whole: dict[int, bool] = {}
    for k, low, high in zip(paragraph[begins].tolist(), at[begins].tolist(), (at[ends - 1] + 2).tolist(), strict=True):
        if whole.get(k):
            continue
        found = []
        if k not in whole:
            first, last = int(words.first[k]), int(words.first[k + 1])
            n = np.searchsorted(at, last) - np.searchsorted(at, first)
            whole[k] = False
            if n >= 0.4 * (last - first - 1):
                family, chance = judge(first, last)
                own = _pairs(data[words.start[first] : words.end[last - 1]].tobytes().decode("utf-8", "replace"))
                overlap = sum(p in _TEMPLATES.get(family, ()) for p in own) / max(1, len(own))
                if family != NONE and chance >= LEAST_PROBABILITY and overlap >= LEAST_OVERLAP and not denied(k, first, last):
                    whole[k] = True
                    found.append((first, last, family, chance, overlap))
        if not found and high - low > 2:
            text = [data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(words.start[low:high].tolist(), words.end[low:high].tolist(), strict=True)]
            own = list(zip(text, text[1:], strict=False))
            runs = []
            for family, template in _TEMPLATES.items():
                known = np.array([p in template for p in own])
                runs += [(int(known[a:b].sum()), a, b, family) for a, b in _runs(known) if b - a > 1 and _is_notice(own[a:b], family)]
            # The fullest first: a licence's name may hold another one's.
            taken = np.zeros(len(text), bool)
            for n, a, b, family in sorted(runs, key=lambda run: (-run[0], run[1:])):
                likeliest, chance = judge(low + a, low + b + 1)
                if likeliest == family and chance >= LEAST_PROBABILITY and not taken[a : b + 1].any() and not denied(k, low + a, low + b + 1):
                    taken[a : b + 1] = True
                    found.append((low + a, low + b + 1, family, chance, n / (b - a)))
        for a, b, family, chance, overlap in sorted(found):
            start, end = words.start[a], words.end[b - 1]
            text_at = int(np.searchsorted(bounds, start, "right")) - 1
            chars = np.cumsum((data[bounds[text_at] : end] & 0xC0) != 0x80)
            yield text_at, {"start": int(chars[start - bounds[text_at]]) - 1, "end": int(chars[-1]), "family": family, "probability": chance, "overlap": float(overlap)}


def licence_notices(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the licence families it names and where.

    Returns doc_id, ``families`` (sorted, without repeats) and ``notices`` (characters start to end, family,
    probability and overlap with the templates), both empty without a notice and for null or empty texts.
    Other columns are not read. The corpus part of the training set is a bounded sample; every whole text is
    scanned.
    """
    share = F.lit(CORPUS_DOCUMENTS) / F.greatest(F.lit(docs.count()), F.lit(1))
    sample = docs.where(F.pmod(F.xxhash64(docs["doc_id"], docs["text"]), F.lit(1 << 30)) < share * (1 << 30)).select(F.explode(F.slice(F.split("text", r"\n|(?<=[.!?]) "), 1, 20)).alias("text"))
    corpus = sample.where(F.length("text").between(10, 1_000)).distinct().orderBy(F.xxhash64("text"), "text").limit(5 * CORPUS_DOCUMENTS).toArrow()["text"].to_pylist()
    shared = docs.sparkSession.sparkContext.broadcast(fit(corpus))  # its size depends on the notices only
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            notices: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for low, _, data, bounds in text_slices(batch.column(1)):
                for text, notice in _notices(shared.value, data, bounds):
                    notices[low + text].append(notice)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(notices, kind)], names=["doc_id", "notices"])

    key = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {key}, notices {_NOTICE}")
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.family")).alias("families"), "notices")
