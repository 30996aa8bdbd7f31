"""Removals by five filters in all orders, against applying them one after another by hand."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerline.llm import filter_audit
from ledgerline.llm.filter_audit import audit_filters


def failures(docs):
    """The filters that each document fails, from their definitions."""
    found = []
    for i, (doc_id, _, text) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found.append({
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and k < doc_id for k, _, other in docs),
        })
    return found


def audit_by_hand(docs, labels):
    fails, result = failures(docs), {}
    parts = {source or "" for _, source, _ in docs}
    rows = {part: [i for i, d in enumerate(docs) if (d[1] or "") == part] for part in parts}
    for part, own in rows.items():
        removed_by = {}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                left = [i for i in left if not fails[i][name]]
                removed_by[name] = removed_by.get(name, 0) + len(gone)
                quality, toxic = zip(*(labels.get(docs[i][0], (0, 0)) for i in gone), strict=True) if gone else ((), ())
                result[part, order, step] = [
                    len(left), len(gone), sum(fails[i][name] for i in own) - len(gone),
                    sum(fails[i][name] and sum(fails[i].values()) == 1 for i in own), quality.count(1), toxic.count(1),
                ]
        for (p, order, step), values in result.items():
            if p == part:
                values.append(removed_by[order[step - 1]])
    return result


def made_up_documents():
    rng, docs = random.Random(3), []
    for i in range(120):
        vocabulary = [f"{rng.choice(['w', 'É', 'w', 'W'])}{k}" for k in range(rng.choice([20, 300, 3000]))]
        text = " ".join(rng.choices(vocabulary, k=rng.choice([5, 199, 200, 201, 400]))) + rng.choice(["", "", " 5%", "\n"])
        docs.append((i * 3, rng.choice(["a", "b", None, ""]), text))
    docs += [(1000 + i, rng.choice(["a", "b", "c"]), rng.choice(docs)[2]) for i in range(60)]
    return docs + [(2001, "a", None), (2000, "c", ""), (2002, "d", "x " * 50_000)]


def test_all_orders(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "PARTS_AT_ONCE", 2)
    docs, rng = made_up_documents(), random.Random(1)
    labels = {d[0]: (rng.randrange(2), rng.randrange(2)) for d in docs if rng.random() < 0.6}
    rng.shuffle(docs)
    found = audit_filters(
        spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, source string, text string, quality string").repartition(5),
        spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality long, toxic long"),
    ).collect()
    assert len(found) == 5 * 600
    assert {tuple(r[:3]): list(r[3:]) for r in found} == audit_by_hand(docs, labels)


def test_empty_table_and_repeated_rows(spark):
    schema, labels = "doc_id long, source string, text string", spark.createDataFrame([(1, 1, None), (1, 0, 1)], "doc_id long, quality long, toxic long")
    assert audit_filters(spark.createDataFrame([], schema), labels).count() == 0
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "a", "y")]
    found = audit_filters(spark.createDataFrame(rows, schema), labels).where("filter_order = 'EABCD'").orderBy("step").collect()
    # Of the two equal rows neither is a copy; the row without an id is one.
    assert [tuple(r[3:7]) for r in found[:2]] == [(3, 1, 0, 0), (0, 3, 1, 3)]
    assert (found[1].good_lost, found[1].toxic_lost) == (2, 2)
