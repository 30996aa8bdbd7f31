"""Ordered rows that are worked on in periods, against one pass over each card."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

from ledgerline.operators.sequences import longest_runs, with_previous


def made_up_rows():
    """One busy card, others with few rows, payments at the same second, and runs of flags over many periods."""
    rng, rows = random.Random(3), []
    for card, n in (("busy", 600), ("a", 40), ("b", 3), ("c", 1), ("all", 50), ("none", 50)):
        for _ in range(n):
            time = dt.datetime(1969, 6, 1) + dt.timedelta(days=rng.randrange(0, 900, 10), seconds=rng.choice([0, 0, 5]))
            flag = {"all": 1, "none": 0}.get(card, int(rng.random() < 0.8))
            rows.append((card, time, len(rows), flag))
    return rows


def by_card(rows):
    return {card: list(own) for card, own in groupby(sorted(rows), key=lambda row: row[0])}


def test_previous_row(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "card string, timestamp timestamp, id long, flag long").repartition(5)
    found = with_previous(frame, "card", ["timestamp", "id"], ["id"]).collect()
    want = {row[2]: before and before[2] for own in by_card(rows).values() for before, row in zip([None, *own], own)}
    assert {r.id: r.previous and r.previous.id for r in found} == want and len(found) == len(rows)


def test_longest_runs(spark):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "card string, timestamp timestamp, id long, flag long").repartition(5)
    want = {card: max((len(list(run)) for flag, run in groupby(row[3] for row in own) if flag), default=0) for card, own in by_card(rows).items()}
    assert {tuple(r) for r in longest_runs(frame, "card", ["timestamp", "id"], "flag").collect()} == set(want.items())
