"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from ledgerline.plans import components as module
from ledgerline.plans.components import connected_components


def components_by_hand(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in parent}


CASES = {
    "chain": [(i, i + 1) for i in range(60)],
    "star": [(0, i) for i in range(1, 50)],
    "random": [(random.Random(i).randrange(300), random.Random(-i).randrange(300)) for i in range(1, 220)],
    "odd": [(5, 5), (None, 2), (7, 3), (7, 3), (3, 7), (-4, 3)],
    "empty": [],
}


@pytest.mark.parametrize("name", CASES)
def test_components(spark, name):
    found = connected_components(spark.createDataFrame(CASES[name], "src long, dst long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == components_by_hand(CASES[name])


def test_finished_groups_need_no_round(spark, monkeypatch):
    monkeypatch.setattr(module, "_largest_to_smallest", lambda links: pytest.fail("a round was run"))
    for links in ([], [(1, 2), (3, 1), (1, 3), (8, 7), (7, 7), (None, 8)]):
        found = connected_components(spark.createDataFrame(links, "src long, dst long")).collect()
        assert {r.node: r.component for r in found} == components_by_hand(links)
