"""Linked groups against a plain search, with hubs, chains and odd links."""

from __future__ import annotations

import random

from ridelake.operators.graph import linked_groups


def plain_groups(links):
    near = {}
    for a, b in links:
        if a != b and None not in (a, b):
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def test_groups_equal_a_plain_search(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(n, n + 1) for n in range(1_000, 1_060)]  # a long chain
    links += [(5_000, n) for n in rng.sample(range(3_000, 7_000), 300)]  # a hub amid its neighbours
    links += [(7, 7), (8_000, 8_000), (None, 3), links[0], links[0][::-1]]
    found = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["root"] for r in found} == plain_groups(links)


def test_no_links_give_no_groups(spark):
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0
