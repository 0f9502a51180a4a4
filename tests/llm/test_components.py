"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from riskbeam.llm import components


def plain_components(links):
    """The smallest node of every node's component."""
    group = {}
    for a, b in links:
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in group.items()}


@pytest.mark.parametrize("last_links", [0, 20, components.LAST_LINKS])
def test_chains_stars_and_pairs_are_joined(spark, monkeypatch, last_links):
    monkeypatch.setattr(components, "LAST_LINKS", last_links)
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(201, 230)] + [(-5, 7), (7, -5), (7, 7)]
    links += [(draw.randrange(300, 360), draw.randrange(300, 360)) for _ in range(30)]
    links = [(a, b) for a, b in links if a != b or a == 7]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = plain_components([(a, b) for a, b in links if a != b])
    assert found.keys() == expected.keys()
    assert len(set(found.values())) == len(set(expected.values())) == len(set(zip(found.values(), (expected[n] for n in found))))


def test_no_links_give_no_nodes(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
