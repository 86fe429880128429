"""Connected components against a plain union of groups."""

from __future__ import annotations

import random

import pytest

from tidewater.llm import graph


@pytest.mark.parametrize("hot", [4_000_000, 5])
def test_components_with_paths_and_hubs(spark, monkeypatch, hot):
    monkeypatch.setattr(graph, "HOT_LINKS", hot)
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(40)]  # a long path
    edges += [(150, i) for i in range(100, 150)] + [(200, i) for i in range(201, 230)]  # hubs, the largest and the smallest node
    edges += [(draw.randint(300, 400), draw.randint(300, 400)) for _ in range(45)] + edges[:3] + [(7, 7), (500, 500)]
    group = {node: node for edge in edges for node in edge}
    for a, b in edges:
        low, high = sorted((group[a], group[b]))
        group = {node: low if g == high else g for node, g in group.items()}
    linked = {node for a, b in edges if a != b for node in (a, b)}
    table = spark.createDataFrame([*edges, (None, 1), (2, None)], "a long, b long")
    found = [tuple(row) for row in graph.connected_components(table, "a", "b").collect()]
    assert sorted(found) == sorted((node, group[node]) for node in linked)


def test_no_links(spark):
    assert not graph.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect()
