"""Connected components against a plain search."""

import random

import pytest

from tapewatch.llm.components import connected_components, contracted_components


def smallest_reachable(links):
    root = {n: n for link in links for n in link if None not in link and link[0] != link[1]}
    for _ in root:
        for a, b in links:
            if a in root and b in root:
                root[a] = root[b] = min(root[a], root[b])
    return {(n, r) for n, r in root.items() if n != r}


@pytest.mark.parametrize("links", [
    [], [(1, 1), (None, 2)], [(2, 1), (3, 1), (1, 3)], [(k, k + 1) for k in range(40)], [(9, k) for k in range(9)],
    [(draw.randrange(90), draw.randrange(90)) for draw in [random.Random(3)] for _ in range(70)]],
    ids=["empty", "loop and null", "star", "chain", "largest in the middle", "random"])
def test_every_node_finds_the_smallest_it_reaches(spark, links):
    table = spark.createDataFrame(links, "a long, b long").repartition(4)
    for found in (connected_components(table), contracted_components(table), contracted_components(table, links_per_task=20)):
        assert sorted(map(tuple, found.collect())) == sorted(smallest_reachable(links))
