"""Connected components against a search from every node."""

import random

from bookframe.llm.components import components


def test_components_are_the_least_reachable_nodes(spark):
    draw = random.Random(6)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(5, 5), (7, 6), (6, 7), (7, 6)]
    pairs += [(draw.randint(200, 300), draw.randint(200, 300)) for _ in range(45)] + [(400, k) for k in range(401, 430)]
    least = {n: n for p in pairs for n in p}
    for _ in least:
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = {r.node: r.component for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: c for n, c in least.items() if any(n in p and p[0] != p[1] for p in pairs)}


def test_no_edges(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
