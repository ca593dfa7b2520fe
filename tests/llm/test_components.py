"""Connected components against a plain search, on chains, stars, repeated edges and loops."""

import random

from ledgerspark.llm.components import connected


def smallest_reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo.extend(near[node])
    return root


def test_every_node_gets_the_smallest_it_reaches(spark):
    draw = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 120)]
    star = [(300, i) for i in range(290, 310) if i != 300]
    scattered = [tuple(draw.sample(range(1000, 1060), 2)) for _ in range(40)]
    edges = chain + star + scattered + chain[:3] + [(b, a) for a, b in star[:3]]
    draw.shuffle(edges)
    found = connected(spark.createDataFrame([*edges, (100, 100)], "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.root for r in found} == smallest_reachable(edges)


def test_no_edges_no_nodes(spark):
    assert connected(spark.createDataFrame([], "a long, b long")).isEmpty()
