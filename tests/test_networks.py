"""Components, ranks and conversations on small graphs with known results."""

import random

import pytest

from corvid.operators import graph
from corvid.operators.components import connected_components
from corvid.operators.pagerank import pagerank
from corvid.operators.threads import conversations


def links_of(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def found_components(spark, pairs):
    return {r["node"]: r["component"] for r in connected_components(links_of(spark, pairs)).collect()}


def test_components_of_a_chain_a_circle_a_hub_and_lone_nodes(spark):
    chain = [(i, i + 1) if i % 2 else (i + 1, i) for i in range(100, 300)]
    circle = [(i, i % 9 + 1001) for i in range(1001, 1010)]
    hub = [(5000, i) for i in range(4000, 4100)]
    pairs = chain + circle + hub + [(7, 7), (8, None), (9, None), (9, 10), (9, 10)]
    found = found_components(spark, pairs)
    assert {n for n, c in found.items() if c == 100} == set(range(100, 301))
    assert {n for n, c in found.items() if c == 1001} == set(range(1001, 1010))
    assert {n for n, c in found.items() if c == 4000} == {*range(4000, 4100), 5000}
    assert [found[n] for n in (7, 8, 9, 10)] == [7, 8, 9, 9]


def test_components_equal_a_union_of_sets(spark):
    draw = random.Random(4)
    pairs = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)]
    parent = {n: n for p in pairs for n in p}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        parent[high] = low
    assert found_components(spark, pairs) == {n: top(n) for n in parent}


def exact_ranks(pairs, damping=0.85):
    nodes = {n for p in pairs for n in p if n is not None}
    targets = {n: {b for a, b in pairs if a == n and b is not None} for n in nodes}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(400):
        shared = sum(rank[n] for n in nodes if not targets[n])
        new = dict.fromkeys(nodes, (1 - damping + damping * shared) / len(nodes))
        for n in nodes:
            for m in targets[n]:
                new[m] += damping * rank[n] / len(targets[n])
        rank = new
    return rank


HUB = [(0, i) for i in range(1, 9)] + [(i, 0) for i in range(1, 9)]
MIXED = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (4, 1), (5, None), (6, 7), (7, 6), (7, 8), (9, 4)]


@pytest.mark.parametrize("pairs", [HUB, MIXED, [(1, None), (2, None)]], ids=["hub", "mixed", "unlinked"])
def test_ranks_lie_near_the_exact_ones(spark, pairs):
    found = {r["node"]: r["rank"] for r in pagerank(links_of(spark, pairs)).collect()}
    exact = exact_ranks(pairs)
    assert found.keys() == exact.keys()
    assert all(abs(found[n] - exact[n]) <= 0.005 * exact[n] for n in exact)
    assert abs(sum(found.values()) - 1) < 1e-9


def test_graphs_without_lines(spark):
    none = graph.adjacency_links(spark.createDataFrame([("no number: 1",), ("text",)], "line string"))
    assert connected_components(none).count() == pagerank(none).count() == graph.node_degrees(none).count() == 0


def test_conversations_of_long_chains_circles_and_copies(spark):
    rows = [("r", "t3_post", "s", "ann"), ("a0", "t1_r", "s", "bob")]
    rows += [(f"a{i}", f"t1_a{i - 1}", "other", None if i % 2 else "ann") for i in range(1, 100)]
    rows += [("b", "t1_r", "s", "[deleted]"), ("b", "t1_r", "s", "[deleted]")]
    # An answer to a comment that isn't there starts a conversation.
    rows += [("lost", "t1_missing", "t", None), ("x", "t1_lost", "t", "cy")]
    # These answer each other in circles; z answers one of them.
    rows += [("c1", "t1_c2", "u", "d"), ("c2", "t1_c1", "u", "e"), ("me", "t1_me", "u", "f"), ("z", "t1_c1", "u", "g")]
    comments = spark.createDataFrame(rows, "id string, parent_id string, subreddit string, author string")
    found = sorted(tuple(r) for r in conversations(comments).collect())
    assert found == [("lost", "t", 2, 1, 1), ("r", "s", 102, 100, 3)]
    assert conversations(comments.limit(0)).count() == 0
