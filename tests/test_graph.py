import pytest

from corvid.operators import graph as ops

# A hub (1), a self-loop (2), a node with two equally near parents (7), and one that
# nothing leads to (9).
LINES = ["1: 2 4 8", "2: 2 7", "4: 7", "7: 5", "8:", "9: 1"]


@pytest.fixture()
def edges(spark):
    return ops.adjacency_to_edges(spark.createDataFrame([(r,) for r in LINES], "line string"))


def test_adjacency_lines(spark):
    rows = ["1: 3  3 ", "1: 4", "2:", "7: 7 x", "10000000000001: 2"]
    got = sorted(tuple(r) for r in ops.adjacency_to_edges(spark.createDataFrame([(r,) for r in rows], "line string")).collect())
    assert got == [(1, 3), (1, 3), (1, 4), (7, 7), (10000000000001, 2)]


def test_bfs_with_tied_parents(edges):
    got = sorted(tuple(r) for r in ops.bfs(edges, 1).collect())
    assert got == [(1, None, 0), (2, 1, 1), (4, 1, 1), (5, 7, 3), (7, 2, 2), (8, 1, 1)]


def test_paths(edges):
    assert [r["node"] for r in ops.shortest_path(edges, 1, 5).collect()] == [1, 2, 7, 5]
    assert [r["node"] for r in ops.shortest_path(edges, 9, 5).collect()] == [9, 1, 2, 7, 5]
    assert ops.shortest_path(edges, 1, 9).collect() == []
    assert [tuple(r) for r in ops.shortest_path(edges, 2, 2).collect()] == [(0, 2)]
    assert ops.shortest_path(edges, 1, 5, max_hops=2).collect() == []


def test_search_stops_after_reaching_the_target(edges):
    got = sorted(r["node"] for r in ops.bfs(edges, 1, target=4).collect())
    assert got == [1, 2, 4, 8]


def test_snapshots(edges):
    rows = [tuple(r) for r in ops.bfs_snapshots(edges, 1, rounds=4).collect()]
    by_round = {}
    for i, node, _, _ in rows:
        by_round.setdefault(i, set()).add(node)
    assert by_round == {
        0: {1, 2, 4, 8}, 1: {1, 2, 4, 7, 8}, 2: {1, 2, 4, 5, 7, 8}, 3: {1, 2, 4, 5, 7, 8}}


def test_reachable_histogram_and_degrees(edges):
    assert sorted(tuple(r) for r in ops.reachable_nodes(edges, 9).collect()) == [
        (1, 1), (2, 2), (4, 2), (5, 4), (7, 3), (8, 2), (9, 0)]
    assert sorted(tuple(r) for r in ops.hop_distance_histogram(edges, 1).collect()) == [(0, 1), (1, 3), (2, 1), (3, 1)]
    degrees = {r["node"]: (r["out_degree"], r["in_degree"]) for r in ops.node_degrees(edges).collect()}
    assert degrees == {1: (3, 1), 2: (2, 2), 4: (1, 1), 5: (0, 1), 7: (1, 2), 8: (0, 1), 9: (1, 0)}


def test_parents_are_one_step_nearer(spark):
    rows = [f"{i}: {(i * 7) % 50} {(i * 11) % 50} {i + 1}" for i in range(50)]
    e = ops.adjacency_to_edges(spark.createDataFrame([(r,) for r in rows], "line string"))
    found = {r["node"]: (r["parent"], r["distance"]) for r in ops.bfs(e, 0, max_hops=None).collect()}
    pairs = {(r["src"], r["dst"]) for r in e.collect()}
    for node, (parent, d) in found.items():
        if node == 0:
            assert (parent, d) == (None, 0)
        else:
            assert found[parent][1] == d - 1 and (parent, node) in pairs


def test_large_frontier_uses_a_shuffle_join(edges):
    got = sorted(tuple(r) for r in ops.bfs(edges, 1, max_broadcast_rows=0).collect())
    assert got == [(1, None, 0), (2, 1, 1), (4, 1, 1), (5, 7, 3), (7, 2, 2), (8, 1, 1)]


def test_bfs_distances_with_target(edges):
    got = sorted(r["node"] for r in ops.bfs_distances(edges, 1, target=2).collect())
    assert got == [1, 2, 4, 8]


def test_path_joins_each_level_once(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 7)] + [(1, 1), (2, 9)], "src long, dst long")
    path = ops.shortest_path(edges, 1, 7)
    assert [tuple(r) for r in path.collect()] == [(i, i + 1) for i in range(7)]
    plan = path._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 6


def test_search_along_a_chain_and_back(spark):
    chain = spark.range(20).selectExpr("id src", "id + 1 dst")
    back = spark.range(20).selectExpr("id + 1 src", "id dst")
    seen = []
    found = ops.bfs(chain.union(back), 0, max_hops=None, on_round=lambda i, known: seen.append(known.count()))
    assert sorted(tuple(r) for r in found.collect()) == [(0, None, 0), *((i, i - 1, i) for i in range(1, 21))]
    assert seen == [*range(2, 22), 21]
