"""Directed graphs given as adjacency lines, and breadth-first search over them.

The search is one Spark job per round, driven by a loop on the driver that only
ever looks at counts. Each round joins the newly found nodes (the frontier) to the
edges, keeps the smallest parent per reached node, and drops nodes found before.
Every round's new nodes are written as a Parquet table to the shared work folder, so
lineage stays one round deep and a lost executor costs at most one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corvid.session import DEFAULT_BROADCAST_ROWS, materialize

# The search stores its levels as one table whenever there are more, so that a round reads
# few tables however long the paths are.
MERGE_LEVELS = 8

BFS_SCHEMA = T.StructType(
    [
        T.StructField("node", T.LongType()),
        T.StructField("parent", T.LongType()),
        T.StructField("distance", T.IntegerType()),
    ]
)


def adjacency_links(lines: DataFrame, col: str = "line") -> DataFrame:
    """(src, dst) for every neighbour listed in ``src: d1 d2 …`` lines, and one row with a
    null dst for a line without any, so that no node is lost.

    Targets are split at single spaces and empty pieces are skipped. Repeated targets and
    lines give repeated rows; lines whose source is no number give none.
    """
    line = F.col(col)
    src = F.substring_index(line, ":", 1).try_cast("bigint")
    rest = F.regexp_extract(line, r"^[^:]*:(.*)$", 1)
    targets = F.filter(F.split(rest, " "), lambda p: p != F.lit(""))
    return (
        lines.where(line.contains(":"))
        .select(src.alias("src"), F.explode_outer(targets).alias("dst"))
        .select("src", F.col("dst").try_cast("bigint").alias("dst"))
        .where(F.col("src").isNotNull())
    )


def adjacency_to_edges(lines: DataFrame, col: str = "line") -> DataFrame:
    """The rows of ``adjacency_links`` that have a target: one directed edge each."""
    return adjacency_links(lines, col).where(F.col("dst").isNotNull())


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Edges without repeats, materialised once for the rounds that reuse them.

    Hash-partitioned on (src, dst), so a hub's edges spread over all tasks.
    """
    return materialize(edges.select("src", "dst").distinct(), "edges")


def bfs(edges: DataFrame, source: int, max_hops: int | None = 6, target: int | None = None,
        on_round: Callable[[int, DataFrame], None] | None = None,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, prepared: bool = False) -> DataFrame:
    """(node, parent, distance) of every node within ``max_hops`` of ``source``.

    ``max_hops=None`` searches until no new node is found. With ``target`` the search
    stops after the round that first reaches it. The parent of a node is the smallest
    node id among those one step nearer with an edge to it. ``on_round(i, known)`` is
    called after round i with all nodes known so far.
    """
    spark = edges.sparkSession
    e = edges if prepared else distinct_edges(edges)
    levels = [spark.createDataFrame([(int(source), None, 0)], BFS_SCHEMA)]
    frontier, frontier_rows = levels[0], 1
    found = target is not None and int(target) == int(source)
    hop = 0
    while not found and frontier_rows > 0 and (max_hops is None or hop < max_hops):
        side = frontier.select(F.col("node").alias("src"))
        if frontier_rows <= max_broadcast_rows:
            side = F.broadcast(side)
        candidates = e.join(side, "src").groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("parent"))
        known = _union(levels).select("node")
        new = materialize(
            candidates.join(known, "node", "left_anti").select(
                "node", "parent", F.lit(hop + 1).cast("int").alias("distance")
            ),
            f"bfs-level-{hop + 1}",
        )
        frontier_rows = new.count()
        if target is not None:
            found = not new.where(F.col("node") == F.lit(target)).isEmpty()
        levels.append(new)
        if len(levels) > MERGE_LEVELS:
            levels = [materialize(_union(levels), "bfs-known")]
        frontier = new
        if on_round is not None:
            on_round(hop, _union(levels))
        hop += 1
    return _union(levels)


def _union(levels: list[DataFrame]) -> DataFrame:
    """All rows of the tables ``levels``."""
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def bfs_snapshots(edges: DataFrame, source: int, rounds: int = 6) -> DataFrame:
    """(iteration, node, parent, distance): the nodes known after each round i, i.e.
    those at distance <= i + 1. Every iteration appears, even without new nodes."""
    found = bfs(edges, source, max_hops=rounds)
    first = F.greatest(F.col("distance") - 1, F.lit(0))
    return found.select(
        F.explode(F.sequence(first, F.lit(rounds - 1))).alias("iteration"), "node", "parent", "distance"
    ).where(F.col("iteration") <= rounds - 1)


def path_from_search(found: DataFrame, target: int) -> DataFrame:
    """(step, node): the path from the search's source to ``target``, source first,
    following parents back; no rows if the target was not reached.

    The path grows as an array in a single row, by one join with each level between the two
    ends; the only driver action reads the target's distance.
    """
    row = found.where(F.col("node") == F.lit(target)).select("distance").first()
    schema = "step int, node bigint"
    if row is None:
        return found.sparkSession.createDataFrame([], schema)
    d = int(row["distance"])
    path = found.where(F.col("node") == F.lit(target)).select(F.array("node").alias("path"), "parent")
    for hop in range(d - 1, 0, -1):
        level = found.where(F.col("distance") == hop).select(
            F.col("node").alias("parent"), F.col("parent").alias("next")
        )
        path = path.join(level, "parent").select(
            F.concat(F.array("parent"), "path").alias("path"), F.col("next").alias("parent")
        )
    if d > 0:
        path = path.select(F.concat(F.array("parent"), "path").alias("path"))
    return path.select(F.posexplode("path").alias("step", "node"))


def shortest_path(edges: DataFrame, source: int, target: int, max_hops: int = 6) -> DataFrame:
    """(step, node) of a shortest directed path from ``source`` to ``target``."""
    return path_from_search(bfs(edges, source, max_hops=max_hops, target=target), target)


def reachable_nodes(edges: DataFrame, source: int) -> DataFrame:
    """(node, distance) of every node reachable from ``source``, with no hop limit."""
    return bfs(edges, source, max_hops=None).select("node", "distance")


def hop_distance_histogram(edges: DataFrame, source: int, max_hops: int = 6) -> DataFrame:
    """(distance, nodes): how many nodes lie at each distance up to ``max_hops``."""
    return (
        bfs(edges, source, max_hops=max_hops)
        .groupBy("distance")
        .agg(F.count(F.lit(1)).alias("nodes"))
    )


def node_degrees(links: DataFrame) -> DataFrame:
    """(node, out_degree, in_degree) of every source and target of ``links``, as
    ``adjacency_links`` gives them; repeated links count once.

    One aggregation over both ends of each distinct link, no join; hubs are summed
    inside each task before the shuffle.
    """
    linked = F.col("dst").isNotNull().cast("int")
    ends = links.select("src", "dst").distinct().select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), linked.alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    ).select("e.*").where(F.col("node").isNotNull())
    return ends.groupBy("node").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def bfs_distances(edges: DataFrame, source: int, target: int | None = None, max_hops: int = 6) -> DataFrame:
    """(node, parent, distance) from ``source`` within ``max_hops``; with ``target`` the
    search stops after the round that first reaches it."""
    return bfs(edges, source, max_hops=max_hops, target=target)
