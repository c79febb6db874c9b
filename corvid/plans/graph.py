"""Jobs over directed graphs given as adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import components, pagerank
from corvid.operators import graph as ops
from corvid.plans.common import output_path, table
from corvid.session import materialize, store_result
from corvid.sources.sinks import write_lines


def links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.adjacency_links(table(spark, tables_dir, "link_lines"))


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.adjacency_to_edges(table(spark, tables_dir, "link_lines"))


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst) per listed neighbour."""
    return edges(spark, tables_dir)


def bfs_distances(spark: SparkSession, tables_dir: str, source: int = 1, max_hops: int = 6) -> DataFrame:
    """(node, parent, distance) of nodes within ``max_hops`` of ``source``."""
    return ops.bfs(edges(spark, tables_dir), source, max_hops=max_hops)


def bfs_snapshots(spark: SparkSession, tables_dir: str, source: int = 1, rounds: int = 6) -> DataFrame:
    """(iteration, node, parent, distance): known nodes after each round."""
    return ops.bfs_snapshots(edges(spark, tables_dir), source, rounds)


def _farthest(found: DataFrame) -> int:
    row = found.orderBy(F.desc("distance"), F.asc("node")).select("node").first()
    return int(row["node"])


def shortest_path(spark: SparkSession, tables_dir: str, source: int = 1, target: int | None = None,
                  max_hops: int = 6) -> DataFrame:
    """(step, node) of a shortest path from ``source`` to ``target``. Without a target,
    the path leads to the farthest node found within ``max_hops`` (smallest id first);
    that node is first reached in the last round, so one search serves both."""
    e = ops.distinct_edges(edges(spark, tables_dir))
    found = ops.bfs(e, source, max_hops=max_hops, target=target, prepared=True)
    return ops.path_from_search(found, _farthest(found) if target is None else target)


def shortest_path_job(spark: SparkSession, tables_dir: str, source: int = 1, target: int | None = None,
                      max_hops: int = 6, output: str | None = None) -> DataFrame:
    """Breadth-first search writing every round's known nodes to ``iter-N`` and the path
    (source first, one node per line) to ``path``; ``invalid destination`` when the
    target is not reached. Without a target, the farthest node found is the target."""
    out = output_path(spark, output, "shortest-path")
    e = ops.distinct_edges(edges(spark, tables_dir))

    def write_round(i: int, known: DataFrame) -> None:
        write_lines(known.select("node", "parent", "distance"), f"{out}/iter-{i}", sep=" ")

    found = ops.bfs(e, source, max_hops=max_hops, target=target, on_round=write_round, prepared=True)
    path = materialize(ops.path_from_search(found, _farthest(found) if target is None else target), "path")
    written = path.orderBy("step").coalesce(1).select(F.col("node").cast("string").alias("value"))
    if written.isEmpty():
        written = spark.createDataFrame([("invalid destination",)], "value string")
    written.write.mode("overwrite").text(f"{out}/path")
    return path


def reachable_nodes(spark: SparkSession, tables_dir: str, source: int = 1) -> DataFrame:
    """(node, distance) of every node reachable from ``source``."""
    return store_result(spark, lambda: ops.reachable_nodes(edges(spark, tables_dir), source), "reachable-nodes")


def hop_distance_histogram(spark: SparkSession, tables_dir: str, source: int = 1, max_hops: int = 6) -> DataFrame:
    """(distance, nodes) up to ``max_hops``."""
    return ops.hop_distance_histogram(edges(spark, tables_dir), source, max_hops)


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, out_degree, in_degree) with repeated edges counted once."""
    return ops.node_degrees(links(spark, tables_dir))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(node, component): the smallest node that each node hangs together with."""
    return store_result(spark, lambda: components.connected_components(links(spark, tables_dir)), "node-components")


def pagerank_job(spark: SparkSession, tables_dir: str, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """(node, rank) of every node, each within the relative ``tolerance`` of its exact rank."""
    return store_result(spark, lambda: pagerank.pagerank(links(spark, tables_dir), damping, tolerance), "node-ranks")


ADJACENCY_TO_EDGES_SQL = """
WITH l AS (
  SELECT TRY_CAST(trim(split_part(line, ':', 1)) AS BIGINT) AS src,
         unnest(string_split(regexp_extract(line, '^[^:]*:(.*)$', 1), ' ')) AS piece
  FROM link_lines WHERE contains(line, ':')
)
SELECT src, TRY_CAST(piece AS BIGINT) AS dst FROM l
WHERE piece <> '' AND src IS NOT NULL AND TRY_CAST(piece AS BIGINT) IS NOT NULL
"""

# Every node with a line of its own, linked or not.
SOURCES_SQL = """
SELECT DISTINCT TRY_CAST(trim(split_part(line, ':', 1)) AS BIGINT) AS node FROM link_lines
WHERE contains(line, ':') AND TRY_CAST(trim(split_part(line, ':', 1)) AS BIGINT) IS NOT NULL
"""

NODE_DEGREES_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({ADJACENCY_TO_EDGES_SQL})),
ends AS (SELECT src AS node, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst AS node, 0 AS o, 1 AS i FROM e
         UNION ALL SELECT node, 0 AS o, 0 AS i FROM ({SOURCES_SQL}))
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM ends GROUP BY node
"""

# Shortest distances from node 1 by breadth-first levels; parent = smallest node one
# level nearer with an edge to the node.
_LEVELS_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({ADJACENCY_TO_EDGES_SQL})),
reach(node, distance) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, r.distance + 1 FROM reach r JOIN e ON e.src = r.node WHERE r.distance < {{hops}}
),
d AS (SELECT node, min(distance)::INTEGER AS distance FROM reach GROUP BY node)
"""


def levels_sql(hops: int) -> str:
    return _LEVELS_SQL.replace("{hops}", str(hops))


BFS_DISTANCES_SQL = levels_sql(6) + f"""
SELECT d.node, (SELECT min(p.node) FROM d p JOIN (SELECT DISTINCT src, dst FROM ({ADJACENCY_TO_EDGES_SQL})) x
                ON x.src = p.node WHERE x.dst = d.node AND p.distance = d.distance - 1) AS parent,
       d.distance
FROM d
"""

HOP_DISTANCE_HISTOGRAM_SQL = levels_sql(6) + """
SELECT distance, count(*) AS nodes FROM d GROUP BY distance
"""

REACHABLE_NODES_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({ADJACENCY_TO_EDGES_SQL})),
reach(node, distance) USING KEY (node) AS (
  SELECT 1::BIGINT, 0
  UNION
  SELECT e.dst, min(r.distance) + 1 FROM reach r JOIN e ON e.src = r.node
  LEFT JOIN recurring.reach k ON k.node = e.dst
  WHERE k.node IS NULL
  GROUP BY e.dst
)
SELECT node, distance::INTEGER AS distance FROM reach
"""

CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS MATERIALIZED (
  SELECT DISTINCT src AS a, dst AS b FROM ({ADJACENCY_TO_EDGES_SQL})
  UNION SELECT dst, src FROM ({ADJACENCY_TO_EDGES_SQL})
),
nodes AS (SELECT node FROM ({SOURCES_SQL}) UNION SELECT a FROM e),
-- Each round, nodes take the smallest label among their neighbours, until none changes.
label(node, component) USING KEY (node) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, min(l.component) FROM label l JOIN e ON e.a = l.node
  JOIN recurring.label k ON k.node = e.b
  WHERE l.component < k.component GROUP BY e.b
)
SELECT node, component FROM label
"""
