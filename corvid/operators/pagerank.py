"""PageRank: the importance of nodes by the importance of the nodes that link to them.

All nodes start with the same weight. In each round the weight that arrived in the last one
is passed on along the links, damped, until what is still to come is known closely enough.
Nodes without links pass nothing on: sharing their rank among all nodes scales every rank
alike, so it is enough to scale the sum of the ranks to 1 at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import materialize


def pagerank(links: DataFrame, damping: float = 0.85, tolerance: float = 0.005) -> DataFrame:
    """(node, rank) of every node of ``links``, rows of (src, dst) where a null dst stands
    for a source without a link. Repeated links count once, self-links count.

    ``passed`` is the weight that reached a node in the latest round, and ``flow`` that of
    the latest two, which links back and forth don't make swing. If no node's flow grew by
    more than the factor ``most`` in a round, none ever will, since passing on only adds up
    weights. All flow still to come is then at most flow * most / (1 - most), and at least
    the same with the smallest factor. The rounds end when these bounds lie within
    ``tolerance`` of each other for every node, relative to its weight, or when less than
    that is left on the whole graph.
    """
    links = materialize(links.select("src", "dst").distinct(), "links")
    edges = links.where("dst is not null")
    shares = edges.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    edges = materialize(edges.join(shares, "src"), "weighted-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    one, none = F.lit(1.0), F.lit(0.0)
    state = nodes.select("node", one.alias("weight"), one.alias("passed"), one.alias("flow"), none.alias("growth"))
    state = materialize(state, "ranks")
    still = none
    while True:
        sent = (
            edges.join(state.where("passed > 0").select(F.col("node").alias("src"), "passed"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("passed") * F.col("share")).alias("received"))
        )
        received = F.coalesce("received", none)
        flow = received + F.col("passed")
        state = materialize(
            state.join(sent, "node", "left").select(
                "node",
                (F.col("weight") + received).alias("weight"),
                received.alias("passed"),
                flow.alias("flow"),
                (flow / F.nullif("flow", none)).alias("growth"),
            ),
            "ranks",
        )
        # A node that no longer receives anything has its final weight.
        now = state.where("passed > 0").agg(
            F.max("growth").alias("most"),
            F.min("growth").alias("least"),
            F.max(F.col("flow") / F.col("weight")).alias("part"),
            F.sum("passed").alias("left"),
        ).first()
        if (now["left"] or 0) * damping / (1 - damping) <= tolerance:
            break
        if now["most"] < 1:
            upper, lower = (g / (1 - g) for g in (now["most"], now["least"]))
            if now["part"] * (upper - lower) / 2 <= tolerance:
                # Each round's weight is in the flow twice, but for what has just arrived.
                rest = (F.col("flow") * (upper + lower) / 2 - F.col("passed")) / 2
                still = F.when(F.col("passed") > 0, F.greatest(rest, none)).otherwise(none)
                break
    weights = materialize(state.select("node", (F.col("weight") + still).alias("weight")), "weights")
    total = weights.agg(F.sum("weight")).first()[0] or 1.0
    return weights.select("node", (F.col("weight") / F.lit(total)).alias("rank"))
