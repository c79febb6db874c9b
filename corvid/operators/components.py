"""Connected components of a graph whose links count in both directions.

The links are rewired, round by round, until each component is a star around its smallest
node. A round has two steps: every node's larger neighbours are handed to its smallest
neighbour, then every node's smaller neighbours are. Distances shrink quickly, so long chains
take few rounds. A node's links are never gathered in one place: its smallest neighbour is an
aggregate, which is joined back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import materialize


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))


def _hand_over_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one (itself, if that is smaller)."""
    best = _smallest_neighbour(edges)
    return edges.join(best, F.col("low") == F.col("node"), "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _hand_over_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    best = _smallest_neighbour(edges)
    ends = F.array(F.col("high"), F.col("low"))
    return (
        edges.join(best, F.col("high") == F.col("node"))
        .select(F.explode(ends).alias("high"), F.col("smallest").alias("low"))
        .where("high != low")
    )


def _digest(edges: DataFrame) -> tuple:
    """Tells two sets of distinct links apart without comparing them row by row."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node of ``links``, rows of (src, dst) where a null dst
    stands for a source without a link: the smallest node of its component.

    Repeated links, self-links and the links' direction make no difference.
    """
    links = materialize(links.select("src", "dst").distinct(), "links")
    edges = links.where("src != dst").select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    before = None
    while True:
        edges = materialize(_hand_over_larger(edges).distinct(), "components")
        edges = materialize(_hand_over_smaller(edges).distinct(), "components")
        now = _digest(edges)
        if now == before:
            break
        before = now
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    return nodes.join(edges, F.col("node") == F.col("high"), "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )
