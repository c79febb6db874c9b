"""A Merkle manifest of documents: one hash vouches for all of them, and any single document
can be checked against it with a few sibling hashes.

The leaves of a source, in order of doc_id, are hashed in runs of 16 until one node is left,
the source's subroot; the subroots, in order of source, lead to the root in the same way. An
aligned block of 256 nodes keeps each of its levels as one string of 64 hex digits a node, so
parents are hashes of fixed-width pieces of it, and a node's siblings are the text on its two
sides. The blocks' own nodes are the next round's leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.running import hash_buckets, running_total
from corvid.session import materialize

RUN = 16
BLOCK = RUN * RUN
DIGEST = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf(text: str = "text") -> Column:
    """The hash of a document's fields, each with its length in bytes before it, or ``-`` for
    a null. ``text`` names the column that holds the text."""
    values = [F.col(text if f == "text" else f).cast("string") for f in FIELDS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each ``key`` from 0 in the given order, as ``at``. A large key is
    spread over many tasks."""
    ranged = nodes.repartitionByRange(hash_buckets(nodes.count()), "key", *order)
    chunks = materialize(ranged.withColumn("chunk", F.spark_partition_id()), "ranged")
    return running_total(chunks, ["key"], "chunk", order, F.lit(1), "at").drop("chunk")


def _parents(level: str) -> Column:
    """The hashes of a level's runs, joined."""
    last = F.floor((F.octet_length(level) - 1) / (RUN * DIGEST))
    run = lambda i: F.sha2(F.substr(level, i * RUN * DIGEST + 1, F.lit(RUN * DIGEST)), 256)
    return F.array_join(F.transform(F.sequence(F.lit(0), last.cast("int")), run), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(key, block, nodes, levels, node) from rows of (key, at, node, item).

    ``levels`` holds those levels of the block that have a parent. That depends on how many
    nodes the key has, which the first block shows: if it isn't full, they are all in it.
    """
    first = F.col("block") == 0
    single, short = first & (F.size("nodes") == 1), first & (F.size("nodes") <= RUN)
    return (
        nodes.groupBy("key", F.floor(F.col("at") / BLOCK).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "node", "item"))).alias("nodes"))
        .withColumn("lowest", F.array_join("nodes.node", ""))
        .withColumn("upper", _parents("lowest"))
        .select(
            "key",
            "block",
            "nodes",
            F.when(single, F.array().cast("array<string>"))
            .when(short, F.array("lowest"))
            .otherwise(F.array("lowest", "upper"))
            .alias("levels"),
            F.when(single, F.col("lowest")).when(short, F.col("upper")).otherwise(_parents("upper")).alias("node"),
        )
    )


def _rounds(nodes: DataFrame) -> list[DataFrame]:
    """The stored blocks of every round, up to the one with a single block per key."""
    rounds = []
    while True:
        blocks = materialize(_blocks(nodes), "merkle-blocks")
        rounds.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return rounds
        nodes = blocks.select("key", F.col("block").alias("at"), "node", F.lit(None).cast("string").alias("item"))


def _unfold(rounds: list[DataFrame], tops: DataFrame, kept: list[str]) -> DataFrame:
    """(item, node, path, *kept) of every leaf under the ``tops``, one (key, path, *kept) per
    key. A path lists the siblings (left, right) level by level, from the leaf up."""
    above = tops.withColumn("block", F.lit(0).cast("long"))

    def siblings(level: Column, depth: Column) -> Column:
        place = F.floor(F.col("n.at") % BLOCK / F.pow(F.lit(RUN), depth)).cast("int")
        before = place % RUN * DIGEST
        return F.struct(
            F.substr(level, place * DIGEST - before + 1, before).alias("left"),
            F.substr(level, (place + 1) * DIGEST + 1, F.lit((RUN - 1) * DIGEST) - before).alias("right"),
        )

    for blocks in reversed(rounds):
        above = (
            blocks.select("key", "block", "levels", "nodes")
            .join(above.select("key", "block", "path", *kept), ["key", "block"])
            .select("key", "levels", "path", *kept, F.explode("nodes").alias("n"))
            .select(
                "key",
                F.col("n.at").alias("block"),
                "n.node",
                "n.item",
                F.concat(F.transform("levels", siblings), "path").alias("path"),
                *kept,
            )
        )
    return above


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, *carried) of every document.

    ``path`` lists the siblings (left, right) on the way from the leaf to the root. Columns
    given as ``carried`` are computed from the row and kept beside its leaf. A null source
    comes first and is a source of its own; rows with the same doc_id are ordered by leaf, a
    null doc_id comes first. An empty table gives no rows. Other columns are ignored.
    """
    # Null sorts before any source, and both keep their order as plain text.
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = materialize(
        docs.select(
            key.alias("key"), "doc_id", leaf().alias("node"),
            F.struct("doc_id", *[c.alias(name) for name, c in carried.items()]).alias("item"),
        ),
        "leaves",
    )
    inner = _rounds(_placed(leaves, ["doc_id", "node"]))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    subroots = inner[-1].select(F.lit("").alias("key"), F.col("key").alias("item"), "node")
    outer = _rounds(_placed(subroots, ["item"]))
    root = outer[-1].select("key", no_path.alias("path"), F.col("node").alias("root"))
    tops = _unfold(outer, root, ["root"]).select(
        F.col("item").alias("key"), "path", F.col("node").alias("subroot"), "root"
    )
    found = _unfold(inner, tops, ["subroot", "root"])
    return found.select("item.doc_id", F.col("node").alias("leaf"), "subroot", "root", "path",
                        *[F.col(f"item.{name}") for name in carried])


def proof(path: str = "path") -> Column:
    """All siblings of a path in one string, from the leaf up and left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def folded_root(leaf_hash: str, path: str = "path") -> Column:
    """The root that a leaf leads to with the siblings of ``path``."""
    return F.aggregate(path, F.col(leaf_hash), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))
