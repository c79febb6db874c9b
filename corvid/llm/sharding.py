"""Shards by a weighted hash tree: region, then rack, then shard.

At every level a document draws one child by weighted rendezvous hashing: child ``c`` of
weight ``w`` scores ``-ln(u) / w`` with ``u`` hashed from the key and the child, and the
lowest score wins. A child wins in proportion to its weight. When a weight rises, the only
documents that change sides at that level are those the heavier child gains; inside
subtrees whose weights stay, nothing moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.running import hash_buckets, running_total

# weights[region][rack][shard]; shards are numbered in this order.
Tree = Sequence[Sequence[Sequence[float]]]


def even_tree(shards: int, per_rack: int = 4, racks: int = 3) -> Tree:
    """A tree of ``shards`` shards of weight 1, filled region by region."""
    full = [[1.0] * min(per_rack, shards - at) for at in range(0, shards, per_rack)]
    return [full[at : at + racks] for at in range(0, len(full), racks)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, numbered last, in a region of its own.

    That region is the only subtree whose weight changes, so whatever shards the tree has,
    documents move into the new shard only.
    """
    return [*tree, [[weight]]]


def _draw(key: Column, level: int, children: Column) -> Column:
    """The number of the child that ``key`` draws from array<struct<node, weight>>."""

    def score(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), child["node"]), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((-F.ln(uniform) / child["weight"]).alias("score"), child["node"].alias("node"))

    return F.array_min(F.transform(children, score))["node"]


def _children(nodes: list[tuple[int, float]]) -> Column:
    return F.array(
        *(F.struct(F.lit(n).alias("node"), F.lit(float(w)).alias("weight")) for n, w in nodes if w > 0)
    )


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard, from 0, that ``key`` falls into. A null key is a key like any other.

    Shards of weight 0 take nothing; at least one weight must be positive.
    """
    regions, racks, shards = [], [], []
    rack_no = shard_no = 0
    for region_no, region in enumerate(tree):
        in_region = []
        for rack in region:
            shards.append(_children([(shard_no + i, w) for i, w in enumerate(rack)]))
            in_region.append((rack_no, sum(rack)))
            rack_no, shard_no = rack_no + 1, shard_no + len(rack)
        racks.append(_children(in_region))
        regions.append((region_no, sum(w for _, w in in_region)))
    if not any(w > 0 for _, w in regions):
        raise ValueError("the tree has no shard of positive weight")
    region = _draw(key, 1, _children(regions))
    rack = _draw(key, 2, F.get(F.array(*racks), region))
    return _draw(key, 3, F.get(F.array(*shards), rack))


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree, key: str = "doc_id") -> DataFrame:
    """Put every row of ``docs`` into a shard and number the rows of each shard from 0.

    Returns ``key``, size (UTF-8 bytes of the text plus 8; a null text has none),
    text_crc32 (of the UTF-8 bytes; 0 for a null text), shard, grown_shard (its shard
    under the tree ``grown``) and slot. Rows that share a key, null included, share a
    shard; repeated rows each take a slot of their own. Other columns are not read.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + F.lit(8)
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    buckets = hash_buckets(docs.count())
    placed = docs.select(
        F.col(key),
        size.alias("size"),
        crc.alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(buckets)).alias("_bucket"),
    )
    return running_total(
        placed, ["shard"], "_bucket", [key, "text_crc32", "size"], F.lit(1), "slot"
    ).drop("_bucket")
