"""Mix sources to target weights by a low-discrepancy schedule of equal-word blocks.

The documents of a source are shuffled and cut into blocks of about ``block_words`` words;
a document belongs to the block it starts in. Slot ``t`` of the mixture takes the source
into whose share of the cumulative weights the point ``frac((t + 1) * golden ratio)``
falls, so every stretch of slots holds the sources near their weights. The r-th slot of a
source takes its r-th block, starting over when the blocks run out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.running import hash_buckets, running_total
from corvid.session import materialize

# 2**64 divided by the golden ratio: multiples modulo 2**64 are the golden-ratio points.
GOLDEN_STEP = 0x9E3779B97F4A7C15
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_out(total: float, sizes: Sequence[float], weights: Sequence[float], most: float) -> list[float]:
    """Split ``total`` by weight with no share above ``most`` times its size.

    What a full source can't take is shared again by weight among the others.
    """
    caps = np.asarray(sizes, float) * most
    weights = np.asarray(weights, float)
    shares, open_ = np.zeros(len(caps)), np.ones(len(caps), bool)
    while open_.any():
        rest = max(0.0, total - shares[~open_].sum())
        shares[open_] = rest * weights[open_] / weights[open_].sum()
        over = open_ & (shares > caps)
        if not over.any():
            break
        shares[over] = caps[over]
        open_ &= ~over
    return shares.tolist()


@dataclass(frozen=True)
class Source:
    """One source of the mixture; ``limit`` is its target in whole words."""

    number: int
    name: str | None
    size: int
    target: float
    block_words: int

    @property
    def limit(self) -> int:
        return int(self.target + 1e-6)

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)

    @property
    def slots(self) -> int:
        """Blocks the mixture takes, counted once for every time they are taken."""
        if not self.size:
            return 0
        rounds, rest = divmod(self.limit, self.size)
        return rounds * self.blocks + -(-rest // self.block_words)


def plan_sources(
    docs: DataFrame, weights: Sequence[float], share: float, most: float, block_words: int
) -> list[Source]:
    """Targets of all sources, by code point with null last; ``weights`` repeat.

    One short row per source comes to the driver: the mixture's configuration, whose size
    doesn't depend on the number of documents.
    """
    rows = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in rows]
    shares = share_out(share * sum(sizes), sizes, [weights[i % len(weights)] for i in range(len(rows))], most)
    return [
        Source(i, r["source"], r["size"], t, block_words)
        for i, (r, t) in enumerate(zip(rows, shares, strict=True))
    ]


def schedule(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Which block each slot takes: slot, number (of the source), round, block.

    The points give each source its number of slots to within a few; the last blocks of a
    source that got too few follow at the end, and slots beyond a source's need are left
    out, so slot numbers are in order but may have gaps.
    """
    needed = np.array([s.slots for s in sources], np.int64)
    total = int(needed.sum())
    edges = np.cumsum(needed) / max(total, 1)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            t = batch["id"].to_numpy().astype(np.uint64) + np.uint64(1)
            point = (t * np.uint64(GOLDEN_STEP)) / 2.0**64
            number = np.minimum(np.searchsorted(edges, point, side="right"), len(edges) - 1)
            yield pd.DataFrame({"slot": batch["id"], "number": number.astype(np.int32)})

    slots = spark.range(total).mapInPandas(draw, "slot long, number int")
    slots = slots.withColumn("_chunk", F.expr("slot div 50000"))
    ranked = running_total(slots, ["number"], "_chunk", ["slot"], F.lit(1), "rank")
    drawn = {r["number"]: r["count"] for r in slots.groupBy("number").count().collect()}
    short = [(s.number, drawn.get(s.number, 0), s.slots, s.blocks) for s in sources if s.slots]
    table = spark.createDataFrame(short or [(-1, 0, 0, 1)], "number int, drawn long, slots long, blocks long")
    late = (
        table.where("drawn < slots")
        .select("number", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("rank"))
        .select((F.lit(total) + F.col("rank")).alias("slot"), "number", "rank")
    )
    return (
        ranked.select("slot", "number", "rank")
        .union(late)
        .join(F.broadcast(table), "number")  # one row per source
        .where("rank < slots")
        .selectExpr("slot", "number", "cast(rank div blocks as int) round", "rank % blocks block")
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Decide how often, where and how far the mixture takes each document.

    ``docs`` has source, doc_id and size (words, not null); its other columns are carried
    along. Sources weigh ``weights`` in turn and share ``share`` times all words, but none
    gets more than ``most`` times its own. Returns one row per row of ``docs``: ``row``
    (all its columns), source_size, target, and visits, an array of (slot, words) in slot
    order: each visit takes the document's first ``words`` words. Only the document at
    which a source reaches its target is cut short. Documents without words get no visit;
    repeated rows count as documents of their own. The same rows, weights and seed give
    the same mixture.
    """
    spark = docs.sparkSession
    sources = plan_sources(docs, weights, share, most, block_words)
    table = spark.createDataFrame(
        [(s.number, s.name, s.size, s.target, s.limit) for s in sources],
        "number int, _source string, source_size long, target double, limit_words long",
    )
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        F.xxhash64(F.lit(seed), "doc_id", "size").alias("_order"),
    )
    numbered = (
        rows.join(table, F.col("row.source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_words", F.col("row.size"))
        .withColumn("_id", F.col("row.doc_id"))
        .withColumn("_bucket", F.pmod("_order", F.lit(hash_buckets(docs.count()))))
    )
    placed = running_total(numbered, ["number"], "_bucket", ["_order", "_id", "_words"], "_words", "_start")
    taken = (
        schedule(spark, sources)
        .groupBy("number", "block")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "round"))).alias("_slots"))
    )

    def words(slot: Column) -> Column:
        left = F.col("limit_words") - slot["round"] * F.col("source_size") - F.col("_start")
        return F.struct(slot["slot"].alias("slot"), F.greatest(F.lit(0), F.least("_words", left)).alias("words"))

    visits = F.filter(F.transform("_slots", words), lambda v: v["words"] > 0)
    none = F.array().cast("array<struct<slot:bigint,words:bigint>>")
    return (
        placed.withColumn("block", F.expr(f"_start div {block_words}"))
        .join(taken, ["number", "block"], "left")
        .select("row", "source_size", "target", F.coalesce(visits, none).alias("visits"))
    )


def mixed_documents(mixture: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mixture as documents, one row per visit, in slot order.

    A visit that takes a document in part keeps its text up to the last word taken.
    """
    visit = mixture.select("row", F.explode("visits").alias("visit"))
    whole = F.col("visit.words") >= F.col("row.size")
    # Cut behind every word: each part is a word with the white space before it.
    parts = F.split(F.col("row.text"), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    cut = F.array_join(F.slice(parts, 1, F.col("visit.words").cast("int")), "")
    text = F.when(whole, F.col("row.text")).otherwise(cut)
    fields = {c: F.col(f"row.`{c}`") for c in columns} | {"text": text}
    if "n_chars" in fields:
        fields["n_chars"] = F.length(text).cast("long")
    return (
        visit.repartitionByRange(F.col("visit.slot"))
        .sortWithinPartitions("visit.slot")
        .select(*(fields[c].alias(c) for c in columns))
    )


def mixed(docs: DataFrame, **settings) -> DataFrame:
    """``mixed_documents`` of the mixture of ``docs`` (doc_id, source, text and others).

    Only ids and sizes go through the mixture. Texts join it by their row's place in its
    file, so that they are moved once to meet their visits and once to get in order.
    ``settings`` are those of ``mix``. A column ``size`` of the documents is kept as it is.
    """
    place = [F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        placed = docs.select("*", *place)
    except AnalysisException:  # not read from files
        placed = materialize(docs, "documents").select("*", *place)
    sized = placed.select("_file", "_row", "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = mix(materialize(sized, "sizes"), **settings).where("size(visits) > 0")
    visits = taken.select("row._file", "row._row", F.col("row.size").alias("_size"), "visits")
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "size"]
    own = [F.col("size").alias("_own_size")] if "size" in docs.columns else []
    row = F.struct(*columns, *own, F.col("_size").alias("size")).alias("row")
    names = ["_own_size" if c == "size" else c for c in docs.columns]
    found = placed.join(visits, ["_file", "_row"]).select(row, "visits")
    return mixed_documents(found, names).withColumnsRenamed({"_own_size": "size"} if own else {})
