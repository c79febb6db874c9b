"""SpotSigs fingerprints: chains of content words behind common words.

Common words are spread evenly over running prose and rare in menus and lists. Every one
of them is an anchor; with the next content words it makes a signature. A text's fingerprint
is the set of its signatures, and two texts are as alike as the Jaccard similarity of their
sets. Everything is built from Spark's own expressions.

The search for similar texts compares few pairs. Sets are partitioned by size, so that a set
only meets its own and the next partition. Two similar sets also share one of their few
rarest signatures; only pairs that do are compared in full.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import materialize

# Common words of English, French, German and Spanish.
ANCHORS = """
a an and are as at be by for from has have in is it of on or that the this to was were with
au aux ce dans de des du elle en et il la le les par pas pour que qui sur un une
auf aus das dem den der die ein eine er es im ist mit nicht sich sie und von zu
al como con del el las lo los más no para por se su una y
""".split()

CHAIN = 3  # content words in a signature
REACH = 12  # words behind an anchor in which they are looked for
FREQUENT = 100_000  # signatures whose counts are known to every task


def signatures(text: Column) -> Column:
    """The sorted set of a text's signatures, as 32-bit numbers.

    A text without an anchor followed by content words, the empty one included, has one
    signature of its own; a null text counts as empty.
    """
    text = F.coalesce(text, F.lit(""))

    def short(value: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(value), 32)

    def chains(words: Column) -> Column:
        def chain(word: Column, at: Column) -> Column:
            behind = F.filter(F.slice(words, at + 2, REACH), lambda w: ~w.isin(ANCHORS) & (w != ""))
            return F.when(word.isin(ANCHORS), F.concat_ws(" ", F.slice(behind, 1, CHAIN)))

        spots = F.transform(words, lambda w, at: F.struct(w.alias("anchor"), chain(w, at).alias("chain")))
        found = F.filter(spots, lambda s: s["chain"] != "")
        return F.array_distinct(F.transform(found, lambda s: short(F.concat_ws(" ", s["anchor"], s["chain"]))))

    # As the variable of a function the words are split once, not once for every word.
    words = F.array(F.split(F.lower(text), r"[^\p{L}\p{N}]+"))
    found = F.flatten(F.transform(words, chains))
    alone = F.array(short(F.concat(F.lit("text "), text)))
    return F.transform(F.array(found), lambda f: F.when(F.size(f) > 0, F.sort_array(f)).otherwise(alone))[0]


def fingerprint(signatures: Column) -> Column:
    """The set as a string: eight hexadecimal digits for each signature, in order."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of signatures."""
    common = F.size(F.array_intersect(left, right))
    return common / (F.size(left) + F.size(right) - common)


def _before(docs: DataFrame) -> DataFrame:
    """Each document's key and size with those of the document before it, by doc_id.

    The documents are sorted by range into parts; the last of a part is handed on to the
    next part, and the very last to the first.
    """
    part = Window.partitionBy("part").orderBy("doc_id", "key")
    this = F.struct("doc_id", "key", "n_chars")
    ordered = materialize(
        docs.repartitionByRange("doc_id", "key").withColumn("part", F.spark_partition_id()), "order"
    )
    ends = ordered.groupBy("part").agg(F.max(this).alias("end"))  # one row per part
    parts = Window.orderBy("part")
    ends = ends.select(
        "part",
        F.coalesce(
            F.lag("end").over(parts),
            F.last("end").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).alias("end"),
    )
    before = F.coalesce(F.lag(this).over(part), "end")
    return ordered.join(F.broadcast(ends), "part").select("key", "copies", before.alias("before")).select(
        "key", "copies", F.col("before.key").alias("before_key"), F.col("before.n_chars").alias("before_chars")
    )


def edited_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text with its second half replaced, and compare.

    ``docs`` has doc_id and text; other columns are not read. The last half of a text's
    characters (rounded down) gives way to as many first characters of the next document
    by doc_id, or all it has; the last document is followed by the first. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited (likeness to the
    edited text), near_next (to the next document's text) and next_id.

    A null text is empty, a null doc_id comes first. Rows that repeat both doc_id and text
    are one document: each gets the same result. Other rows of one doc_id come in an
    arbitrary but fixed order.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64("doc_id", text).alias("key"))
    rows = keyed.groupBy("doc_id", "key").agg(
        F.max(F.length("text")).alias("n_chars"), F.count("*").alias("copies")
    )
    order = _before(rows)
    placed = keyed.join(order, "key")
    heads = placed.select(
        F.col("before_key").alias("key"),
        F.col("doc_id").alias("next_id"),
        F.substring("text", F.lit(1), F.expr("before_chars div 2").cast("int")).alias("head"),
        signatures(F.col("text")).alias("next"),
        F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0))).alias("_copy"),
    ).where("_copy = 1")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    both = placed.select("doc_id", "key", "text").join(heads, "key").select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), size - half), "head").alias("edited"),
        signatures(F.col("text")).alias("own"),
        "next",
        "next_id",
    )
    signed = both.withColumn("changed", signatures(F.col("edited")))
    return signed.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
        "next_id",
    )


def similar_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All documents whose signature sets have a Jaccard similarity of ``threshold`` or more.

    ``docs`` has doc_id and text; other columns are not read. Returns doc_id, other_id and
    likeness. Documents with equal sets stand for one another: each is linked to the one
    with the smallest doc_id (likeness 1), and only that one is linked to the documents with
    other sets. So many copies of a text take as many rows, not their square.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    own = signatures(F.col("text"))
    signed = materialize(docs.select("doc_id", own.alias("own")).withColumn("key", F.sha2(fingerprint(F.col("own")), 256)), "signed")
    grouped = signed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("own").alias("own"))
    sets = materialize(
        grouped.withColumn("size", F.size("own")).withColumn("set", F.monotonically_increasing_id()), "sets"
    )
    copies = signed.select("key", "doc_id").join(sets.select("key", "first_id"), "key").where("doc_id > first_id")
    pairs = _candidates(sets, threshold)
    left = sets.select(F.col("set").alias("left"), F.col("first_id").alias("left_id"), F.col("own").alias("left_own"))
    right = sets.select(F.col("set").alias("right"), F.col("first_id").alias("right_id"), F.col("own").alias("right_own"))
    compared = pairs.join(left, "left").join(right, "right").select(
        F.least("left_id", "right_id").alias("doc_id"),
        F.greatest("left_id", "right_id").alias("other_id"),
        likeness(F.col("left_own"), F.col("right_own")).alias("likeness"),
    )
    return copies.select(F.col("first_id").alias("doc_id"), F.col("doc_id").alias("other_id"), F.lit(1.0).alias("likeness")).union(
        compared.where(F.col("likeness") >= threshold)
    )


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (left, right) of sets that may be similar: near in size, with a rare signature
    in common. The left one is the smaller."""
    # Rounding must not lose a pair at the very threshold.
    slack = 1e-6
    each = sets.select("set", "size", F.explode("own").alias("signature"))
    # Any fixed order of signatures finds all pairs; with the frequent ones last, few others.
    counts = each.groupBy("signature").count().where("count > 1")
    frequent = counts.orderBy(F.desc("count"), "signature").limit(FREQUENT)
    rarest = Window.partitionBy("set").orderBy(F.coalesce("count", F.lit(0)), "signature")
    # A similar set lacks at most size - threshold * size signatures of this one.
    needed = F.col("size") - F.ceil(F.col("size") * threshold - slack) + 1
    step = -math.log(threshold) + slack
    rare = each.join(F.broadcast(frequent), "signature", "left").withColumn("at", F.row_number().over(rarest)).where(
        F.col("at") <= needed
    ).select("set", "size", "signature", F.floor(F.log("size") / step).alias("part"))
    rare = materialize(rare, "rare-signatures")
    small = rare.select(
        "signature",
        F.explode(F.array("part", F.col("part") + 1)).alias("part"),
        F.col("set").alias("left"),
        F.col("size").alias("left_size"),
    )
    large = rare.select("signature", "part", F.col("set").alias("right"), F.col("size").alias("right_size"))
    near = F.col("left_size") >= F.col("right_size") * threshold - slack
    ordered = F.struct("left_size", "left") < F.struct("right_size", "right")
    shared = small.join(large, ["signature", "part"]).where(near & ordered)
    # Past its rarest signatures a set has threshold * size at most. With those that are
    # shared, this bounds what two sets can have in common; similar ones need more.
    reach = F.col("count") + F.ceil(F.col("right_size") * threshold - slack) - 1
    least = (F.col("left_size") + F.col("right_size")) * (threshold / (1 + threshold)) - slack
    return shared.groupBy("left", "right", "left_size", "right_size").count().where(reach >= least).select("left", "right")
