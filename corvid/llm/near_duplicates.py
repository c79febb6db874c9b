"""Near-duplicate documents: weighted MinHash bands, exact checks, connected classes.

The words of a text, lower-cased and cut at white space, form overlapping shingles. A text
is the multiset of its shingles; two texts are near-duplicates if the multisets' Jaccard
similarity reaches a threshold. BagMinHash signatures cut into bands propose pairs, the
multisets themselves confirm them, and texts joined by chains of such pairs form a class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.llm.bagminhash import GOLDEN, mix, signatures
from corvid.session import materialize

# At a similarity of 0.8 a pair shares a band in 99.6% of cases, at 0.5 in 5%: long bands
# keep groups of texts that are merely related from proposing all their pairs.
BANDS, ROWS = 48, 10
SHORT, LONG = 448, 2048  # bits of the sketches of all texts, and of those hard to tell apart
SLICE = 256  # texts handled at a time; their number needs 8 bits beside a shingle's hash
MAX_SHINGLES = 6_000_000  # remembered by a task that compares texts


def shingles(texts: Sequence[str | None], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 256 texts, each with its count.

    A shingle is a 64-bit number whose top 8 bits are the text's place, so those of a text
    lie together, in order. A text of fewer words is one shingle; an empty one, too.
    """
    split = [(t or "").lower().split() for t in texts]
    split = [s + [""] * (words - len(s)) for s in split]
    flat = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64)
    lengths = np.fromiter(map(len, split), np.int64, len(split))
    total = len(flat) - words + 1
    joined = np.zeros(max(total, 0), np.uint64)
    for i in range(words):
        joined = mix(joined + GOLDEN + flat[i : i + total])
    owner = np.repeat(np.arange(len(split), dtype=np.uint64), lengths)[: max(total, 0)]
    inside = np.arange(max(total, 0)) <= np.repeat(np.cumsum(lengths) - words, lengths)[: max(total, 0)]
    ordered = np.sort((joined >> np.uint64(8) | owner << np.uint64(56))[inside])
    edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
    return ordered[edges], np.diff(np.append(edges, len(ordered)))


def _signatures(texts: Sequence[str | None], words: int, size: int) -> np.ndarray:
    """The signatures of up to 256 texts, each place as a 64-bit number."""
    found, counts = shingles(texts, words)
    owner = (found >> np.uint64(56)).astype(np.int64)
    element = found & np.uint64((1 << 56) - 1)
    return signatures(owner, element, counts, len(texts), size).view(np.uint64)


def _sketches(places: np.ndarray) -> np.ndarray:
    """One bit of each place of the signatures; places that differ agree in it half the time."""
    return np.packbits((mix(places) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)


def band_keys(texts: Sequence[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit key per text and band, and a short sketch of each text.

    Equal keys propose a pair.
    """
    places = _signatures(texts, words, BANDS * ROWS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), 1))
    for row in range(ROWS):
        keys = mix(keys + places[:, row::ROWS] * GOLDEN)
    return keys.view(np.int64), _sketches(places[:, :SHORT])


def long_sketches(texts: DataFrame, words: int) -> DataFrame:
    """The long sketch of each text (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                found = _sketches(_signatures(rows.column(1).to_pylist(), words, LONG))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(list(found), pa.list_(pa.int64()))], names=["id", "sketch"]
                )

    return texts.select("id", "text").mapInArrow(run, "id binary, sketch array<long>")


def _may_be_near(left: str, right: str, bits: int, similarity: float) -> Column:
    """Whether two sketches leave it possible that their texts reach ``similarity``.

    The bound lies four standard deviations beyond the bits expected to differ there, so at
    most one near pair in thirty thousand is lost. For 0.8, short sketches rule out most pairs
    below 0.69, long ones most below 0.75.
    """
    share = (1 - similarity) / 2
    most = bits * share + 4 * (bits * share * (1 - share)) ** 0.5
    differ = [F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))) for i in range(bits // 64)]
    return reduce(Column.__add__, differ) <= most


class Overlaps:
    """Multiset Jaccard similarities of texts; remembers the shingles of the texts it has seen.

    In a group of related texts each one is compared many times, but cut up only once.
    """

    def __init__(self, words: int):
        self.words, self.held = words, 0
        self.known: dict[bytes, tuple[np.ndarray, np.ndarray, int]] = {}

    def learn(self, texts: dict[bytes, str]) -> None:
        """Keep the shingles of up to 256 ``texts``, by id."""
        found, counts = shingles(list(texts.values()), self.words)
        starts = np.searchsorted(found, np.arange(1, len(texts), dtype=np.uint64) << np.uint64(56))
        element = found & np.uint64((1 << 56) - 1)
        for name, a, b in zip(texts, np.split(element, starts), np.split(counts, starts), strict=True):
            self.known[name] = a.copy(), b.copy(), int(b.sum())
        self.held += len(found)

    def forget(self) -> None:
        """Start anew once the shingles held take about 100 MB."""
        if self.held > MAX_SHINGLES:
            self.known.clear()
            self.held = 0

    def __call__(self, left: bytes, right: bytes) -> float:
        (a, in_a, size_a), (b, in_b, size_b) = self.known[left], self.known[right]
        if len(a) < len(b):
            a, in_a, b, in_b = b, in_b, a, in_a
        at = np.minimum(np.searchsorted(a, b), len(a) - 1)
        common = int(np.minimum(in_a[at], in_b)[a[at] == b].sum())
        return common / (size_a + size_b - common)


def _text_id(text: str | Column) -> Column:
    """Names a text by its content, so that equal texts are one from here on."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """Add to each pair (a, b) of text ids whether the texts are near-duplicates."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = Overlaps(words)
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE // 2):
                rows = batch.slice(at, SLICE // 2)
                pairs = list(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True))
                overlap.forget()
                places = {name: (row, side) for row, pair in enumerate(pairs) for side, name in enumerate(pair)}
                new = places.keys() - overlap.known.keys()
                if new:
                    overlap.learn({name: rows.column(2 + places[name][1])[places[name][0]].as_py() for name in new})
                near = pa.array([overlap(a, b) >= similarity for a, b in pairs])
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], near], names=["a", "b", "near"])

    both = (
        pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b")
    )
    return both.mapInArrow(run, "a binary, b binary, near boolean")


def components(edges: DataFrame) -> DataFrame:
    """The connected classes of the graph ``edges`` (a, b): id and the smallest id of its class.

    Large-star and small-star steps in turn link every node to the smallest node it knows
    until nothing changes; the number of rounds grows with the logarithm of the longest
    chain. A node's neighbours are never gathered: each step takes their minimum and joins
    it back. Every round is stored in the shared work folder.
    """

    def stars(edges: DataFrame, large: bool) -> DataFrame:
        ways = edges.union(edges.select("b", "a")) if large else edges
        least = ways.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
        linked = ways.join(least, "a")
        if large:
            return linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
        lower = linked.select(F.col("b").alias("a"), F.col("_least").alias("b"))
        return lower.union(least.select("a", F.col("_least").alias("b")))

    def tidy(edges: DataFrame) -> DataFrame:
        high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        return edges.where(F.col("a") != F.col("b")).select(high, low).distinct()

    edges, last = materialize(tidy(edges), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        last = state
        edges = materialize(tidy(stars(tidy(stars(edges, True)), False)), "links")


def near_duplicate_classes(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a class of near-duplicates.

    Returns doc_id, text_id (a hash of the text), class_id (the smallest doc_id of its
    class), class_size (its rows) and class_text (the text_id that stands for the class, also
    where doc_ids repeat). Null and empty texts are equal texts. Repeated rows
    and repeated ids are kept. Other columns are not read.

    Equal texts are one text for all the work. In a bucket of proposals every text is held
    against the bucket's first. Texts that no chain of near-duplicates joins by then are
    held against one another if longer sketches allow. So a large group costs a few
    comparisons for each text and one for each pair close to the threshold, and
    every proposed pair is compared, ruled out by its sketches, or already in one class.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                rows = batch.slice(at, SLICE)
                found = band_keys(rows.column(2).to_pylist(), words)
                lists = [pa.array(list(f), pa.list_(pa.int64())) for f in found]
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], *lists], names=["doc_id", "id", "keys", "sketch"])

    rows = docs.select("doc_id", _text_id("text").alias("id"), "text")
    signed = materialize(rows.mapInArrow(run, "doc_id long, id binary, keys array<long>, sketch array<long>"), "signatures")
    distinct = signed.groupBy("id").agg(F.any_value("keys").alias("keys"))
    buckets = distinct.select("id", F.explode("keys").alias("key"))
    # Hashed with the key, so that a group meets another first text in every band.
    first = buckets.groupBy("key").agg(
        F.min(F.struct(F.xxhash64("id", "key").alias("draw"), "id"))["id"].alias("first"), F.count("*").alias("n")
    ).where("n > 1")
    shared = materialize(buckets.join(first, "key").where("id != first"), "buckets")
    sketches = signed.groupBy("id").agg(F.any_value("sketch").alias("sketch"))
    pairs = (
        shared.select("id", "first")
        .distinct()
        .join(sketches, "id")
        .join(sketches.select(F.col("id").alias("first"), F.col("sketch").alias("first_sketch")), "first")
        .where(_may_be_near("sketch", "first_sketch", SHORT, similarity))
        .select(F.col("id").alias("a"), F.col("first").alias("b"))
    )

    involved = shared.select("id").union(shared.select("first")).distinct()
    texts = materialize(rows.join(involved, "id", "left_semi").select("id", "text").groupBy("id").agg(F.any_value("text").alias("text")), "texts")
    checked = materialize(_confirm(pairs, texts, words, similarity), "checked")

    near = checked.where("near").select("a", "b")
    placed = shared.where("n > 2").join(components(near), "id", "left").select(
        "key", "id", F.coalesce("root", "id").alias("root")
    )
    split = placed.groupBy("key").agg((F.min("root") != F.max("root")).alias("split")).where("split")
    apart = materialize(placed.join(split, "key").select("key", "id", "root"), "apart")
    unclear = texts.join(apart.select("id").distinct(), "id", "left_semi")
    described = apart.groupBy("id").agg(F.collect_set("key").alias("keys")).join(long_sketches(unclear, words), "id")
    apart = apart.join(materialize(described, "sketches"), "id").select("key", "id", "root", "sketch", "keys")
    others = apart.toDF("other_key", "other", "other_root", "other_sketch", "other_keys")
    different = (F.col("key") == F.col("other_key")) & (F.col("root") < F.col("other_root"))
    possible = _may_be_near("sketch", "other_sketch", LONG, similarity)
    # Texts that share several buckets meet in the one of the least key only.
    once = F.col("key") == F.array_min(F.array_intersect("keys", "other_keys"))
    left = apart.join(others, different & possible & once).select(
        F.greatest("id", "other").alias("a"), F.least("id", "other").alias("b")
    )
    roots = components(near.union(_confirm(left, texts, words, similarity).where("near").select("a", "b")))

    members = signed.select("doc_id", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    classes = members.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "root").select(
        "doc_id", F.col("id").alias("text_id"), "class_id", "class_size", F.col("root").alias("class_text")
    )


def keep_first(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class: that of the smallest doc_id, then text_id."""
    first = F.min(F.struct("doc_id", "text_id")).alias("first")
    kept = classes.groupBy("class_text").agg(first).select(
        F.col("first.doc_id").alias("_kept_doc"), F.col("first.text_id").alias("_kept_text")
    )
    named = docs.withColumn("_text_id", _text_id("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_doc")) & (F.col("_text_id") == F.col("_kept_text"))
    return named.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text_id"]).drop("_text_id")
