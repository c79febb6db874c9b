"""Approximate nearest neighbours by multiprobe p-stable hashing.

A table hashes a vector by ``hashes`` random projections, each cut into bins of ``width``.
A near vector often lies just across a bin's edge, so a query also visits the buckets next
to its own, in the order of their estimated chance to hold neighbours: the sum of squared
distances to the edges crossed. The candidates of all tables are merged and ranked by
their exact distance. Bins are as wide as the spread of the vectors asks for, and a query
that meets too few candidates is compared with all vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import materialize

# Queries sent to the tasks at a time.
BLOCK = 512


@dataclass(frozen=True)
class Index:
    """The hash functions; they depend on the dimension and spread of the vectors alone.

    ``scale`` is the usual distance of a vector from the mean of all; ``width`` is in its units.

    At the defaults, neighbours at 0.8 of the usual distance are found in over nine of ten
    cases; nearer ones are hardly ever missed. Lower ``width`` or ``tables`` for data
    whose neighbours are nearer.
    """

    dimension: int
    tables: int = 40
    hashes: int = 6
    width: float = 1.15
    probes: int = 100
    seed: int = 0
    scale: float = 1.0

    def _functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        random = np.random.default_rng(self.seed)
        n = self.tables * self.hashes
        lines = random.standard_normal((self.dimension, n))
        return lines, random.uniform(0, self.width, n), random.integers(-(2**62), 2**62, self.hashes) | 1

    def _bins(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bucket of each vector in each table, and its place inside the bins (0 to 1)."""
        lines, shift, mix = self._functions()
        place = ((vectors @ lines / self.scale + shift) / self.width).reshape(-1, self.tables, self.hashes)
        bins = np.floor(np.clip(place, -(2.0**40), 2.0**40))
        return (bins.astype(np.int64) * mix).sum(2), place - bins, mix

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return self._bins(vectors)[0]

    def visits(self, queries: np.ndarray) -> np.ndarray:
        """The buckets each query visits, by table, best first: (queries, tables, probes)."""
        own, place, mix = self._bins(queries)
        moves = np.array(list(product((0, -1, 1), repeat=self.hashes)))
        cost = place**2 @ (moves == -1).T + (1 - place) ** 2 @ (moves == 1).T
        best = np.argsort(cost, axis=2, kind="stable")[:, :, : self.probes]
        return own[:, :, None] + (moves * mix).sum(1)[best]


def candidates(buckets: np.ndarray, visits: np.ndarray) -> np.ndarray:
    """Which rows each query meets in any table: a (queries, rows) mask."""
    met = np.zeros((len(visits), len(buckets)), bool)
    for table in range(buckets.shape[1]):
        order = np.argsort(buckets[:, table], kind="stable")
        ordered, wanted = buckets[order, table], visits[:, table].ravel()
        first, last = np.searchsorted(ordered, wanted, "left"), np.searchsorted(ordered, wanted, "right")
        full = np.flatnonzero(last > first)
        sizes = (last - first)[full]
        rows = np.arange(sizes.sum()) + np.repeat(first[full] - np.cumsum(sizes) + sizes, sizes)
        met[np.repeat(full // visits.shape[2], sizes), order[rows]] = True
    return met


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, **index: float) -> DataFrame:
    """The ``k`` nearest of ``vectors`` found for each of ``queries``.

    Both have vec_id and embedding; other columns are not read. Returns query_id, rank
    (from 1), vec_id and score, the Euclidean distance in double precision; ties go to the
    smaller vec_id. A row with the query's own id is no candidate; null, zero and
    non-finite vectors take no part, and vectors meet only those of their own dimension.
    Further keyword arguments are those of ``Index``.

    A query that meets fewer than ``k`` candidates is searched again among all vectors, so
    only a table with fewer others gives fewer rows.

    Queries go to the tasks in blocks of bounded size. Each task hashes the vectors it
    reads, batch by batch, and returns its ``k`` best per query, so no bucket and no group of
    copies is ever gathered in one place.
    """
    rows = vectors.where(_usable(F.col("embedding"))).select("vec_id", "embedding")
    wanted = queries.where(_usable(F.col("embedding"))).select("vec_id", "embedding")
    indexes = {d: Index(d, **{"scale": scale, **index}) for d, scale in _scales(rows).items()}
    met = materialize(_searched(rows, wanted, k, indexes), "neighbours")
    enough = met.groupBy("query_id").count().where(F.col("count") >= k).select("query_id")
    short = wanted.join(enough, F.col("vec_id") == F.col("query_id"), "left_anti")
    found = met.join(enough, "query_id", "left_semi").union(_searched(rows, short, k, {}))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _scales(rows: DataFrame) -> dict[int, float]:
    """The root mean square distance from the mean, for the vectors of each dimension."""
    spread = Summarizer.variance(array_to_vector(F.col("embedding")))
    variances = rows.groupBy(F.size("embedding")).agg(spread).collect()
    scales = {dimension: float(np.sqrt(np.sum(v.toArray()))) for dimension, v in variances}
    return {d: scale if 0 < scale < np.inf else 1.0 for d, scale in scales.items()}


def _searched(rows: DataFrame, wanted: DataFrame, k: int, indexes: dict[int, Index]) -> DataFrame:
    """The ``k`` best rows of each batch for each query; of all rows where there is no index."""
    schema = "query_id long, vec_id long, score double"
    wanted = wanted.select("vec_id", "embedding", F.size("embedding"))
    waiting, parts = wanted.orderBy(F.size("embedding"), "vec_id").toLocalIterator(), []
    while block := list(islice(waiting, BLOCK)):
        for dimension in sorted({r[2] for r in block}):
            ids = np.array([r[0] for r in block if r[2] == dimension], np.int64)
            points = np.array([r[1] for r in block if r[2] == dimension], np.float64)
            search = _search(ids, points, indexes.get(dimension), k)
            same = rows.where(F.size("embedding") == dimension)
            parts.append(same.mapInArrow(search, schema))
        if len(parts) > 8:
            parts = [materialize(_union(parts), "neighbours")]
    return _union(parts) if parts else rows.sparkSession.createDataFrame([], schema)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def _search(ids: np.ndarray, points: np.ndarray, index: Index | None, k: int):
    """A function for mapInArrow: the best rows of each batch for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = index.visits(points) if index else None
        # What rounding can change in a squared distance, as a share of both squared lengths.
        error = 4 * points.shape[1] * np.finfo(np.float64).eps
        lengths = (points**2).sum(1)
        for batch in batches:
            if not batch.num_rows:
                continue
            vec_ids = batch.column(0).to_numpy(zero_copy_only=False)
            rows = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = rows.reshape(-1, points.shape[1])
            met = vec_ids != ids[:, None]
            if index:
                met &= candidates(index.buckets(rows), visits)
            # Squared distances by matrix product are close; the best are measured exactly.
            row_lengths = (rows**2).sum(1)
            rough = lengths[:, None] + row_lengths - 2 * points @ rows.T
            rough[~met] = np.inf
            out = []
            for query, line in enumerate(rough):
                slack = error * (lengths[query] + row_lengths)
                edge = np.partition(line + slack, k - 1)[k - 1] if len(line) > k else np.inf
                near = np.flatnonzero((line - slack <= edge) & met[query])
                score = np.sqrt(((rows[near] - points[query]) ** 2).sum(1))
                best = np.lexsort((vec_ids[near], score))[:k]
                out.append((np.full(len(best), ids[query]), vec_ids[near][best], score[best]))
            columns = [np.concatenate(c) for c in zip(*out, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in columns], names=["query_id", "vec_id", "score"]
            )

    return run
