"""Bounded samples of a table, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hashed_sample(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``docs``, and never more, drawn by a hash of doc_id.

    Smaller tables are taken whole. Each task filters what it reads, so nothing is sorted
    and only the sample itself leaves the tasks.
    """
    total = docs.count()
    if total <= rows:
        return docs
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1_000_000_007)) / 1_000_000_007
    return docs.where(draw < 0.9 * rows / total).limit(rows)
