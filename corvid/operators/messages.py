"""Points carried as ``"x y"`` message payloads, and least-squares fits over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.functions.stats import finite


# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _number(piece) -> F.Column:
    v = piece.try_cast("double")
    return F.when(piece.rlike(DECIMAL) & finite(v), v)


def stream_points(messages: DataFrame) -> DataFrame:
    """(partition, offset, x, y) per message; ``value`` is decoded as UTF-8 and split at
    single spaces. A missing, empty, non-numeric, NaN or infinite piece gives null.
    Works on batch and streaming DataFrames alike."""
    parts = F.split(F.col("value").cast("string"), " ")
    return messages.select(
        "partition", "offset",
        _number(F.get(parts, 0)).alias("x"),
        _number(F.get(parts, 1)).alias("y"),
    )


def regression(points: DataFrame) -> DataFrame:
    """(n, alpha, beta): least-squares intercept and slope of y on x over the complete
    points; null when fewer than two points or all x are equal.

    ``regr_*`` keep five running sums, so this is one pass with partial aggregation
    and, on a stream, a single row of state.
    """
    used = points.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return used.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("y", "x").alias("alpha"),
        F.regr_slope("y", "x").alias("beta"),
    )


def running_regression(points: DataFrame) -> DataFrame:
    """(alpha, beta) over all complete points; on a stream, kept up to date per batch."""
    return regression(points).select("alpha", "beta")
