"""Aggregate expressions for correlation and least-squares fits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson r of two columns in doubles; null when a variance is zero or there are
    fewer than two rows (the built-in ``corr`` raises on a constant column in ANSI mode)."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    sx, sy = F.stddev_pop(xd), F.stddev_pop(yd)
    return F.when(
        (F.count(F.lit(1)) >= 2) & (sx > 0) & (sy > 0),
        F.try_divide(F.covar_pop(xd, yd), sx * sy),
    )


def finite(c: Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
