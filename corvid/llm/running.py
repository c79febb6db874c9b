"""Running totals per group that never put a whole group into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, group: list[str], bucket: str, order: list[str], value: Column | str, name: str
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come before.

    The order inside a group is ``bucket``, then ``order``. Each (group, bucket) is summed
    on its own; the totals of earlier buckets, one row per bucket, are added as an offset,
    so a group of any size is spread over as many tasks as it has buckets. Group and
    bucket columns may not be null. Rows equal in every order column take any order.
    """
    value = F.col(value) if isinstance(value, str) else value
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    keys = [*group, bucket]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        *keys,
        F.coalesce(
            F.sum("_total").over(before.partitionBy(*group).orderBy(bucket)), F.lit(0)
        ).alias("_offset"),
    )
    inside = F.coalesce(F.sum(value).over(before.partitionBy(*keys).orderBy(*order)), F.lit(0))
    return (
        df.join(offsets, keys)
        .withColumn(name, (F.col("_offset") + inside).cast("long"))
        .drop("_offset")
    )


def hash_buckets(rows: int, rows_per_bucket: int = 20_000) -> int:
    """How many buckets hold ``rows`` rows at about ``rows_per_bucket`` each."""
    return max(1, math.ceil(rows / rows_per_bucket))
