"""How many ordered values it takes for a running sum to reach a threshold, per key.

A plain window ``partitionBy(key).orderBy(order)`` would put every row of a key in
one task, so a key holding a third of the table would run on one core. Instead the
rows are range-partitioned on (key, order): a hot key is cut into consecutive
chunks, one per partition. Running sums are taken within each chunk, every chunk
gets the total of the key's earlier chunks as an offset (a small table with one row
per chunk), and the first position where offset + running sum reaches the
threshold is the answer. This is a parallel prefix sum over sorted data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corvid.session import materialize


def steps_to_threshold(df: DataFrame, key: str, order: list[str | Column], value: str, threshold: float,
                       partitions: int | None = None) -> DataFrame:
    """(key, steps): 1-based position of the first row, in ``order``, at which the running
    sum of ``value`` is >= ``threshold``; null when it never gets there.

    ``order`` must be unique within a key. Rows with a null key or value are ignored.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_o{i}" for i in range(len(order_cols))]
    rows = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("k"), F.col(value).alias("v"), *[c.alias(nm) for c, nm in zip(order_cols, names)]
    )
    # Consecutive chunks of each key, stable once written (partition ids must not move).
    ranged = materialize(
        rows.repartitionByRange(n, "k", *names).withColumn("chunk", F.spark_partition_id()), "chunks"
    )

    within = Window.partitionBy("chunk", "k").orderBy(*names).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "k", "chunk",
        F.sum("v").over(within).alias("run"),
        F.count(F.lit(1)).over(within).alias("pos"),
    )
    chunks = ranged.groupBy("k", "chunk").agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("k").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        "k", "chunk",
        F.coalesce(F.sum("total").over(before), F.lit(0)).alias("sum_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
    )
    hit = F.when(F.col("run") + F.col("sum_before") >= F.lit(threshold), F.col("pos") + F.col("rows_before"))
    return (
        local.join(offsets, ["k", "chunk"])
        .groupBy("k")
        .agg(F.min(hit).cast("bigint").alias("steps"))
        .withColumnRenamed("k", key)
    )


def mean_steps(steps: DataFrame) -> DataFrame:
    """(mean_steps, reached, not_reached) over the output of ``steps_to_threshold``."""
    return steps.agg(
        F.avg(F.col("steps").cast("double")).alias("mean_steps"),
        F.count("steps").alias("reached"),
        F.count(F.when(F.col("steps").isNull(), 1)).alias("not_reached"),
    )


def mean_steps_to_threshold(df: DataFrame, key: str, order: list[str | Column], value: str,
                            threshold: float) -> DataFrame:
    """(mean_steps, reached, not_reached) of ``steps_to_threshold`` over all keys."""
    return mean_steps(steps_to_threshold(df, key, order, value, threshold))
