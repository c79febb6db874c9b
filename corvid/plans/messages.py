"""Batch jobs over the message topic of ``"x y"`` points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import messages as ops
from corvid.plans.common import table


def stream_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(partition, offset, x, y) per message."""
    return ops.stream_points(table(spark, tables_dir, "xy_messages"))


def points_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(n, alpha, beta): least-squares line through every complete point of the topic."""
    return ops.regression(ops.stream_points(table(spark, tables_dir, "xy_messages")))


STREAM_POINTS_SQL = """
WITH p AS (SELECT "partition", "offset", string_split(decode(value), ' ') AS f FROM xy_messages),
n AS (
  SELECT "partition", "offset",
         CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[1] AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[2] AS DOUBLE) END AS y
  FROM p
)
SELECT "partition", "offset",
       CASE WHEN isfinite(x) THEN x END AS x, CASE WHEN isfinite(y) THEN y END AS y
FROM n
"""

POINTS_REGRESSION_SQL = f"""
SELECT count(*) AS n, regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta
FROM ({STREAM_POINTS_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL
"""

STREAMING_REGRESSION_SQL = f"""
SELECT regr_intercept(y, x) AS alpha, regr_slope(y, x) AS beta
FROM ({STREAM_POINTS_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL
"""
