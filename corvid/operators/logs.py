"""Web server access logs: parsing, per-host traffic and its correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.logs import ACCESS_LINE, log_time
from corvid.functions.stats import pearson
from corvid.session import materialize


def parse_access_log(lines: DataFrame, col: str = "line") -> DataFrame:
    """(host, datetime, path, bytes) from lines wholly matching
    ``host - - [time ±zone] "METHOD path HTTP/d.d" status bytes``; others are dropped.

    ``datetime`` is the wall-clock time with the zone offset discarded; an impossible
    date gives null and the row stays.
    """
    line = F.col(col)
    return lines.where(line.rlike(ACCESS_LINE)).select(
        F.regexp_extract(line, ACCESS_LINE, 1).alias("host"),
        log_time(F.regexp_extract(line, ACCESS_LINE, 2)).alias("datetime"),
        F.regexp_extract(line, ACCESS_LINE, 3).alias("path"),
        F.regexp_extract(line, ACCESS_LINE, 4).try_cast("bigint").alias("bytes"),
    )


def with_ids(parsed: DataFrame) -> DataFrame:
    """Prefix a random UUID ``id`` to every row, so identical lines stay separate rows."""
    return parsed.select(F.expr("uuid()").alias("id"), *parsed.columns)


def host_traffic(parsed: DataFrame) -> DataFrame:
    """(host, count_requests, sum_request_bytes): rows with non-null bytes and their sum."""
    return parsed.groupBy("host").agg(
        F.count("bytes").alias("count_requests"),
        F.sum("bytes").cast("bigint").alias("sum_request_bytes"),
    )


def traffic_correlation(traffic: DataFrame) -> DataFrame:
    """(r, r2): Pearson correlation over hosts between request count and bytes, in
    doubles so that large byte totals cannot overflow; null when undefined."""
    return traffic.agg(pearson("count_requests", "sum_request_bytes").alias("r")).select(
        "r", (F.col("r") * F.col("r")).alias("r2")
    )


# Taken off the wall-clock time: truncation would pass through the session's time zone.
HOUR = "datetime - make_dt_interval(0, 0, minute(datetime), extract(second FROM datetime))"


def hourly_traffic(parsed: DataFrame) -> DataFrame:
    """(hour, requests, bytes, hosts) per wall-clock hour; rows without a time are left out."""
    return (
        parsed.where(F.col("datetime").isNotNull())
        .groupBy(F.expr(HOUR).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.countDistinct("host").alias("hosts"),
        )
    )


def top_paths(parsed: DataFrame, k: int = 20) -> DataFrame:
    """(rank, path, requests, bytes) of the k most requested paths, ties by path."""
    per_path = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes")
    )
    top = per_path.orderBy(F.desc("requests"), F.asc("path")).limit(k)
    w = Window.orderBy(F.desc("requests"), F.asc("path"))
    return top.select(F.row_number().over(w).alias("rank"), "path", "requests", "bytes")


def approx_distinct_hosts_per_day(parsed: DataFrame, lg_k: int = 12) -> DataFrame:
    """(day, requests, hosts_estimate) per calendar day of the wall-clock time; a sketch of
    2**lg_k registers estimates the hosts."""
    return (
        parsed.where(F.col("datetime").isNotNull())
        .groupBy(F.to_date("datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.hll_sketch_estimate(F.hll_sketch_agg("host", lg_k)).cast("double").alias("hosts_estimate"),
        )
    )


def host_sessions(parsed: DataFrame, gap_minutes: int = 30, partitions: int | None = None) -> DataFrame:
    """(host, requests, sessions): a host's timed requests split into sessions wherever
    more than ``gap_minutes`` pass between consecutive requests. Rows without a time
    are left out.

    Rows are range-partitioned on (host, time), so a host with a large share of the log
    is cut into consecutive chunks on several tasks. A session starts at every
    in-chunk gap above the limit, and at a chunk's first request unless the host's
    previous chunk ended within the limit; the chunk boundaries come from a table with
    one row per chunk. Both counts are summed per host without joining rows.
    """
    spark = parsed.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    rows = parsed.where(F.col("datetime").isNotNull() & F.col("host").isNotNull()).select("host", "datetime")
    ranged = materialize(
        rows.repartitionByRange(n, "host", "datetime").withColumn("chunk", F.spark_partition_id()), "session-chunks"
    )
    within = Window.partitionBy("chunk", "host").orderBy("datetime")
    inner = (
        ranged.select("host", (F.col("datetime") - F.lag("datetime").over(within)).alias("step"))
        .where(F.col("step") > gap)
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("starts"), F.lit(0).cast("bigint").alias("requests"))
    )
    chunks = ranged.groupBy("host", "chunk").agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count(F.lit(1)).alias("rows")
    )
    before = F.lag("last").over(Window.partitionBy("host").orderBy("chunk"))
    edges = (
        chunks.select("host", "rows", (F.col("first") - before).alias("step"))
        .groupBy("host")
        .agg(
            F.count(F.when(F.col("step").isNull() | (F.col("step") > gap), 1)).alias("starts"),
            F.sum("rows").cast("bigint").alias("requests"),
        )
    )
    return (
        edges.unionByName(inner)
        .groupBy("host")
        .agg(F.sum("requests").cast("bigint").alias("requests"), F.sum("starts").cast("bigint").alias("sessions"))
    )
