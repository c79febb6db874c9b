"""Jobs over web server access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import logs as ops
from corvid.plans.common import table
from corvid.schemas import ACCESS_LOG_SCHEMA
from corvid.session import fresh_name, fresh_path
from corvid.sources.sinks import append_table, create_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_access_log(table(spark, tables_dir, "log_lines"))


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, datetime, path, bytes) of every line in common log format."""
    return _parsed(spark, tables_dir)


def host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, count_requests, sum_request_bytes) per host."""
    return ops.host_traffic(_parsed(spark, tables_dir))


def log_correlation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(r, r2): correlation over hosts between request count and total bytes."""
    return ops.traffic_correlation(ops.host_traffic(_parsed(spark, tables_dir)))


def hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, requests, bytes, hosts) per hour."""
    return ops.hourly_traffic(_parsed(spark, tables_dir))


def top_paths(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(rank, path, requests, bytes) of the k most requested paths."""
    return ops.top_paths(_parsed(spark, tables_dir), k)


def approx_distinct_hosts_per_day(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """(day, requests, hosts_estimate) per day."""
    return ops.approx_distinct_hosts_per_day(_parsed(spark, tables_dir), lg_k)


def host_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """(host, requests, sessions): visits per host, a new one after a quiet gap."""
    return ops.host_sessions(_parsed(spark, tables_dir), gap_minutes)


def create_log_table(spark: SparkSession, name: str | None = None, location: str | None = None) -> str:
    """Create an empty stored access-log table keyed by ``id``; returns its name."""
    name = name or fresh_name("access_log")
    create_table(spark, name, ACCESS_LOG_SCHEMA, location or fresh_path(spark, name))
    return name


def load_access_log(lines: DataFrame, table_name: str) -> DataFrame:
    """Parse log lines, give each row a new UUID and append the rows to the existing
    stored table ``table_name``; returns the stored table."""
    append_table(ops.with_ids(ops.parse_access_log(lines)), table=table_name)
    return lines.sparkSession.table(table_name)


def stored_traffic_correlation(spark: SparkSession, table_name: str) -> DataFrame:
    """(r, r2) over the per-host traffic of a stored access-log table, read by name."""
    return ops.traffic_correlation(ops.host_traffic(spark.table(table_name)))


def log_load_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Parse the log lines, give every row a new UUID and append them to the stored
    table ``target`` (created empty first when omitted). Not idempotent: loading the
    same lines twice stores every row twice, as each load draws new ids."""
    name = target or create_log_table(spark)
    return load_access_log(table(spark, tables_dir, "log_lines"), name)


def stored_log_correlation_job(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Correlation between per-host request count and bytes, read from the stored table
    ``source`` by name (loaded from the log lines first when omitted)."""
    name = source or create_log_table(spark)
    if source is None:
        log_load_job(spark, tables_dir, name)
    return stored_traffic_correlation(spark, name)


PARSE_ACCESS_LOG_SQL = r"""
WITH m AS (
  SELECT line FROM log_lines
  WHERE regexp_matches(line, '^(\S+) - - \[(\S+) [+-]\d+\] "[A-Z]+ (\S+) HTTP/\d\.\d" \d+ (\d+)$')
)
SELECT regexp_extract(line, '^(\S+) - - ', 1) AS host,
       try_strptime(regexp_extract(line, '^\S+ - - \[(\S+) ', 1), '%d/%b/%Y:%H:%M:%S') AS datetime,
       regexp_extract(line, '"[A-Z]+ (\S+) HTTP/', 1) AS path,
       CAST(regexp_extract(line, ' (\d+)$', 1) AS BIGINT) AS bytes
FROM m
"""

HOST_TRAFFIC_SQL = f"""
SELECT host, count(bytes) AS count_requests, sum(bytes)::BIGINT AS sum_request_bytes
FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY host
"""

LOG_CORRELATION_SQL = f"""
WITH t AS ({HOST_TRAFFIC_SQL}),
s AS (SELECT count(*) AS n, covar_pop(count_requests::DOUBLE, sum_request_bytes::DOUBLE) AS c,
             stddev_pop(count_requests::DOUBLE) AS sx, stddev_pop(sum_request_bytes::DOUBLE) AS sy FROM t)
SELECT CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN c / (sx * sy) END AS r,
       CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN (c / (sx * sy)) * (c / (sx * sy)) END AS r2
FROM s
"""

HOURLY_TRAFFIC_SQL = f"""
SELECT date_trunc('hour', datetime) AS hour, count(*) AS requests, sum(bytes)::BIGINT AS bytes,
       count(DISTINCT host) AS hosts
FROM ({PARSE_ACCESS_LOG_SQL}) WHERE datetime IS NOT NULL GROUP BY 1
"""

TOP_PATHS_SQL = f"""
WITH p AS (SELECT path, count(*) AS requests, sum(bytes)::BIGINT AS bytes FROM ({PARSE_ACCESS_LOG_SQL}) GROUP BY path)
SELECT row_number() OVER (ORDER BY requests DESC, path ASC)::INTEGER AS rank, path, requests, bytes
FROM p ORDER BY requests DESC, path ASC LIMIT 20
"""

HOST_SESSIONS_SQL = f"""
WITH p AS (SELECT host, datetime FROM ({PARSE_ACCESS_LOG_SQL}) WHERE datetime IS NOT NULL),
g AS (SELECT host, datetime - lag(datetime) OVER (PARTITION BY host ORDER BY datetime) AS step FROM p)
SELECT host, count(*) AS requests,
       count(*) FILTER (WHERE step IS NULL OR step > INTERVAL 30 MINUTES) AS sessions
FROM g GROUP BY host
"""
