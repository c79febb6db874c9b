"""Jobs over daily weather observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import weather as ops
from corvid.plans.common import output_path, table
from corvid.schemas import OBSERVATION_SCHEMA
from corvid.sources.readers import read_csv
from corvid.sources.sinks import write_csv, write_json


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "weather_obs")


def weather_etl_job(spark: SparkSession, source: str, output: str | None = None, fmt: str = "csv") -> DataFrame:
    """Good maximum temperatures of Canadian stations in degrees, from headerless CSV
    observations read with the fixed 8-field schema, written as gzip JSON."""
    if fmt == "csv":
        obs = read_csv(spark, source, OBSERVATION_SCHEMA)
    else:
        obs = spark.read.schema(OBSERVATION_SCHEMA).format(fmt).load(source)
    out = output_path(spark, output, "weather-etl")
    write_json(ops.clean_tmax(obs), out, compression="gzip")
    return spark.read.schema("station string, date string, tmax double").json(out)


WEATHER_ETL_SQL = """
SELECT station, date, value / 10 AS tmax FROM weather_obs
WHERE qflag IS NULL AND starts_with(station, 'CA') AND observation = 'TMAX'
"""


def daily_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(date, station, range) of every good TMAX/TMIN pair of a station-day."""
    return ops.daily_range(observations(spark, tables_dir))


DAILY_RANGE_SQL = """
WITH good AS (SELECT * FROM weather_obs WHERE qflag IS NULL)
SELECT x.date, x.station, (x.value - n.value) / 10 AS range
FROM good x JOIN good n ON x.date = n.date AND x.station = n.station
WHERE x.observation = 'TMAX' AND n.observation = 'TMIN'
"""

WIDEST_RANGE_SQL = f"""
WITH r AS ({DAILY_RANGE_SQL}),
m AS (SELECT date, max(range) AS best FROM r GROUP BY date)
SELECT r.date, r.station, r.range FROM r JOIN m ON r.date = m.date AND r.range = m.best
ORDER BY r.date, r.station
"""


def _write_ranges(spark: SparkSession, ranges: DataFrame, out: str) -> DataFrame:
    write_csv(ranges, out)
    return spark.read.schema("date string, station string, range double").csv(out).orderBy("date", "station")


def temp_range_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stations with the widest range of each day, written as headerless CSV sorted by
    date and station."""
    out = output_path(spark, output, "temp-range")
    return _write_ranges(spark, ops.widest_range(observations(spark, tables_dir)), out)


def temp_range_sql_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """``temp_range_job`` stated as one SQL statement."""
    out = output_path(spark, output, "temp-range-sql")
    return _write_ranges(spark, ops.widest_range_sql(spark, observations(spark, tables_dir)), out)


def station_day_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: days, flagged rows, paired days, days with only one reading, repeats."""
    return ops.station_day_report(observations(spark, tables_dir))


STATION_DAY_PAIRS_SQL = """
WITH d AS (
  SELECT station, date,
         max(CASE WHEN qflag IS NULL AND observation = 'TMAX' THEN 1 ELSE 0 END) AS has_max,
         max(CASE WHEN qflag IS NULL AND observation = 'TMIN' THEN 1 ELSE 0 END) AS has_min
  FROM weather_obs GROUP BY station, date
), s AS (
  SELECT station, count(*) AS days, sum(has_max * has_min)::BIGINT AS paired_days,
         sum(has_max * (1 - has_min))::BIGINT AS tmax_only, sum(has_min * (1 - has_max))::BIGINT AS tmin_only
  FROM d GROUP BY station
), r AS (
  SELECT station, count(*) AS rows, count(*) FILTER (WHERE qflag IS NOT NULL) AS flagged
  FROM weather_obs GROUP BY station
), u AS (
  SELECT station, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM weather_obs) GROUP BY station
)
SELECT s.station, s.days, r.flagged, s.paired_days, s.tmax_only, s.tmin_only,
       (r.rows - u.distinct_rows)::BIGINT AS repeated
FROM s JOIN r USING (station) JOIN u USING (station)
"""


def approx_tmax_quantiles_per_station(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 95th percentile of tmax per station."""
    return ops.approx_tmax_quantiles(table(spark, tables_dir, "tmax_daily"), accuracy)


def previous_day_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station-day with the station's tmax of the previous calendar day."""
    return ops.previous_day_features(table(spark, tables_dir, "tmax_daily"))


PREVIOUS_DAY_FEATURES_SQL = """
SELECT t.station, t.date, t.latitude, t.longitude, t.elevation, dayofyear(t.date)::INTEGER AS dayofyear,
       t.tmax, y.tmax AS yesterday_tmax
FROM tmax_daily t JOIN tmax_daily y ON t.station = y.station AND y.date = t.date - INTERVAL 1 DAY
"""


def tmax_gap_fill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's maximum temperatures without missing days, gaps filled by straight lines."""
    return ops.fill_gaps(table(spark, tables_dir, "tmax_daily"))


TMAX_GAP_FILL_SQL = """
WITH r AS (SELECT DISTINCT * FROM tmax_daily WHERE tmax IS NOT NULL AND NOT isnan(tmax)),
d AS (
  SELECT station, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM r GROUP BY station
)
SELECT d.station, d.date, b.latitude, b.longitude, b.elevation,
       CASE WHEN b.date = d.date THEN b.tmax::DOUBLE
            ELSE b.tmax::DOUBLE + (a.tmax::DOUBLE - b.tmax::DOUBLE) * (d.date - b.date) / (a.date - b.date) END AS tmax,
       b.date <> d.date AS filled
FROM d ASOF JOIN r b ON d.station = b.station AND d.date >= b.date
       ASOF JOIN r a ON d.station = a.station AND d.date <= a.date
"""
