"""Daily weather observations: cleaning, temperature ranges and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.pages import top_rows_per_group


def good(df: DataFrame) -> DataFrame:
    """Rows that passed the quality check (null ``qflag``)."""
    return df.where(F.col("qflag").isNull())


def clean_tmax(df: DataFrame, station_prefix: str = "CA") -> DataFrame:
    """(station, date, tmax): good TMAX rows of stations with the prefix, in degrees."""
    return good(df).where(
        F.col("station").startswith(station_prefix) & (F.col("observation") == "TMAX")
    ).select("station", "date", (F.col("value") / 10).alias("tmax"))


def daily_range(df: DataFrame) -> DataFrame:
    """(date, station, range): every good TMAX paired with every good TMIN of the same
    station and date; (tmax - tmin) / 10, integers subtracted first."""
    g = good(df)
    tmax = g.where(F.col("observation") == "TMAX").select("date", "station", F.col("value").alias("tmax"))
    tmin = g.where(F.col("observation") == "TMIN").select("date", "station", F.col("value").alias("tmin"))
    return tmax.join(tmin, ["date", "station"]).select(
        "date", "station", ((F.col("tmax") - F.col("tmin")) / 10).alias("range")
    )


def widest_range(df: DataFrame) -> DataFrame:
    """(date, station, range): every pair with the day's largest range, sorted by date
    and station."""
    return top_rows_per_group(daily_range(df), "date", "range").orderBy("date", "station")


# The widest range per day as one statement; {obs} is bound to the observations.
WIDEST_RANGE_SQL = """
WITH good AS (
  SELECT date, station, observation, value FROM {obs} WHERE qflag IS NULL
), ranges AS (
  SELECT x.date, x.station, (x.value - n.value) / 10 AS range
  FROM good x JOIN good n ON x.date = n.date AND x.station = n.station
  WHERE x.observation = 'TMAX' AND n.observation = 'TMIN'
), ranked AS (
  SELECT date, station, range, rank() OVER (PARTITION BY date ORDER BY range DESC) AS r
  FROM ranges WHERE range IS NOT NULL
)
SELECT date, station, CAST(range AS DOUBLE) AS range FROM ranked WHERE r = 1 ORDER BY date, station
"""


def widest_range_sql(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``widest_range`` stated in SQL; the DataFrame is bound as a parameter, so no
    temporary view is left behind."""
    return spark.sql(WIDEST_RANGE_SQL, obs=df)


def station_day_report(df: DataFrame) -> DataFrame:
    """(station, days, flagged, paired_days, tmax_only, tmin_only, repeated).

    Three aggregations, each combined inside the map tasks before its shuffle:
    distinct rows with their multiplicity, then per station-day, then per station.
    No join and no group is ever gathered whole.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("mult"))
    obs = F.col("observation")
    ok = F.col("qflag").isNull()
    per_day = rows.groupBy("station", "date").agg(
        F.max(F.when(ok & (obs == "TMAX"), 1).otherwise(0)).alias("has_max"),
        F.max(F.when(ok & (obs == "TMIN"), 1).otherwise(0)).alias("has_min"),
        F.sum("mult").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(~ok, F.col("mult")).otherwise(0)).alias("flagged"),
    )
    return per_day.groupBy("station").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("flagged").cast("bigint").alias("flagged"),
        F.sum(F.col("has_max") * F.col("has_min")).cast("bigint").alias("paired_days"),
        F.sum(F.col("has_max") * (1 - F.col("has_min"))).cast("bigint").alias("tmax_only"),
        F.sum(F.col("has_min") * (1 - F.col("has_max"))).cast("bigint").alias("tmin_only"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("repeated"),
    )


def approx_tmax_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(station, n, p50, p95) of non-null tmax from a mergeable quantile sketch."""
    q = F.percentile_approx(F.col("tmax").cast("double"), [0.5, 0.95], accuracy)
    return (
        df.where(F.col("tmax").isNotNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("station", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
    )


def previous_day_features(df: DataFrame) -> DataFrame:
    """Each station-day joined to the same station's row one calendar day earlier.

    (station, date, latitude, longitude, elevation, dayofyear, tmax, yesterday_tmax).
    A missing previous day gives no row, and repeated rows multiply, as an equi-join
    on (station, date - 1) does; a ``lag`` would silently cross gaps.
    """
    today = df.select("station", "date", "latitude", "longitude", "elevation", "tmax")
    yesterday = df.select(
        "station", F.date_add("date", 1).alias("date"), F.col("tmax").alias("yesterday_tmax")
    )
    return today.join(yesterday, ["station", "date"]).select(
        "station", "date", "latitude", "longitude", "elevation",
        F.dayofyear("date").alias("dayofyear"), "tmax", "yesterday_tmax",
    )


def fill_gaps(df: DataFrame) -> DataFrame:
    """(station, date, latitude, longitude, elevation, tmax, filled): one row for every day
    from a station's first reading to its last.

    A reading is a tmax that is neither null nor NaN; repeated ones count once. Days without
    one lie on the straight line between the readings around them. The position is that of
    the latest reading. Only readings are ordered within a station, one per day at most, and
    the days between two of them are added afterwards.
    """
    tmax = F.col("tmax").cast("double")
    readings = (
        df.where(tmax.isNotNull() & ~F.isnan(tmax))
        .groupBy("station", "date")
        .agg(F.min(F.struct(tmax.alias("tmax"), "latitude", "longitude", "elevation")).alias("r"))
    )
    by_date = Window.partitionBy("station").orderBy("date")
    spans = readings.select(
        "station", F.col("date").alias("read"), "r.*",
        F.lead("date").over(by_date).alias("next_read"), F.lead("r.tmax").over(by_date).alias("next_tmax"),
    )
    days = F.sequence("read", F.coalesce(F.date_sub("next_read", 1), "read"))
    part = F.date_diff("date", "read") / F.date_diff("next_read", "read")
    filled = F.col("date") > F.col("read")
    return spans.withColumn("date", F.explode(days)).select(
        "station", "date", "latitude", "longitude", "elevation",
        F.when(filled, F.col("tmax") + (F.col("next_tmax") - F.col("tmax")) * part).otherwise(F.col("tmax")).alias("tmax"),
        filled.alias("filled"),
    )
