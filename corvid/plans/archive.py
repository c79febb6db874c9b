"""An archive of hourly page-count files, into which each file is loaded once.

The archive is a folder:

- ``lines``: the good lines, divided by day,
- ``rejected``: all other lines, unchanged, with the name of their file,
- ``files``: what each file brought,
- ``loads``: one row per finished load, written last.

Every row belongs to a load, and readers pass over loads without a row in ``loads``. A load
that breaks off is therefore as if it had never begun, and the next one starts its files
afresh. Run one load at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.pages import hour_from_file_name, split_pagecount_lines
from corvid.plans.common import output_path, table
from corvid.sources.readers import read_pagecount_files

LINES = "file_name string, hour string, lang string, title string, views bigint, bytes bigint, day string, load string"
REJECTED = "file_name string, line string, load string"
FILES = "file_name string, hour string, loaded bigint, rejected bigint, views bigint, load string"
LOADS = "load string"


def _stored(spark: SparkSession, archive: str, part: str, schema: str) -> DataFrame:
    """A part of the archive, empty if nothing has been written to it yet."""
    try:
        return spark.read.schema(schema).parquet(f"{archive}/{part}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], schema)


def _finished(spark: SparkSession, archive: str, part: str, schema: str) -> DataFrame:
    loads = _stored(spark, archive, "loads", LOADS).distinct()
    return _stored(spark, archive, part, schema).join(loads, "load", "left_semi")


def archived_lines(spark: SparkSession, archive: str) -> DataFrame:
    """(file_name, hour, lang, title, views, bytes, day) of all good lines."""
    return _finished(spark, archive, "lines", LINES).drop("load")


def rejected_lines(spark: SparkSession, archive: str) -> DataFrame:
    """(file_name, line) of all rejected lines."""
    return _finished(spark, archive, "rejected", REJECTED).drop("load")


def archive_report(spark: SparkSession, archive: str) -> DataFrame:
    """(hour, files, loaded, rejected, views) per hour of the archive."""
    return (
        _finished(spark, archive, "files", FILES)
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("files"), *[F.sum(c).alias(c) for c in ("loaded", "rejected", "views")])
    )


def load_lines(lines: DataFrame, archive: str) -> None:
    """Load those files of ``lines`` (file_name, line) that the archive doesn't hold yet."""
    spark = lines.sparkSession
    load = uuid.uuid4().hex
    known = _finished(spark, archive, "files", FILES).select("file_name")
    new = split_pagecount_lines(lines.join(known, "file_name", "left_anti")).withColumn("hour", hour_from_file_name())
    good = new.where("good").withColumns({"day": F.substring_index("hour", "-", 1), "load": F.lit(load)})
    bad = new.where("not good").withColumn("load", F.lit(load))
    write = lambda df, part, *by: df.write.mode("append").partitionBy(*by, "load").parquet(f"{archive}/{part}")
    write(good.select("file_name", "hour", "lang", "title", "views", "bytes", "day", "load"), "lines", "day")
    write(bad.select("file_name", "line", "load"), "rejected")
    brought = _stored(spark, archive, "lines", LINES).where(F.col("load") == load)
    refused = _stored(spark, archive, "rejected", REJECTED).where(F.col("load") == load)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    rows = brought.select("file_name", one.alias("loaded"), none.alias("rejected"), "views").unionByName(
        refused.select("file_name", none.alias("loaded"), one.alias("rejected"), none.alias("views"))
    )
    files = rows.groupBy("file_name").agg(*[F.sum(c).alias(c) for c in ("loaded", "rejected", "views")])
    write(files.select("file_name", hour_from_file_name().alias("hour"), "loaded", "rejected", "views", F.lit(load).alias("load")), "files")
    if not _stored(spark, archive, "files", FILES).where(F.col("load") == load).isEmpty():
        spark.createDataFrame([(load,)], LOADS).coalesce(1).write.mode("append").parquet(f"{archive}/loads")


def load_folder(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """Load the plain and gzip files of ``folder`` that the archive doesn't hold yet, and
    report on the whole archive. Files loaded before aren't read again, even if they have
    changed since."""
    # Only the names are listed: the files' content is a column that isn't read.
    listed = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file_name"))
    known = _finished(spark, archive, "files", FILES).select("file_name")
    new = [r["file_name"] for r in listed.join(known, "file_name", "left_anti").collect()]
    if new:
        load_lines(read_pagecount_files(spark, new), archive)
    return archive_report(spark, archive)


def pagecount_archive_job(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Load the page-count files of ``tables_dir`` into ``archive``, each once, and report what
    every hour brought: (hour, files, loaded, rejected, views)."""
    archive = output_path(spark, archive, "pagecount-archive")
    load_lines(table(spark, tables_dir, "pagecount_files"), archive)
    return archive_report(spark, archive)


PAGECOUNT_ARCHIVE_SQL = """
WITH p AS (
  SELECT file_name, string_split(regexp_extract(file_name, '[^/]*$'), '-') AS n, string_split(line, ' ') AS f
  FROM pagecount_files
), g AS (
  SELECT file_name, n[2] || '-' || substr(n[3], 1, 2) AS hour, f,
         len(f) = 4 AND f[1] <> '' AND f[2] <> '' AND regexp_full_match(f[3], '[0-9]+')
           AND regexp_full_match(f[4], '[0-9]+') AS good
  FROM p
)
SELECT hour, count(DISTINCT file_name) AS files, count(*) FILTER (WHERE good) AS loaded,
       count(*) FILTER (WHERE NOT good) AS rejected,
       coalesce(sum(CASE WHEN good THEN f[3]::BIGINT END), 0)::BIGINT AS views
FROM g GROUP BY hour
"""
