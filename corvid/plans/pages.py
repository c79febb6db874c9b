"""Jobs over hourly page-view counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import pages as ops
from corvid.plans.common import RE2_UNICODE_SPACE, output_path, table
from corvid.sources.sinks import json_array, write_json, write_lines


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_pagecounts(table(spark, tables_dir, "pagecount_lines"))


def parse_pagecounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, lang, title, views) from lines that carry their hour."""
    return _parsed(spark, tables_dir)


def pagecounts_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, lang, title, views) from lines whose hour is in their file name."""
    return ops.pagecounts_from_files(table(spark, tables_dir, "pagecount_files"))


def content_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, title, views) of English content pages."""
    return ops.content_pages(_parsed(spark, tables_dir)).select("hour", "title", "views")


def hourly_max_views_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Largest views of any English content page per hour, written as
    ``hour<TAB>views`` lines."""
    out = output_path(spark, output, "hourly-max-views")
    write_lines(ops.hourly_max_views(ops.content_pages(_parsed(spark, tables_dir))), out, sep="\t")
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(out).select(
        F.get(parts, 0).alias("hour"), F.get(parts, 1).cast("bigint").alias("views")
    )


def hourly_top_page_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Most viewed English content page per hour, written in hour order as
    ``hour<TAB>[views,"title"]`` lines."""
    out = output_path(spark, output, "hourly-top-page")
    top = ops.hourly_top_page(ops.content_pages(_parsed(spark, tables_dir)))
    top.select(F.concat_ws("\t", "hour", json_array("views", "title")).alias("value")).write.mode(
        "overwrite"
    ).text(out)
    pair = F.parse_json(F.substring_index(F.col("value"), "\t", -1))
    return (
        spark.read.text(out)
        .select(
            F.substring_index(F.col("value"), "\t", 1).alias("hour"),
            F.variant_get(pair, "$[0]", "bigint").alias("views"),
            F.variant_get(pair, "$[1]", "string").alias("title"),
        )
        .orderBy("hour")
    )


def hourly_top_pages_files_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every English content page tied for the most views of its hour (hour from the
    file name), written as JSON records in hour, title order."""
    out = output_path(spark, output, "hourly-top-pages")
    rows = ops.content_pages(ops.pagecounts_from_files(table(spark, tables_dir, "pagecount_files")))
    write_json(ops.hourly_top_pages(rows), out)
    return spark.read.schema("hour string, title string, views int").json(out).orderBy("hour", "title")


def hourly_views_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(hour, lang, lines, views, titles) per hour and language."""
    return ops.hourly_views_by_language(_parsed(spark, tables_dir))


def approx_distinct_titles_per_hour(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated number of distinct titles per hour and language."""
    return ops.approx_distinct_titles(_parsed(spark, tables_dir), lg_k)


PARSE_PAGECOUNTS_SQL = f"""
WITH f AS (SELECT regexp_extract_all(line, '[^{RE2_UNICODE_SPACE}]+') AS f FROM pagecount_lines)
SELECT f[1] AS hour, f[2] AS lang, f[3] AS title,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS views
FROM f WHERE len(f) >= 4
"""

CONTENT_PAGE_VIEWS_SQL = f"""
SELECT hour, title, views FROM ({PARSE_PAGECOUNTS_SQL})
WHERE lang = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
"""

HOURLY_MAX_VIEWS_SQL = f"""
SELECT hour, max(views) AS views FROM ({CONTENT_PAGE_VIEWS_SQL}) WHERE views IS NOT NULL GROUP BY hour
"""

HOURLY_TOP_PAGE_SQL = f"""
SELECT hour, max(views) AS views, arg_min(title, (-views, title)) AS title
FROM ({CONTENT_PAGE_VIEWS_SQL}) WHERE views IS NOT NULL GROUP BY hour ORDER BY hour
"""

PAGECOUNTS_FROM_FILES_SQL = """
WITH p AS (
  SELECT string_split(regexp_extract(file_name, '[^/]*$'), '-') AS n, string_split(line, ' ') AS f
  FROM pagecount_files
)
SELECT n[2] || '-' || substr(n[3], 1, 2) AS hour, f[1] AS lang, f[2] AS title,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS views
FROM p
"""

HOURLY_TOP_PAGES_FILES_SQL = f"""
WITH c AS (
  SELECT hour, title, views FROM ({PAGECOUNTS_FROM_FILES_SQL})
  WHERE lang = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:') AND views IS NOT NULL
)
SELECT hour, title, views FROM c
WHERE views = (SELECT max(views) FROM c c2 WHERE c2.hour = c.hour)
ORDER BY hour, title
"""

HOURLY_VIEWS_BY_LANGUAGE_SQL = f"""
SELECT hour, lang, count(*) AS lines, coalesce(sum(views), 0)::BIGINT AS views,
       count(DISTINCT title) AS titles
FROM ({PARSE_PAGECOUNTS_SQL}) GROUP BY hour, lang
"""


def title_views_across_hours(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k English content titles with the most views over the whole period."""
    return ops.title_views_across_hours(ops.content_pages(_parsed(spark, tables_dir)), k)


TITLE_VIEWS_ACROSS_HOURS_SQL = f"""
WITH t AS (
  SELECT title, coalesce(sum(views), 0)::BIGINT AS views, count(DISTINCT hour) AS hours, count(*) AS lines
  FROM ({CONTENT_PAGE_VIEWS_SQL}) GROUP BY title
)
SELECT row_number() OVER (ORDER BY views DESC, title ASC)::INTEGER AS rank, title, views, hours, lines
FROM t ORDER BY views DESC, title ASC LIMIT 100
"""
