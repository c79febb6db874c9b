"""Hourly page-view counts: parsing, content filter and per-hour winners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import fields, whole_number


def parse_pagecounts(lines: DataFrame, col: str = "line") -> DataFrame:
    """(hour, lang, title, views) from ``hour lang title views …`` lines split at runs of
    white space. Lines with fewer than four fields give no row; a views field that is
    not a whole number gives null views."""
    f = fields(col)
    return (
        lines.select(f.alias("f"))
        .where(F.size("f") >= 4)
        .select(
            F.col("f")[0].alias("hour"),
            F.col("f")[1].alias("lang"),
            F.col("f")[2].alias("title"),
            whole_number(F.col("f")[3]).alias("views"),
        )
    )


def hour_from_file_name(path: str = "file_name") -> F.Column:
    """``…/pagecounts-20160801-130000.gz`` → ``20160801-13``: after the last '/', the
    second '-' piece, '-', and the first two characters of the third piece."""
    base = F.substring_index(F.col(path), "/", -1)
    return F.concat(
        F.split_part(base, F.lit("-"), F.lit(2)),
        F.lit("-"),
        F.substring(F.split_part(base, F.lit("-"), F.lit(3)), 1, 2),
    )


def pagecounts_from_files(df: DataFrame, path: str = "file_name", col: str = "line") -> DataFrame:
    """(hour, lang, title, views) from ``lang title views bytes`` lines whose hour is in
    their file name. Fields are split at single spaces with no quoting, so a title
    starting with '"' stays one field."""
    parts = F.split(F.col(col), " ")
    return df.select(
        hour_from_file_name(path).alias("hour"),
        F.get(parts, 0).alias("lang"),
        F.get(parts, 1).alias("title"),
        whole_number(F.get(parts, 2)).try_cast("int").alias("views"),
    )


def split_pagecount_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Add lang, title, views, bytes and ``good`` to lines of a page-count file.

    A line is good if single spaces part it into exactly four pieces, none of them empty, and
    the last two are whole numbers of up to 64 bits. The new columns of other lines are null.
    """
    parts = F.split(F.col(col), " ")
    number = lambda i: F.when(F.get(parts, i).rlike(r"^[0-9]+\z"), F.get(parts, i).try_cast("bigint"))
    name = lambda i: F.nullif(F.get(parts, i), F.lit(""))
    cut = F.when(F.size(parts) == 4, F.struct(name(0).alias("lang"), name(1).alias("title"), number(2).alias("views"), number(3).alias("bytes")))
    whole = F.col("_f.lang").isNotNull() & F.col("_f.title").isNotNull() & F.col("_f.views").isNotNull() & F.col("_f.bytes").isNotNull()
    return df.withColumn("_f", cut).withColumn("good", F.coalesce(whole, F.lit(False))).withColumn(
        "_f", F.when(F.col("good"), F.col("_f"))
    ).select("*", "_f.*").drop("_f")


def content_pages(df: DataFrame, lang: str = "en") -> DataFrame:
    """Rows of exactly ``lang`` that are neither ``Main_Page`` nor ``Special:`` pages
    (case-sensitive)."""
    return df.where(
        (F.col("lang") == lang) & (F.col("title") != "Main_Page") & ~F.col("title").startswith("Special:")
    )


def hourly_max_views(df: DataFrame) -> DataFrame:
    """(hour, views): the largest non-null views of each hour."""
    return df.where(F.col("views").isNotNull()).groupBy("hour").agg(F.max("views").alias("views"))


def hourly_top_page(df: DataFrame) -> DataFrame:
    """(hour, views, title): one most viewed page per hour (the smallest title among
    ties), sorted by hour."""
    best = F.min(F.struct((-F.col("views")).alias("neg"), F.col("title").alias("title")))
    return (
        df.where(F.col("views").isNotNull())
        .groupBy("hour")
        .agg(best.alias("b"))
        .select("hour", (-F.col("b.neg")).alias("views"), F.col("b.title").alias("title"))
        .orderBy("hour")
    )


def top_rows_per_group(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Every row whose ``measure`` equals its group's largest (ties and repeats kept).

    ``rank() == 1`` lets Spark keep only each task's leading rows per group before
    the shuffle, so a hot group sends little data.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure))
    return (
        df.where(F.col(group).isNotNull() & F.col(measure).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def hourly_top_pages(df: DataFrame) -> DataFrame:
    """(hour, title, views): every page tied for the most views of its hour, sorted by
    hour and title."""
    return top_rows_per_group(df.select("hour", "title", "views"), "hour", "views").orderBy("hour", "title")


def hourly_views_by_language(df: DataFrame) -> DataFrame:
    """(hour, lang, lines, views, titles) per hour and language."""
    return df.groupBy("hour", "lang").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.countDistinct("title").alias("titles"),
    )


def approx_distinct_titles(df: DataFrame, lg_k: int = 12) -> DataFrame:
    """(hour, lang, titles_estimate): distinct titles by a sketch of 2**lg_k registers."""
    return df.groupBy("hour", "lang").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("title", lg_k)).cast("double").alias("titles_estimate")
    )


def title_views_across_hours(df: DataFrame, k: int = 100) -> DataFrame:
    """(rank, title, views, hours, lines): the k titles with the most views summed over
    all hours, with the number of distinct hours and lines they appear in; ties by
    title. Aggregated in parallel; only each task's top k rows reach the final merge."""
    per_title = df.groupBy("title").agg(
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"),
        F.countDistinct("hour").alias("hours"),
        F.count(F.lit(1)).alias("lines"),
    )
    top = per_title.orderBy(F.desc("views"), F.asc("title")).limit(k)
    w = Window.orderBy(F.desc("views"), F.asc("title"))
    return top.select(F.row_number().over(w).alias("rank"), "title", "views", "hours", "lines")
