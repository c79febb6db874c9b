"""Physical-plan checks: work stays in the JVM, filters and column pruning reach the
Parquet scan, and hot-group operators limit rows before the shuffle."""

import pytest

from corvid.operators import comments as comment_ops
from corvid.operators import pages as page_ops
from corvid.operators import weather as weather_ops
from corvid.plans import comments, logs, messages, pages, text, weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


LAZY = [
    comments.subreddit_score_summary, comments.comment_word_count, comments.subreddit_daily_activity,
    comments.approx_distinct_authors_per_subreddit, comments.approx_score_quantiles_per_subreddit,
    logs.parse_access_log, logs.host_traffic, logs.log_correlation_job, logs.hourly_traffic, logs.top_paths,
    logs.approx_distinct_hosts_per_day, messages.stream_points, messages.points_regression,
    pages.parse_pagecounts, pages.pagecounts_from_files, pages.content_page_views, pages.hourly_views_by_language,
    pages.title_views_across_hours, pages.approx_distinct_titles_per_hour, text.top_words,
    text.approx_distinct_words, weather.daily_temperature_range, weather.station_day_pairs,
    weather.previous_day_features, weather.approx_tmax_quantiles_per_station,
]


@pytest.mark.parametrize("job", LAZY, ids=[j.__name__ for j in LAZY])
def test_no_python_in_the_plan(spark, tables, job):
    text_plan = plan(job(spark, tables))
    assert not any(node in text_plan for node in PYTHON_NODES)


def test_frequent_words_use_one_arrow_step(spark, tables):
    assert "MapInPandas" in plan(text.approx_top_words(spark, tables))


def test_weather_filters_reach_the_scan(spark, tables):
    obs = spark.read.parquet(f"{tables}/weather_obs.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        p = plan(weather_ops.clean_tmax(obs))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = p.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("IsNull(qflag)", "StringStartsWith(station,CA)", "EqualTo(observation,TMAX)"):
        assert f in pushed
    assert "ReadSchema: struct<station:string,date:string,observation:string,value:int,qflag:string>" in p


def test_relative_score_reads_three_columns(spark, tables):
    df = spark.read.parquet(f"{tables}/comments.parquet")
    p = plan(comment_ops.relative_score(df))
    assert "ReadSchema: struct<author:string,score:bigint,subreddit:string>" in p
    assert "PushedFilters: [IsNotNull(score), IsNotNull(subreddit)]" in p


def test_top_per_group_limits_before_the_shuffle(spark, tables):
    lines = spark.read.parquet(f"{tables}/pagecount_lines.parquet")
    p = plan(page_ops.hourly_top_pages(page_ops.content_pages(page_ops.parse_pagecounts(lines))))
    assert "WindowGroupLimit" in p


def test_group_means_combine_before_the_shuffle(spark, tables):
    df = spark.read.parquet(f"{tables}/comments.parquet")
    p = plan(comment_ops.group_average(df))
    assert "partial_avg" in p
