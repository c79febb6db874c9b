"""Every job over the smallest generated tables, compared with its DuckDB SQL."""

import pytest

from corvid.plans import comments, graph, logs, messages, models, pages, text, weather
from corvid.schemas import COMMENT_SCHEMA, OBSERVATION_SCHEMA

from oracle import assert_same

CASES = [
    (comments.subreddit_polarity_job, comments.SUBREDDIT_POLARITY_SQL),
    (comments.relative_score_job, comments.RELATIVE_SCORE_SQL),
    (comments.relative_score_broadcast_job, comments.RELATIVE_SCORE_SQL),
    (comments.subreddit_score_summary, comments.SUBREDDIT_SCORE_SUMMARY_SQL),
    (comments.author_steps_to_threshold, comments.AUTHOR_STEPS_SQL),
    (comments.mean_steps_to_threshold, comments.MEAN_STEPS_SQL),
    (comments.comment_word_count, comments.COMMENT_WORD_COUNT_SQL),
    (comments.comment_thread_job, comments.COMMENT_THREAD_SQL),
    (comments.subreddit_keywords_job, comments.SUBREDDIT_KEYWORDS_SQL),
    (comments.subreddit_author_overlap, comments.SUBREDDIT_AUTHOR_OVERLAP_SQL),
    (graph.adjacency_to_edges, graph.ADJACENCY_TO_EDGES_SQL),
    (graph.bfs_distances, graph.BFS_DISTANCES_SQL),
    (graph.reachable_nodes, graph.REACHABLE_NODES_SQL),
    (graph.hop_distance_histogram, graph.HOP_DISTANCE_HISTOGRAM_SQL),
    (graph.node_degrees, graph.NODE_DEGREES_SQL),
    (graph.connected_components, graph.CONNECTED_COMPONENTS_SQL),
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.host_traffic, logs.HOST_TRAFFIC_SQL),
    (logs.log_correlation_job, logs.LOG_CORRELATION_SQL),
    (logs.stored_log_correlation_job, logs.LOG_CORRELATION_SQL),
    (logs.hourly_traffic, logs.HOURLY_TRAFFIC_SQL),
    (logs.top_paths, logs.TOP_PATHS_SQL),
    (messages.stream_points, messages.STREAM_POINTS_SQL),
    (messages.points_regression, messages.POINTS_REGRESSION_SQL),
    (models.rgb_to_lab, models.RGB_TO_LAB_SQL),
    (models.colour_label_index, models.COLOUR_LABEL_INDEX_SQL),
    (pages.parse_pagecounts, pages.PARSE_PAGECOUNTS_SQL),
    (pages.pagecounts_from_files, pages.PAGECOUNTS_FROM_FILES_SQL),
    (pages.content_page_views, pages.CONTENT_PAGE_VIEWS_SQL),
    (pages.hourly_max_views_job, pages.HOURLY_MAX_VIEWS_SQL),
    (pages.hourly_top_page_job, pages.HOURLY_TOP_PAGE_SQL),
    (pages.hourly_top_pages_files_job, pages.HOURLY_TOP_PAGES_FILES_SQL),
    (pages.hourly_views_by_language, pages.HOURLY_VIEWS_BY_LANGUAGE_SQL),
    (text.word_count_raw_job, text.WORD_COUNT_RAW_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (text.word_count_ascii_job, text.WORD_COUNT_ASCII_SQL),
    (text.word_count_sorted_job, text.WORD_COUNT_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.word_pairs_job, text.WORD_PAIRS_SQL),
    (weather.daily_temperature_range, weather.DAILY_RANGE_SQL),
    (weather.temp_range_job, weather.WIDEST_RANGE_SQL),
    (weather.temp_range_sql_job, weather.WIDEST_RANGE_SQL),
    (weather.station_day_pairs, weather.STATION_DAY_PAIRS_SQL),
    (weather.previous_day_features, weather.PREVIOUS_DAY_FEATURES_SQL),
    (weather.tmax_gap_fill_job, weather.TMAX_GAP_FILL_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_sorted_outputs_keep_their_order(spark, tables):
    words = [r["word"] for r in text.word_count_sorted_job(spark, tables).collect()]
    assert words == sorted(words)
    ranges = [(r["date"], r["station"]) for r in weather.temp_range_job(spark, tables).collect()]
    assert ranges == sorted(ranges)
    scores = [r["relative_score"] for r in comments.relative_score_job(spark, tables).collect()]
    assert scores == sorted(scores, reverse=True)


def test_word_count_sorted_writes_one_file(spark, tables, scratch):
    out = scratch("sorted")
    text.word_count_sorted_job(spark, tables, output=out)
    files = spark.read.text(out).inputFiles()
    assert len(files) == 1
    words = [r["value"].rsplit(" ", 1)[0] for r in spark.read.text(out).collect()]
    assert len(words) > 1 and words == sorted(words)


def test_json_comment_records_round_trip(spark, tables, scratch):
    src = scratch("comments-json")
    spark.read.parquet(f"{tables}/comments.parquet").select(*COMMENT_SCHEMA.fieldNames()).write.json(src)
    assert_same(comments.subreddit_average_job(spark, src), tables, comments.SUBREDDIT_AVERAGE_SQL)


def test_gzip_csv_observations_round_trip(spark, tables, scratch):
    src = scratch("obs-csv")
    spark.read.parquet(f"{tables}/weather_obs.parquet").select(*OBSERVATION_SCHEMA.fieldNames()).write.option(
        "compression", "gzip").csv(src)
    out = scratch("etl")
    assert_same(weather.weather_etl_job(spark, src, output=out), tables, weather.WEATHER_ETL_SQL)
    assert all(f.endswith(".gz") for f in spark.read.text(out).inputFiles())


def test_polarity_folders(spark, tables, scratch):
    out = scratch("polarity")
    comments.subreddit_polarity_job(spark, tables, output=out)
    assert spark.read.text(f"{out}/positive").count() > 0
    assert spark.read.text(f"{out}/negative").count() > 0


def test_log_load_appends_and_is_read_by_name(spark, tables):
    name = logs.create_log_table(spark)
    first = logs.log_load_job(spark, tables, name).count()
    both = logs.log_load_job(spark, tables, name)
    assert both.count() == 2 * first
    assert both.select("id").distinct().count() == 2 * first
    assert_same(logs.stored_log_correlation_job(spark, tables, name).select("r"), tables,
                "SELECT r FROM (" + logs.LOG_CORRELATION_SQL + ")")


def test_shortest_path_job_writes_rounds_and_path(spark, tables, scratch):
    out = scratch("bfs")
    path = [r["node"] for r in graph.shortest_path_job(spark, tables, source=1, output=out).collect()]
    assert path[0] == 1
    written = [int(r["value"]) for r in spark.read.text(f"{out}/path").collect()]
    assert written == path
    assert spark.read.text(f"{out}/iter-0").count() > 0
    missing = scratch("bfs-missing")
    graph.shortest_path_job(spark, tables, source=1, target=-5, output=missing)
    assert [r["value"] for r in spark.read.text(f"{missing}/path").collect()] == ["invalid destination"]


def test_shortest_path_is_a_shortest_path(spark, tables):
    found = {r["node"]: r["distance"] for r in graph.bfs_distances(spark, tables).collect()}
    edges = {(r["src"], r["dst"]) for r in graph.adjacency_to_edges(spark, tables).collect()}
    path = [r["node"] for r in graph.shortest_path(spark, tables).collect()]
    assert len(path) - 1 == found[path[-1]]
    assert all((a, b) in edges for a, b in zip(path, path[1:]))


@pytest.mark.parametrize("job, sql", [
    (comments.subreddit_daily_activity, comments.SUBREDDIT_DAILY_ACTIVITY_SQL),
    (pages.title_views_across_hours, pages.TITLE_VIEWS_ACROSS_HOURS_SQL),
    (logs.host_sessions, logs.HOST_SESSIONS_SQL),
], ids=["subreddit_daily_activity", "title_views_across_hours", "host_sessions"])
def test_added_job_matches_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), tables, sql)


def test_single_sorted_file_is_in_word_order(spark, tables, scratch):
    out = scratch("sorted-file")
    text.word_count_sorted_job(spark, tables, output=out)
    (path,) = spark.read.text(out).inputFiles()
    with open(path.removeprefix("file:"), encoding="utf-8") as f:
        words = [line.rsplit(" ", 1)[0] for line in f.read().splitlines()]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
