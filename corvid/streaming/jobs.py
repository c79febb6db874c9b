"""Streaming jobs: the batch operators applied to streams, with checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import logs as log_ops
from corvid.operators import messages as message_ops
from corvid.operators import pages as page_ops
from corvid.operators import replies
from corvid.operators import text as text_ops
from corvid.operators import weather as weather_ops
from corvid.streaming.runner import DEFAULT_SNAPSHOT_EVERY, DEFAULT_TIMEOUT, await_done, latest, start_updates


def subreddit_average_updates(comments: DataFrame) -> DataFrame:
    """(subreddit, comments, average) over the scored comments seen so far."""
    return (
        comments.where(F.col("score").isNotNull())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), F.avg(F.col("score").cast("double")).alias("average"))
    )


def word_count_updates(lines: DataFrame, col: str = "line") -> DataFrame:
    """(word, count) of the improved word rule over the lines seen so far."""
    return text_ops.word_count(lines, col)


def host_traffic_updates(lines: DataFrame, col: str = "line") -> DataFrame:
    """(host, count_requests, sum_request_bytes) over the log lines seen so far."""
    return log_ops.host_traffic(log_ops.parse_access_log(lines, col))


def hourly_max_views_updates(lines: DataFrame, col: str = "line") -> DataFrame:
    """(hour, views): hourly maxima of English content pages seen so far."""
    return page_ops.hourly_max_views(page_ops.content_pages(page_ops.parse_pagecounts(lines, col)))


def regression_updates(messages: DataFrame) -> DataFrame:
    """(alpha, beta): least-squares fit over every complete point seen so far."""
    return message_ops.running_regression(message_ops.stream_points(messages))


def run_updates(spark: SparkSession, agg: DataFrame, keys: list[str], checkpoint: str, output: str,
                timeout: float | None = None, snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
                partial: bool = False) -> DataFrame:
    """Run an update-mode aggregate over what is available now (resuming from
    ``checkpoint``), then return its current result. See ``await_done`` for ``timeout``
    and ``partial``."""
    await_done(start_updates(agg, checkpoint, output, keys, snapshot_every), timeout, partial)
    return latest(spark, output, agg.schema, keys)


def streaming_subreddit_average(spark: SparkSession, comments: DataFrame, checkpoint: str, output: str,
                                timeout: float | None = None) -> DataFrame:
    """Mean score per subreddit over a comment stream."""
    return run_updates(spark, subreddit_average_updates(comments), ["subreddit"], checkpoint, output, timeout)


def streaming_word_count(spark: SparkSession, lines: DataFrame, checkpoint: str, output: str,
                         timeout: float | None = None) -> DataFrame:
    """Word counts over a stream of text lines."""
    return run_updates(spark, word_count_updates(lines), ["word"], checkpoint, output, timeout)


def streaming_host_traffic(spark: SparkSession, lines: DataFrame, checkpoint: str, output: str,
                           timeout: float | None = None) -> DataFrame:
    """Per-host request count and bytes over a stream of log lines."""
    return run_updates(spark, host_traffic_updates(lines), ["host"], checkpoint, output, timeout)


def streaming_hourly_max_views(spark: SparkSession, lines: DataFrame, checkpoint: str, output: str,
                               timeout: float | None = None) -> DataFrame:
    """Hourly maximum views of English content pages over a stream of page counts."""
    return run_updates(spark, hourly_max_views_updates(lines), ["hour"], checkpoint, output, timeout)


def streaming_regression(spark: SparkSession, messages: DataFrame, checkpoint: str, output: str,
                         timeout: float = DEFAULT_TIMEOUT) -> DataFrame:
    """Intercept and slope over a topic of ``"x y"`` messages, re-emitted after every
    batch; returns the latest (alpha, beta) after at most ``timeout`` seconds."""
    return run_updates(spark, regression_updates(messages), [], checkpoint, output, timeout, partial=True)


def streaming_weather_etl(spark: SparkSession, observations: DataFrame, checkpoint: str, output: str,
                          timeout: float | None = None) -> DataFrame:
    """Append good Canadian maximum temperatures from arriving observation files to
    ``output`` as gzip JSON; the file sink's log keeps every row exactly once."""
    q = (
        weather_ops.clean_tmax(observations)
        .writeStream.format("json")
        .option("compression", "gzip")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    await_done(q, timeout)
    return spark.read.schema("station string, date string, tmax double").json(output)


def streaming_log_load(spark: SparkSession, lines: DataFrame, checkpoint: str, table: str,
                       timeout: float | None = None) -> DataFrame:
    """Append parsed log lines with fresh UUIDs to the stored table ``table``.

    The table's file sink commits each batch once; a batch replayed after a failure
    draws new ids but its earlier, uncommitted files are never read. Readers of the
    table then see only files in the sink's log, so give a stream its own table rather
    than one that batch loads also append to.
    """
    q = (
        log_ops.with_ids(log_ops.parse_access_log(lines))
        .writeStream.option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .toTable(table)
    )
    await_done(q, timeout)
    return spark.table(table)


def streaming_reply_times(spark: SparkSession, comments: DataFrame, checkpoint: str, output: str,
                          timeout: float | None = None) -> DataFrame:
    """Append (id, parent, subreddit, seconds) of every reply to ``output`` as Parquet, once
    both the reply and the comment it answers have arrived.

    Comments are kept in the checkpointed state for good, as an answer may come at any time.
    That state grows with the stream: on a cluster, choose a state store that keeps it on
    disk (``spark.sql.streaming.stateStore.providerClass``). The file sink's log keeps every
    row exactly once across restarts.
    """
    q = (
        replies.reply_times(comments)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    await_done(q, timeout)
    return spark.read.schema("id string, parent string, subreddit string, seconds bigint").parquet(output)


REPLY_TIMES_SQL = """
WITH c AS (
  SELECT id, any_value(parent_id) AS parent_id, any_value(subreddit) AS subreddit,
         any_value(created_utc)::BIGINT AS written
  FROM comments GROUP BY id
)
SELECT r.id, p.id AS parent, r.subreddit, r.written - p.written AS seconds
FROM c r JOIN c p ON r.parent_id = 't1_' || p.id
"""
