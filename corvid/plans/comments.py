"""Jobs over forum comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import comments as ops
from corvid.operators import text as text_ops
from corvid.operators import subreddits, threads
from corvid.operators.thresholds import mean_steps, steps_to_threshold
from corvid.plans.common import RE2_ASCII_PUNCT, RE2_UNICODE_SPACE, output_path, table
from corvid.schemas import COMMENT_SCHEMA
from corvid.session import store_result
from corvid.sources.readers import read_json
from corvid.sources.sinks import write_json, write_json_arrays


def comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "comments")


def subreddit_average_job(spark: SparkSession, source: str, output: str | None = None, fmt: str = "json") -> DataFrame:
    """Mean score per subreddit from comment records read with the fixed 21-field
    schema, written as JSON records sorted by subreddit."""
    if fmt == "json":
        df = read_json(spark, source, COMMENT_SCHEMA)
    else:
        df = spark.read.schema(COMMENT_SCHEMA).format(fmt).load(source)
    out = output_path(spark, output, "subreddit-average")
    write_json(ops.group_average(df).orderBy("subreddit"), out)
    return spark.read.schema("subreddit string, average double").json(out).orderBy("subreddit")


SUBREDDIT_AVERAGE_SQL = """
SELECT subreddit, avg(score)::DOUBLE AS average
FROM comments WHERE score IS NOT NULL GROUP BY subreddit ORDER BY subreddit
"""


def subreddit_polarity_job(spark: SparkSession, tables_dir: str, output: str | None = None,
                           contains: str = "e") -> DataFrame:
    """Comments of subreddits whose name contains ``contains`` (any case), written as
    [subreddit, score, author] records to ``positive`` and ``negative`` folders."""
    out = output_path(spark, output, "subreddit-polarity")
    kept = ops.split_by_score(comments(spark, tables_dir), contains)
    for polarity in ("positive", "negative"):
        part = kept.where(F.col("polarity") == polarity).select("subreddit", "score", "author")
        write_json_arrays(part, f"{out}/{polarity}")
    parts = []
    for polarity in ("positive", "negative"):
        v = F.parse_json(F.col("value"))
        parts.append(
            spark.read.text(f"{out}/{polarity}").select(
                F.variant_get(v, "$[0]", "string").alias("subreddit"),
                F.variant_get(v, "$[1]", "bigint").alias("score"),
                F.variant_get(v, "$[2]", "string").alias("author"),
                F.lit(polarity).alias("polarity"),
            )
        )
    return parts[0].unionByName(parts[1])


SUBREDDIT_POLARITY_SQL = """
SELECT subreddit, score, author, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity
FROM comments WHERE contains(lower(subreddit), 'e') AND score IS NOT NULL
"""


def _read_relative(spark: SparkSession, path: str) -> DataFrame:
    v = F.parse_json(F.col("value"))
    return (
        spark.read.text(path)
        .select(
            F.variant_get(v, "$[0]", "double").alias("relative_score"),
            F.variant_get(v, "$[1]", "string").alias("author"),
        )
        .orderBy(F.desc("relative_score"), "author")
    )


def relative_score_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every comment's score relative to its subreddit's mean, written highest first
    as [relative_score, author] records."""
    out = output_path(spark, output, "relative-score")
    write_json_arrays(ops.relative_score(comments(spark, tables_dir)), out)
    return _read_relative(spark, out)


def relative_score_broadcast_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """``relative_score_job`` with the subreddit means broadcast to every task (after a
    check of their number) instead of a shuffle join."""
    out = output_path(spark, output, "relative-score-broadcast")
    write_json_arrays(ops.relative_score_broadcast(comments(spark, tables_dir)), out)
    return _read_relative(spark, out)


RELATIVE_SCORE_SQL = """
WITH means AS (
  SELECT subreddit, avg(score) AS average FROM comments WHERE score IS NOT NULL
  GROUP BY subreddit HAVING avg(score) > 0
)
SELECT c.score / m.average AS relative_score, c.author
FROM comments c JOIN means m USING (subreddit)
WHERE c.score IS NOT NULL ORDER BY relative_score DESC
"""


def subreddit_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subreddit: comment count, scored count, total, mean, positive and negative
    counts and distinct authors."""
    return ops.score_summary(comments(spark, tables_dir))


SUBREDDIT_SCORE_SUMMARY_SQL = """
SELECT subreddit, count(*) AS comments, count(score) AS scored,
       coalesce(sum(score), 0)::BIGINT AS total_score,
       CASE WHEN count(score) > 0 THEN sum(score)::DOUBLE / count(score) END AS average,
       count(*) FILTER (WHERE score > 0) AS positive,
       count(*) FILTER (WHERE score <= 0) AS negative,
       count(DISTINCT author) AS authors
FROM comments GROUP BY subreddit
"""


def _author_steps(spark: SparkSession, tables_dir: str, threshold: int) -> DataFrame:
    rows = (
        comments(spark, tables_dir)
        .where(F.col("author").isNotNull() & F.col("score").isNotNull())
        .select("id", "author", "score", "created_utc")
        .dropDuplicates(["id"])
    )
    order = [F.col("created_utc").try_cast("bigint"), F.col("id")]
    return steps_to_threshold(rows, "author", order, "score", threshold)


def author_steps_to_threshold(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """For each author, how many comments in time order it takes for the running score
    to reach ``threshold`` (null if never); copies of a comment count once."""
    return _author_steps(spark, tables_dir, threshold)


def mean_steps_to_threshold(spark: SparkSession, tables_dir: str, threshold: int = 100) -> DataFrame:
    """Mean of ``author_steps_to_threshold`` with the numbers of authors that reach the
    threshold and that do not."""
    return mean_steps(_author_steps(spark, tables_dir, threshold))


AUTHOR_STEPS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (id) id, author, score, created_utc FROM comments
  WHERE author IS NOT NULL AND score IS NOT NULL
), r AS (
  SELECT author, sum(score) OVER w AS run, row_number() OVER w AS pos FROM c
  WINDOW w AS (PARTITION BY author ORDER BY TRY_CAST(created_utc AS BIGINT) ASC NULLS FIRST, id ASC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT author, min(CASE WHEN run >= 100 THEN pos END)::BIGINT AS steps FROM r GROUP BY author
"""

MEAN_STEPS_SQL = f"""
WITH s AS ({AUTHOR_STEPS_SQL})
SELECT avg(steps)::DOUBLE AS mean_steps, count(steps) AS reached,
       count(*) FILTER (WHERE steps IS NULL) AS not_reached
FROM s
"""


def comment_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all comment bodies under the improved word rule."""
    return text_ops.word_count(comments(spark, tables_dir), col="body")


COMMENT_WORD_COUNT_SQL = f"""
SELECT lower(w) AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(body, '[{RE2_ASCII_PUNCT}{RE2_UNICODE_SPACE}]+')) AS w FROM comments)
WHERE w <> '' GROUP BY lower(w)
"""


def approx_distinct_authors_per_subreddit(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated number of distinct authors per subreddit (HyperLogLog++)."""
    return ops.approx_distinct_authors(comments(spark, tables_dir), lg_k=lg_k)


def approx_score_quantiles_per_subreddit(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile score per subreddit."""
    return ops.approx_score_quantiles(comments(spark, tables_dir), accuracy=accuracy)

STREAMING_SUBREDDIT_AVERAGE_SQL = """
SELECT subreddit, count(*) AS comments, avg(score)::DOUBLE AS average
FROM comments WHERE score IS NOT NULL GROUP BY subreddit
"""


def subreddit_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comments, scored comments, mean score and distinct authors per subreddit and UTC day."""
    return ops.daily_activity(comments(spark, tables_dir))


SUBREDDIT_DAILY_ACTIVITY_SQL = """
SELECT subreddit, DATE '1970-01-01' + CAST(floor(TRY_CAST(created_utc AS BIGINT) / 86400) AS INTEGER) AS day,
       count(*) AS comments, count(score) AS scored,
       CASE WHEN count(score) > 0 THEN sum(score)::DOUBLE / count(score) END AS average,
       count(DISTINCT author) AS authors
FROM comments WHERE TRY_CAST(created_utc AS BIGINT) IS NOT NULL
GROUP BY 1, 2
"""


def comment_thread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(root, subreddit, comments, depth, authors) of every conversation: a comment that
    answers no other one, with all direct and indirect replies to it."""
    return store_result(spark, lambda: threads.conversations(comments(spark, tables_dir)), "comment-threads")


COMMENT_THREAD_SQL = """
WITH RECURSIVE c AS MATERIALIZED (
  SELECT id, any_value(CASE WHEN starts_with(parent_id, 't1_') THEN substr(parent_id, 4) END) AS up,
         any_value(subreddit) AS subreddit, any_value(author) AS author
  FROM comments GROUP BY id
),
t AS (
  SELECT id, id AS root, 0 AS depth, author FROM c WHERE up IS NULL OR up NOT IN (SELECT id FROM c)
  UNION ALL
  SELECT c.id, t.root, t.depth + 1, c.author FROM t JOIN c ON c.up = t.id
)
SELECT t.root, any_value(r.subreddit) AS subreddit, count(*) AS comments, max(t.depth)::INTEGER AS depth,
       count(DISTINCT t.author) AS authors
FROM t JOIN c r ON r.id = t.root GROUP BY t.root
"""


def subreddit_keywords_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """(subreddit, rank, word, score): the k words that set each subreddit apart."""
    return subreddits.keywords(comments(spark, tables_dir), k)


SUBREDDIT_KEYWORDS_SQL = f"""
WITH c AS (
  SELECT subreddit, lower(w) AS word, count(*) AS a
  FROM (SELECT subreddit, unnest(regexp_split_to_array(body, '[{RE2_ASCII_PUNCT}{RE2_UNICODE_SPACE}]+')) AS w FROM comments)
  WHERE w <> '' GROUP BY ALL
), t AS (
  SELECT subreddit, word, a, sum(a) OVER (PARTITION BY subreddit) AS n,
         sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER () - n AS m FROM c
), s AS (
  SELECT subreddit, word, 2 * (a * ln(a / (n * (a + b) / (n + m))) +
         CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (m * (a + b) / (n + m))) END) AS score
  FROM t WHERE m > 0 AND a / n > b / m
)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, word)::INTEGER AS rank, word, score
FROM s QUALIFY rank <= 20
"""


def subreddit_author_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors each pair of subreddits shares, and how similar that makes them."""
    return subreddits.author_overlap(comments(spark, tables_dir))


SUBREDDIT_AUTHOR_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT subreddit, author FROM comments WHERE author <> '[deleted]'),
n AS (SELECT subreddit, count(*) AS authors FROM m GROUP BY subreddit),
s AS (
  SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared
  FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL
)
SELECT s.*, a.authors AS authors_a, b.authors AS authors_b, shared / (a.authors + b.authors - shared) AS similarity
FROM s JOIN n a ON a.subreddit = subreddit_a JOIN n b ON b.subreddit = subreddit_b
"""
