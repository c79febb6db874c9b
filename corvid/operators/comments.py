"""Forum comment scoring: group means, polarity split, relative scores, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.session import DEFAULT_BROADCAST_ROWS, broadcast_if_small


def group_average(df: DataFrame, key: str = "subreddit", value: str = "score") -> DataFrame:
    """(key, average): mean of the non-null values of every group that has one.

    Spark keeps a (count, sum) buffer per group inside each task before the shuffle,
    so a group holding a third of all rows costs no more than any other.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.avg(F.col(value).cast("double")).alias("average"))
    )


def split_by_score(df: DataFrame, contains: str = "e", key: str = "subreddit", value: str = "score",
                   author: str = "author") -> DataFrame:
    """Comments of groups whose lower-cased name contains ``contains``, labelled
    ``positive`` (score > 0) or ``negative`` (score <= 0, zero included).
    Rows with a null score are in neither class."""
    return (
        df.where(F.lower(F.col(key)).contains(contains.lower()) & F.col(value).isNotNull())
        .select(
            key, value, author,
            F.when(F.col(value) > 0, F.lit("positive")).otherwise(F.lit("negative")).alias("polarity"),
        )
    )


def _positive_means(df: DataFrame, key: str, value: str) -> DataFrame:
    return group_average(df, key, value).where(F.col("average") > 0)


def _relative(rows: DataFrame, means: DataFrame, key: str, value: str, author: str) -> DataFrame:
    return (
        rows.where(F.col(value).isNotNull())
        .select(key, value, author)
        .join(means, key)
        .select((F.col(value).cast("double") / F.col("average")).alias("relative_score"), author)
    )


def relative_score(df: DataFrame, key: str = "subreddit", value: str = "score", author: str = "author",
                   sort: bool = True) -> DataFrame:
    """(relative_score, author): each comment's score over its group's mean, for groups
    with a positive mean, highest first.

    The means are an aggregate joined back by key. Adaptive execution turns the join
    into a broadcast once the means turn out small, and splits a skewed key's
    partition otherwise.
    """
    out = _relative(df, _positive_means(df, key, value), key, value, author)
    return out.orderBy(F.desc("relative_score"), "author") if sort else out


def relative_score_broadcast(df: DataFrame, key: str = "subreddit", value: str = "score", author: str = "author",
                             max_rows: int = DEFAULT_BROADCAST_ROWS, sort: bool = True) -> DataFrame:
    """``relative_score`` with the means shipped to every task instead of shuffling the
    comments. The means are materialised and counted first; beyond ``max_rows`` groups
    the join falls back to a shuffle join. Groups with a mean <= 0 are dropped."""
    means, _ = broadcast_if_small(_positive_means(df, key, value), max_rows)
    out = _relative(df, means, key, value, author)
    return out.orderBy(F.desc("relative_score"), "author") if sort else out


def score_summary(df: DataFrame, key: str = "subreddit", value: str = "score", author: str = "author") -> DataFrame:
    """Per group: comments, scored, total_score, average, positive, negative, authors.

    ``authors`` is an exact distinct count; Spark plans it as a second aggregation on
    (group, author) pairs, which is balanced even when one group is hot.
    """
    v = F.col(value)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(v).alias("scored"),
        F.coalesce(F.sum(v), F.lit(0)).cast("bigint").alias("total_score"),
        (F.sum(v).cast("double") / F.count(v)).alias("average"),
        F.count(F.when(v > 0, 1)).alias("positive"),
        F.count(F.when(v <= 0, 1)).alias("negative"),
        F.countDistinct(F.col(author)).alias("authors"),
    )


def approx_distinct_authors(df: DataFrame, key: str = "subreddit", author: str = "author", lg_k: int = 12) -> DataFrame:
    """(key, authors_estimate): distinct non-null authors per group, by a sketch of
    2**lg_k registers."""
    return df.groupBy(key).agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(author, lg_k)), F.lit(0)).cast("double").alias("authors_estimate"))


def approx_score_quantiles(df: DataFrame, key: str = "subreddit", value: str = "score",
                           accuracy: int = 10_000) -> DataFrame:
    """(key, n, p50, p90) with quantiles from Spark's mergeable Greenwald-Khanna sketch;
    the rank error is at most n / accuracy."""
    q = F.percentile_approx(F.col(value), [0.5, 0.9], accuracy)
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(key, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def daily_activity(df: DataFrame, key: str = "subreddit", value: str = "score", author: str = "author",
                   created: str = "created_utc") -> DataFrame:
    """(key, day, comments, scored, average, authors) per group and UTC calendar day of
    ``created`` (epoch seconds as text). The day is computed from the seconds, so it
    does not depend on the session time zone; rows whose time does not parse are left out."""
    secs = F.col(created).try_cast("bigint")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(secs / 86400).cast("int"))
    v = F.col(value)
    return (
        df.where(secs.isNotNull())
        .groupBy(F.col(key), day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("comments"),
            F.count(v).alias("scored"),
            (F.sum(v).cast("double") / F.count(v)).alias("average"),
            F.countDistinct(F.col(author)).alias("authors"),
        )
    )
