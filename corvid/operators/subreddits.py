"""What sets groups of comments apart, and what they share: keywords and common authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import words
from corvid.session import materialize

DELETED = "[deleted]"


def keywords(df: DataFrame, k: int = 20, key: str = "subreddit", text: str = "body") -> DataFrame:
    """(key, rank, word, score): the k words most typical of each group.

    A word's score is the log-likelihood ratio of its count in the group and in all others
    against an equal rate in both; only words more frequent in the group take part. Counts
    are made once, per group and word, and all totals are sums of them. Equal scores are
    ranked by word.
    """
    counts = materialize(
        df.select(key, F.explode(words(text)).alias("word")).groupBy(key, "word").agg(F.count(F.lit(1)).alias("a")),
        "keyword-counts",
    )
    everywhere = counts.groupBy("word").agg(F.sum("a").alias("ab"))
    sizes = counts.groupBy(key).agg(F.sum("a").alias("n"))
    total = F.lit(counts.agg(F.sum("a")).first()[0])
    a, n, b, m = F.col("a"), F.col("n"), F.col("ab") - F.col("a"), total - F.col("n")
    rate = F.col("ab") / total
    score = 2 * (a * F.log(a / (n * rate)) + F.when(b > 0, b * F.log(b / (m * rate))).otherwise(0))
    scored = (
        counts.join(everywhere, "word").join(sizes, key)
        .where((m > 0) & (a / n > b / F.nullif(m, F.lit(0))))
        .select(key, "word", score.alias("score"))
    )
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(key, "rank", "word", "score")


def author_overlap(df: DataFrame, per_task: int = 200) -> DataFrame:
    """(subreddit_a, subreddit_b, shared, authors_a, authors_b, similarity) of every pair of
    subreddits with an author in common; similarity is the Jaccard index of their authors.

    Null and deleted authors name nobody. An author's subreddits meet in blocks of about
    ``per_task``, so one who writes everywhere is spread over many tasks.
    """
    named = df.where(F.col("author").isNotNull() & (F.col("author") != DELETED) & F.col("subreddit").isNotNull())
    members = materialize(named.select("subreddit", "author").distinct(), "members")
    sizes = materialize(members.groupBy("subreddit").agg(F.count(F.lit(1)).alias("authors")), "member-counts")
    breadth = members.groupBy("author").agg(F.ceil(F.count(F.lit(1)) / per_task).alias("blocks"), F.count(F.lit(1)).alias("n"))
    several = members.join(breadth.where("n > 1"), "author")
    one_block = several.select("author", F.pmod(F.xxhash64("subreddit"), "blocks").alias("block"), F.col("subreddit").alias("subreddit_b"))
    all_blocks = several.select(
        "author", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("subreddit").alias("subreddit_a")
    )
    shared = (
        all_blocks.join(one_block, ["author", "block"])
        .where("subreddit_a < subreddit_b")
        .groupBy("subreddit_a", "subreddit_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    size = lambda side: sizes.select(F.col("subreddit").alias(f"subreddit_{side}"), F.col("authors").alias(f"authors_{side}"))
    either = F.col("authors_a") + F.col("authors_b") - F.col("shared")
    return shared.join(size("a"), "subreddit_a").join(size("b"), "subreddit_b").select(
        "subreddit_a", "subreddit_b", "shared", "authors_a", "authors_b", (F.col("shared") / either).alias("similarity")
    )
