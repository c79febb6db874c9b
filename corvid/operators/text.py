"""Word counts over text lines.

Each count is ``explode`` then ``groupBy().count()``: Spark combines counts inside
each map task before the shuffle, so only distinct words per task cross the network.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.text import ASCII_WORD_SEPARATORS, RAW_SEPARATORS, WORD_SEPARATORS, words
from corvid.session import materialize


def explode_words(df: DataFrame, col: str = "line", separators: str = WORD_SEPARATORS, lower: bool = True) -> DataFrame:
    """One row (``word``) per word occurrence."""
    return df.select(F.explode(words(col, separators, lower)).alias("word"))


def count_words(word_rows: DataFrame) -> DataFrame:
    """(word, count) from one row per occurrence."""
    return word_rows.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_raw(df: DataFrame, col: str = "line") -> DataFrame:
    """Tokens between runs of space, tab, LF, CR and FF; case and punctuation kept."""
    return count_words(explode_words(df, col, RAW_SEPARATORS, lower=False))


def word_count(df: DataFrame, col: str = "line", unicode_space: bool = True) -> DataFrame:
    """Lower-cased words between runs of ASCII punctuation and white space.

    ``unicode_space`` splits on every Unicode white space character (the default);
    ``False`` splits only on ASCII white space, leaving e.g. no-break spaces in words.
    """
    seps = WORD_SEPARATORS if unicode_space else ASCII_WORD_SEPARATORS
    return count_words(explode_words(df, col, seps))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """(rank, word, count) of the k most frequent words, ties broken by word.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of k rows per
    task, so no task ever sees all words.
    """
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


def cut_back(counts: Counter, k: int) -> Counter:
    """At most k counters: all are lowered by the (k+1)-th largest count (Misra-Gries)."""
    if len(counts) <= k:
        return counts
    ranked = counts.most_common(k + 1)
    cut = ranked[k][1]
    return Counter({w: c - cut for w, c in ranked[:k] if c > cut})


def _summaries(k: int, room: int):
    """Per-task frequent-item summary of k counters. While the task reads, it keeps up to
    ``room`` counters besides the words of one batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for pdf in batches:
            counts.update(pdf["word"].value_counts().to_dict())
            counts = cut_back(counts, max(k, room))
        kept = cut_back(counts, k)
        if kept:
            yield pd.DataFrame(list(kept.items()), columns=["word", "count"])

    return run


def approx_top_words(word_rows: DataFrame, k: int = 100, room: int = 50_000) -> DataFrame:
    """Frequent words with counts in one pass, in bounded memory per task.

    Each task reduces its words to at most k counters; the summaries are added per
    word and cut once more at the (k+1)-th largest total. Every word occurring more
    than N/(k+1) times survives, and each estimate is at most N/(k+1) below the
    exact count (mergeable Misra-Gries summaries). ``room`` is the number of counters a
    task may hold while it reads; more make the estimates closer, fewer never break the
    bound. Returns (word, count_estimate).
    """
    summaries = word_rows.select("word").mapInPandas(_summaries(k, room), "word string, count long")
    merged = summaries.groupBy("word").agg(F.sum("count").alias("count"))
    top = merged.orderBy(F.desc("count"), F.asc("word")).limit(k + 1)
    everything = Window.partitionBy(F.lit(0))
    cut = F.when(F.count(F.lit(1)).over(everything) > k, F.min("count").over(everything)).otherwise(F.lit(0))
    return (
        top.withColumn("cut", cut)
        .where(F.col("count") > F.col("cut"))
        .select("word", (F.col("count") - F.col("cut")).alias("count_estimate"))
    )


def approx_distinct_words(word_rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """(words, distinct_estimate): exact occurrences and a HyperLogLog++ distinct count."""
    return word_rows.agg(
        F.count(F.lit(1)).alias("words"),
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_estimate"),
    )


def word_count_sorted(df: DataFrame, col: str = "line") -> DataFrame:
    """``word_count`` ordered by word (code-point order), range-sorted in parallel."""
    return word_count(df, col).orderBy("word")


def word_pairs(df: DataFrame, col: str = "line") -> DataFrame:
    """(first, second, count, share) of words that follow each other directly in a line.

    Words are those of ``word_count``. ``share`` is the pair's part of all pairs with the same
    first word. Pairs are counted inside each task before the shuffle, and the totals of
    first words are joined back, so a very common word is spread over tasks.
    """
    row = df.select(words(col).alias("words"))
    followers = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    pairs = row.select(F.explode(F.arrays_zip(F.col("words").alias("first"), followers.alias("second"))).alias("pair"))
    counts = materialize(
        pairs.select("pair.*").where("second is not null").groupBy("first", "second").agg(F.count(F.lit(1)).alias("count")),
        "word-pairs",
    )
    totals = counts.groupBy("first").agg(F.sum("count").alias("total"))
    return counts.join(totals, "first").select("first", "second", "count", (F.col("count") / F.col("total")).alias("share"))
