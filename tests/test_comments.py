import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from corvid.operators import comments as ops
from corvid.operators.thresholds import mean_steps, steps_to_threshold

HAND = [("Eco", "a", 3), ("Eco", "b", -1), ("art", "c", 4), ("zero", "d", 0), ("neg", "e", -2)]


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND, "subreddit string, author string, score long")


def test_group_average(hand):
    got = {r["subreddit"]: r["average"] for r in ops.group_average(hand).collect()}
    assert got == {"Eco": 1.0, "art": 4.0, "zero": 0.0, "neg": -2.0}


def test_group_average_skips_null_scores_and_keeps_case(spark):
    df = spark.createDataFrame([("Eco", 2), ("ECO", 4), ("Eco", None), ("none", None)], "subreddit string, score long")
    got = {r["subreddit"]: r["average"] for r in ops.group_average(df).collect()}
    assert got == {"Eco": 2.0, "ECO": 4.0}


def test_split_by_score(hand):
    got = {(r["author"], r["polarity"]) for r in ops.split_by_score(hand).collect()}
    assert got == {("a", "positive"), ("b", "negative"), ("d", "negative"), ("e", "negative")}


def test_split_by_score_upper_case_e_and_null_score(spark):
    df = spark.createDataFrame([("ECO", "x", 1), ("Eco", None, None), ("abc", "y", 3)],
                               "subreddit string, author string, score long")
    got = [tuple(r) for r in ops.split_by_score(df).collect()]
    assert got == [("ECO", 1, "x", "positive")]


def test_relative_score_and_broadcast_agree(hand):
    a = [tuple(r) for r in ops.relative_score(hand).collect()]
    b = [tuple(r) for r in ops.relative_score_broadcast(hand).collect()]
    assert a == [(3.0, "a"), (1.0, "c"), (-1.0, "b")]
    assert sorted(a) == sorted(b)


def test_relative_score_broadcast_plans_a_broadcast(hand):
    plan = ops.relative_score_broadcast(hand)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_relative_score_broadcast_falls_back_beyond_the_bound(hand):
    got = ops.relative_score_broadcast(hand, max_rows=1).collect()
    assert sorted(tuple(r) for r in got) == [(-1.0, "b"), (1.0, "c"), (3.0, "a")]


def test_relative_scores_average_one_per_group(spark):
    rows = [(f"g{i % 4}", f"u{i}", (i * 7) % 23 + 1) for i in range(400)]
    df = spark.createDataFrame(rows, "subreddit string, author string, score long")
    rel = ops.relative_score(df.select("subreddit", "author", "score", F.col("author").alias("tag")),
                             author="tag", sort=False)
    assert rel.count() == 400
    per_group = rel.join(df, rel["tag"] == df["author"]).groupBy("subreddit").agg(F.avg("relative_score").alias("m"))
    assert all(abs(r["m"] - 1.0) < 1e-9 for r in per_group.collect())


def test_score_summary(spark):
    df = spark.createDataFrame(
        [("A", "x", 3), ("A", "x", -1), ("A", None, None), ("A", "[deleted]", 0), ("B", None, None)],
        "subreddit string, author string, score long",
    )
    got = {r["subreddit"]: tuple(r)[1:] for r in ops.score_summary(df).collect()}
    assert got["A"] == (4, 3, 2, 2 / 3, 1, 2, 2)
    assert got["B"] == (1, 0, 0, None, 0, 0, 0)


def _brute_steps(rows, threshold):
    out = {}
    for key, group in pd.DataFrame(rows, columns=["k", "t", "v"]).groupby("k"):
        run, steps = 0, None
        for i, v in enumerate(group.sort_values("t")["v"], 1):
            run += v
            if run >= threshold:
                steps = i
                break
        out[key] = steps
    return out


def test_steps_to_threshold_hand_case(spark):
    df = spark.createDataFrame(
        [("a", 1, 4), ("a", 2, 6), ("a", 3, 1), ("b", 1, 12), ("c", 1, 1), ("c", 2, 2)], "k string, t long, v long"
    )
    got = {r["k"]: r["steps"] for r in steps_to_threshold(df, "k", ["t"], "v", 10).collect()}
    assert got == {"a": 2, "b": 1, "c": None}


def test_steps_to_threshold_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = [("hot", t, rnd.randint(-3, 5)) for t in range(3000)]
    rows += [(f"k{i % 50}", 10_000 + i, rnd.randint(-2, 6)) for i in range(1000)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t long, v long").repartition(7)
    for threshold in (1, 40, 300, 10_000):
        got = {r["k"]: r["steps"] for r in steps_to_threshold(df, "k", ["t"], "v", threshold, partitions=16).collect()}
        assert got == _brute_steps(rows, threshold)


def test_steps_grow_with_the_threshold(spark):
    rows = [(f"k{i % 5}", i, i % 9) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    low = {r["k"]: r["steps"] for r in steps_to_threshold(df, "k", ["t"], "v", 20).collect()}
    high = {r["k"]: r["steps"] for r in steps_to_threshold(df, "k", ["t"], "v", 60).collect()}
    assert all(high[k] is None or high[k] >= low[k] for k in low)


def test_mean_steps(spark):
    steps = spark.createDataFrame([("a", 2), ("b", 1), ("c", None)], "k string, steps long")
    row = mean_steps(steps).first()
    assert (row["mean_steps"], row["reached"], row["not_reached"]) == (1.5, 2, 1)


def test_approx_quantiles_within_rank_error(spark):
    values = [(i * 37) % 1000 for i in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values], "subreddit string, score long")
    row = ops.approx_score_quantiles(df).first()
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.5, row["p50"]), (0.9, row["p90"])):
        rank = math.ceil(q * n)
        lo, hi = ordered[max(rank - 1 - int(0.01 * n), 0)], ordered[min(rank - 1 + int(0.01 * n), n - 1)]
        assert lo <= got <= hi
    assert row["n"] == n and row["p50"] <= row["p90"]


def test_daily_activity_uses_utc_days(spark):
    df = spark.createDataFrame(
        [("A", "x", 1, "86399"), ("A", "y", 3, "86400"), ("A", "y", None, "90000"), ("A", "z", 2, "bad")],
        "subreddit string, author string, score long, created_utc string",
    )
    got = {r["day"]: tuple(r)[2:] for r in ops.daily_activity(df).collect()}
    assert got == {dt.date(1970, 1, 1): (1, 1, 1.0, 1), dt.date(1970, 1, 2): (2, 1, 3.0, 1)}


def test_mean_steps_over_uniform_draws_estimates_e(spark):
    # 12 hashed uniform values in [0, 1) per trial; the count needed to pass 1 has mean e.
    from corvid.operators.thresholds import mean_steps_to_threshold

    draws = spark.range(20000).select(
        (F.col("id") / 12).cast("long").alias("trial"), (F.col("id") % 12).alias("step"),
        (F.conv(F.substring(F.md5(F.col("id").cast("string")), 1, 8), 16, 10).cast("double") / 2**32).alias("v"),
    )
    row = mean_steps_to_threshold(draws, "trial", ["step"], "v", 1.0).first()
    assert abs(row["mean_steps"] - math.e) < 0.1 and row["not_reached"] < 5
