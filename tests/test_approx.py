"""Estimating queries over the generated tables, checked against exact brute-force
answers computed with DuckDB."""

import math

from corvid.plans import comments, logs, models, pages, text, weather

from oracle import duck_rows


def exact(tables, sql):
    return duck_rows(tables, sql)[1]


def test_distinct_authors_within_bound(spark, tables):
    truth = dict(exact(tables, "SELECT subreddit, count(DISTINCT author) FROM comments GROUP BY subreddit"))
    got = {r[0]: r[1] for r in comments.approx_distinct_authors_per_subreddit(spark, tables).collect()}
    assert set(got) == set(truth)
    assert all(abs(got[k] - truth[k]) <= 0.15 * truth[k] for k in truth)


def _rank_ok(values, q, got):
    n = len(values)
    rank = math.ceil(q * n)
    slack = int(0.01 * n)
    lo, hi = values[max(rank - 1 - slack, 0)], values[min(rank - 1 + slack, n - 1)]
    return lo <= got <= hi


def test_score_quantiles_within_rank_error(spark, tables):
    truth = {k: sorted(v) for k, v in exact(
        tables, "SELECT subreddit, list(score) FROM comments WHERE score IS NOT NULL GROUP BY subreddit")}
    rows = comments.approx_score_quantiles_per_subreddit(spark, tables).collect()
    assert {r["subreddit"] for r in rows} == set(truth)
    for r in rows:
        vals = truth[r["subreddit"]]
        assert r["n"] == len(vals) and r["p50"] <= r["p90"]
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.9, r["p90"])


def test_tmax_quantiles_within_rank_error(spark, tables):
    truth = {k: sorted(v) for k, v in exact(
        tables, "SELECT station, list(tmax::DOUBLE) FROM tmax_daily WHERE tmax IS NOT NULL GROUP BY station")}
    for r in weather.approx_tmax_quantiles_per_station(spark, tables).collect():
        vals = truth[r["station"]]
        assert r["n"] == len(vals) and _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.95, r["p95"])


def test_top_words_bounds(spark, tables):
    counts = dict(exact(tables, text.WORD_COUNT_SQL))
    n, k = sum(counts.values()), 100
    got = {r["word"]: r["count_estimate"] for r in text.approx_top_words(spark, tables, k).collect()}
    assert len(got) <= k
    assert all(w in got for w, c in counts.items() if c > n / k)
    assert all(counts[w] - n / k <= e <= counts[w] + n / k for w, e in got.items())


def test_distinct_words_within_bound(spark, tables):
    counts = dict(exact(tables, text.WORD_COUNT_SQL))
    row = text.approx_distinct_words(spark, tables).first()
    assert row["words"] == sum(counts.values())
    assert abs(row["distinct_estimate"] - len(counts)) <= 0.06 * len(counts)


def test_distinct_titles_within_bound(spark, tables):
    truth = {(h, lang): c for h, lang, c in exact(
        tables, f"SELECT hour, lang, count(DISTINCT title) FROM ({pages.PARSE_PAGECOUNTS_SQL}) GROUP BY 1, 2")}
    got = {(r[0], r[1]): r[2] for r in pages.approx_distinct_titles_per_hour(spark, tables).collect()}
    assert set(got) == set(truth)
    assert all(abs(got[k] - truth[k]) <= 0.15 * truth[k] for k in truth)


def test_distinct_hosts_within_bound(spark, tables):
    truth = {d: (n, h) for d, n, h in exact(
        tables, f"SELECT datetime::DATE, count(*), count(DISTINCT host) FROM ({logs.PARSE_ACCESS_LOG_SQL}) "
                "WHERE datetime IS NOT NULL GROUP BY 1")}
    rows = logs.approx_distinct_hosts_per_day(spark, tables).collect()
    assert {r["day"] for r in rows} == set(truth)
    for r in rows:
        n, h = truth[r["day"]]
        assert r["requests"] == n and abs(r["hosts_estimate"] - h) <= 0.15 * h


def test_colour_split_keeps_every_row_once(spark, tables):
    a = models.colour_split(spark, tables, seed=5)
    b = models.colour_split(spark, tables, seed=5)
    total = exact(tables, "SELECT count(*) FROM colours")[0][0]
    assert a.count() == total
    assert [tuple(r) for r in a.collect()] == [tuple(r) for r in b.collect()]
    assert {r["split"] for r in a.collect()} <= {"train", "validation"}
