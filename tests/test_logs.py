import datetime as dt
import random

from corvid.operators import logs as ops

# Made-up access log lines (hosts and paths are invented).
GOOD = 'h1.example.com - - [01/May/2021:00:11:56 -0400] "GET /a.gif HTTP/1.0" 200 6550'


def lines(spark, *rows):
    return spark.createDataFrame([(r,) for r in rows], "line string")


def test_parse_keeps_only_full_matches(spark):
    df = lines(
        spark,
        GOOD,
        'h2 - bob [01/May/2021:00:11:56 -0400] "GET /a HTTP/1.0" 200 10',
        'h3 - - [01/May/2021:00:11:56 -0400] "GET /a HTTP/1.0" 304 -',
        'h4 - - [01/May/2021:00:11:56 -0400] "GET /a" 200 10',
        'h5 - - [01/May/2021:00:11:56 +0200] "POST /b?q=1 HTTP/1.1" 404 2000000000',
        'h6 - - [31/Feb/2021:10:00:00 -0400] "GET /c HTTP/1.0" 200 5',
        'h7 - - [01/May/2021:00:11',
        "",
    )
    got = [tuple(r) for r in ops.parse_access_log(df).collect()]
    assert got == [
        ("h1.example.com", dt.datetime(2021, 5, 1, 0, 11, 56), "/a.gif", 6550),
        ("h5", dt.datetime(2021, 5, 1, 0, 11, 56), "/b?q=1", 2000000000),
        ("h6", None, "/c", 5),
    ]


def test_time_is_wall_clock_whatever_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = ops.parse_access_log(
            lines(spark, 'h - - [14/Mar/2021:02:30:00 -0400] "GET / HTTP/1.0" 200 1')).first()
        assert row["datetime"] == dt.datetime(2021, 3, 14, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def traffic(spark, rows):
    return spark.createDataFrame(rows, "host string, count_requests long, sum_request_bytes long")


def test_correlation_hand_case(spark):
    row = ops.traffic_correlation(traffic(spark, [("a", 1, 10), ("b", 2, 30), ("c", 3, 20)])).first()
    assert abs(row["r"] - 0.5) < 1e-12 and abs(row["r2"] - 0.25) < 1e-12


def test_correlation_undefined_cases(spark):
    for rows in ([("a", 1, 10)], [("a", 2, 10), ("b", 2, 30)]):
        row = ops.traffic_correlation(traffic(spark, rows)).first()
        assert row["r"] is None and row["r2"] is None


def test_correlation_does_not_overflow(spark):
    big = 5_000_000_000_000
    row = ops.traffic_correlation(traffic(spark, [("a", 1, big), ("b", 2, 2 * big), ("c", 3, 3 * big)])).first()
    assert abs(row["r"] - 1.0) < 1e-9


def test_host_traffic_counts_repeats(spark):
    parsed = ops.parse_access_log(lines(spark, GOOD, GOOD))
    assert [tuple(r) for r in ops.host_traffic(parsed).collect()] == [("h1.example.com", 2, 13100)]


def test_ids_are_unique_for_identical_lines(spark):
    with_ids = ops.with_ids(ops.parse_access_log(lines(spark, GOOD, GOOD, GOOD)))
    assert with_ids.select("id").distinct().count() == 3


def test_top_paths_and_hourly_traffic(spark):
    rows = [GOOD, GOOD.replace("/a.gif", "/b"), GOOD.replace("h1", "h2"), GOOD.replace("00:11:56", "01:00:00")]
    parsed = ops.parse_access_log(lines(spark, *rows))
    assert [tuple(r) for r in ops.top_paths(parsed, 1).collect()] == [(1, "/a.gif", 3, 19650)]
    hours = {r["hour"]: (r["requests"], r["hosts"]) for r in ops.hourly_traffic(parsed).collect()}
    assert hours == {dt.datetime(2021, 5, 1, 0): (3, 2), dt.datetime(2021, 5, 1, 1): (1, 1)}


def _brute_sessions(times, gap_seconds):
    out = {}
    for host, t in times:
        out.setdefault(host, []).append(t)
    result = {}
    for host, ts in out.items():
        ts.sort()
        starts = 1 + sum(1 for a, b in zip(ts, ts[1:]) if (b - a).total_seconds() > gap_seconds)
        result[host] = (len(ts), starts)
    return result


def test_host_sessions_match_brute_force_with_a_hot_host(spark):
    rnd = random.Random(3)
    base = dt.datetime(2021, 5, 1)
    times = [("hot", base + dt.timedelta(minutes=rnd.choice([1, 5, 20, 31, 45, 200]) * i)) for i in range(1500)]
    times += [(f"h{i % 17}", base + dt.timedelta(minutes=rnd.randint(0, 5000))) for i in range(600)]
    times += [("hot", base)] * 3
    rnd.shuffle(times)
    parsed = spark.createDataFrame(
        [(h, t, "/", 1) for h, t in times] + [("none", None, "/", 1)],
        "host string, datetime timestamp_ntz, path string, bytes long",
    ).repartition(5)
    got = {r["host"]: (r["requests"], r["sessions"]) for r in ops.host_sessions(parsed, 30, partitions=12).collect()}
    assert got == _brute_sessions(times, 30 * 60)


def test_host_sessions_gap_is_strict(spark):
    base = dt.datetime(2021, 5, 1)
    rows = [("a", base, "/", 1), ("a", base + dt.timedelta(minutes=30), "/", 1),
            ("a", base + dt.timedelta(minutes=60, seconds=1), "/", 1)]
    parsed = spark.createDataFrame(rows, "host string, datetime timestamp_ntz, path string, bytes long")
    assert [tuple(r) for r in ops.host_sessions(parsed).collect()] == [("a", 3, 2)]
