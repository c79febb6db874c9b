import datetime as dt

import pytest

from corvid.operators import weather as ops

DATE = "20160101"


def obs(spark, rows):
    full = [(s, d, o, v, None, q, "C", None) for s, d, o, v, q in rows]
    return spark.createDataFrame(
        full, "station string, date string, observation string, value int, mflag string, qflag string, "
              "sflag string, obstime string")


@pytest.fixture()
def hand(spark):
    return obs(spark, [
        ("CA1", DATE, "TMAX", 250, None), ("CA1", DATE, "TMIN", 100, None),
        ("US1", DATE, "TMAX", 200, None), ("US1", DATE, "TMIN", 50, None),
        ("US2", DATE, "TMAX", 300, None),
        ("CA2", DATE, "TMAX", 400, "I"), ("CA2", DATE, "TMIN", 0, None),
        ("CA3", DATE, "PRCP", 10, None),
    ])


def test_clean_tmax(hand):
    assert [tuple(r) for r in ops.clean_tmax(hand).collect()] == [("CA1", DATE, 25.0)]


def test_daily_range(hand):
    got = sorted(tuple(r) for r in ops.daily_range(hand).collect())
    assert got == [(DATE, "CA1", 15.0), (DATE, "US1", 15.0)]


def test_widest_range_sql_equals_dataframe(spark, hand):
    a = [tuple(r) for r in ops.widest_range(hand).collect()]
    b = [tuple(r) for r in ops.widest_range_sql(spark, hand).collect()]
    assert a == b == [(DATE, "CA1", 15.0), (DATE, "US1", 15.0)]


def test_repeated_rows_multiply(spark, hand):
    doubled = hand.unionByName(hand.where("station = 'CA1' AND observation = 'TMAX'"))
    got = [tuple(r) for r in ops.widest_range(doubled).collect()]
    assert got == [(DATE, "CA1", 15.0), (DATE, "CA1", 15.0), (DATE, "US1", 15.0)]


def test_subtract_before_dividing(spark):
    df = obs(spark, [("S", DATE, "TMAX", 3, None), ("S", DATE, "TMIN", 2, None)])
    assert ops.daily_range(df).first()["range"] == 0.1


def test_station_day_report(spark, hand):
    extra = obs(spark, [("CA1", "20160102", "TMIN", 1, None), ("CA1", "20160102", "TMIN", 1, None)])
    rows = {r["station"]: tuple(r)[1:] for r in ops.station_day_report(hand.unionByName(extra)).collect()}
    assert rows["CA1"] == (2, 0, 1, 0, 1, 1)
    assert rows["CA2"] == (1, 1, 0, 0, 1, 0)
    assert rows["US2"] == (1, 0, 0, 1, 0, 0)
    assert rows["CA3"] == (1, 0, 0, 0, 0, 0)


def tmax(spark, rows):
    return spark.createDataFrame(
        rows, "station string, date date, latitude float, longitude float, elevation float, tmax float")


def test_previous_day_features_over_a_leap_day(spark):
    df = tmax(spark, [("LEAP", dt.date(2024, 2, 28), 10.0, 20.0, 5.0, 7.5),
                      ("LEAP", dt.date(2024, 2, 29), 10.0, 20.0, 5.0, 8.5),
                      ("LEAP", dt.date(2024, 3, 1), 10.0, 20.0, 5.0, -1.0)])
    rows = ops.previous_day_features(df).orderBy("dayofyear").collect()
    assert [(r["dayofyear"], r["yesterday_tmax"]) for r in rows] == [(60, 7.5), (61, 8.5)]


def test_previous_day_needs_the_calendar_day(spark):
    df = tmax(spark, [("S", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 1.0),
                      ("S", dt.date(2020, 1, 3), 1.0, 1.0, 1.0, 3.0),
                      ("S", dt.date(2020, 1, 4), 1.0, 1.0, None, None)])
    rows = [tuple(r) for r in ops.previous_day_features(df).collect()]
    assert rows == [("S", dt.date(2020, 1, 4), 1.0, 1.0, None, 4, None, 3.0)]


def test_tmax_quantiles(spark):
    rows = [("S", dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, 1.0, 1.0, float(i % 100)) for i in range(1000)]
    got = ops.approx_tmax_quantiles(tmax(spark, rows)).first()
    assert got["n"] == 1000 and 48 <= got["p50"] <= 50 and 93 <= got["p95"] <= 95


def test_gaps_are_filled_by_straight_lines(spark):
    day = lambda d: dt.date(2014, 2, d)
    rows = [("A", day(26), 10.0, 1.0), ("A", day(26), 10.0, 1.0), ("A", day(27), None, 2.0), ("A", day(28), float("nan"), 2.0),
            ("A", dt.date(2014, 3, 1), 16.0, None), ("A", dt.date(2014, 3, 2), None, 5.0), ("B", day(1), -1.0, 3.0), ("C", day(1), None, 3.0)]
    df = spark.createDataFrame(rows, "station string, date date, tmax float, elevation float").selectExpr(
        "station", "date", "1f latitude", "2f longitude", "elevation", "tmax")
    found = sorted((r["station"], r["date"], r["tmax"], r["elevation"], r["filled"]) for r in ops.fill_gaps(df).collect())
    assert found == [
        ("A", day(26), 10.0, 1.0, False), ("A", day(27), 12.0, 1.0, True), ("A", day(28), 14.0, 1.0, True),
        ("A", dt.date(2014, 3, 1), 16.0, None, False), ("B", day(1), -1.0, 3.0, False)]
