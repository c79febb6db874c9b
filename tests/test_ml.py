import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from corvid.operators import ml as ops
from corvid.operators.weather import previous_day_features
from corvid.plans import models
from corvid.plans.models import forecast_next_day

from oracle import bag, duck_rows

# Published CIELAB values of sRGB primaries, black and white (D65).
LAB = {
    (0, 0, 0): (0.0, 0.0, 0.0),
    (255, 255, 255): (100.0, 0.0, 0.0),
    (255, 0, 0): (53.24, 80.09, 67.20),
    (0, 255, 0): (87.73, -86.18, 83.18),
    (0, 0, 255): (32.30, 79.19, -107.86),
}


def test_rgb_to_lab(spark):
    df = spark.createDataFrame([(*k, "x") for k in LAB] + [(None, 1, 2, "y")], "R int, G int, B int, word string")
    for r in ops.rgb_to_lab(df).collect():
        if r["R"] is None:
            assert (r["labL"], r["labA"], r["labB"]) == (None, None, None)
            continue
        want = LAB[(r["R"], r["G"], r["B"])]
        assert all(abs(a - b) < 0.02 for a, b in zip((r["labL"], r["labA"], r["labB"]), want))


def test_lab_stage_matches_columns(spark):
    df = spark.createDataFrame([(12, 200, 99, "x"), (3, 4, 5, "y")], "R int, G int, B int, word string")
    a = ops.rgb_to_lab(df).collect()
    b = ops.lab_stage().transform(df).collect()
    for x, y in zip(a, b):
        assert all(abs(x[c] - y[c]) < 1e-9 for c in ops.LAB)


def test_label_index(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "word string")
    assert [tuple(r) for r in ops.label_index(df).orderBy("index").collect()] == [
        ("a", 2, 0.0), ("b", 2, 1.0), ("c", 1, 2.0)]


def test_split_is_repeatable_and_near_the_fraction(spark):
    df = spark.range(20000).withColumn("v", F.lit(1))
    a = ops.train_validation_split(df, 0.75, seed=3)
    b = ops.train_validation_split(df, 0.75, seed=3)
    share = a.where("split = 'train'").count() / 20000
    assert abs(share - 0.75) < 0.01
    assert a.join(b, ["id", "split"]).count() == 20000
    keyed = ops.train_validation_split(df, 0.75, seed=3, key="id")
    assert abs(keyed.where("split = 'train'").count() / 20000 - 0.75) < 0.01


@pytest.fixture()
def colours(spark):
    # Made-up, cleanly separated colour clusters.
    rows = []
    protos = {"red": (220, 20, 20), "green": (20, 180, 40), "blue": (20, 60, 220)}
    for i in range(300):
        word = list(protos)[i % 3]
        r, g, b = protos[word]
        rows.append((r + i % 7, g + i % 5, b + i % 3, word))
    return spark.createDataFrame(rows, "R int, G int, B int, word string")


def test_colour_classifier_and_roundtrip(spark, colours, scratch):
    split = ops.train_validation_split(colours, 0.75, seed=1)
    train, valid = split.where("split = 'train'"), split.where("split = 'validation'")
    model = ops.colour_classifier(train, ops.LAB, lab=True, max_iter=100)
    assert ops.classification_score(model.transform(valid)) > 0.9
    loaded = ops.model_roundtrip(model, scratch("model"))
    a = [r["prediction"] for r in model.transform(valid).collect()]
    b = [r["prediction"] for r in loaded.transform(valid).collect()]
    assert a == b


def test_regressor_and_next_day_forecast(spark, scratch):
    rows = []
    for s in range(3):
        for d in range(60):
            rows.append((f"S{s}", dt.date(2020, 1, 1) + dt.timedelta(days=d), 40.0 + s, -100.0, 10.0 * s,
                         float(s * 3 + (d % 10))))
    df = spark.createDataFrame(rows, "station string, date date, latitude float, longitude float, "
                                     "elevation float, tmax float")
    feats = previous_day_features(df)
    model = ops.tmax_regressor(feats, rounds=5)
    r2, rmse = ops.regression_scores(model.transform(feats))
    assert r2 > 0.5 and rmse < 3
    loaded = ops.model_roundtrip(model, scratch("tmax"))
    predictions = [sorted(m.transform(feats).select("station", "date", "prediction").collect()) for m in (model, loaded)]
    assert predictions[0] == predictions[1]
    out = forecast_next_day(loaded, df).collect()
    assert sorted((r["station"], r["date"]) for r in out) == [
        (f"S{s}", dt.date(2020, 3, 1)) for s in range(3)]


def test_next_day_features_drop_null_latest(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2020, 1, 1), 1.0, 1.0, 1.0, 5.0), ("A", dt.date(2020, 1, 2), 1.0, 1.0, 1.0, None),
         ("B", dt.date(2020, 12, 31), 1.0, 1.0, 1.0, 7.0)],
        "station string, date date, latitude float, longitude float, elevation float, tmax float")
    got = [tuple(r) for r in ops.next_day_features(df).collect()]
    assert got == [("B", dt.date(2021, 1, 1), 1.0, 1.0, 1.0, 1, 7.0)]


def test_encode_features(spark):
    df = spark.createDataFrame([(1, 2, 3, "b"), (4, 5, 6, "a"), (7, 8, 9, "b")], "R int, G int, B int, word string")
    rows = ops.encode_features(df, ops.RGB).orderBy("R").collect()
    assert [r["target"] for r in rows] == [0.0, 1.0, 0.0]
    assert list(rows[1]["features"]) == [4.0, 5.0, 6.0]


def test_scores_equal_their_definition(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (8.0, 6.0)], "tmax double, prediction double")
    r2, rmse = ops.regression_scores(df)
    assert math.isclose(rmse, (5 / 3) ** 0.5) and math.isclose(r2, 1 - 5 / 26)


def test_backtest_trains_on_earlier_days_only(spark, tables):
    found = models.weather_backtest_job(spark, tables, rounds=3).collect()
    assert found and all(r["model_rmse"] > 0 for r in found)
    expected = duck_rows(tables, models.WEATHER_BASELINE_SQL)[1]
    assert bag(tuple(r)[:3] for r in found) == bag(expected)


def test_date_by_which_a_share_of_the_rows_is_dated(spark):
    days = [dt.date(2014, 1, d) for d in (1, 1, 2, 3, 3, 3, 4, 5)]
    df = spark.createDataFrame([(d,) for d in days], "date date")
    assert ops.date_of_share(df, 0.75) == dt.date(2014, 1, 3)
    assert ops.date_of_share(df, 0.76) == dt.date(2014, 1, 4)
    assert ops.date_of_share(df.limit(0), 0.75) is None
