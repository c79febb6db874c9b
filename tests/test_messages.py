from corvid.operators import messages as ops


def messages(spark, *values):
    rows = [(None, v.encode() if v is not None else None, "t", 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")


def test_points_parsing(spark):
    df = messages(spark, "1 3", "3  4", "bad", "NaN 1", "5", "", "1 2 3", "inf 2", "-1.5e1 .5", "1.5d 0x10",
                  "1e999 2")
    got = [(r["x"], r["y"]) for r in ops.stream_points(df).collect()]
    assert got == [(1.0, 3.0), (3.0, None), (None, None), (None, 1.0), (5.0, None), (None, None), (1.0, 2.0),
                   (None, 2.0), (-15.0, 0.5), (None, None), (None, 2.0)]


def test_regression_hand_cases(spark):
    fit = ops.regression(ops.stream_points(messages(spark, "1 3", "2 5"))).first()
    assert (fit["n"], round(fit["alpha"], 9), round(fit["beta"], 9)) == (2, 1.0, 2.0)
    fit = ops.regression(ops.stream_points(messages(spark, "1 3", "2 5", "3 8", "4 9", "bad"))).first()
    assert (fit["n"], round(fit["alpha"], 9), round(fit["beta"], 9)) == (4, 1.0, 2.1)


def test_regression_undefined(spark):
    fit = ops.regression(ops.stream_points(messages(spark, "2 3", "2 5"))).first()
    assert fit["n"] == 2 and fit["alpha"] is None and fit["beta"] is None


def test_running_regression_columns(spark):
    fit = ops.running_regression(ops.stream_points(messages(spark, "1 3", "2 5"))).first()
    assert fit.asDict() == {"alpha": 1.0, "beta": 2.0}
