"""Feature stages, splits and scores for the colour and temperature models."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corvid.functions.colour import lab_columns, lab_sql

RGB = ["R", "G", "B"]
LAB = ["labL", "labA", "labB"]
TMAX_FEATURES = ["latitude", "longitude", "elevation", "dayofyear", "yesterday_tmax"]
TMAX_FEATURES_NO_YESTERDAY = ["latitude", "longitude", "elevation", "dayofyear"]


def rgb_to_lab(df: DataFrame) -> DataFrame:
    """Adds labL, labA, labB (CIELAB, D65) computed from the R, G, B columns."""
    L, a, b = lab_columns(F.col("R"), F.col("G"), F.col("B"))
    return df.withColumns({"labL": L, "labA": a, "labB": b})


def lab_stage() -> SQLTransformer:
    """The CIELAB conversion as a pipeline stage, saved and loaded with the model."""
    return SQLTransformer(statement=f"SELECT *, {lab_sql()} FROM __THIS__")


def train_validation_split(df: DataFrame, fraction: float = 0.75, seed: int = 42, key: str | None = None) -> DataFrame:
    """Adds ``split`` = 'train' (about ``fraction`` of rows) or 'validation'.

    Without ``key`` each row draws ``rand(seed)``: independent of its values and
    repeatable for the same input and seed. With a unique ``key`` the draw is a hash
    of seed and key, which also survives a change of partitioning.
    """
    if key is None:
        u = F.rand(seed)
    else:
        h = F.conv(F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.col(key).cast("string"))), 1, 12), 16, 10)
        u = h.cast("double") / float(16 ** 12)
    return df.withColumn("split", F.when(u < fraction, F.lit("train")).otherwise(F.lit("validation")))


def label_index(df: DataFrame, label: str = "word") -> DataFrame:
    """(word, rows, index): labels numbered by frequency, most frequent first, ties by word.

    The count is a distributed aggregation; only one row per distinct label is ranked.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc(label))
    return counts.select(label, "rows", (F.row_number().over(w) - 1).cast("double").alias("index"))


def encode_features(df: DataFrame, features: list[str], label: str = "word") -> DataFrame:
    """Adds ``features`` (a vector of the given columns) and ``target`` (the label
    numbered by frequency, most frequent first)."""
    indexed = StringIndexer(inputCol=label, outputCol="target", stringOrderType="frequencyDesc",
                            handleInvalid="keep").fit(df).transform(df)
    return VectorAssembler(inputCols=features, outputCol="features").transform(indexed)


def colour_classifier(train: DataFrame, features: list[str], lab: bool = False, hidden: int = 35,
                      max_iter: int = 400, seed: int = 42) -> PipelineModel:
    """Pipeline predicting ``word``: [Lab stage], label indexer (most frequent first),
    assembler, and a perceptron with one hidden layer and one output per label."""
    indexer = StringIndexer(inputCol="word", outputCol="label", stringOrderType="frequencyDesc",
                            handleInvalid="keep").fit(train)
    classes = len(indexer.labels)
    stages = [lab_stage()] if lab else []
    stages += [
        indexer,
        VectorAssembler(inputCols=features, outputCol="features"),
        MultilayerPerceptronClassifier(layers=[len(features), hidden, classes], maxIter=max_iter, seed=seed,
                                       featuresCol="features", labelCol="label"),
        IndexToString(inputCol="prediction", outputCol="predicted_word", labels=indexer.labels),
    ]
    return Pipeline(stages=stages).fit(train)


def colour_classifier_rgb(train: DataFrame, max_iter: int = 400, seed: int = 42) -> PipelineModel:
    """The colour-name perceptron on unscaled R, G, B."""
    return colour_classifier(train, RGB, lab=False, max_iter=max_iter, seed=seed)


def colour_classifier_lab(train: DataFrame, max_iter: int = 400, seed: int = 42) -> PipelineModel:
    """The colour-name perceptron on CIELAB coordinates converted inside the model."""
    return colour_classifier(train, LAB, lab=True, max_iter=max_iter, seed=seed)


def classification_score(predictions: DataFrame) -> float:
    """Weighted F1 of ``prediction`` against ``label``."""
    return MulticlassClassificationEvaluator(metricName="f1", labelCol="label",
                                             predictionCol="prediction").evaluate(predictions)


def tmax_regressor(train: DataFrame, features: list[str] = TMAX_FEATURES, rounds: int = 100,
                   seed: int = 42) -> PipelineModel:
    """Assembler and gradient-boosted trees predicting ``tmax``."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            GBTRegressor(featuresCol="features", labelCol="tmax", maxIter=rounds, seed=seed),
        ]
    ).fit(train)


def regression_scores(predictions: DataFrame, label: str = "tmax") -> tuple[float, float]:
    """(r2, rmse) of ``prediction`` against ``label``, from one pass over the rows."""
    row = predictions.agg(
        F.avg((F.col(label) - F.col("prediction")) ** 2).alias("error"), F.var_pop(label).alias("spread")
    ).first()
    if row["error"] is None:
        return float("nan"), float("nan")
    return (1 - row["error"] / row["spread"] if row["spread"] else float("nan")), row["error"] ** 0.5


def model_roundtrip(model: PipelineModel, path: str) -> PipelineModel:
    """Save ``model`` to ``path`` (overwriting) and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def next_day_features(df: DataFrame) -> DataFrame:
    """One feature row per station for the day after its latest reading:
    (station, date, latitude, longitude, elevation, dayofyear, yesterday_tmax).

    The latest row is found with ``max_by`` per station, which is combined inside
    each task, so a station's share of the table does not matter. Stations whose
    latest row has a null tmax or elevation give no row.
    """
    latest = df.groupBy("station").agg(
        F.max_by(F.struct("date", "latitude", "longitude", "elevation", "tmax"), "date").alias("r")
    )
    tomorrow = F.date_add("r.date", 1)
    return latest.where(F.col("r.tmax").isNotNull() & F.col("r.elevation").isNotNull()).select(
        "station",
        tomorrow.alias("date"),
        F.col("r.latitude").alias("latitude"),
        F.col("r.longitude").alias("longitude"),
        F.col("r.elevation").alias("elevation"),
        F.dayofyear(tomorrow).alias("dayofyear"),
        F.col("r.tmax").alias("yesterday_tmax"),
    )


def date_of_share(df: DataFrame, share: float, date: str = "date") -> dt.date | None:
    """The earliest date by which at least ``share`` of the rows are dated; None without rows.
    Only one row per date is put in order."""
    days = df.groupBy(date).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy(F.lit(1))
    upto = F.sum("rows").over(everything.orderBy(date)) >= share * F.sum("rows").over(everything)
    return days.withColumn("reached", upto).where("reached").agg(F.min(date)).first()[0]


def monthly_errors(predictions: DataFrame) -> DataFrame:
    """(month, pairs, baseline_rmse, model_rmse): the errors of ``prediction`` and of the plain
    guess that the maximum equals yesterday's."""
    error = lambda guess: F.sqrt(F.avg((F.col("tmax").cast("double") - F.col(guess)) ** 2))
    return predictions.groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        error("yesterday_tmax").alias("baseline_rmse"),
        error("prediction").alias("model_rmse"),
    )
