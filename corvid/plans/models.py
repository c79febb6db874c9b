"""Jobs that train, score, save and apply the colour and temperature models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.colour import lab_sql
from corvid.operators import ml as ops
from corvid.operators.weather import previous_day_features
from corvid.plans.common import output_path, table
from corvid.plans.weather import PREVIOUS_DAY_FEATURES_SQL
from corvid.schemas import COLOUR_SCHEMA, TMAX_SCHEMA
from corvid.sources.readers import read_csv
from corvid.session import materialize, work_dir


def _read(spark: SparkSession, source: str, schema, fmt: str) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, source, schema)
    return spark.read.schema(schema).format(fmt).load(source)


def rgb_to_lab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every colour sample with its CIELAB coordinates."""
    return ops.rgb_to_lab(table(spark, tables_dir, "colours"))


def colour_label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, rows, index): colour words numbered by frequency."""
    return ops.label_index(table(spark, tables_dir, "colours"))


def colour_split(spark: SparkSession, tables_dir: str, fraction: float = 0.75, seed: int = 42) -> DataFrame:
    """Every colour sample with a repeatable random 'train'/'validation' label.

    A row draws by its place in its file, so the split doesn't depend on how Spark cuts
    the files into tasks."""
    place = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    samples = table(spark, tables_dir, "colours").select("*", place.alias("place"))
    return ops.train_validation_split(samples, fraction, seed, key="place").select(
        "R", "G", "B", "word", "split"
    )


def _colour_job(spark: SparkSession, source: str, lab: bool, fmt: str, max_iter: int, seed: int) -> DataFrame:
    df = _read(spark, source, COLOUR_SCHEMA, fmt).dropna(subset=["R", "G", "B", "word"])
    split = materialize(ops.train_validation_split(df, 0.75, seed), "colour-split")
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "validation")
    features = ops.LAB if lab else ops.RGB
    model = ops.colour_classifier(train, features, lab=lab, max_iter=max_iter, seed=seed)
    f1 = ops.classification_score(model.transform(valid))
    counts = split.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("validation_rows"),
    )
    return counts.select("train_rows", "validation_rows", F.lit(float(f1)).alias("f1"))


def colour_rgb_job(spark: SparkSession, source: str, fmt: str = "csv", max_iter: int = 400, seed: int = 42) -> DataFrame:
    """Train the colour-name perceptron on unscaled R, G, B (75/25 split) and report
    (train_rows, validation_rows, f1) with weighted F1 on the validation rows."""
    return _colour_job(spark, source, False, fmt, max_iter, seed)


def colour_lab_job(spark: SparkSession, source: str, fmt: str = "csv", max_iter: int = 400, seed: int = 42) -> DataFrame:
    """``colour_rgb_job`` with CIELAB inputs, converted by the model's first stage."""
    return _colour_job(spark, source, True, fmt, max_iter, seed)


def _regression_job(spark: SparkSession, rows: DataFrame, features: list[str], model_dir: str | None,
                    rounds: int, seed: int, name: str) -> DataFrame:
    rows = rows.dropna(subset=features + ["tmax"])
    split = materialize(ops.train_validation_split(rows, 0.75, seed), "tmax-split")
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "validation")
    model = ops.tmax_regressor(train, features, rounds, seed)
    path = output_path(spark, model_dir, name)
    loaded = ops.model_roundtrip(model, path)
    r2, rmse = ops.regression_scores(loaded.transform(valid))
    counts = split.groupBy().agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("train_rows"),
        F.count(F.when(F.col("split") == "validation", 1)).alias("validation_rows"),
    )
    return counts.select("train_rows", "validation_rows", F.lit(float(r2)).alias("r2"), F.lit(float(rmse)).alias("rmse"))


def weather_train_job(spark: SparkSession, source: str, model_dir: str | None = None, fmt: str = "csv",
                      rounds: int = 100, seed: int = 42) -> DataFrame:
    """Boosted trees for tmax from position, day of year and yesterday's tmax, read from
    headerless CSV with the fixed schema; fit on 75%, saved to ``model_dir``
    (overwriting; default: models/tmax under the work folder, where
    ``weather_tomorrow_job`` looks), loaded from there and scored on the rest.
    Returns (train_rows, validation_rows, r2, rmse)."""
    rows = previous_day_features(_read(spark, source, TMAX_SCHEMA, fmt))
    return _regression_job(spark, rows, ops.TMAX_FEATURES, model_dir or default_model_dir(spark), rounds, seed,
                           "tmax-model")


def weather_train_no_yesterday(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                               rounds: int = 100, seed: int = 42) -> DataFrame:
    """The temperature model from position and day of year only, with no pairing."""
    rows = table(spark, tables_dir, "tmax_daily").withColumn("dayofyear", F.dayofyear("date"))
    return _regression_job(spark, rows, ops.TMAX_FEATURES_NO_YESTERDAY, model_dir, rounds, seed,
                           "tmax-model-no-yesterday")


def forecast_next_day(model: PipelineModel, tmax: DataFrame) -> DataFrame:
    """(station, date, prediction) for the day after each station's latest reading."""
    return model.transform(ops.next_day_features(tmax)).select("station", "date", "prediction")


def default_model_dir(spark: SparkSession) -> str:
    """Where the temperature model is saved when no folder is named."""
    return f"{work_dir(spark)}/models/tmax"


def _is_saved(spark: SparkSession, model_dir: str) -> bool:
    """Whether there is a model; any fault other than a missing folder is raised."""
    try:
        spark.read.text(f"{model_dir}/metadata")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def weather_tomorrow_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         rounds: int = 100, seed: int = 42) -> DataFrame:
    """Load the saved temperature model and predict tomorrow's tmax for every station.

    ``model_dir`` defaults to where ``weather_train_job`` saves when given no folder;
    only if no model is there yet is one trained on this table and saved first.
    """
    if model_dir is None:
        model_dir = default_model_dir(spark)
        if not _is_saved(spark, model_dir):
            weather_train_job(spark, f"{tables_dir.rstrip('/')}/tmax_daily.parquet", model_dir, fmt="parquet",
                              rounds=rounds, seed=seed)
    model = PipelineModel.load(model_dir)
    return forecast_next_day(model, table(spark, tables_dir, "tmax_daily"))


COLOUR_LABEL_INDEX_SQL = """
WITH c AS (SELECT word, count(*) AS rows FROM colours WHERE word IS NOT NULL GROUP BY word)
SELECT word, rows, (row_number() OVER (ORDER BY rows DESC, word ASC) - 1)::DOUBLE AS index FROM c
"""

RGB_TO_LAB_SQL = f"SELECT R, G, B, word, {lab_sql()} FROM colours"


def weather_backtest_job(spark: SparkSession, tables_dir: str, share: float = 0.75, rounds: int = 100,
                         seed: int = 42) -> DataFrame:
    """Train the temperature model on the first ``share`` of the day pairs by date, and report
    its errors per later month beside those of guessing yesterday's maximum:
    (month, pairs, baseline_rmse, model_rmse)."""
    pairs = previous_day_features(table(spark, tables_dir, "tmax_daily")).dropna(subset=ops.TMAX_FEATURES + ["tmax"])
    pairs = materialize(pairs, "day-pairs")
    cutoff = ops.date_of_share(pairs, share)
    later = pairs.where(F.col("date") > F.lit(cutoff))
    if cutoff is None or later.isEmpty():
        return ops.monthly_errors(later.withColumn("prediction", F.lit(None).cast("double")))
    model = ops.tmax_regressor(pairs.where(F.col("date") <= F.lit(cutoff)), rounds=rounds, seed=seed)
    return ops.monthly_errors(model.transform(later))


# The month, the pairs and the error of the plain guess; the model's own error has no SQL.
WEATHER_BASELINE_SQL = f"""
WITH p AS (
  SELECT * FROM ({PREVIOUS_DAY_FEATURES_SQL})
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND elevation IS NOT NULL AND tmax IS NOT NULL
    AND yesterday_tmax IS NOT NULL
), c AS (SELECT quantile_disc(date, 0.75) AS cutoff FROM p)
SELECT strftime(date, '%Y-%m') AS month, count(*) AS pairs,
       sqrt(avg((tmax::DOUBLE - yesterday_tmax::DOUBLE) ** 2)) AS baseline_rmse
FROM p, c WHERE date > cutoff GROUP BY month
"""
