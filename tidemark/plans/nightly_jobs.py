"""The nightly run: forecasts from stored models, without fitting any again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.models.sequences import predict_latest_windows
from tidemark.models.store import read_if_written
from tidemark.plans.direction_jobs import DIRECTION_MODELS, SEQUENCE_TARGETS, WINDOW_MODELS, predict_latest, stored_models, \
    train_direction_models, train_multi_horizon_job
from tidemark.plans.modeling import modeling_table
from tidemark.session import lasting_path, work_path

FORECAST_COLUMNS = ["ticker", "model", "horizon", "date", "prob_up", "predicted_return", "up"]


def latest_forecasts(table: DataFrame, direction_models: DataFrame, window_models: DataFrame) -> DataFrame:
    """Forecasts of both kinds of models for each ticker's latest data, with the ``version`` of the model.

    ``direction`` models give the probability of a rise after the latest row,
    missing inputs counting as 0; ``window`` models the return after the last
    complete rows.  A ticker without a model, or with too few rows, has none.
    """
    first = direction_models.select("features").first()
    features = first["features"] if first else []
    direction = predict_latest(table, features, direction_models).select(
        "ticker", F.lit("direction").alias("model"), "horizon", "date", "prob_up", F.lit(None).cast("double").alias("predicted_return"),
        (F.col("prob_up") > 0.5).alias("up"))
    window = predict_latest_windows(table, window_models, list(SEQUENCE_TARGETS)).select(
        "ticker", F.lit("window").alias("model"), "horizon", "date", F.lit(None).cast("double").alias("prob_up"), "predicted_return",
        F.coalesce(F.col("predicted_return") > 0, F.lit(False)).alias("up"))

    def versioned(forecasts: DataFrame, models: DataFrame) -> DataFrame:
        version = models.select("version").first()
        return forecasts.withColumn("version", F.lit(version and version["version"]))

    return versioned(direction, direction_models).unionByName(versioned(window, window_models))


def add_new_forecasts(forecasts: DataFrame, store: str) -> int:
    """Append to ``store`` the forecasts that it doesn't hold yet; returns how many these are.

    Only the stored days that occur in ``forecasts`` are read.
    """
    known = read_if_written(forecasts.sparkSession, store)
    if known is not None:
        same = [forecasts[c].eqNullSafe(known[c]) for c in forecasts.columns if c != "date"]
        forecasts = forecasts.join(known, [forecasts["date"] == known["date"], *same], "left_anti")
    new = forecasts.persist()
    try:
        added = new.count()
        if added:
            new.write.mode("append").partitionBy("date").parquet(store)
        return added
    finally:
        new.unpersist()


def nightly_forecasts_job(spark: SparkSession, root: str) -> DataFrame:
    """Score every ticker's latest data with the newest stored models and add new forecasts to the forecast store."""
    direction = stored_models(spark, root, DIRECTION_MODELS, train_direction_models)
    window = stored_models(spark, root, WINDOW_MODELS, train_multi_horizon_job)
    table = work_path(spark, "nightly-table")
    modeling_table(spark, root, backfill=False).write.parquet(table)
    out = work_path(spark, "nightly-forecasts")
    latest_forecasts(spark.read.parquet(table), direction, window).write.parquet(out)
    forecasts = spark.read.parquet(out)
    add_new_forecasts(forecasts, lasting_path(spark, "forecasts", root))
    return forecasts.select(FORECAST_COLUMNS)
