"""Forecast jobs over the research feature table of every symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.operators import forecast as fc
from tickwell.plans.research import features
from tickwell.session import fresh_path, scratch_root
from tickwell.sources.tables import read_table

# Price bars to a partition where windows are the result.
WINDOW_ROWS = 8192


def _windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The look-back windows of every symbol, in partitions of about ``WINDOW_ROWS`` rows.

    A window is fifty times as wide as its row, so partitions that suit the rows are too large for
    windows.  Each value also stands in fifty windows: a file of few enough rows keeps its different
    values in one dictionary, while a larger one writes most of them out every time.
    """
    partitions = -(-read_table(spark, tables_dir, "price_bars").count() // WINDOW_ROWS)
    return fc.sliding_windows(fc.minmax_scale(features(spark, tables_dir, partitions=max(partitions, spark.sparkContext.defaultParallelism))))


def minmax_scale_job(spark: SparkSession, tables_dir: str, fit_on: str = "all") -> DataFrame:
    """The eight model features scaled per symbol, with the close bounds."""
    return fc.minmax_scale(features(spark, tables_dir), fit_on)


def sliding_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-row look-back windows of scaled features, labelled with the scaled close."""
    return _windows(spark, tables_dir)


def block_sequences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The look-back windows as five blocks of ten steps."""
    return fc.block_windows(_windows(spark, tables_dir))


def chronological_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation and test labels of each symbol's samples, in time order."""
    return fc.split_labels(features(spark, tables_dir))


def next_close_forecast(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Predict next-day close for every test sample with the last-close baseline and a
    pooled ridge regression fitted on train and validation windows only (features scaled
    on train rows).  The fitted model is saved under ``model_dir``."""
    scratch_root(spark)
    labelled = fc.split_labels(features(spark, tables_dir), every_row=True)
    # Only the narrow scaled rows are stored.  A window is fifty times as wide, so the fit and
    # the prediction each build theirs while they read, from the rows that their windows need.
    scaled = fc.minmax_scale(labelled, "train", extra=["split", "close_price"])
    scaled = scaled.withColumn("near_test", fc.near_test()).checkpoint(eager=True)
    train = fc.sliding_windows(scaled.where("split is null or split <> 'test'"), extra=["split"])
    train = train.where(F.col("split").isin("train", "validation") & F.col("label").isNotNull())
    model = fc.fit_pooled_regression(train.select(F.flatten("window").alias("x"), "label"))
    model.write().save(f"{model_dir or fresh_path(scratch_root(spark), 'models')}/pooled_ridge")
    recent = scaled.where("near_test")
    samples = fc.as_vectors(fc.sliding_windows(recent, extra=["split", "close_lo", "close_hi", "close_price"])).drop("window")
    fitted = model.transform(samples.where(F.col("split") == "test")).select(
        "stock_price_id", "symbol", "date", F.lit("pooled_ridge").alias("model"), F.col("close_price").alias("actual_close"),
        (F.col("close_lo") + F.col("prediction") * (F.col("close_hi") - F.col("close_lo"))).alias("predicted_close"),
    )
    baseline = fc.last_close_predictions(recent)
    return baseline.unionByName(fitted)


def next_close_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return next_close_forecast(spark, tables_dir)


def forecast_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error metrics per symbol and model in price units."""
    return fc.error_metrics(next_close_forecast(spark, tables_dir))


def model_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model beside the actual close on every symbol's last ten test days."""
    return fc.last_days_comparison(next_close_forecast(spark, tables_dir))
