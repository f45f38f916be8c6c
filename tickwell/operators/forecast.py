"""Next-day close forecasting over every symbol at once.

Samples are built with window functions (scaling bounds, 50-row look-back windows,
chronological split labels), models are fitted with MLlib on all symbols' training
windows pooled, and errors are grouped aggregates.  Test samples never reach a fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwell.operators.indicators import MODEL_FEATURES

LOOKBACK = 50
BLOCKS, BLOCK_STEPS = 5, 10


def _order() -> tuple[str, str]:
    return ("date", "stock_price_id")


def split_labels(features: DataFrame, lookback: int = LOOKBACK, every_row: bool = False) -> DataFrame:
    """Chronological split of each symbol's samples (rows with ``lookback`` earlier rows):
    the first floor(0.8 m) are training, the rest 'test'; of the training samples the
    first floor(0.9 t) are 'train' and the remaining ones 'validation'.

    With ``every_row`` all rows and columns of ``features`` stay, and ``split`` is NULL in
    the rows before a symbol's first sample.
    """
    w = Window.partitionBy("symbol").orderBy(*_order())
    numbered = features.select(
        *(features.columns if every_row else ["stock_price_id", "symbol", "date"]),
        (F.row_number().over(w) - lookback).alias("sample_no"),
        (F.count("*").over(Window.partitionBy("symbol")) - lookback).alias("_m"),
    )
    t = F.floor(F.col("_m") * 0.8)
    split = F.when(F.col("sample_no") <= F.floor(t * 0.9), "train").when(F.col("sample_no") <= t, "validation").otherwise("test")
    if every_row:
        return numbered.select(*features.columns, F.when(F.col("sample_no") >= 1, split).alias("split"))
    numbered = numbered.where(F.col("sample_no") >= 1)
    return numbered.select("stock_price_id", "symbol", "date", F.col("sample_no").cast("int"), split.alias("split"))


def minmax_scale(features: DataFrame, fit_on: str = "all", extra: list[str] | None = None) -> DataFrame:
    """Scale the eight model features to [0, 1] per symbol; keep the close bounds.

    With ``fit_on='train'`` the bounds come from the symbol's 'train' samples only, so
    later values may fall outside [0, 1]; a symbol too short for a 'train' sample takes them
    from the rows before its first sample.  A constant feature scales to 0.  ``extra`` columns
    are carried along; with 'train', ``split`` is one that ``features`` may have already.

    The bounds are taken over each symbol's rows in place, so ``features`` is read once.
    """
    if fit_on not in ("all", "train"):
        raise ValueError(f"unknown fit_on {fit_on!r}")
    if fit_on == "train" and "split" not in features.columns:
        features = split_labels(features, every_row=True)
    series = Window.partitionBy("symbol")

    def bound(pick, c: str) -> Column:
        if fit_on == "all":
            return pick(c).over(series).cast("double")
        train, early = F.when(F.col("split") == "train", F.col(c)), F.when(F.col("split").isNull(), F.col(c))
        return F.coalesce(pick(train).over(series), pick(early).over(series)).cast("double")

    bounded = features.select(
        "*",
        *[bound(F.min, c).alias(f"_lo_{c}") for c in MODEL_FEATURES],
        *[bound(F.max, c).alias(f"_hi_{c}") for c in MODEL_FEATURES],
    )

    def scaled(c: str) -> Column:
        lo, hi, x = F.col(f"_lo_{c}"), F.col(f"_hi_{c}"), F.col(c).cast("double")
        return F.when(x.isNull(), None).when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo)).alias(f"{c}_s")

    return bounded.select(
        "stock_price_id", "symbol", "date", *[scaled(c) for c in MODEL_FEATURES],
        F.col("_lo_close_price").alias("close_lo"), F.col("_hi_close_price").alias("close_hi"), *(extra or []),
    )


def sliding_windows(scaled: DataFrame, lookback: int = LOOKBACK, extra: list[str] | None = None) -> DataFrame:
    """One sample per row with ``lookback`` earlier rows of its symbol: the preceding
    rows' eight scaled features, oldest first, labelled with this row's scaled close.
    ``extra`` columns of the row are carried along."""
    w = Window.partitionBy("symbol").orderBy(*_order()).rowsBetween(-lookback, -1)
    step = F.array(*[F.col(f"{c}_s") for c in MODEL_FEATURES])
    return (
        scaled.select("stock_price_id", "symbol", "date", F.collect_list(step).over(w).alias("window"),
                      F.col("close_price_s").alias("label"), *(extra or []))
        .where(F.size("window") == lookback)
    )


def near_test(lookback: int = LOOKBACK) -> Column:
    """Whether a row of :func:`split_labels` is a 'test' sample or in the look-back window of one.

    Test samples end a symbol's series, so the row ``lookback`` later tells; the last rows all count.
    """
    in_order = Window.partitionBy("symbol").orderBy(*_order())
    return F.lead(F.col("split").eqNullSafe("test"), lookback, True).over(in_order)


def block_windows(windows: DataFrame, blocks: int = BLOCKS, steps: int = BLOCK_STEPS) -> DataFrame:
    """The same windows as ``blocks`` consecutive blocks of ``steps`` steps."""
    cut = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda i: F.slice("window", i * steps + 1, steps))
    return windows.select("stock_price_id", "symbol", "date", cut.alias("blocks"), "label")


def last_close_predictions(labelled: DataFrame) -> DataFrame:
    """Baseline: predict the previous row's close for the rows whose ``split`` is 'test'."""
    w = Window.partitionBy("symbol").orderBy(*_order())
    prev = labelled.select("stock_price_id", "symbol", "date", "close_price", "split",
                           F.lag("close_price").over(w).alias("predicted_close"))
    return prev.where(F.col("split") == "test").select(
        "stock_price_id", "symbol", "date", F.lit("last_close").alias("model"),
        F.col("close_price").alias("actual_close"), "predicted_close",
    )


def _sums_of_products(train: DataFrame) -> np.ndarray:
    """Sums over all rows of the products of any two of 1, the values of ``x`` and the label.

    ``x`` is a vector or an array, whose missing values count as 0.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().fill_null(0.0).to_numpy().reshape(batch.num_rows, -1)
                rows = np.column_stack([np.ones(len(x)), x, batch.column("label").to_numpy()])
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            columns = [pa.array(np.arange(len(total))), pa.array([TaskContext.get().partitionId()] * len(total)), pa.array(list(total))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "part", "products"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        # A fixed order makes reruns agree to the last digit.
        parts = parts.sort_values("part")
        return pd.DataFrame({"row": parts.row[:1].to_numpy(), "products": [np.sum(list(parts.products), axis=0)]})

    given = isinstance(train.schema["x"].dataType, ArrayType)
    arrays = train.select("x" if given else vector_to_array("x").alias("x"), "label")
    by_task = arrays.mapInArrow(multiply, "row long, part long, products array<double>")
    sums = by_task.groupBy("row").applyInPandas(add, "row long, products array<double>").collect()
    if not sums:
        raise ValueError("no training samples")
    return np.array([r.products for r in sorted(sums, key=lambda r: r.row)])


def fit_pooled_regression(train: DataFrame, reg_param: float = 1e-3):
    """Ridge regression of the label on the flattened window, all symbols pooled.

    The model depends on the samples only through their number, means and covariances.  These
    take one pass over the windows; the exact normal-equation solver then gets a few hundred
    weighted rows that have the same ones (same rows, same model).
    """
    sums = _sums_of_products(train)
    n, mean = sums[0, 0], sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / n - np.outer(mean, mean)
    values, directions = np.linalg.eigh(covariance)
    steps = directions * np.sqrt(np.maximum(values, 0) * len(mean))
    steps[np.diag(covariance) <= 1e-14 * mean**2] = 0  # constant values stay constant
    rows = np.concatenate([mean + steps.T, mean - steps.T])
    weight = float(n / len(rows))
    alike = train.sparkSession.createDataFrame([(Vectors.dense(r[:-1]), float(r[-1]), weight) for r in rows], ["x", "label", "weight"])
    lr = LinearRegression(featuresCol="x", labelCol="label", weightCol="weight", solver="normal", regParam=reg_param,
                          elasticNetParam=0.0, standardization=True)
    return lr.fit(alike)


def as_vectors(windows: DataFrame) -> DataFrame:
    """Flattened windows as feature vectors (a missing feature value reads as 0).

    Spark may compute the vector of a window that is too short before it leaves the row out, so
    these give zeros of the full length.
    """
    flat = F.transform(F.flatten("window"), lambda v: F.coalesce(v, F.lit(0.0)))
    zeros = F.array_repeat(F.lit(0.0), LOOKBACK * len(MODEL_FEATURES))
    return windows.withColumn("x", array_to_vector(F.when(F.size("window") == LOOKBACK, flat).otherwise(zeros)))


def error_metrics(predictions: DataFrame) -> DataFrame:
    """Per (symbol, model): n, MSE, RMSE, MAE, R squared, MAPE % and a grade by R squared."""
    # Aggregates skip rows without an error; a filter on the prediction would compute it twice.
    err = F.col("predicted_close") - F.col("actual_close")
    p = predictions.select("symbol", "model", err.alias("err"), "actual_close")
    err, actual = F.col("err"), F.when(F.col("err").isNotNull(), F.col("actual_close"))
    agg = p.groupBy("symbol", "model").agg(
        F.count(err).alias("n"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(err)).alias("_sst"),
        F.avg(F.when(actual != 0, F.abs(err / actual))).alias("_ape"),
    ).where("n > 0")
    r2 = F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
    return agg.select(
        "symbol", "model", "n", "mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"),
        (F.col("_ape") * 100).alias("mape"),
    ).withColumn(
        "grade", F.when(F.col("r2") > 0.9, "excellent").when(F.col("r2") > 0.7, "good").otherwise("poor")
    )


def last_days_comparison(predictions: DataFrame, days: int = 10) -> DataFrame:
    """Actual beside each model's prediction on each symbol's ``days`` latest test dates,
    with the mean absolute error over those dates."""
    latest = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    ranked = predictions.dropna(subset=["symbol", "date"]).withColumn("_r", F.dense_rank().over(latest))
    rows = ranked.where(F.col("_r") <= days).withColumn("abs_error", F.abs(F.col("predicted_close") - F.col("actual_close")))
    return rows.select(
        "symbol", "model", "date", "actual_close", "predicted_close", "abs_error",
        F.avg("abs_error").over(Window.partitionBy("symbol", "model")).alias("mae_last_10"),
    )
