"""Per-symbol technical indicators over daily series.

Rolling values come from row-framed window aggregates and are NULL until the frame
holds ``n`` non-NULL values.  Exponential averages are a recurrence no window
aggregate expresses, so each symbol's series is gathered in an array and folded; its length
is set by the number of trading days, not by the size of the data.  Rows stay partitioned by
symbol all the way, so neither the table nor windows over it need a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows each symbol loses before every rolling feature is defined (the 21-row frame).
WARMUP_ROWS = 20
BLOCK_ROWS = 64


def series_window(order: tuple[str, ...] = ("date", "stock_price_id")) -> Window:
    return Window.partitionBy("symbol").orderBy(*order)


def full_frame_mean(col: Column, w: Window, n: int) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(col).over(frame) == n, F.avg(col).over(frame))


def full_frame_std(col: Column, w: Window, n: int) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(col).over(frame) == n, F.stddev_samp(col).over(frame))


def _exponential_means(values: Column, span: int) -> Column:
    """Exponential average up to each of the ``values``, an array of doubles; the first starts it.

    Adding to an array copies it, so the averages are gathered in blocks.
    """
    share = 2.0 / (span + 1)

    def add(means: Column, x: Column) -> Column:
        last = F.element_at(means, -1)
        # An unchanged value keeps the average as it is, without rounding.
        return F.concat(means, F.array(F.when(last == x, x).otherwise((1 - share) * last + share * x)))

    def add_block(blocks: Column, begin: Column) -> Column:
        # Each block starts from the average before it, and the first from its own first value.
        before = F.when(begin == 1, F.slice(values, 1, 1)).otherwise(F.slice(F.element_at(blocks, -1), -1, 1))
        return F.concat(blocks, F.array(F.aggregate(F.slice(values, begin, BLOCK_ROWS), before, add)))

    begins = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK_ROWS))
    blocks = F.aggregate(begins, F.array().cast("array<array<double>>"), add_block)
    return F.flatten(F.transform(blocks, lambda block: F.slice(block, 2, BLOCK_ROWS)))


def add_exponential_averages(series: DataFrame, signal: bool = True) -> DataFrame:
    """ema12, ema26 and MACD of close per symbol, plus ``macd_signal``: the span-9 EMA
    of MACD started at the first row after the warm-up (``WARMUP_ROWS`` rows), if ``signal``."""
    rest = [c for c in series.columns if c not in ("symbol", "date", "stock_price_id")]
    whole = F.sort_array(F.collect_list(F.struct("date", "stock_price_id", *rest))).alias("bar")
    whole = series.groupBy("symbol").agg(whole)
    close = F.col("bar.close_price")
    whole = whole.select("*", _exponential_means(close, 12).alias("ema12"), _exponential_means(close, 26).alias("ema26"))
    added = ["ema12", "ema26", "MACD"]
    whole = whole.withColumn("MACD", F.zip_with("ema12", "ema26", lambda a, b: a - b))
    if signal:
        added.append("macd_signal")
        early = F.transform(F.slice("bar", 1, WARMUP_ROWS), lambda _: F.lit(None).cast("double"))
        after = F.slice("MACD", WARMUP_ROWS + 1, F.size("bar"))
        whole = whole.withColumn("macd_signal", F.concat(early, _exponential_means(after, 9)))
    rows = whole.select("symbol", F.inline(F.arrays_zip("bar", *added)))
    return rows.select(*[F.col(c if c == "symbol" else f"bar.{c}") for c in series.columns], *added)


def feature_rows(history: DataFrame, keep_signal: bool = False) -> DataFrame:
    """The research feature table from price history (one row per price fact).

    Rows with NULL close are left out; each symbol's first ``WARMUP_ROWS`` rows (no
    sma21 yet) are dropped after the indicators are computed.  All steps keep the
    partitioning by symbol: the whole table costs one shuffle.
    """
    base = history.where(F.col("close_price").isNotNull())
    w = series_window()
    close, high, low = F.col("close_price"), F.col("high_price"), F.col("low_price")
    prev = F.lag(close).over(w)
    change = close - prev
    gain = F.when(change > 0, change).when(change.isNotNull(), F.lit(0.0))
    loss = F.when(change < 0, -change).when(change.isNotNull(), F.lit(0.0))
    true_range = F.greatest(high - low, F.abs(high - prev), F.abs(low - prev))
    step1 = base.select(
        "*",
        full_frame_mean(close, w, 7).alias("sma7"),
        full_frame_mean(close, w, 21).alias("sma21"),
        full_frame_std(close, w, 21).alias("_std21"),
        (F.try_divide(change, F.nullif(prev, F.lit(0.0))) * 100).alias("return_pct"),
        gain.alias("_gain"),
        loss.alias("_loss"),
        true_range.alias("_tr"),
    )
    g = full_frame_mean(F.col("_gain"), w, 14)
    l_ = full_frame_mean(F.col("_loss"), w, 14)
    step2 = step1.select(
        "*",
        (100 * F.try_divide(g, g + l_)).alias("RSI"),
        full_frame_mean(F.col("_tr"), w, 14).alias("ATR"),
        full_frame_std(F.col("return_pct"), w, 14).alias("volatility_14"),
    ).drop("_gain", "_loss", "_tr")
    with_ema = add_exponential_averages(step2, keep_signal)
    upper = F.col("sma21") + 2 * F.col("_std21")
    lower = F.col("sma21") - 2 * F.col("_std21")
    cols = [
        "stock_price_id", "symbol", "date", "open_price", "high_price", "low_price", "close_price",
        "volume", "sma7", "sma21", "ema12", "ema26", "MACD",
        upper.alias("upper_band"), lower.alias("lower_band"), "RSI", "ATR", "return_pct",
        "volatility_14", (upper - lower).alias("band_width"),
    ]
    if keep_signal:
        cols.append("macd_signal")
    return with_ema.where(F.col("sma7").isNotNull() & F.col("sma21").isNotNull()).select(*cols)


FEATURE_COLUMNS = [
    "stock_price_id", "symbol", "date", "open_price", "high_price", "low_price", "close_price",
    "volume", "sma7", "sma21", "ema12", "ema26", "MACD", "upper_band", "lower_band", "RSI", "ATR",
    "return_pct", "volatility_14", "band_width",
]

# The eight model features, in model order.
MODEL_FEATURES = ["close_price", "volume", "MACD", "band_width", "RSI", "ATR", "return_pct", "volatility_14"]


def cumulative_return(features: DataFrame) -> DataFrame:
    """Compounded growth of 100 per symbol; a NULL return gives that row NULL and no factor."""
    w = series_window().rowsBetween(Window.unboundedPreceding, 0)
    factor = 1 + F.col("return_pct") / 100
    growth = 100 * F.product(factor).over(w)
    return features.select(
        "stock_price_id", "symbol", "date", "return_pct",
        F.when(F.col("return_pct").isNotNull(), growth).alias("cumulative_return"),
    )


def indicator_signals(features_with_signal: DataFrame) -> DataFrame:
    """Band touches, MACD crossings of its signal line and RSI zones; NULL compares false."""
    w = series_window()
    macd, sig = F.col("MACD"), F.col("macd_signal")
    prev_macd, prev_sig = F.lag(macd).over(w), F.lag(sig).over(w)

    def flag(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return features_with_signal.select(
        "stock_price_id", "symbol", "date",
        sig.alias("signal"),
        (macd - sig).alias("macd_histogram"),
        flag(F.col("close_price") >= F.col("upper_band")).alias("above_upper"),
        flag(F.col("close_price") <= F.col("lower_band")).alias("below_lower"),
        flag((macd > sig) & (prev_macd <= prev_sig)).alias("macd_cross_up"),
        flag((macd < sig) & (prev_macd >= prev_sig)).alias("macd_cross_down"),
        flag(F.col("RSI") >= 70).alias("overbought"),
        flag(F.col("RSI") <= 30).alias("oversold"),
    )
