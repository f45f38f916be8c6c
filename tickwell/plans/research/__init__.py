"""Research layer: the per-symbol feature table and the statistics built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.operators import indicators
from tickwell.operators.returns import daily_closes
from tickwell.plans.warehouse import Warehouse
from tickwell.session import fresh_path, scratch_root
from tickwell.sources.files import read_csv, write_csv
from tickwell.sources.tables import read_table
from tickwell.plans import staging

FEATURE_SCHEMA = (
    "stock_price_id string, symbol string, date date, open_price double, high_price double, "
    "low_price double, close_price double, volume bigint, sma7 double, sma21 double, ema12 double, "
    "ema26 double, MACD double, upper_band double, lower_band double, RSI double, ATR double, "
    "return_pct double, volatility_14 double, band_width double"
)


def features(spark: SparkSession, tables_dir: str, keep_signal: bool = False, partitions: int | None = None) -> DataFrame:
    return indicators.feature_rows(Warehouse(spark, tables_dir, partitions).price_history, keep_signal)


def complete_feature_rows(feats: DataFrame) -> DataFrame:
    """Rows where all eight model features are present."""
    return feats.where(" AND ".join(f"`{c}` IS NOT NULL" for c in indicators.MODEL_FEATURES))


# --- jobs --------------------------------------------------------------------------------

def feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily indicator table per symbol: moving averages, EMAs, MACD, bands, RSI, ATR,
    return and 14-row return volatility, after the 20-row warm-up."""
    return features(spark, tables_dir)


def feature_csv_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the feature table, hand it off as headed UTF-8 CSV, and read it back typed."""
    path = out_dir or fresh_path(scratch_root(spark), "feature-csv")
    write_csv(features(spark, tables_dir), path)
    return read_csv(spark, path, FEATURE_SCHEMA)


def cumulative_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compounded growth of 100 per symbol over the feature table."""
    return indicators.cumulative_return(features(spark, tables_dir))


def indicator_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading-signal flags per feature row."""
    return indicators.indicator_signals(features(spark, tables_dir, keep_signal=True))


def shared_features(spark: SparkSession, tables_dir: str, keep_signal: bool = False) -> DataFrame:
    """The feature table written once to the shared checkpoint folder, for jobs that read
    it several times (its lineage, including the grouped EMA pass, is cut)."""
    scratch_root(spark)
    return features(spark, tables_dir, keep_signal).checkpoint(eager=True)


def returns_pivot_job(spark: SparkSession, tables_dir: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """Daily close-to-close return per symbol, one row per date and one column per symbol.

    Returns come from the staged bars (newest load per symbol and day, symbol trimmed,
    one row per symbol and day: the latest by id when padded spellings collide).
    """
    bars = staging.stg_stock_price(read_table(spark, tables_dir, "price_bars"))
    rets = daily_closes(bars).select("symbol", "date", "ret")
    if symbols is None:
        symbols = [r[0] for r in rets.select("symbol").distinct().orderBy("symbol").collect()]
    return rets.groupBy("date").pivot("symbol", list(symbols)).agg(F.first("ret")).orderBy("date")
