"""Price series for research: adjustments, one price level, valuation and missing days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwell.operators import adjustments, fundamentals, gaps, price_series, valuation
from tickwell.plans import research, staging
from tickwell.sources.tables import read_table


def split_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits and dividends per symbol and load, from the bars that two loads share."""
    return adjustments.split_events(read_table(spark, tables_dir, "price_bars"))


def adjusted_bars(spark: SparkSession, tables_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    bars = read_table(spark, tables_dir, "price_bars")
    return adjustments.adjusted_prices(staging.stg_stock_price(bars), adjustments.split_events(bars), keep)


def adjusted_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All staged bars on the price level of their symbol's last load."""
    return adjusted_bars(spark, tables_dir)


def trailing_valuation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price-earnings ratio of every bar from the quarters reported by its day."""
    bars = staging.stg_stock_price(read_table(spark, tables_dir, "price_bars"))
    return valuation.trailing_valuation(bars, staging.stg_earnings(read_table(spark, tables_dir, "earnings_reports")))


def market_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return and level of all symbols, weighted by market capitalisation."""
    return price_series.cap_weighted_index(
        adjusted_bars(spark, tables_dir, ["source_load_timestamp"]), read_table(spark, tables_dir, "market_caps")
    )


def period_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly, monthly, quarterly and yearly bars on adjusted prices."""
    return price_series.period_bars(adjusted_bars(spark, tables_dir, ["source_load_timestamp", "volume"]))


def signal_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that the MACD signals would have made, with their returns on adjusted prices."""
    return price_series.signal_trades(research.indicator_signals_job(spark, tables_dir), adjusted_bars(spark, tables_dir))


def free_cash_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free cash flow of every cash-flow report and its share of revenue."""
    return fundamentals.free_cash_flow(staging.cash_flow_job(spark, tables_dir), staging.income_statement_job(spark, tables_dir))


PANEL_MEASURES = {
    "earnings_reports": ["reported_eps"],
    "income_statements": ["total_revenue", "net_income"],
    "cash_flows": ["operating_cashflow", "capital_expenditures"],
    "balance_sheets": ["total_assets", "total_liabilities", "total_shareholder_equity"],
}


def fundamentals_panel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest quarter of every company at each month end, with the figures known then."""
    return fundamentals.month_end_panel({n: (read_table(spark, tables_dir, n), m) for n, m in PANEL_MEASURES.items()})
