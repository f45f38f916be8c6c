"""Staging: typed, keyed projections of the raw tables.

Each staged table keeps the newest load of every natural key (raw tables only ever
append) and adds a hashed id of the raw key fields, taken before trimming or casting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.functions.cleaning import nan_to_null, parse_day, to_decimal, to_whole, trim_cut
from tickwell.functions.keys import surrogate_key
from tickwell.operators.dedup import latest_per_key
from tickwell.sources.fields import (
    BALANCE_SHEET_MEASURES,
    CASH_FLOW_MEASURES,
    EARNINGS_MEASURES,
    INCOME_STATEMENT_MEASURES,
)
from tickwell.sources.tables import read_table

REPORT_KEY = ["symbol", "fiscal_date_ending", "report_type"]


# --- prices -------------------------------------------------------------------------

def stage_prices(bars: DataFrame, symbol: Column | None = None) -> DataFrame:
    """Type one price bar per row (input already one row per raw key); ``symbol`` is the staged symbol, if known."""
    return bars.select(
        surrogate_key("symbol", "date").alias("stock_price_id"),
        (trim_cut("symbol", 50) if symbol is None else symbol).alias("symbol"),
        *[to_decimal(c, 18, 4).alias(c) for c in ("open_price", "high_price", "low_price", "close_price")],
        F.col("volume").cast("bigint").alias("volume"),
        F.to_date("date").alias("date"),
        F.col("load_timestamp").alias("source_load_timestamp"),
    )


def stg_stock_price(price_bars: DataFrame, by_symbol: bool = False, partitions: int | None = None) -> DataFrame:
    """Newest bar per raw (symbol, date), typed and keyed.

    With ``by_symbol`` the raw bars, narrower than staged ones, are partitioned by the staged
    symbol, so that what follows by symbol needs no further shuffle; ``partitions`` sets their
    number where the size of the bars is no guide to it.
    """
    if not by_symbol:
        return stage_prices(latest_per_key(price_bars, ["symbol", "date"]))
    series = price_bars.withColumn("staged_symbol", trim_cut("symbol", 50))
    series = series.repartition(*([partitions] if partitions else []), "staged_symbol")
    latest = latest_per_key(series, ["staged_symbol", "symbol", "date"])
    return stage_prices(latest, F.col("staged_symbol"))


# --- company profiles -----------------------------------------------------------------

# Text columns where NULL reads 'Unknown', with their length cut (None: no cut).
_UNKNOWN_TEXT = {
    "company_name": 255, "exchange_full_name": 255, "exchange_code": 50, "industry": 100,
    "sector": 100, "ceo": None, "country": None, "state": None, "city": None,
}


def stage_company(profiles: DataFrame) -> DataFrame:
    """Type every profile row (one staged row per input row)."""

    def unknown(c: str) -> F.Column:
        return trim_cut(F.coalesce(F.col(c), F.lit("Unknown")), _UNKNOWN_TEXT[c]).alias(c)

    return profiles.select(
        F.md5(F.col("symbol")).alias("company_info_id"),
        trim_cut("symbol", 50).alias("symbol"),
        unknown("company_name"),
        trim_cut("cik", 20).alias("cik_code"),
        trim_cut("isin", 20).alias("isin_code"),
        trim_cut("cusip", 20).alias("cusip_code"),
        unknown("exchange_full_name"),
        unknown("exchange_code"),
        unknown("industry"),
        unknown("sector"),
        to_decimal("price", 18, 4).alias("current_price"),
        to_decimal("market_cap", 24, 2).alias("market_cap"),
        to_decimal("beta", 10, 4).alias("beta"),
        to_decimal("last_dividend", 18, 4).alias("last_dividend"),
        to_decimal("change_value", 18, 4).alias("change_value"),
        to_decimal("change_percentage", 10, 4).alias("change_percentage"),
        to_whole("volume").alias("volume"),
        to_whole("average_volume").alias("average_volume"),
        trim_cut("price_range", 100).alias("price_range"),
        trim_cut("currency", 10).alias("currency"),
        unknown("ceo"),
        trim_cut("website").alias("website"),
        trim_cut("description").alias("description"),
        unknown("country"),
        to_whole("full_time_employees").alias("full_time_employees"),
        trim_cut("phone").alias("phone"),
        trim_cut("address").alias("address"),
        unknown("city"),
        unknown("state"),
        trim_cut("zip").alias("zip_code"),
        F.col("image").alias("image_url"),
        F.to_date("ipo_date").alias("ipo_date"),
        "default_image", "is_etf", "is_actively_trading", "is_adr", "is_fund",
        F.col("load_timestamp").alias("source_load_timestamp"),
    )


def stg_company_information(company_profiles: DataFrame) -> DataFrame:
    """Current profile per raw symbol, typed."""
    return stage_company(latest_per_key(company_profiles, ["symbol"]))


# --- reports --------------------------------------------------------------------------

def stg_earnings(earnings_reports: DataFrame) -> DataFrame:
    latest = latest_per_key(earnings_reports, REPORT_KEY)
    return latest.select(
        surrogate_key(*REPORT_KEY).alias("earnings_id"),
        trim_cut("symbol", 50).alias("symbol"),
        F.trim("report_type").alias("report_type"),
        F.to_date("fiscal_date_ending").alias("fiscal_date_ending"),
        parse_day("reported_date").alias("reported_date"),
        *[nan_to_null(c).alias(c) for c in EARNINGS_MEASURES],
        F.substring("report_time", 1, 10).alias("report_time"),
        F.col("load_timestamp").alias("source_load_timestamp"),
    )


def _stage_statement(raw: DataFrame, id_name: str, measures: list[str]) -> DataFrame:
    latest = latest_per_key(raw, REPORT_KEY)
    return latest.select(
        surrogate_key(*REPORT_KEY).alias(id_name),
        trim_cut("symbol", 50).alias("symbol"),
        F.trim("report_type").alias("report_type"),
        F.to_date("fiscal_date_ending").alias("fiscal_date_ending"),
        trim_cut("reported_currency", 10).alias("reported_currency"),
        *[to_whole(m).alias(m) for m in measures],
        F.col("load_timestamp").alias("source_load_timestamp"),
    )


def stg_balance_sheet(balance_sheets: DataFrame) -> DataFrame:
    return _stage_statement(balance_sheets, "balance_sheet_id", BALANCE_SHEET_MEASURES)


def stg_cash_flow(cash_flows: DataFrame) -> DataFrame:
    return _stage_statement(cash_flows, "cash_flow_id", CASH_FLOW_MEASURES)


def stg_income_statement(income_statements: DataFrame) -> DataFrame:
    return _stage_statement(income_statements, "income_statement_id", INCOME_STATEMENT_MEASURES)


# --- jobs -------------------------------------------------------------------------------

def stock_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged price bars."""
    return stg_stock_price(read_table(spark, tables_dir, "price_bars"))


def company_information_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged current company profiles."""
    return stg_company_information(read_table(spark, tables_dir, "company_profiles"))


def earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged earnings reports."""
    return stg_earnings(read_table(spark, tables_dir, "earnings_reports"))


def balance_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged balance sheets."""
    return stg_balance_sheet(read_table(spark, tables_dir, "balance_sheets"))


def cash_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged cash flows."""
    return stg_cash_flow(read_table(spark, tables_dir, "cash_flows"))


def income_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged income statements."""
    return stg_income_statement(read_table(spark, tables_dir, "income_statements"))


# --- reference SQL for the wide statement tables (DuckDB), generated from the field lists ---

def _statement_sql(table: str, id_name: str, measures: list[str]) -> str:
    cols = ",\n    ".join(
        f"cast(round_even(case when isfinite({m}) or isinf({m}) then {m} end, 0) as bigint) as {m}"
        for m in measures
    )
    return f"""-- Staged {table}: newest load per raw report key, measures as whole numbers (half to even).
with latest as (
    select * from {table}
    qualify row_number() over (
        partition by symbol, fiscal_date_ending, report_type order by load_timestamp desc) = 1
)
select
    md5(coalesce(symbol, '_dbt_utils_surrogate_key_null_') || '-' ||
        coalesce(cast(fiscal_date_ending as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
        coalesce(report_type, '_dbt_utils_surrogate_key_null_')) as {id_name},
    left(trim(symbol), 50) as symbol,
    trim(report_type) as report_type,
    cast(fiscal_date_ending as date) as fiscal_date_ending,
    left(trim(reported_currency), 10) as reported_currency,
    {cols},
    load_timestamp as source_load_timestamp
from latest
"""


STG_BALANCE_SHEET_SQL = _statement_sql("balance_sheets", "balance_sheet_id", BALANCE_SHEET_MEASURES)
STG_CASH_FLOW_SQL = _statement_sql("cash_flows", "cash_flow_id", CASH_FLOW_MEASURES)
STG_INCOME_STATEMENT_SQL = _statement_sql("income_statements", "income_statement_id", INCOME_STATEMENT_MEASURES)
