"""Ingest jobs: landed provider responses to typed lakes, price bars to the lake and
the raw table, and the incremental bookkeeping around them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.functions.calendar import timestamp_literal
from tickwell.operators import payloads
from tickwell.operators.dedup import latest_per_key
from tickwell.session import fresh_path, scratch_root
from tickwell.sources.fields import REPORT_ENDPOINTS
from tickwell.sources.files import read_lake, write_lake
from tickwell.sources.tables import read_table, schema_ddl

REPORT_KEY = ["symbol", "fiscal_date_ending", "report_type"]


# --- provider responses ------------------------------------------------------------------

def triaged(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Landed responses with their parsed payload, status and reason.

    Parsing dominates the cost per row.  Where the landed files are few and large,
    ``partitions`` spreads their rows over so many tasks first.
    """
    landed = read_table(spark, tables_dir, "feed_payloads")
    if partitions:
        landed = landed.repartition(partitions)
    return payloads.triage_status(payloads.with_variant(landed))


def quarantine(classified: DataFrame, path: str) -> None:
    """Write responses that were not accepted, with their payload, for inspection."""
    classified.where(F.col("status") != "ok").select(
        "fetch_id", "symbol", "endpoint", "status", "reason", "payload", "fetched_at"
    ).write.mode("errorifexists").parquet(path)


def payload_triage_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Status of every landed response; rejects are written to a quarantine table."""
    c = triaged(spark, tables_dir)
    quarantine(c, quarantine_dir or fresh_path(scratch_root(spark), "quarantine"))
    return c.select("fetch_id", "symbol", "endpoint", "status", "reason")


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return triaged(spark, tables_dir).where(F.col("status") == "ok")


def decode_earnings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_reports(_accepted(spark, tables_dir), "earnings")


def decode_balance_sheet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_reports(_accepted(spark, tables_dir), "balance_sheet")


def decode_cash_flow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_reports(_accepted(spark, tables_dir), "cash_flow")


def decode_income_statement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_reports(_accepted(spark, tables_dir), "income_statement")


def decode_company_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_profiles(_accepted(spark, tables_dir))


def _lake_schema(spark: SparkSession, accepted: DataFrame, endpoint: str):
    return payloads.decode_reports(accepted.limit(0), endpoint).withColumn(
        "load_timestamp", F.lit(None).cast("timestamp_ntz")
    ).schema


def profile_feed_ingest(accepted: DataFrame) -> DataFrame:
    """The newest profile per requested symbol: the last record of the latest fetch."""
    decoded = payloads.decode_profiles(accepted)
    cols = [c for c in decoded.columns if c not in ("symbol", "record_no")]
    picked = decoded.groupBy("symbol").agg(
        F.max_by(F.struct(*cols), F.struct("fetched_at", "fetch_id", "record_no")).alias("_r")
    )
    return picked.select("_r.fetch_id", "symbol", *[f"_r.{c}" for c in cols if c != "fetch_id"])


# --- prices --------------------------------------------------------------------------------

def universe_bars(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Bars whose trimmed symbol is a trimmed universe symbol (case kept)."""
    symbols = tickers.select(F.trim("symbol").alias("_u")).where("_u IS NOT NULL").distinct()
    return bars.join(symbols, F.trim(bars["symbol"]) == symbols["_u"], "left_semi")


def raw_watermark(spark: SparkSession, raw_path: str | None, table: str = "price_bars"):
    """Greatest load_timestamp in the raw target; None when absent or empty."""
    if not raw_path:
        return None
    raw = read_lake(spark, raw_path, schema_ddl(table))
    return None if raw is None else raw.agg(F.max("load_timestamp")).first()[0]


def _last_load(df: DataFrame):
    return df.agg(F.max("load_timestamp")).first()[0]


# Report feed fetched on a run date, by day of year modulo 4.
REPORT_ROTATION = ["earnings", "income_statement", "balance_sheet", "cash_flow"]
DAILY_ENDPOINTS = ["prices", "market_cap", "profile"]


def planned_report(run_date: str | Column) -> Column:
    """The report feed that a run of that day fetches."""
    rotation = F.array(*[F.lit(e) for e in REPORT_ROTATION])
    return F.element_at(rotation, (F.dayofyear(run_date) % len(REPORT_ROTATION) + 1).cast("int"))


def daily_refresh_plan(fetches: DataFrame) -> DataFrame:
    """Which report feed each run date fetches; prices, caps and profiles every day."""
    days = fetches.select(F.to_date("fetched_at").alias("run_date")).where("run_date IS NOT NULL").distinct()
    return days.select(
        "run_date",
        planned_report("run_date").alias("report_endpoint"),
        F.array(*[F.lit(e) for e in DAILY_ENDPOINTS]).alias("daily_endpoints"),
    )


def daily_refresh_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_refresh_plan(read_table(spark, tables_dir, "feed_payloads"))
