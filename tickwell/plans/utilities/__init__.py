"""General-purpose table jobs over the raw tables: deduplication, reshaping, spines,
null handling, bucketing, URL parts and profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.functions import web
from tickwell.operators import reshape
from tickwell.operators.dedup import deduplicate
from tickwell.plans import staging
from tickwell.session import fresh_path, scratch_root
from tickwell.sources.fields import PROFILE_FLAGS
from tickwell.sources.tables import matching_tables, read_table


def deduplicate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest load of each income-statement report (symbol, fiscal date, type as stored)."""
    raw = read_table(spark, tables_dir, "income_statements")
    return deduplicate(raw, ["symbol", "fiscal_date_ending", "report_type"], "load_timestamp", descending=True)


def pivot_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earnings rows per symbol for each report time."""
    raw = read_table(spark, tables_dir, "earnings_reports")
    return reshape.pivot_values(raw, ["symbol"], "report_time", ["pre-market", "post-market"]).select(
        "symbol", F.col("pre_market").cast("bigint"), F.col("post_market").cast("bigint")
    )


def unpivot_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile flags as (field_name, value) rows, NULLs kept."""
    raw = read_table(spark, tables_dir, "company_profiles")
    return reshape.unpivot_columns(raw, ["symbol", "load_timestamp"], PROFILE_FLAGS)


def date_spine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first to the last trade date of the price bars, both included."""
    bars = read_table(spark, tables_dir, "price_bars")
    bounds = bars.agg(F.min(F.to_date("date")).alias("lo"), F.date_add(F.max(F.to_date("date")), 1).alias("hi"))
    return reshape.date_spine(bounds, "lo", "hi", "date_day")


def blank_to_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table with empty strings as NULL."""
    return reshape.blank_to_null(read_table(spark, tables_dir, "company_profiles"))


def null_safe_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total debt, net debt and debt to equity from sparse balance-sheet measures."""
    bs = staging.stg_balance_sheet(read_table(spark, tables_dir, "balance_sheets"))
    total = reshape.safe_add("short_term_debt", "long_term_debt")
    return bs.select(
        "balance_sheet_id",
        total.cast("bigint").alias("total_debt"),
        reshape.safe_subtract(total, "cash_and_short_term_investments").cast("bigint").alias("net_debt"),
        reshape.safe_divide(total.cast("double"), F.col("total_shareholder_equity").cast("double")).alias("debt_to_equity"),
    )


def bucket_counts_job(
    spark: SparkSession, tables_dir: str, min_value: float = -50.0, max_value: float = 50.0, num_buckets: int = 10
) -> DataFrame:
    """Distribution of earnings surprise percentages over equal buckets, with under- and
    overflow buckets."""
    e = staging.stg_earnings(read_table(spark, tables_dir, "earnings_reports"))
    b = reshape.bucket(F.col("surprise_percentage"), min_value, max_value, num_buckets)
    return e.where(F.col("surprise_percentage").isNotNull()).groupBy(b.alias("bucket")).agg(F.count("*").alias("n"))


def url_breakdown_job(spark: SparkSession, tables_dir: str, parameter: str = "ref") -> DataFrame:
    """Page counts by URL host, path and one query parameter."""
    url = F.col("url")
    pages = read_table(spark, tables_dir, "pages").select(
        web.url_host(url).alias("host"), web.url_path(url).alias("path"), web.url_parameter(url, parameter).alias("param")
    )
    return pages.groupBy("host", "path", "param").agg(F.count("*").alias("n"))


def top_values_job(spark: SparkSession, tables_dir: str, column: str = "symbol", where=None, limit: int | None = None) -> DataFrame:
    """Most frequent values of a price-table column (default: symbols)."""
    return reshape.top_values(read_table(spark, tables_dir, "price_bars"), column, where, limit)


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw price table."""
    return reshape.null_profile(read_table(spark, tables_dir, "price_bars"))


def duplicate_rows_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-row copies in the raw price table; writes the copy-free table."""
    bars = read_table(spark, tables_dir, "price_bars")
    path = out_dir or fresh_path(scratch_root(spark), "price-bars-distinct")
    bars.distinct().write.mode("errorifexists").parquet(path)
    return reshape.duplicate_rows(bars)


REPORT_TABLES = ("*_reports", "*_sheets", "*_flows", "*_statements")


def report_union_job(spark: SparkSession, tables_dir: str, patterns: Sequence[str] = REPORT_TABLES) -> DataFrame:
    """All tables whose name matches a pattern as one, over all their columns; ``table_name``
    tells where a row comes from.  By default the four report tables."""
    names = matching_tables(spark, tables_dir, patterns)
    return reshape.union_relations({n: read_table(spark, tables_dir, n) for n in names}, "table_name")
