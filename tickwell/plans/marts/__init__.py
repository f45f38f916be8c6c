"""Marts: per-bar technical indicators, the earnings event study, sector returns, the
post-earnings drift and financial ratios per report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.functions.calendar import date_key, key_to_date
from tickwell.operators.returns import daily_closes
from tickwell.plans.warehouse import Warehouse


def _current(companies: DataFrame, *cols: str) -> DataFrame:
    return companies.where("is_current").select("company_key", *cols)


def current_version_bars(stg_prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Price facts whose company version is current, with the version's name and industry.

    The point-in-time join carries the version's attributes, so keeping current versions
    is a filter on the join's own output rather than a second join to the dimension.
    """
    from tickwell.functions.calendar import date_key as _date_key
    from tickwell.operators.pit_join import point_in_time_join

    joined = point_in_time_join(
        stg_prices, companies, "symbol", F.col("date"),
        ["company_key", "company_name", "industry", "is_current"], by_day=True,
    )
    return joined.where(F.col("is_current")).select(
        "stock_price_id", "company_key", "company_name", "industry", "symbol",
        _date_key("date").alias("date_key"), "open_price", "high_price", "low_price", "close_price", "volume",
    )


def technical_indicators(fact_prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Daily return and spread, 7/30-row means, 20-row volume mean and range, 30-row
    volatility, for bars of current company versions.

    Frames count rows and are partial at the start.  Prices are decimals, so returns,
    spreads and means are exact decimal arithmetic rounded half away from zero.  All
    frames share one partitioning and ordering: one shuffle, one sort, one window pass.
    """
    bars = fact_prices.join(_current(companies, "company_name", "industry"), "company_key")
    return indicator_columns(bars)


def indicator_columns(bars: DataFrame) -> DataFrame:
    """The indicator columns over bars of current versions (with name and industry)."""
    w = Window.partitionBy("symbol").orderBy(F.col("date_key").asc_nulls_last(), "stock_price_id")

    def frame(n: int) -> Window:
        return w.rowsBetween(-(n - 1), 0)

    close, prev = F.col("close_price"), F.lag("close_price").over(w)
    low = F.col("low_price")
    dec2 = "decimal(38,2)"
    return bars.select(
        "stock_price_id", "company_name", "industry", "symbol",
        F.col("date_key").alias("trading_date"),
        "close_price", "volume",
        F.round(F.try_divide(close - prev, F.nullif(prev, F.lit(0))) * 100, 2).cast(dec2).alias("daily_return_pct"),
        F.round(F.try_divide(F.col("high_price") - low, F.nullif(low, F.lit(0))) * 100, 2).cast(dec2).alias("daily_spread_pct"),
        F.round(F.avg(close).over(frame(7)), 2).cast(dec2).alias("ma_7_days"),
        F.round(F.avg(close).over(frame(30)), 2).cast(dec2).alias("ma_30_days"),
        F.round(F.avg(F.col("volume").cast("decimal(20,0)")).over(frame(20)), 0).cast("decimal(38,0)").alias("avg_volume_20_days"),
        F.max("high_price").over(frame(20)).alias("high_20_days"),
        F.min("low_price").over(frame(20)).alias("low_20_days"),
        F.round(F.stddev_samp(close).over(frame(30)), 2).cast(dec2).alias("volatility_30_days"),
    )


def earnings_impact(
    fact_earn: DataFrame, fact_prices: DataFrame, companies: DataFrame, offset_days: int = 3
) -> DataFrame:
    """Close on the report day and ``offset_days`` calendar days later, and the move.

    Both closes are required, so reports whose later day has no bar drop out.  Several
    bars on one day give one row per combination.  The move is NULL when the first
    close is 0.
    """
    ev = fact_earn.join(_current(companies, "company_name", "sector"), "company_key").select(
        "company_name", "sector", "symbol", F.col("reported_date_key").alias("report_date"),
        "reported_eps", "estimated_eps", "surprise_percentage",
        date_key(F.date_add(key_to_date("reported_date_key"), offset_days)).alias("_later_key"),
    )
    px = fact_prices.where(F.col("close_price").isNotNull()).select("symbol", "date_key", "close_price")
    p0 = px.select(F.col("symbol").alias("_s0"), F.col("date_key").alias("_d0"), F.col("close_price").alias("price_day_0"))
    p3 = px.select(F.col("symbol").alias("_s3"), F.col("date_key").alias("_d3"), F.col("close_price").alias("price_day_3"))
    out = ev.join(p0, (ev.symbol == p0._s0) & (ev.report_date == p0._d0)).join(
        p3, (ev.symbol == p3._s3) & (ev._later_key == p3._d3)
    )
    p_0, p_3 = F.col("price_day_0"), F.col("price_day_3")
    move = F.round(F.try_divide(p_3 - p_0, F.nullif(p_0, F.lit(0))) * 100, 2).cast("decimal(38,2)")
    return out.select(
        "company_name", "sector", "symbol", "report_date", "reported_eps", "estimated_eps",
        "surprise_percentage", "price_day_0", "price_day_3", move.alias("price_impact_3_days_pct"),
    )


def technical_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bar technical indicators for current company versions."""
    wh = Warehouse(spark, tables_dir)
    return indicator_columns(current_version_bars(wh.stg_stock_price, wh.dim_company))


def earnings_impact_job(spark: SparkSession, tables_dir: str, offset_days: int = 3) -> DataFrame:
    """Earnings event study over current company versions."""
    wh = Warehouse(spark, tables_dir)
    # Closes need no company version, so they come from staging.
    prices = wh.stg_stock_price.select("symbol", date_key("date").alias("date_key"), "close_price")
    return earnings_impact(wh.fact_earnings, prices, wh.dim_company, offset_days)


# Horizons, in trading days after the report day, of the post-earnings drift.
DRIFT_HORIZONS = (1, 5, 20)


def current_sectors(companies: DataFrame) -> DataFrame:
    """One sector per symbol: that of its current version (the latest-opened one, should
    two raw spellings of a symbol both have an open version)."""
    return companies.where("is_current").groupBy("symbol").agg(
        F.max_by("sector", F.struct("valid_from", "company_key")).alias("sector")
    )


def sector_returns(stg_prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Equal-weight daily return per sector and day: the mean, lowest and highest
    close-to-close return of the sector's symbols that have a return that day.

    Symbols take their current version's sector; symbols without one are left out.  The
    sector table has one row per symbol; the per-day aggregate combines map-side first,
    so a large sector is summed in partial aggregates before its shuffle.
    """
    rets = daily_closes(stg_prices).where(F.col("ret").isNotNull())
    joined = rets.join(current_sectors(companies), "symbol")
    return joined.groupBy("sector", "date").agg(
        F.count("*").alias("symbols"),
        F.avg("ret").alias("mean_return"),
        F.min("ret").alias("worst_return"),
        F.max("ret").alias("best_return"),
    )


def surprise_bucket(surprise_pct: Column) -> Column:
    """'beat', 'miss' or 'inline' by the sign of the EPS surprise; 'unknown' without one."""
    return (
        F.when(surprise_pct > 0, "beat").when(surprise_pct < 0, "miss")
        .when(surprise_pct == 0, "inline").otherwise("unknown")
    )


def earnings_drift(fact_earn: DataFrame, stg_prices: DataFrame, horizons=DRIFT_HORIZONS) -> DataFrame:
    """Mean return from the report day's close to the close 1, 5 and 20 trading days
    later, per surprise bucket.

    An event is a report with a close on its report day; a horizon without a later close
    (or after a zero close) leaves that event out of the horizon's mean and count.
    """
    closes = daily_closes(stg_prices, horizons).drop("ret")
    events = fact_earn.where(F.col("reported_date_key").isNotNull()).select(
        "symbol", key_to_date("reported_date_key").alias("date"), "surprise_percentage"
    )
    joined = events.join(closes, ["symbol", "date"])
    rets = {n: F.try_divide(F.col(f"close_{n}") - F.col("close"), F.nullif(F.col("close"), F.lit(0.0))) for n in horizons}
    return joined.groupBy(surprise_bucket(F.col("surprise_percentage")).alias("surprise_bucket")).agg(
        F.count("*").alias("events"),
        *[x for n in horizons for x in (F.avg(rets[n]).alias(f"mean_return_{n}d"), F.count(rets[n]).alias(f"events_{n}d"))],
    )


def _ratio(num: str, den: str) -> Column:
    return F.try_divide(F.col(num).cast("double"), F.nullif(F.col(den).cast("double"), F.lit(0.0)))


REPORT_KEY = ["symbol", "fiscal_date_key", "report_type"]


def financial_ratios(balance: DataFrame, income: DataFrame) -> DataFrame:
    """Liquidity, leverage and margin ratios per report (symbol, fiscal date key, report
    type) from the balance-sheet and income-statement facts, either side may be missing.

    A ratio is NULL when a term is NULL or the denominator is 0.  Reports without a key
    part (a fiscal date outside the calendar) cannot be paired and are left out.  Each
    side is reduced to its key and ratios before the one full outer join.
    """
    keyed = " AND ".join(f"{k} IS NOT NULL" for k in REPORT_KEY)
    b = balance.where(keyed).select(
        *REPORT_KEY,
        _ratio("total_current_assets", "total_current_liabilities").alias("current_ratio"),
        _ratio("total_liabilities", "total_shareholder_equity").alias("debt_to_equity"),
    )
    i = income.where(keyed).select(
        *REPORT_KEY,
        _ratio("gross_profit", "total_revenue").alias("gross_margin"),
        _ratio("operating_income", "total_revenue").alias("operating_margin"),
        _ratio("net_income", "total_revenue").alias("net_margin"),
    )
    return b.join(i, REPORT_KEY, "full")


def sector_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily equal-weight sector returns from the staged bars and current sectors."""
    wh = Warehouse(spark, tables_dir)
    return sector_returns(wh.stg_stock_price, wh.dim_company)


def earnings_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-earnings drift by surprise bucket over every report with a report-day close."""
    wh = Warehouse(spark, tables_dir)
    return earnings_drift(wh.fact_earnings, wh.stg_stock_price)


def financial_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Financial ratios per report from the statement facts."""
    wh = Warehouse(spark, tables_dir)
    return financial_ratios(wh.fact_balance_sheet, wh.fact_income_statement)
