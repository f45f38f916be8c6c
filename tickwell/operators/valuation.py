"""Valuation of price bars from the earnings known on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.operators.pit_join import point_in_time_join

QUARTERS = 4


def trailing_earnings(staged_earnings: DataFrame) -> DataFrame:
    """(symbol, valid_from, valid_to, latest_fiscal_date, trailing_eps): the sum of the last
    four quarters as known from each report day to the next.

    Each report day keeps the reports known by then, newest quarter first; of a quarter
    reported twice the later loaded one counts.  A company has four quarters a year, so
    these lists stay short at any number of companies.
    """
    reports = staged_earnings.where((F.col("report_type") == "quarterly") & F.col("reported_date").isNotNull())
    # Ascending order of this struct: newest quarter, then latest load, then smallest id.
    rank = F.struct(
        (-F.unix_date("fiscal_date_ending")).alias("quarter"),
        (-F.unix_micros(F.col("source_load_timestamp").cast("timestamp"))).alias("load"),
        "earnings_id", "fiscal_date_ending", "reported_eps",
    )
    by_day = reports.groupBy("symbol", "reported_date").agg(F.collect_list(rank).alias("reports"))
    until_today = Window.partitionBy("symbol").orderBy("reported_date").rowsBetween(Window.unboundedPreceding, 0)
    known = F.array_sort(F.flatten(F.collect_list("reports").over(until_today)))
    states = by_day.select("symbol", "reported_date", known.alias("known"))
    one_each = F.filter(
        "known", lambda report, i: (i == 0) | (report["quarter"] != F.get("known", F.greatest(i - 1, F.lit(0)))["quarter"])
    )
    states = states.select("symbol", "reported_date", F.slice(one_each, 1, QUARTERS).alias("last"))
    eps = F.transform("last", lambda report: report["reported_eps"])
    # A missing value makes the sum missing.
    total = F.aggregate(eps, F.lit(0.0), lambda sum_, value: sum_ + value)
    following = F.lead("reported_date").over(Window.partitionBy("symbol").orderBy("reported_date"))
    return states.select(
        "symbol", F.col("reported_date").alias("valid_from"),
        F.coalesce(following, F.lit("9999-12-31").cast("date")).alias("valid_to"),
        F.get("last", F.lit(0))["fiscal_date_ending"].alias("latest_fiscal_date"),
        F.when(F.size("last") == QUARTERS, F.round(total, 4)).alias("trailing_eps"),
    )


def trailing_valuation(staged_bars: DataFrame, staged_earnings: DataFrame) -> DataFrame:
    """Every staged bar with the earnings known on its day and its price-earnings ratio."""
    found = point_in_time_join(
        staged_bars, trailing_earnings(staged_earnings), "symbol", F.col("date"),
        ["latest_fiscal_date", "trailing_eps"], by_day=True,
    )
    ratio = F.when(F.col("trailing_eps") > 0, F.col("close_price").cast("double") / F.col("trailing_eps"))
    return found.select(
        "stock_price_id", "symbol", "date", "close_price", "latest_fiscal_date", "trailing_eps", ratio.alias("pe_ratio")
    )
