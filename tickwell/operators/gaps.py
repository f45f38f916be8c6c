"""Holes in per-symbol daily series, judged against the days on which the market traded."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def market_calendar(days_by_symbol: DataFrame) -> DataFrame:
    """Every day of ``days_by_symbol (symbol, day)`` with ``market`` (more than half of the
    symbols whose span includes it have it), and the nearest market days before and after.

    The windows run over one row a day, a table that the calendar bounds.
    """
    spans = days_by_symbol.groupBy("symbol").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    none = F.lit(0)
    counts = (
        days_by_symbol.groupBy("day").agg(F.count("*").alias("bars")).select("day", "bars", none.alias("opened"), none.alias("closed"))
        .union(spans.groupBy("first").agg(F.count("*").alias("n")).select("first", none, "n", none))
        .union(spans.groupBy("last").agg(F.count("*").alias("n")).select("last", none, none, "n"))
    )
    counts = counts.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("bars", "opened", "closed")])
    upward, downward = Window.orderBy("day"), Window.orderBy(F.desc("day"))
    until_today, until_yesterday = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    active = F.sum("opened").over(upward.rowsBetween(*until_today)) - F.coalesce(
        F.sum("closed").over(upward.rowsBetween(*until_yesterday)), none
    )
    judged = counts.select("day", (2 * F.col("bars") > active).alias("market"))
    market_day = F.when(F.col("market"), F.col("day"))
    return judged.select(
        "day", "market", F.count_if("market").over(upward.rowsBetween(*until_today)).alias("market_days"),
        F.max(market_day).over(upward.rowsBetween(*until_yesterday)).alias("market_before"),
        F.min(market_day).over(downward.rowsBetween(*until_yesterday)).alias("market_after"),
    )


def price_gaps(price_bars: DataFrame, since: dt.date) -> DataFrame:
    """Runs of market days, inside a symbol's span, on which it has no bar.

    A day counts once however often it was loaded.  A bar on a day that is no market day
    parts no gap, but may begin or end the span.
    """
    days = price_bars.select(F.trim("symbol").alias("symbol"), F.to_date("date").alias("day"))
    days = days.where(F.col("day") >= F.lit(since)).distinct()
    in_order = Window.partitionBy("symbol").orderBy("day")
    placed = days.join(market_calendar(days), "day").withColumn(
        "edge", F.lag("day").over(in_order).isNull() | F.lead("day").over(in_order).isNull()
    )
    bounds = placed.where("market or edge")
    missing = F.col("market_days") - F.col("market").cast("long") - F.lag("market_days").over(in_order)
    return bounds.select(
        "symbol", F.lag("market_after").over(in_order).alias("gap_start"),
        F.col("market_before").alias("gap_end"), missing.alias("missing_days"),
    ).where("missing_days > 0")
