"""What is built on adjusted prices: a market index, period bars and trades on signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.operators.pit_join import point_in_time_join

PERIODS = ("week", "month", "quarter", "year")


def one_bar_a_day(adjusted: DataFrame) -> DataFrame:
    """The latest loaded bar per symbol and date (ties: greatest id)."""
    values = [c for c in adjusted.columns if c not in ("symbol", "date")]
    order = F.struct("source_load_timestamp", "stock_price_id")
    return adjusted.groupBy("symbol", "date").agg(F.max_by(F.struct(*values), order).alias("bar")).select("symbol", "date", "bar.*")


def cap_weighted_index(adjusted: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Daily return and level of the market, each symbol weighted by its last cap before the day."""
    series = Window.partitionBy("symbol").orderBy("date")
    bars = one_bar_a_day(adjusted.where((F.col("close_price") > 0)))
    bars = bars.select("symbol", "date", (F.col("close_price") / F.lag("close_price").over(series) - 1).alias("ret")).where("ret is not null")
    caps = market_caps.where("market_cap > 0").groupBy(F.trim("symbol").alias("symbol"), "date")
    caps = caps.agg(F.max(F.struct("load_timestamp", "market_cap"))["market_cap"].cast("double").alias("weight"))
    # A cap counts from the day after its date to the date of the next one.
    last_day = F.coalesce(F.date_add(F.lead("date").over(series), 1), F.lit("9999-12-31").cast("date"))
    caps = caps.select("symbol", "weight", F.date_add("date", 1).alias("valid_from"), last_day.alias("valid_to"))
    weighed = point_in_time_join(bars, caps, "symbol", F.col("date"), ["weight"], by_day=True).where("weight is not null")
    days = weighed.groupBy("date").agg(
        (100 * F.sum(F.col("weight") * F.col("ret")) / F.sum("weight")).alias("index_return_pct"),
        F.count("*").alias("constituents"), F.sum("weight").alias("total_cap"),
    )
    # One row a day: the calendar bounds this window.
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    level = 100 * F.product(1 + F.col("index_return_pct") / 100).over(so_far)
    return days.select("date", "index_return_pct", level.alias("index_level"), "constituents", "total_cap")


def period_bars(adjusted: DataFrame) -> DataFrame:
    """Bars per symbol and week, month, quarter and year; missing values are skipped."""
    starts = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, "date")).alias("period_start")) for p in PERIODS])
    bars = one_bar_a_day(adjusted).select("*", F.inline(starts))

    def valued(c: str):
        return F.when(F.col(c).isNotNull(), F.col("date"))

    bars = bars.groupBy("symbol", "period", "period_start").agg(
        F.min_by("open_price", valued("open_price")).alias("open_price"), F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"), F.max_by("close_price", valued("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"), F.count("*").alias("trading_days"),
    )
    before = F.lag("close_price").over(Window.partitionBy("symbol", "period").orderBy("period_start"))
    return bars.withColumn("return_pct", F.try_divide(F.col("close_price") - before, before) * 100)


def signal_trades(signals: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Trades that buy at an upward and sell at the next downward MACD crossing.

    A signal counts only where it differs from the symbol's signal before, so buys and sells
    alternate and a buy's sale is the next counting signal.
    """
    in_order = Window.partitionBy("symbol").orderBy("date", "stock_price_id")
    rows = signals.withColumn("row", F.row_number().over(in_order)).where("macd_cross_up or macd_cross_down")
    turns = rows.withColumn("before", F.lag("macd_cross_up").over(in_order)).where("before is null or before <> macd_cross_up")
    priced = turns.join(adjusted.select("stock_price_id", F.col("close_price").alias("price")), "stock_price_id")
    sold = {c: F.lead(c).over(in_order) for c in ("date", "price", "row")}
    trades = priced.select(
        "stock_price_id", "symbol", "macd_cross_up", F.col("date").alias("entry_date"), F.col("price").alias("entry_price"),
        sold["date"].alias("exit_date"), sold["price"].alias("exit_price"), (sold["row"] - F.col("row")).cast("long").alias("rows_held"),
    )
    gain = (F.try_divide(F.col("exit_price"), F.col("entry_price")) - 1) * 100
    return trades.where("macd_cross_up").drop("macd_cross_up").withColumn("trade_return_pct", gain)
