"""Split and dividend adjustments read off re-sent price bars.

A provider restates its whole history after a split or a dividend, so the bars that two
consecutive loads of a symbol share tell the adjustment between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.functions.calendar import timestamp_literal
from tickwell.operators.pit_join import point_in_time_join

# Restated closes are rounded; a smaller change than this is no event.
ROUNDING_NOISE = 0.0005
# Dividends take a few percent of a price; splits change it by a fifth or more.
LEAST_SPLIT_CHANGE = 0.15
# One re-sent bar may be a mere correction.
LEAST_SHARED_BARS = 2
BEFORE_ALL_LOADS = "0001-01-01 00:00:00"
AFTER_ALL_LOADS = "9999-12-31 00:00:00"


def split_events(price_bars: DataFrame) -> DataFrame:
    """Loads of a symbol that brought its shared bars to another level, with the factor.

    Each load is compared with the symbol's load just before it, over the (stored symbol,
    date) pairs that both hold with closes above 0; ``factor`` is the median of new to old
    close.  Bars meet their previous version by one window; only re-sent bars, a small
    part, go on to the table of loads.
    """
    symbol = F.trim("symbol")
    loads = price_bars.select(symbol.alias("symbol"), "load_timestamp").distinct()
    in_order = Window.partitionBy("symbol").orderBy("load_timestamp")
    loads = loads.withColumn("previous_load", F.lag("load_timestamp").over(in_order))

    versions = Window.partitionBy("symbol", "date").orderBy("load_timestamp")
    resent = price_bars.select(
        symbol.alias("of"), "load_timestamp", "close_price",
        F.lag("load_timestamp").over(versions).alias("older_load"),
        F.lag("close_price").over(versions).alias("older_close"),
    )
    # A copy's previous row is its twin of the same load, so each version counts once.
    usable = [(F.col(c) > 0) & ~F.isnan(c) for c in ("close_price", "older_close")]
    resent = resent.where((F.col("older_load") < F.col("load_timestamp")) & usable[0] & usable[1])
    ratio = F.col("close_price") / F.col("older_close")
    shared = resent.select("of", F.col("load_timestamp").alias("load"), "older_load", ratio.alias("ratio"))

    both = (F.col("of") == F.col("symbol")) & (F.col("load") == F.col("load_timestamp")) & (F.col("older_load") == F.col("previous_load"))
    factors = shared.join(loads, both).groupBy("symbol", "load_timestamp", "previous_load").agg(
        F.median("ratio").alias("factor"), F.count("*").alias("shared_bars")
    )
    change = F.abs(F.col("factor") - 1)
    return factors.where(change > ROUNDING_NOISE).select(
        "symbol", F.to_date("load_timestamp").alias("event_date"), "load_timestamp", "previous_load",
        "factor", "shared_bars", F.when(change > LEAST_SPLIT_CHANGE, "split").otherwise("dividend").alias("kind"),
    )


def adjustment_levels(events: DataFrame) -> DataFrame:
    """(symbol, valid_from, valid_to, adjustment_factor): what brings a bar loaded in that
    interval to the level of the symbol's last load.  Bars loaded later need nothing."""
    events = events.where(F.col("shared_bars") >= LEAST_SHARED_BARS)
    earlier = Window.partitionBy("symbol").orderBy("load_timestamp")
    later = Window.partitionBy("symbol").orderBy(F.desc("load_timestamp")).rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.lag("load_timestamp").over(earlier), timestamp_literal(BEFORE_ALL_LOADS))
    return events.select(
        "symbol", start.alias("valid_from"), F.col("load_timestamp").alias("valid_to"),
        F.product("factor").over(later).alias("adjustment_factor"),
    )


def adjusted_prices(staged_bars: DataFrame, events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Staged bars with their prices (as doubles) on the level of the symbol's last load, and
    the columns in ``keep`` as staged."""
    levels = adjustment_levels(events)
    found = point_in_time_join(staged_bars, levels, "symbol", F.col("source_load_timestamp"), ["adjustment_factor"])
    factor = F.coalesce("adjustment_factor", F.lit(1.0))
    prices = [(F.col(c).cast("double") * factor).alias(c) for c in ("open_price", "high_price", "low_price", "close_price")]
    return found.select("stock_price_id", "symbol", "date", *prices, factor.alias("adjustment_factor"), *keep)
