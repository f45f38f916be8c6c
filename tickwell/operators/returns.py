"""Close-to-close returns of each symbol's daily series.

One shuffle by symbol serves both steps: picking one close per symbol and day (the bar
with the greatest id, when a day holds several) and the lag/lead over the day order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_closes(bars: DataFrame, leads: Sequence[int] = ()) -> DataFrame:
    """One close per symbol and day (as double) with the previous day's return ``ret``
    (NULL on the first day or after a zero close) and, for each ``n`` in ``leads``, the
    close ``n`` days later in the symbol's own series as ``close_<n>``."""
    priced = bars.where(F.col("close_price").isNotNull()).repartition("symbol")
    per_day = Window.partitionBy("symbol", "date").orderBy(F.col("stock_price_id").desc())
    one = priced.select(
        "symbol", "date", F.col("close_price").cast("double").alias("close"),
        F.row_number().over(per_day).alias("_r"),
    ).where(F.col("_r") == 1)
    w = Window.partitionBy("symbol").orderBy("date")
    prev = F.lag("close").over(w)
    return one.select(
        "symbol", "date", "close",
        F.try_divide(F.col("close") - prev, F.nullif(prev, F.lit(0.0))).alias("ret"),
        *[F.lead("close", n).over(w).alias(f"close_{n}") for n in leads],
    )
