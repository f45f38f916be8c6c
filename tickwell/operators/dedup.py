"""Keep one row per key.

``latest_per_key`` is an aggregate (``max_by`` over a struct of the row) rather than a
``row_number`` window: the aggregate combines map-side before the shuffle, so a key
re-sent by many load runs (one hot symbol re-fetching a trailing window every day)
collapses early instead of landing whole in one sorted window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str | Column = "load_timestamp") -> DataFrame:
    """The row with the greatest ``order_by`` per key; columns and their order kept.

    Rows tied on the ordering must be identical (true of every raw table: equal key and
    load stamp means a copy); which copy survives is then irrelevant.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), order).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under an explicit, total ordering (window form).

    Used where the order is not a single column, e.g. array position within a payload.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def deduplicate(
    df: DataFrame, partition_by: Sequence[str], order_by: str, descending: bool = True
) -> DataFrame:
    """First row of each partition ordered by one column (ties must be identical rows).

    Aggregate form (``max_by``/``min_by``), so repeated keys combine before the shuffle.
    """
    pick = F.max_by if descending else F.min_by
    others = [c for c in df.columns if c not in partition_by]
    picked = df.groupBy(*partition_by).agg(pick(F.struct(*others), F.col(order_by)).alias("_row"))
    return picked.select(*partition_by, "_row.*").select(*df.columns)
