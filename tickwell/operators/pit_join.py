"""Point-in-time (interval) join: attach the version valid at each fact's time.

``valid_from <= t < valid_to`` on the same entity.  A plain equality on the entity
plus a range filter makes every fact of an entity meet every version of it, and puts
a hot entity in one task.  Both sides are therefore also keyed by a coarse time
bucket (year, clamped to a fixed span): a version is repeated for each bucket it
overlaps, a fact goes to its own bucket, and the range filter runs on what remains.
The match is exact for any data -- clamping only merges far-out years into the edge
buckets -- while the join spreads a long history over many keys.

A daily series has one fact a day and its entity, so it can do without buckets.  Then versions are
not repeated, and what follows by entity needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_LO = 1990
BUCKET_HI = 2040


def _bucket(ts: Column) -> Column:
    return F.least(F.greatest(F.year(ts), F.lit(BUCKET_LO)), F.lit(BUCKET_HI))


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    entity: str,
    at: Column,
    take: list[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    by_day: bool = False,
    buckets: bool = True,
) -> DataFrame:
    """Left-join ``versions`` columns ``take`` onto ``facts`` where the interval holds.

    ``at`` is the fact's time (date or timestamp).  With ``by_day`` the version bounds
    are cut to calendar days and compared with the fact's day; otherwise the fact time
    is compared as a timestamp with full-timestamp bounds.  Facts with no match keep
    NULLs; versions must not overlap within an entity (one match at most).  Without
    ``buckets`` the rows are joined by entity alone.
    """
    if by_day:
        lo, hi = F.to_date(F.col(valid_from)), F.to_date(F.col(valid_to))
        t = at.cast("date")
    else:
        lo, hi = F.col(valid_from), F.col(valid_to)
        t = at.cast("timestamp_ntz")
    v = versions.select(
        F.col(entity).alias("_v_entity"),
        lo.alias("_v_lo"),
        hi.alias("_v_hi"),
        *[F.col(c).alias(f"_v_{c}") for c in take],
    )
    f = facts.withColumn("_f_t", t)
    cond = (f[entity] == v["_v_entity"]) & (f["_f_t"] >= v["_v_lo"]) & (f["_f_t"] < v["_v_hi"])
    if buckets:
        first = _bucket(F.coalesce("_v_lo", F.lit("1900-01-01").cast("date")))
        last = _bucket(F.coalesce("_v_hi", F.lit("9999-12-31").cast("date")))
        v = v.withColumn("_v_bucket", F.explode(F.sequence(first, last)))
        f = f.withColumn("_f_bucket", _bucket(F.col("_f_t")))
        cond &= f["_f_bucket"] == v["_v_bucket"]
    joined = f.join(v, cond, "left")
    return joined.select(
        *[f[c] for c in facts.columns], *[F.col(f"_v_{c}").alias(c) for c in take]
    )
