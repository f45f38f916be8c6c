"""Data checks.  Each returns the violating rows (or groups); zero rows passes.

A predicate that evaluates to NULL passes unless a check says otherwise.  Grouped
checks count per group with partial aggregation, so a hot group costs one combined
counter per partition, never its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwell.functions.calendar import timestamp_literal


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL (NaN is a value)."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
        .where("n > 1")
    )


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` in more than one row (NULLs group together), with ``n``."""
    return df.groupBy(*columns).agg(F.count("*").alias("n")).where("n > 1")


def relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent value (copies kept)."""
    keys = parent.select(F.col(parent_column).alias("_k")).where("_k IS NOT NULL").distinct()
    c = child.where(F.col(column).isNotNull())
    return c.join(keys, c[column] == keys["_k"], "left_anti")


def accepted_range(
    df: DataFrame, column: str, min_value=None, max_value=None, inclusive: bool = True
) -> DataFrame:
    """Rows whose value falls outside the bounds; NULL passes, NaN exceeds every number."""
    c = F.col(column)
    ok = F.lit(True)
    if min_value is not None:
        ok = ok & ((c >= min_value) if inclusive else (c > min_value))
    if max_value is not None:
        ok = ok & ((c <= max_value) if inclusive else (c < max_value))
    return df.where(~ok)


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups (or the whole table) where ``column`` has no non-NULL value, with row counts."""
    agg = df.groupBy(*group_by).agg(F.count(column).alias("_vals"), F.count("*").alias("n_rows"))
    return agg.where("_vals = 0").drop("_vals")


def cardinality_equality(a: DataFrame, a_col: str, b: DataFrame, b_col: str) -> DataFrame:
    """(value, n) frequency pairs found in one column's table but not the other's."""
    fa = a.groupBy(F.col(a_col).cast("string").alias("value")).agg(F.count("*").alias("n"))
    fb = b.groupBy(F.col(b_col).cast("string").alias("value")).agg(F.count("*").alias("n"))
    return fa.subtract(fb).select(F.lit("a_only").alias("side"), "value", "n").unionByName(
        fb.subtract(fa).select(F.lit("b_only").alias("side"), "value", "n")
    )


def _group_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    ca = a.groupBy(*group_by).agg(F.count("*").alias("n_a"))
    cb = b.groupBy(*group_by).agg(F.count("*").alias("n_b"))
    cond = [ca[g].eqNullSafe(cb[g]) for g in group_by]
    joined = ca.join(cb, cond, "full")
    return joined.select(
        *[F.coalesce(ca[g], cb[g]).alias(g) for g in group_by],
        F.coalesce("n_a", F.lit(0)).alias("n_a"),
        F.coalesce("n_b", F.lit(0)).alias("n_b"),
    )


def equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Groups whose row counts differ; a side without the group counts 0."""
    c = _group_counts(a, b, group_by)
    return c.where("n_a <> n_b").withColumn("diff", F.abs(F.col("n_a") - F.col("n_b")))


def fewer_rows_than(model: DataFrame, compare: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Groups where the model has at least as many rows; equal counts score 1."""
    c = _group_counts(model, compare, group_by).withColumnsRenamed({"n_a": "n_model", "n_b": "n_compare"})
    return c.where("n_model >= n_compare").withColumn("excess", F.col("n_model") - F.col("n_compare") + 1)


def equality(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Symmetric set difference on ``columns`` (copies ignored, NULLs equal), tagged by side."""
    pa, pb = a.select(*columns), b.select(*columns)
    return pa.subtract(pb).select(F.lit("a_minus_b").alias("side"), *columns).unionByName(
        pb.subtract(pa).select(F.lit("b_minus_a").alias("side"), *columns)
    )


def expression_is_true(df: DataFrame, expression: Column | str) -> DataFrame:
    """Rows where the expression is false; NULL results pass."""
    e = F.expr(expression) if isinstance(expression, str) else expression
    return df.where(~e)


def exclusive_ranges(
    df: DataFrame,
    lower: str,
    upper: str,
    partition_by: Sequence[str],
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Ranges per partition that are inverted, overlap the next, or (per ``gaps``) leave or
    lack a gap before it; a NULL bound fails.  One output row per failure and reason."""
    w = Window.partitionBy(*partition_by).orderBy(lower, upper)
    nxt = F.lead(lower).over(w)
    lo, hi = F.col(lower), F.col(upper)
    inverted = (lo > hi) if zero_length_allowed else (lo >= hi)
    reasons = [
        F.when(lo.isNull() | hi.isNull(), F.lit("null_bound")),
        F.when(inverted, F.lit("inverted")),
        F.when(hi > nxt, F.lit("overlap")),
    ]
    if gaps == "not_allowed":
        reasons.append(F.when(hi < nxt, F.lit("gap")))
    elif gaps == "required":
        reasons.append(F.when(hi >= nxt, F.lit("no_gap")))
    flagged = df.withColumn("_reasons", F.array_compact(F.array(*reasons)))
    return flagged.select("*", F.explode("_reasons").alias("reason")).drop("_reasons")


def not_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct values of ``column`` found on a deny list."""
    return df.select(F.col(column).alias("value")).where(F.col("value").isin(list(values))).distinct()


def not_constant(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Groups whose non-NULL values are all one value (all-NULL groups pass)."""
    agg = df.groupBy(*group_by).agg(
        F.count_distinct(column).alias("_d"), F.min(column).alias("value")
    )
    return agg.where("_d = 1").drop("_d")


def not_empty_string(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Rows whose text is empty (after trimming by default); NULL passes."""
    c = F.trim(F.col(column)) if trim_whitespace else F.col(column)
    return df.where(c == "")


def not_null_proportion(
    df: DataFrame, column: str, at_least: float, at_most: float = 1.0, group_by: Sequence[str] = ()
) -> DataFrame:
    """Groups whose non-NULL share lies outside ``[at_least, at_most]``."""
    agg = df.groupBy(*group_by).agg((F.count(column) / F.count("*")).alias("proportion"))
    return agg.where((F.col("proportion") < at_least) | (F.col("proportion") > at_most))


def recency(
    df: DataFrame, field: str, as_of, interval_days: int, group_by: Sequence[str] = (),
    ignore_time_component: bool = True,
) -> DataFrame:
    """Groups whose newest ``field`` is older than ``as_of`` minus the interval (NULL fails)."""
    value = F.to_date(F.col(field)) if ignore_time_component else F.col(field)
    threshold = timestamp_literal(as_of) - F.expr(f"INTERVAL {int(interval_days)} DAYS")
    if ignore_time_component:
        threshold = F.to_date(threshold)
    agg = df.groupBy(*group_by).agg(F.max(value).alias("newest"))
    return agg.where(F.col("newest").isNull() | (F.col("newest") < threshold))


def sequential_values(df: DataFrame, value: Column, step_days: int = 1, group_by: Sequence[str] = ()) -> DataFrame:
    """Distinct day values that are not the previous distinct value plus ``step_days``."""
    days = df.select(*group_by, value.alias("day")).where("day IS NOT NULL").distinct()
    w = Window.partitionBy(*group_by).orderBy("day")
    prev = F.lag("day").over(w)
    return days.select(*group_by, "day", prev.alias("previous")).where(
        F.col("previous").isNotNull() & (F.col("day") != F.date_add("previous", step_days))
    )
