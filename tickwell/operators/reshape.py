"""Reshaping and general-purpose table utilities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwell.functions.cleaning import safe_identifier
from tickwell.session import scratch_root


def pivot_values(
    df: DataFrame,
    group_by: Sequence[str],
    column: str,
    values: Sequence,
    agg=F.sum,
    then_value: Column | int = 1,
    else_value: Column | int = 0,
    prefix: str = "",
    suffix: str = "",
) -> DataFrame:
    """One conditional aggregate per listed value (default: a zero-filled count).

    Output column names are the values made identifiers (lower case, non-alphanumerics
    as underscores), with optional prefix and suffix.
    """
    cells = [
        agg(F.when(F.col(column) == F.lit(v), then_value).otherwise(else_value)).alias(
            f"{prefix}{safe_identifier(str(v))}{suffix}"
        )
        for v in values
    ]
    return df.groupBy(*group_by).agg(*cells)


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[str],
    columns: Sequence[str],
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Columns to (field, value) rows cast to one type; NULL values are kept."""
    typed = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in columns])
    return typed.unpivot(list(keep), list(columns), field_name, value_name)


def date_spine(
    bounds: DataFrame, start_col: str, end_col: str, name: str = "date_day", datepart: str = "day"
) -> DataFrame:
    """One row per ``datepart`` (day, week, month, quarter or year) from ``start_col`` up to
    ``end_col`` excluded, for a one-row frame of bounds (a calendar range, so its size is
    bounded by the span)."""
    step = {"day": "1 DAY", "week": "7 DAYS", "month": "1 MONTH", "quarter": "3 MONTHS", "year": "1 YEAR"}[datepart]
    seq = F.sequence(F.col(start_col), F.col(end_col), F.expr(f"INTERVAL {step}"))
    return bounds.select(F.col(end_col).alias("_end"), F.explode(seq).alias(name)).where(
        F.col(name) < F.col("_end")
    ).select(name)


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound as ``generated_number``."""
    if upper_bound < 1:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every string column with exactly-empty text replaced by NULL; others unchanged."""
    return df.select(
        *[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def safe_add(*cols: str) -> Column:
    """Sum with NULL as zero."""
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols[1:]), F.coalesce(F.col(cols[0]), F.lit(0)))


def safe_subtract(*cols: str | Column) -> Column:
    """First minus the rest with NULL as zero."""
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out - p
    return out


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Division that gives NULL for a zero or NULL denominator."""
    return F.try_divide(numerator, F.nullif(denominator, F.lit(0)))


def bucket(x: Column, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 1..n inside ``[min, max)``, 0 below, n + 1 at or above max."""
    inside = F.floor((x - F.lit(min_value)) / F.lit(max_value - min_value) * num_buckets).cast("int") + 1
    return (
        F.when(x.isNull(), None)
        .when(x < F.lit(min_value), F.lit(0))
        .when(x >= F.lit(max_value), F.lit(num_buckets + 1))
        .otherwise(inside)
    )


def top_values(df: DataFrame, column: str, where: Column | None = None, limit: int | None = None) -> DataFrame:
    """Distinct non-NULL values with their row counts, most frequent first (ties by value).

    With a limit every task passes on only its first values.
    """
    src = df if where is None else df.where(where)
    counts = src.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    order = [F.desc("n"), F.col("value")]
    if limit is None:
        ranked = numbered(counts, order, "rank")
    else:
        ranked = counts.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("value", "n", F.col("rank").cast("int"))


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Rows with their place (from 1) in a total order, without one task sorting them all.

    Ranges of the order are sorted apart; a row's place is its place in its range plus the
    rows of the ranges before.  The sorted rows are checkpointed, so that both steps see the
    same ranges.
    """
    scratch_root(df.sparkSession)
    # The id holds a row's range in its upper bits and its place there in the lower 33.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = placed.withColumn("_range", F.shiftright("_at", 33)).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.col("_at").bitwiseAND((1 << 33) - 1) + F.col("_before") + 1
    return placed.join(F.broadcast(sizes), "_range").withColumn(name, place).drop("_range", "_at", "_before")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column in table order: NULL, or NaN for floating columns."""
    cells = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        missing = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        cells.append(F.count_if(missing).alias(f.name))
    counts = df.agg(*cells)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"`{f.name}`").alias("missing")) for f in df.schema.fields])
    return counts.select(F.inline(pairs))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of equal rows (NULL matches NULL, NaN matches NaN) seen more than once,
    with ``copies`` and ``surplus`` = copies - 1."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .withColumn("surplus", F.col("copies") - 1)
    )


def union_relations(frames: dict[str, DataFrame], source_column: str = "_source") -> DataFrame:
    """UNION ALL by name over the superset of columns: missing columns are NULL, a column
    takes the type first seen, and ``source_column`` names each row's input."""
    types: dict[str, T.DataType] = {}
    for df in frames.values():
        for f in df.schema.fields:
            types.setdefault(f.name, f.dataType)
    out = None
    for name, df in frames.items():
        cols = [
            (F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in types.items()
        ]
        part = df.select(F.lit(name).alias(source_column), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def select_except(df: DataFrame, exclude: Sequence[str], prefix: str = "", suffix: str = "") -> DataFrame:
    """All columns but ``exclude`` (case-insensitive), renamed with prefix and suffix."""
    drop = {c.lower() for c in exclude}
    return df.select(*[F.col(f"`{c}`").alias(f"{prefix}{c}{suffix}") for c in df.columns if c.lower() not in drop])


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names lower-cased, with spaces and hyphens as underscores."""
    return df.toDF(*[c.lower().replace(" ", "_").replace("-", "_") for c in df.columns])
