"""Type-2 history (slowly changing dimension) of keyed snapshots.

Each load run is one snapshot. A version opens the first time a key appears and again
whenever any checked column differs from the open version (NULL equal to NULL); keys
missing from a run stay open.  Because an unchanged appearance leaves the open version
as it is, the open version always equals the key's latest appearance, so all runs can
be replayed at once by comparing each appearance with the previous appearance of the
same key (``lag``) -- one shuffle by key, no loop over runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.functions.calendar import timestamp_literal
from tickwell.functions.keys import version_key


def _changed(cols: Sequence[str], w: Window) -> F.Column:
    same = [F.col(c).eqNullSafe(F.lag(c).over(w)) for c in cols]
    return ~reduce(lambda a, b: a & b, same)


def replay_history(
    snapshots: DataFrame,
    key: str,
    run_col: str,
    check_cols: Sequence[str] | None = None,
    id_col: str = "scd_id",
) -> DataFrame:
    """Versions of every key over all runs in ``snapshots`` (one row per key and run).

    Output: the columns of the opening appearance, plus ``valid_from`` (its run),
    ``valid_to`` (the next version's ``valid_from``, NULL while open) and ``id_col``.
    """
    if check_cols is None:
        check_cols = [c for c in snapshots.columns if c not in (key, run_col)]
    w = Window.partitionBy(key).orderBy(run_col)
    opened = (
        snapshots.withColumn("_changed", F.coalesce(_changed(check_cols, w), F.lit(True)))
        .withColumn("_first", F.row_number().over(w) == 1)
        .where("_first OR _changed")
        .drop("_changed", "_first")
    )
    w2 = Window.partitionBy(key).orderBy(run_col)
    return (
        opened.withColumn("valid_from", F.col(run_col).cast("timestamp_ntz"))
        .withColumn("valid_to", F.lead("valid_from").over(w2))
        .withColumn(id_col, version_key(key, "valid_from"))
    )


def apply_run(
    history: DataFrame,
    source: DataFrame,
    key: str,
    run_ts,
    check_cols: Sequence[str],
    id_col: str = "scd_id",
) -> DataFrame:
    """Apply one run (``source``, one row per key) to an existing history.

    Closes the open version of each key whose checked values changed and opens a new
    one valid from ``run_ts``; new keys open a first version; absent keys stay open.
    The caller rejects a ``run_ts`` not later than the last applied run.
    """
    open_v = history.where(F.col("valid_to").isNull())
    closed_v = history.where(F.col("valid_to").isNotNull())
    src = source.select(*[F.col(c).alias(f"_s_{c}") for c in source.columns])
    joined = open_v.join(src, open_v[key] == src[f"_s_{key}"], "full")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in check_cols])
    ts = timestamp_literal(run_ts)
    in_src = F.col(f"_s_{key}").isNotNull()
    in_hist = F.col(key).isNotNull()
    changed = in_src & (~in_hist | ~same)
    # Rows kept from the open set: closed at run_ts when changed.
    kept = joined.where(in_hist).select(
        *[F.col(c) for c in history.columns if c != "valid_to"],
        F.when(changed, ts).otherwise(F.lit(None).cast("timestamp_ntz")).alias("valid_to"),
    )
    new_versions = joined.where(changed).select(
        *[F.col(f"_s_{c}").alias(c) for c in source.columns],
        ts.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    ).withColumn(id_col, version_key(key, "valid_from"))
    return closed_v.unionByName(kept.select(*history.columns)).unionByName(
        new_versions.select(*history.columns)
    )


def value_changes(
    df: DataFrame,
    keys: Sequence[str],
    run_col: str,
    columns: Sequence[str],
    tiebreak: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Each appearance of a key whose ``columns`` differ from the key's previous
    appearance (in ``run_col`` order, then ``tiebreak``), NULL equal to NULL.

    Output: the keys, ``previous_<run_col>``, ``run_col`` and ``changed`` (the names of the
    differing columns, in the order given), plus ``previous_<c>`` and ``c`` for each column
    in ``carry``.  A key's first appearance is never listed, and identical repeats compare
    equal, so exact copies add nothing.  One shuffle by key.
    """
    w = Window.partitionBy(*keys).orderBy(run_col, *tiebreak)
    flags = F.array(*[F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in columns])
    out = df.select(
        *keys,
        F.lag(run_col).over(w).alias(f"previous_{run_col}"),
        run_col,
        F.filter(flags, lambda x: x.isNotNull()).alias("changed"),
        *[x for c in carry for x in (F.lag(c).over(w).alias(f"previous_{c}"), F.col(c))],
        F.row_number().over(w).alias("_n"),
    )
    return out.where((F.col("_n") > 1) & (F.size("changed") > 0)).drop("_n")
