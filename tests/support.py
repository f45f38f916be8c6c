"""Run reference SQL with DuckDB over a table folder and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def run_sql(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (np.floating,)):
        v = float(v)
        return "nan" if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 6)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False, max_show: int = 5):
    """The Spark result equals the SQL result as a multiset (or list when ``ordered``)."""
    s_cols, s_rows = spark_rows(spark_df)
    o_cols, o_rows = run_sql(sql, tables_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in o_cols], (s_cols, o_cols)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    o = [tuple(_norm(v) for v in r) for r in o_rows]
    assert len(s) == len(o), f"row counts differ: spark {len(s)} vs sql {len(o)}"
    if not ordered:
        s.sort(key=_sort_key)
        o.sort(key=_sort_key)
    bad = [(a, b) for a, b in zip(s, o) if not _close(a, b)]
    if bad:
        def short(row):
            return tuple(v[:40] + "..." if isinstance(v, str) and len(v) > 43 else v for v in row)

        shown = "\n".join(f"spark {short(a)}\nsql   {short(b)}" for a, b in bad[:max_show])
        raise AssertionError(f"{len(bad)} of {len(s)} rows differ:\n{shown}")
