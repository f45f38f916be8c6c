"""Write small hand-made raw tables (declared schemas) into a folder for job tests."""

from __future__ import annotations

import datetime as dt
import os

from tickwell.sources.tables import TABLE_FIELDS, schema_ddl


def _default(kind: str):
    return None


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Each table is a list of dicts by column name; missing columns are NULL.  Tables
    not given are written empty, so every job finds all its inputs."""
    os.makedirs(folder, exist_ok=True)
    for name, fields in TABLE_FIELDS.items():
        rows = tables.get(name, [])
        tuples = [tuple(r.get(col) for col, _ in fields) for r in rows]
        spark.createDataFrame(tuples, schema_ddl(name)).coalesce(1).write.mode("errorifexists").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
