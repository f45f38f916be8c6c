"""Jobs over the raw tables of one folder.

Every job function takes ``(spark, tables_dir, ...)`` and returns a DataFrame; the
transform functions they compose take and return DataFrames and touch no storage.
Where a job's result can be stated in SQL, the SQL sits beside it as a ``.sql`` file
named for what it computes; the tests run it with DuckDB over the same tables.
"""

from __future__ import annotations

import os


def sql_text(package_file: str, name: str) -> str:
    """The text of ``name``.sql next to a module."""
    with open(os.path.join(os.path.dirname(package_file), f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
