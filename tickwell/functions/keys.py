"""Hashed surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL field inside a hashed key.
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def key_text(col: Column | str) -> Column:
    """A field as key text.

    Strings stay as stored; timestamps read ``yyyy-MM-dd HH:mm:ss`` with a fraction only
    when it is non-zero (trailing zeros dropped), which is Spark's cast to string.
    """
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def surrogate_key(*cols: Column | str, null_text: str = NULL_KEY_SENTINEL) -> Column:
    """Lower-case hex MD5 of the fields as text joined with '-', NULL as ``null_text``."""
    parts = [F.coalesce(key_text(c), F.lit(null_text)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def version_key(entity_id: Column | str, valid_from: Column | str) -> Column:
    """Key of one history version: MD5 of ``entity_id|valid_from``."""
    return F.md5(F.concat(key_text(entity_id), F.lit("|"), key_text(valid_from)))
