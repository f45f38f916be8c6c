"""URL parts as column expressions: host, path and one query parameter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEB_SCHEME = "https?://"


def url_host(url: Column) -> Column:
    """What stands between the scheme, if any, and the first '/' or '?'."""
    return F.regexp_extract(F.regexp_replace(url, f"android-app://|{WEB_SCHEME}", ""), "^[^/?]*", 0)


def url_path(url: Column) -> Column:
    """The text from the first '/' to the next '?', both left out.

    A URL with neither is all path; one with only a '?' has an empty path.
    """
    behind_slash, plain = "^[^/]*/([^?]*)", r"^([^/?]+)\z"
    either = f"{behind_slash}|{plain}"
    bare = F.regexp_replace(url, WEB_SCHEME, "")
    return F.concat(F.regexp_extract(bare, either, 1), F.regexp_extract(bare, either, 2))


def url_parameter(url: Column, name: str) -> Column:
    """Value of query parameter ``name``, up to the next '&'; NULL when absent or empty."""
    return F.nullif(F.regexp_extract(url, rf"\Q{name}=\E([^&]*)", 1), F.lit(""))
