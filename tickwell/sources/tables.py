"""Declared schemas of the raw tables and a reader that never infers types."""

from __future__ import annotations

import fnmatch
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwell.sources.fields import (
    BALANCE_SHEET_MEASURES,
    CASH_FLOW_LAKE_ONLY,
    CASH_FLOW_MEASURES,
    INCOME_STATEMENT_MEASURES,
    PROFILE_FIELDS,
)


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def _report(measures: list[str]) -> list[tuple[str, str]]:
    return (
        [("symbol", "string"), ("fiscal_date_ending", "timestamp_ntz"), ("reported_currency", "string")]
        + [(m, "double") for m in measures]
        + [("report_type", "string"), ("load_timestamp", "timestamp_ntz")]
    )


# Cash-flow raw column order: the two lake-only measures sit among the others.
_CASH_FLOW_RAW_ORDER = (
    CASH_FLOW_MEASURES[:19]
    + ["proceeds_from_issuance_of_long_term"]
    + CASH_FLOW_MEASURES[19:21]
    + ["proceeds_from_sale_of_treasury_stock"]
    + CASH_FLOW_MEASURES[21:]
)
assert sorted(_CASH_FLOW_RAW_ORDER) == sorted(CASH_FLOW_MEASURES + CASH_FLOW_LAKE_ONLY)

PRICE_BAR_FIELDS = [
    ("symbol", "string"), ("date", "timestamp_ntz"), ("open_price", "double"),
    ("high_price", "double"), ("low_price", "double"), ("close_price", "double"),
    ("volume", "bigint"), ("load_timestamp", "timestamp_ntz"),
]

TABLE_FIELDS: dict[str, list[tuple[str, str]]] = {
    "tickers": [("symbol", "string"), ("company", "string")],
    "price_bars": PRICE_BAR_FIELDS,
    "company_profiles": [("symbol", "string")] + PROFILE_FIELDS + [("load_timestamp", "timestamp_ntz")],
    "earnings_reports": [
        ("symbol", "string"), ("fiscal_date_ending", "timestamp_ntz"), ("reported_date", "string"),
        ("reported_eps", "double"), ("estimated_eps", "double"), ("surprise", "double"),
        ("surprise_percentage", "double"), ("report_time", "string"), ("report_type", "string"),
        ("load_timestamp", "timestamp_ntz"),
    ],
    "balance_sheets": _report(BALANCE_SHEET_MEASURES),
    "cash_flows": _report(_CASH_FLOW_RAW_ORDER),
    "income_statements": _report(INCOME_STATEMENT_MEASURES),
    "market_caps": [
        ("symbol", "string"), ("date", "date"), ("market_cap", "bigint"),
        ("load_timestamp", "timestamp_ntz"),
    ],
    "feed_payloads": [
        ("fetch_id", "bigint"), ("symbol", "string"), ("endpoint", "string"),
        ("payload", "string"), ("fetched_at", "timestamp_ntz"),
    ],
    "pages": [("page_id", "bigint"), ("url", "string"), ("html", "string")],
}


def schema_ddl(name: str) -> str:
    """DDL schema string of a raw table."""
    return _ddl(TABLE_FIELDS[name])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema_ddl(name)).parquet(table_path(tables_dir, name))


def matching_tables(spark: SparkSession, tables_dir: str, patterns: Sequence[str]) -> list[str]:
    """Names of the tables below ``tables_dir`` that match any of the patterns (``*`` and
    ``?`` as in file names), in order."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = {os.path.splitext(f.getPath().getName())[0] for f in files if f.getPath().getName().endswith(".parquet")}
    return sorted(n for n in names if any(fnmatch.fnmatchcase(n, p) for p in patterns))
