"""Provider price downloads: comma-separated text under one or two header rows.

The first header row names each column's field; the second, where there is one, its ticker.
Columns come in any order, and one download may hold several tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Provider field names of a daily bar and the price-table columns they fill.
DAY_FIELD = "Date"
PRICE_FIELDS = {"Open": "open_price", "High": "high_price", "Low": "low_price", "Close": "close_price"}
VOLUME_FIELD = "Volume"


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """(symbol, body) of every ``<symbol>.csv`` below ``path``."""
    files = spark.read.text(path, wholetext=True)
    name = F.regexp_extract(F.url_decode(F.col("_metadata.file_path")), r"([^/]*)\.csv\z", 1)
    return files.select(name.alias("symbol"), F.col("value").alias("body"))


def _is_day(cell: Column) -> Column:
    return cell.try_cast("timestamp_ntz").isNotNull()


def _cells(line: Column) -> Column:
    return F.split(line, ",")


def price_bars(downloads: DataFrame) -> DataFrame:
    """Daily bars of ``downloads (symbol, body)``, one row per data row and ticker.

    ``symbol`` is the ticker as it stands in the header, or the requested one where the
    download has the field row only.  Empty and NaN cells give NULL; other fields are dropped.
    """
    lines = F.split("body", r"\r?\n")
    parts = downloads.select("symbol", lines.alias("lines")).select("symbol", "lines", _cells(F.get("lines", F.lit(0))).alias("fields"))
    parts = parts.withColumn("day_at", F.array_position("fields", DAY_FIELD).cast("int") - 1)
    second = _cells(F.get("lines", F.lit(1)))
    two_rows = (F.size("lines") > 1) & ~_is_day(F.get(second, F.col("day_at")))
    own = F.transform("fields", lambda field: F.when(field != DAY_FIELD, F.col("symbol")).otherwise(""))
    parts = parts.select(
        "fields", "day_at", F.when(two_rows, second).otherwise(own).alias("tickers"),
        F.slice("lines", F.when(two_rows, 3).otherwise(2), F.size("lines")).alias("lines"),
    )
    named = F.transform(F.arrays_zip("fields", "tickers"), lambda c: F.struct(c["fields"].alias("field"), c["tickers"].alias("ticker")))
    tickers = F.array_distinct(F.filter("tickers", lambda ticker: ticker != ""))
    parts = parts.select("day_at", "lines", named.alias("columns"), F.explode(tickers).alias("symbol"))

    def at(field: str) -> Column:
        return F.array_position("columns", F.struct(F.lit(field).alias("field"), F.col("symbol").alias("ticker"))).cast("int") - 1

    wanted = [*PRICE_FIELDS, VOLUME_FIELD]
    placed = parts.select("symbol", "day_at", *[at(f).alias(f"at_{f}") for f in wanted], F.explode("lines").alias("line"))
    placed = placed.withColumn("cells", _cells("line"))

    def value(field: str, kind: str) -> Column:
        number = F.get("cells", F.col(f"at_{field}")).try_cast("double" if kind == "double" else "decimal(38,6)")
        return F.when(~F.isnan(number), number) if kind == "double" else number.try_cast(kind)

    day = F.get("cells", F.col("day_at"))
    return placed.where(_is_day(day)).select(
        day.cast("timestamp_ntz").alias("date"), *[value(f, "double").alias(c) for f, c in PRICE_FIELDS.items()],
        value(VOLUME_FIELD, "bigint").alias("volume"), "symbol",
    )
