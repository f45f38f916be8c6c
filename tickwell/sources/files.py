"""File sinks and sources: CSV hand-off, tab-separated dumps and the Parquet lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header; NULL as an empty field; dates as yyyy-MM-dd.

    Doubles are written in their shortest round-trip form, so reading back with the same
    schema gives the same values.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a headed CSV folder with a declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_delimited_dump(df: DataFrame, path: str) -> None:
    """Tab-separated text, no header, NULL as ``\\N``; an empty string is written as
    ``""`` so it stays distinct from NULL, and text holding a quote is quoted."""
    (
        df.write.mode("errorifexists")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", "\t")
        .option("header", False)
        .option("nullValue", "\\N")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def read_delimited_dump(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Bulk-load a tab-separated dump written by ``write_delimited_dump``."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", False)
        .option("nullValue", "\\N")
        .option("quote", '"')
        .option("escape", '"')
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_lake(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """A lake dataset, or None when the path does not exist (first load).  Without a schema
    it has the one it was written with.

    Any other failure (a corrupt or unreadable dataset) raises: a job must never mistake
    a broken lake for an empty one and overwrite history.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    # Counting reads the footer of every file, so a damaged one surfaces before anything is written.
    df.count()
    return df


def write_lake(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a lake dataset to a new path; refuses to overwrite an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


__all__ = [
    "AnalysisException", "read_csv", "read_delimited_dump", "read_lake", "write_csv",
    "write_delimited_dump", "write_lake",
]
