"""Catalog helpers: publish written layers as tables, and table reloads."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tickwell.sources.tables import read_table


def publish_layers(spark: SparkSession, root: str, layers: tuple[str, ...] = ("staging", "snapshots", "core", "marts", "checks")) -> list[str]:
    """Register every completed table folder ``root/<layer>/<table>`` (one holding a
    ``_SUCCESS`` marker) as ``<layer>.<table>`` over its files (no copy): one database per
    layer."""
    published = []
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for layer in layers:
        base = jvm_path(os.path.join(root, layer))
        fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(base):
            continue
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            done = jvm_path(status.getPath(), "_SUCCESS")
            if status.isDirectory() and not name.startswith(("_", ".")) and fs.exists(done):
                spark.sql(f"DROP TABLE IF EXISTS `{layer}`.`{name}`")
                spark.catalog.createTable(f"{layer}.{name}", path=status.getPath().toString(), source="parquet")
                published.append(f"{layer}.{name}")
    return published


class OwnTable:
    """A managed table that this object creates, so that it alone may empty or drop it.

    It has the column names and types of ``source`` and no rows until :meth:`reload`.
    """

    def __init__(self, spark: SparkSession, name: str, source: DataFrame):
        if spark.catalog.tableExists(name):
            raise ValueError(f"table {name} exists already")
        self.spark, self.name = spark, name
        source.limit(0).write.saveAsTable(name, format="parquet", mode="errorifexists")

    @property
    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def empty(self) -> None:
        """Remove every row and keep the columns."""
        self.spark.sql(f"TRUNCATE TABLE {self.name}")

    def reload(self, source: DataFrame) -> DataFrame:
        """Replace all rows with those of ``source``; no earlier row stays."""
        self.empty()
        source.select(*self.rows.columns).write.insertInto(self.name)
        return self.rows

    def drop(self) -> None:
        """Remove the table; an absent one is no error."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")


def table_reload_job(spark: SparkSession, tables_dir: str, source: str = "market_caps", target: str | None = None) -> DataFrame:
    """Create a table like a raw one, load it, and reload it from scratch."""
    rows = read_table(spark, tables_dir, source)
    table = OwnTable(spark, target or f"{source}_{uuid.uuid4().hex[:12]}", rows)
    table.reload(rows)
    return table.reload(rows)
