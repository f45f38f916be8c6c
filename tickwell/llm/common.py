"""Helpers shared by the corpus operators: staged tables and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.session import fresh_path, scratch_root

# Without it, shuffle files stay until the driver's garbage collector finds them unused.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Staging:
    """Parquet tables below the session's shared folder that cut lineage.

    A staged table survives the loss of executors, and each is computed once.  The shuffle
    files behind it go as soon as it is written.  ``drop`` removes a table that this object
    wrote, once nothing will read it again.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_path(scratch_root(spark), name)
        self.paths: dict[int, str] = {}

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.paths)}"
        before = self.spark.conf.get(SHUFFLE_CLEANUP, None)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                self.spark.conf.set(SHUFFLE_CLEANUP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(saved)] = path
        self._kept = [*getattr(self, "_kept", []), saved]
        return saved

    def drop(self, saved: DataFrame) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths[id(saved)])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def unused_name(df: DataFrame) -> str:
    """A column name that the table doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    return next(name for name in (f"added_{i}" for i in range(len(taken) + 1)) if name not in taken)


def connected_groups(staging: Staging, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``: the smallest node reachable.

    Alternates two steps until nothing changes: every node points its larger neighbours at
    its smallest one, then its smaller neighbours.  Neighbours meet by a pre-aggregated
    minimum and a join, so a node with very many links is never gathered in one task.
    """
    links = links.where("a <> b").select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    links = staging.save(links.distinct())
    state = None
    while True:
        both = links.union(links.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(smallest, "node").where("other > node").select(F.col("least").alias("low"), F.col("other").alias("high"))
        down = larger.distinct()
        smallest = down.groupBy("high").agg(F.min("low").alias("least"))
        smaller = down.join(smallest, "high").select("least", F.explode(F.array("low", "high")).alias("other"))
        after = staging.save(smaller.where("least <> other").distinct().toDF("low", "high"))
        staging.drop(links)
        links = after
        now = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct()
    )
