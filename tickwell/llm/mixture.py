"""Mix sources to target weights by apportioning equal blocks of words.

Each source gets a target number of words.  The targets are turned into whole numbers of
blocks by Sainte-Lague apportionment, first over the sources, then over the shards of each
source; every shard then takes its blocks from its documents in a seeded random order, from
the start again when it needs more words than it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from tickwell.llm.hashing import text_blocks, words

MOST_REPEATS = 3
SHARDS = 256
BLOCK_WORDS = 16


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words (runs without ASCII white space) of each text; 0 for null."""
    counts = [np.bincount(words(block).row, minlength=len(block.offsets) - 1) for block in text_blocks(texts)]
    return pa.array(np.concatenate([np.empty(0, np.int64), *counts]), pa.int64())


@F.arrow_udf(StringType())
def leading_words(texts: pa.Array, counts: pa.Array) -> pa.Array:
    """The part of each text up to the end of its n-th word."""
    wanted, out = counts.to_numpy(zero_copy_only=False), []
    for block in text_blocks(texts):
        found = words(block)
        first = np.searchsorted(found.row, np.arange(len(block.offsets) - 1))
        for row, start in enumerate(block.offsets[:-1]):
            n = int(wanted[block.first + row])
            end = found.end[first[row] + n - 1] if n else start
            out.append(block.data[start:end].tobytes().decode())
    return pa.array(out, pa.string())


def apportion(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Seats by highest quotients votes / (2 * held + 1), at most ``most`` each; ties go to the first.

    A divisor search places all seats but the last few, so the cost does not grow with them.
    """
    votes, most = np.asarray(votes, float), np.asarray(most, np.int64)
    seats = int(min(seats, most[votes > 0].sum()))
    held_at = lambda divisor: np.minimum(most, np.floor(votes / divisor + 0.5).astype(np.int64))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = votes[votes > 0].min() / (2.0 * seats + 2), 2 * votes.max() + 1
    while held_at(low).sum() < seats:
        low /= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if held_at(middle).sum() <= seats else (middle, high)
    held = held_at(high)
    while held.sum() < seats:
        held[np.argmax(np.where(held < most, votes / (2 * held + 1), -1.0))] += 1
    return held


def source_targets(sources: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating, and share the total size.
    No target exceeds ``MOST_REPEATS`` times its source; what is cut off goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", "weight", F.col("source").asc_nulls_last())
    before, onwards = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("most", F.col("source_size") * MOST_REPEATS)
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("share", left / F.sum("weight").over(onwards))
        # The level at which the shares of all sources not yet full use up what is left.
        .withColumn("level", F.min(F.when(F.col("share") <= F.col("room"), F.struct("room", "share"))).over(everything)["share"])
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .select("source", "source_size", "target")
    )


def _quotas(votes: str, key: str, kept: list[str]):
    def allot(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key, na_position="last", ignore_index=True)
        # Rounded up: the last block is cut where the shard's repeats end.
        most = -(-rows["size"].to_numpy() * MOST_REPEATS // BLOCK_WORDS)
        return rows.assign(blocks=apportion(rows[votes].to_numpy(), int(rows["seats"].iloc[0]), most))[[*kept, "blocks"]]

    return allot


def mix(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Every row with ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``part``.

    The mix takes a document ``copies`` times whole and once its first ``part`` words, together
    ``taken`` words, never more than three times its size.  Input columns of those names are
    replaced.  Needs ``doc_id``, ``text`` and ``source``.  Null and empty texts have size 0 and
    are never taken; repeated rows count as documents of their own.  Reruns agree.
    """
    sized = documents.drop("source_size", "target", "taken", "copies", "part").withColumn("size", word_count("text"))
    sized = sized.withColumn("_shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SHARDS)).cast("int"))
    shards = sized.groupBy("source", "_shard").agg(F.sum("size").alias("size"))
    sources = source_targets(shards.groupBy("source").agg(F.sum("size").alias("source_size")))
    seats = F.floor(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS + 0.5)
    of_source = (
        sources.select("*", F.col("source_size").alias("size"), seats.alias("seats"), F.lit(0).alias("all"))
        .groupBy("all")
        .applyInPandas(_quotas("target", "source", ["source", "source_size", "target"]), "source string, source_size long, target double, blocks long")
    )
    match = F.col("s.source").eqNullSafe(F.col("t.source"))
    of_shard = (
        shards.alias("s").join(of_source.alias("t"), match)
        .select("s.source", "_shard", "size", "source_size", "target", F.col("blocks").alias("seats"))
        .groupBy("source")
        .applyInPandas(_quotas("size", "_shard", ["source", "_shard", "size", "source_size", "target"]), "source string, _shard int, size long, source_size long, target double, blocks long")
        .withColumnRenamed("size", "_shard_size")
    )
    order = Window.partitionBy("source", "_shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    placed = sized.withColumn("_start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    wanted = F.least(F.col("blocks") * BLOCK_WORDS, F.col("_shard_size") * MOST_REPEATS)
    copies = F.when(F.col("_shard_size") > 0, F.floor(wanted / F.col("_shard_size"))).otherwise(0)
    same = F.col("s.source").eqNullSafe(F.col("t.source")) & (F.col("s._shard") == F.col("t._shard"))
    return (
        placed.alias("s").join(of_shard.alias("t"), same)
        .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .withColumn("part", F.greatest(F.lit(0), F.least("size", wanted - copies * F.col("_shard_size") - F.col("_start"))))
        .withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
        .select(*[F.col(f"s.{c}") for c in sized.columns if c != "_shard"], "source_size", "target", "taken", "copies", "part")
    )


def mixed_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents, columns as given: taken documents as often as the mix takes them, the last one cut."""
    whole = F.transform(F.sequence(F.lit(1), F.col("copies")), lambda _: F.col("size"))
    pieces = F.concat(F.when(F.col("copies") > 0, whole).otherwise(F.array()), F.when(F.col("part") > 0, F.array("part")).otherwise(F.array()))
    taken = mix(documents, seed).where("taken > 0").withColumn("_words", F.explode(pieces))
    text = F.when(F.col("_words") == F.col("size"), F.col("text")).otherwise(leading_words("text", "_words"))
    taken = taken.withColumn("text", text)
    if "n_chars" in documents.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return taken.select(*documents.columns)


def source_mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(documents).select("doc_id", "size", "source_size", "target", "taken", "copies")
