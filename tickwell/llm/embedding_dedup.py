"""Near-duplicate embeddings through a neighbour graph refined by NN-descent.

Several random orders of the vectors give every vector its first neighbours.  Each round of the
descent then looks at the neighbours of neighbours, until an audit against brute force finds
nearly every link.  A neighbour list holds few entries; where close vectors form a larger group
its lists are full and may hold no link that leads out of the group.  Vectors with full lists are
therefore compared across groups, where the groups' extents allow a link, and then each whole group
is compared, block by block, to count links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm.common import Staging, connected_groups
from tickwell.llm.vector_search import usable

SIMILARITY = 0.98
WORTH_KEEPING = 0.9  # a link below the threshold that may still lead to one above it
NEIGHBOURS = 8
ORDERS = 8
BLOCK_ROWS = 512
AUDITED = 64
LEAST_RECALL = 0.99
MOST_ROUNDS = 6


def _unit(column: pa.Array) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], list(columns))


def _cosine(a: str, b: str):
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, t: s + t)
    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def _first_neighbours(vectors: DataFrame, seed: int) -> DataFrame:
    """Links (a, b, cosine) between vectors that stand close in one of several random orders."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("embedding")).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng([seed, size]).normal(size=(ORDERS, size, 40))
                for order in range(ORDERS):
                    sides = (_unit(rows.column("embedding")) @ planes[order] > 0).astype(np.int64)
                    yield _batch(group=np.full(len(rows), order * 100_000 + size, np.int64), label=rows.column("label"),
                                 side=sides @ (1 << np.arange(39, -1, -1)), vec_id=rows.column("vec_id"), embedding=rows.column("embedding"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = np.column_stack([batch.column("group").to_numpy(), batch.column("label").to_numpy()])
            starts = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(1)]) if len(key) else []
            for start, end in zip(starts, [*starts[1:], len(key)]):
                unit, ids = _unit(batch.column("embedding").slice(start, end - start)), batch.column("vec_id").to_numpy()[start:end]
                for low in range(0, len(ids), BLOCK_ROWS // 2):  # blocks overlap by half
                    block = unit[low : low + BLOCK_ROWS]
                    near = block @ block.T
                    np.fill_diagonal(near, -1)
                    k = min(NEIGHBOURS, len(block) - 1)
                    if k:
                        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
                        cosine = np.take_along_axis(near, best, 1)
                        row, column = np.nonzero(cosine >= WORTH_KEEPING)
                        yield _batch(a=ids[low : low + BLOCK_ROWS][row], b=ids[low : low + BLOCK_ROWS][best[row, column]], cosine=cosine[row, column])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.mapInArrow(place, f"group long, label {vectors.schema['label'].dataType.simpleString()}, side long, vec_id long, embedding {kind}")
    keys = ["group", "label", "side", "vec_id"]
    return placed.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long, cosine double")


def _nearest(links: DataFrame) -> DataFrame:
    """The neighbour lists: the nearest few of each vector."""
    links = links.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return links.withColumn("at", F.row_number().over(order)).where(F.col("at") <= NEIGHBOURS).drop("at")


def _descend(lists: DataFrame, vectors: DataFrame) -> DataFrame:
    """Links from each vector to the neighbours of its neighbours."""
    onwards = lists.select(F.col("a").alias("b"), F.col("b").alias("c"))
    pairs = lists.select("a", "b").join(onwards, "b").where("a <> c").select("a", "c").distinct()
    left = vectors.select(F.col("vec_id").alias("a"), F.col("embedding").alias("x"))
    right = vectors.select(F.col("vec_id").alias("c"), F.col("embedding").alias("y"))
    found = pairs.join(left, "a").join(right, "c").select("a", F.col("c").alias("b"), _cosine("x", "y").alias("cosine"))
    return found.where(F.col("cosine") >= WORTH_KEEPING)


def _recall(lists: DataFrame, vectors: DataFrame) -> float:
    """Share of links found, among those of a few vectors that have any, by brute force.

    A full list counts as complete: its vector is compared with all others that may link later.
    """
    linked = lists.where(F.col("cosine") >= SIMILARITY).groupBy("a").agg(F.count("*").alias("found"))
    some = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDITED)
    near = linked.orderBy(F.xxhash64("a"), "a").limit(AUDITED).select(F.col("a").alias("vec_id")).join(vectors, "vec_id").select(*vectors.columns)
    asked = some.union(near).distinct().select(F.col("vec_id").alias("a"), F.col("label").alias("of"), F.col("embedding").alias("x"))
    same = (F.col("of") == F.col("label")) & (F.col("a") != F.col("vec_id")) & (F.size("x") == F.size("embedding"))
    # A stated handful of vectors against all rows.
    true = vectors.join(F.broadcast(asked), same).where(_cosine("x", "embedding") >= SIMILARITY).groupBy("a").agg(F.count("*").alias("true"))
    both = true.join(linked, "a", "left").select(F.least("true", F.lit(NEIGHBOURS)).alias("true"), F.coalesce("found", F.lit(0)).alias("found"))
    row = both.agg(F.sum(F.least("true", "found")).alias("found"), F.sum("true").alias("true")).first()
    return row.found / row.true if row.true else 1.0


def _blocks(grouped: DataFrame) -> DataFrame:
    """The members of each group in blocks: ids, copies and unit vectors as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = batch.column("component").to_numpy()
            cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
            for start, end in zip(cuts, [*cuts[1:], len(group)]):
                for low in range(start, end, BLOCK_ROWS):
                    rows = batch.slice(low, min(BLOCK_ROWS, end - low))
                    ids, copies = (rows.column(c).to_numpy() for c in ("vec_id", "copies"))
                    yield _batch(component=[int(group[low])], block=[int(ids[0])], ids=[ids.tobytes()], copies=[copies.tobytes()], unit=[_unit(rows.column("embedding")).tobytes()])

    ordered = grouped.select("component", "vec_id", "copies", "embedding").repartitionByRange("component", "vec_id").sortWithinPartitions("component", "vec_id")
    return ordered.mapInArrow(pack, "component long, block long, ids binary, copies binary, unit binary")


def _links_between(staging: Staging, lists: DataFrame, groups: DataFrame, vectors: DataFrame) -> DataFrame:
    """Links (a, b) between vectors with full lists in different groups, one for each pair of blocks.

    Any other link stands in the list of an end that has room for it.  Two groups can only link if
    the angle between one member of each is at most both groups' widest angles from it and that of a link.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, unit, others, other = (np.frombuffer(column[row].as_py(), kind) for column, kind in zip(batch.columns, (np.int64, float, np.int64, float)))
                near = unit.reshape(len(ids), -1) @ other.reshape(len(others), -1).T
                a, b = np.unravel_index(near.argmax(), near.shape)
                if near[a, b] >= SIMILARITY:
                    yield _batch(a=ids[[a]], b=others[[b]])

    full = lists.where(F.col("cosine") >= SIMILARITY).groupBy("a").count().where(F.col("count") >= NEIGHBOURS).select(F.col("a").alias("vec_id"))
    members = staging.save(groups.join(full, "vec_id").join(vectors, "vec_id"))
    angle = lambda a, b: F.acos(F.least(F.lit(1.0), F.greatest(F.lit(-1.0), _cosine(a, b))))
    centres = members.join(members.groupBy("component").agg(F.min("vec_id").alias("vec_id")), ["component", "vec_id"]).select("component", "label", F.col("embedding").alias("x"))
    widest = members.join(centres.select("component", "x"), "component").groupBy("component").agg(F.max(angle("x", "embedding")).alias("width"))
    centres = staging.save(centres.join(widest, "component"))
    others = centres.select(F.col("component").alias("other"), F.col("label").alias("of"), F.col("x").alias("y"), F.col("width").alias("reach"))
    may_link = (F.col("label") == F.col("of")) & (F.col("component") < F.col("other")) & (F.size("x") == F.size("y"))
    may_link &= angle("x", "y") <= F.col("width") + F.col("reach") + float(np.arccos(SIMILARITY)) + 1e-6
    near = centres.join(others, may_link).select("component", "other")
    blocks = staging.save(_blocks(members))
    right = blocks.select(F.col("component").alias("other"), F.col("ids").alias("others"), F.col("unit").alias("other_unit"))
    pairs = near.join(blocks.select("component", "ids", "unit"), "component").join(right, "other")
    return pairs.select("ids", "unit", "others", "other_unit").mapInArrow(link, "a long, b long")


def _count_links(grouped: DataFrame) -> DataFrame:
    """(vec_id, n_links) by comparing all members of each group, a pair of blocks at a time."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, unit, other, copies = (np.frombuffer(column[row].as_py(), kind) for column, kind in zip(batch.columns, (np.int64, float, float, np.int64)))
                linked = unit.reshape(len(ids), -1) @ other.reshape(len(copies), -1).T >= SIMILARITY
                yield _batch(vec_id=ids, n_links=linked @ copies)

    blocks = _blocks(grouped)
    pairs = blocks.select("component", "ids", "unit").join(blocks.select("component", F.col("unit").alias("other"), "copies"), "component")
    counts = pairs.select("ids", "unit", "other", "copies").mapInArrow(count, "vec_id long, n_links long")
    return counts.groupBy("vec_id").agg((F.sum("n_links") - 1).alias("n_links"))


def near_duplicates(embeddings: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors link where their labels are equal and their cosine is ``SIMILARITY`` or more.  Null
    labels, and vectors that are null, zero or hold null or non-finite components, link with
    nothing.  One vector of each connected group is kept, that with the smallest id.
    """
    staging = Staging(embeddings.sparkSession, "embedding-dedup")
    sound = usable(F.col("embedding")) & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    # Equal vectors are compared once.
    rows = embeddings.where(sound).select("vec_id", "embedding", "label")
    alike = rows.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    vectors = staging.save(alike)
    lists = staging.save(_nearest(_first_neighbours(vectors, 0)))
    for turn in range(1, MOST_ROUNDS + 1):
        lists = staging.save(_nearest(lists.union(_descend(lists, vectors))))
        if _recall(lists, vectors) >= LEAST_RECALL:
            break
        lists = staging.save(_nearest(lists.union(_first_neighbours(vectors, turn))))
    links = lists.where(F.col("cosine") >= SIMILARITY).select("a", "b")
    groups = staging.save(connected_groups(staging, links).withColumnRenamed("node", "vec_id"))
    between = staging.save(_links_between(staging, lists, groups, vectors))
    if not between.isEmpty():
        groups = staging.save(connected_groups(staging, links.union(between)).withColumnRenamed("node", "vec_id"))
    counts = _count_links(groups.join(vectors, "vec_id"))
    of_alike = vectors.join(groups.join(counts, "vec_id"), "vec_id", "left").select(
        "label", "embedding", F.coalesce("n_links", F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
    found = rows.join(of_alike, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = embeddings.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, connected group and whether it is kept for every embedding."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
