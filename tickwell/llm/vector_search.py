"""Exact top-k search over whole-number vectors with block-at-a-time pruning.

Documents are cut into ranges of ids, each range into blocks that keep the largest and
smallest value per term (vector position) beside a forward index of their rows.  Summing a
query's best possible contribution per term bounds every score of a block.  Each query opens
its blocks from the highest bound down and stops once the bound falls below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm.common import Staging

BLOCK_ROWS = 256
RANGE_ROWS = 16_384
QUERY_ROWS = 1_024


def usable(embedding: Column) -> Column:
    """Whether a vector is neither null nor empty and holds finite numbers only."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(embedding) > 0), F.lit(False))


def _packed(rows: DataFrame, size: int) -> DataFrame:
    """Rows of (vec_id, terms) as (dims, ids, terms) with at most ``size`` vectors each, in order of id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}

        def out(dims: int) -> pa.RecordBatch:
            ids, terms = held.pop(dims)
            columns = [[dims], [np.array(ids, np.int64).tobytes()], [np.concatenate(terms).tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())], ["dims", "ids", "terms"])

        for batch in batches:
            for vec_id, terms in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = terms.values.to_numpy(zero_copy_only=False)
                ids, kept = held.setdefault(len(values), ([], []))
                ids.append(vec_id)
                kept.append(values)
                if len(ids) == size:
                    yield out(len(values))
        for dims in list(held):
            yield out(dims)

    ordered = rows.repartitionByRange("vec_id").sortWithinPartitions("vec_id")
    return ordered.mapInArrow(pack, "dims int, ids binary, terms binary")


def _best(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """The k best of one range for each query: scores and ids, highest first, ties to the smaller id."""
    reach = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    exact = np.float64 if reach < 2**53 else np.int64
    rows, queries = rows.astype(exact), queries.astype(exact)
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    above, below = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bounds = np.maximum(queries, 0) @ above.T + np.minimum(queries, 0) @ below.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    lowest = -np.iinfo(np.int64).max
    scores = np.full((len(queries), k), lowest, np.int64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max, np.int64)
    for turn in range(len(starts)):
        block = order[:, turn]
        open_ = np.flatnonzero((bounds[np.arange(len(queries)), block] >= scores[:, -1]) | (scores[:, -1] == lowest))
        if not len(open_):
            break
        for b in np.unique(block[open_]):
            asking, low = open_[block[open_] == b], starts[b]
            new = (queries[asking] @ rows[low : low + BLOCK_ROWS].T).astype(np.int64)
            new_ids = np.broadcast_to(ids[low : low + BLOCK_ROWS], new.shape)
            new = np.where(new_ids == query_ids[asking, None], lowest, new)
            both, both_ids = np.hstack([scores[asking], new]), np.hstack([found[asking], new_ids])
            pick = np.lexsort((both_ids, -both), axis=1)[:, :k]
            scores[asking], found[asking] = np.take_along_axis(both, pick, 1), np.take_along_axis(both_ids, pick, 1)
    return scores, found, scores != lowest


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k highest inner products of each query.

    Both tables hold ``vec_id`` and ``terms`` (array of whole numbers); other columns are
    ignored, as are null vectors.  A query never finds its own id; only vectors of its length
    count; ties go to the smaller id; with fewer than k others all are returned.
    """
    staging = Staging(vectors.sparkSession, "vector-search")
    terms = F.col("terms").cast("array<long>")
    ranges = staging.save(_packed(vectors.where("terms is not null").select("vec_id", terms.alias("terms")), RANGE_ROWS))
    asked = staging.save(_packed(queries.where("terms is not null").select("vec_id", terms.alias("terms")), QUERY_ROWS))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                dims, ids, rows, query_ids, wanted = (column[row].as_py() for column in batch.columns)
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                rows, wanted = (np.frombuffer(x, np.int64).reshape(-1, dims) for x in (rows, wanted))
                scores, found, real = _best(ids, rows, query_ids, wanted, k)
                query = np.broadcast_to(query_ids[:, None], scores.shape)
                yield pa.RecordBatch.from_arrays([pa.array(x[real]) for x in (query, found, scores)], ["query_id", "vec_id", "score"])

    # The stated queries meet all rows: packed query blocks against packed ranges.
    pairs = ranges.crossJoin(asked.select(F.col("dims").alias("of"), F.col("ids").alias("query_ids"), F.col("terms").alias("wanted")))
    pairs = pairs.where("dims = of").drop("of")
    best = pairs.mapInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest rows by inner product of every hundredth embedding, in steps of 1/1024."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet").where(usable(F.col("embedding")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors = embeddings.select("vec_id", terms.alias("terms"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
