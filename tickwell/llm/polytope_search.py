"""Approximate nearest neighbours with cross-polytope hashing.

Fast Hadamard transforms between random sign flips rotate the unit vectors; the nearest signed
axis is a vector's hash.  A table joins two such hashes: the first is its cell, by which Spark
deals the rows, the second its slot inside the cell.  A query looks into the buckets (cell and
slot) that fit it best.  How many it must see for the wished recall is measured: a bounded
number of queries is compared with all rows, and their true neighbours tell how far down the
list of buckets they lie.  Every bucket in reach is searched whole, and distances are those of
the original vectors.

Tables cost a copy of all rows each, further buckets cost copies of the queries only.  So there
are two tables and many probes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm.common import Staging
from tickwell.llm.hashing import mixed
from tickwell.llm.vector_search import usable

TABLES = 2
AUDIT_QUERIES = 256
RECALL = 0.97
LANE_ROWS = 16_384
QUERY_ROWS = 256
HELD_RESULTS = 500_000
# Relative error of distances that come from inner products; candidates this near are measured exactly.
PRODUCT_ERROR = 1e-12


def _rotated(vectors: np.ndarray, table: int, turn: int) -> np.ndarray:
    """Scores of the signed axes (first all positive, then all negative) after a pseudo-rotation."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), width))
    out[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for signs in np.random.default_rng((table, turn)).choice([-1.0, 1.0], (3, width)):
        out *= signs
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            half *= 2
        out /= np.sqrt(width)
    return np.hstack([out, -out])


def _matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and vectors of a batch for each length of vector that it holds."""
    column = batch.column("embedding")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, flat[starts[rows, None] + np.arange(length)]


def _vectors(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def _squared(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (queries**2).sum(1)[:, None] + (rows**2).sum(1) - 2 * queries @ rows.T


def _nearest(ids: np.ndarray, rows: np.ndarray, asked: np.ndarray, queries: np.ndarray, squared: np.ndarray, k: int) -> pd.DataFrame:
    """The k nearest rows of each query by exact distance; ``squared`` is infinite where a row is out of reach."""
    squared[asked[:, None] == ids] = np.inf
    last = np.partition(squared, k - 1, axis=1)[:, k - 1] if squared.shape[1] > k else np.full(len(squared), np.inf)
    noise = PRODUCT_ERROR * ((queries**2).sum(1) + (rows**2).sum(1).max(initial=0))
    query, row = np.nonzero((squared <= (last + noise)[:, None]) & (squared < np.inf))
    score = np.empty(len(query))
    for low in range(0, len(query), LANE_ROWS):
        part = slice(low, low + LANE_ROWS)
        score[part] = np.sqrt(((queries[query[part]] - rows[row[part]]) ** 2).sum(axis=1))
    return _first(pd.DataFrame({"query_id": asked[query], "vec_id": ids[row], "score": score}), k)


def _first(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of each query; a row found in several buckets counts once."""
    found = found.sort_values(["query_id", "score", "vec_id"]).drop_duplicates(["query_id", "vec_id"])
    return found[found.groupby("query_id").cumcount() < k]


def _audit(rows: DataFrame, queries: DataFrame, k: int) -> float:
    """Share of all buckets that queries must see to find ``RECALL`` of their true neighbours.

    Compares at most ``AUDIT_QUERIES`` queries with all rows.
    """
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(AUDIT_QUERIES).collect()
    by_length: dict[int, list] = {}
    for row in sample:
        by_length.setdefault(len(row.embedding), []).append((row.vec_id, row.embedding))
    asked = {n: (np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)) for n, rows in by_length.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            for at, vectors in _matrices(batch):
                if vectors.shape[1] not in asked:
                    continue
                query_ids, wanted = asked[vectors.shape[1]]
                found = _nearest(ids[at], vectors, query_ids, wanted, _squared(wanted, vectors), k)
                query = pd.Index(query_ids).get_indexer(found.query_id)
                row = pd.Index(ids[at]).get_indexer(found.vec_id)
                # A bucket's place in the query's list: how many buckets fit better.
                place = np.full(len(found), np.inf)
                for table in range(TABLES):
                    own, theirs = ([_rotated(x, table, turn) for turn in (0, 1)] for x in (wanted, vectors[row]))
                    sums = (own[0][:, :, None] + own[1][:, None, :]).reshape(len(wanted), -1)
                    sums.sort(axis=1)
                    mine = sum(s[query, t.argmax(axis=1)] for s, t in zip(own, theirs))
                    better = np.array([sums.shape[1] - np.searchsorted(sums[q], m, "right") for q, m in zip(query, mine)])
                    place = np.minimum(place, better / sums.shape[1])
                held.append(found.assign(place=place))
                if len(held) == 64:
                    held = [_first(pd.concat(held), k)]
        if held:
            yield pa.RecordBatch.from_pandas(_first(pd.concat(held), k), preserve_index=False)

    found = rows.mapInArrow(compare, "query_id long, vec_id long, score double, place double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    places = [row.place for row in found.select("place").collect()]
    return float(np.quantile(places, RECALL, method="higher")) if places else 0.0


def _search(rows: DataFrame, queries: DataFrame, share: float, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the k nearest rows in the best ``share`` of each query's buckets.

    The rows of a cell are dealt into lanes of about ``LANE_ROWS``, so a crowded cell spreads
    over many tasks; each lane answers the queries that reach its cell.
    """
    tables = range(TABLES if share < 1 else 1)
    schema = "dims int, part int, cell int, lane int, asks boolean, vec_id long, slot int, least double, embedding array<double>"

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors in _matrices(batch):
                for table in tables:
                    cell, count = np.unique(_rotated(vectors, table, 0).argmax(axis=1), return_counts=True)
                    where = [np.full(len(cell), x, np.int32) for x in (vectors.shape[1], table)]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*where, cell.astype(np.int32), count)], ["dims", "part", "cell", "n"])

    # One row for each signed axis: bounded by the length of the vectors.
    sizes = rows.select("embedding").mapInArrow(cells, "dims int, part int, cell int, n long").groupBy("dims", "part", "cell").agg(F.sum("n").alias("n"))
    lanes = {(r.dims, r.part, r.cell): -(-r.n // LANE_ROWS) for r in sizes.collect()}

    def out(dims: int, table: int, cell, lane, asks: bool, ids, slot, least, vectors) -> pa.RecordBatch:
        n = len(ids)
        columns = [np.full(n, dims, np.int32), np.full(n, table, np.int32), cell.astype(np.int32), lane.astype(np.int32),
                   np.full(n, asks), ids, slot.astype(np.int32), least]
        names = ["dims", "part", "cell", "lane", "asks", "vec_id", "slot", "least", "embedding"]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), _vectors(vectors)], names)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, vectors in _matrices(batch):
                ids = batch.column("vec_id").to_numpy()[at]
                for table in tables:
                    cell, slot = (_rotated(vectors, table, turn).argmax(axis=1) for turn in (0, 1))
                    many = np.array([lanes[vectors.shape[1], table, c] for c in cell])
                    yield out(vectors.shape[1], table, cell, mixed(ids.astype(np.uint64)) % many.astype(np.uint64), False, ids, slot, np.zeros(len(ids)), vectors)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, vectors in _matrices(batch):
                ids = batch.column("vec_id").to_numpy()[at]
                for low in range(0, len(ids), QUERY_ROWS):
                    some, some_ids = vectors[low : low + QUERY_ROWS], ids[low : low + QUERY_ROWS]
                    for table in tables:
                        first, second = (_rotated(some, table, turn) for turn in (0, 1))
                        sums = (first[:, :, None] + second[:, None, :]).reshape(len(some), -1)
                        seen = min(int(np.ceil(share * sums.shape[1])) + 1, sums.shape[1])
                        bound = np.partition(sums, -seen, axis=1)[:, -seen] - 1e-9
                        # What a slot must score for its bucket to be in reach.
                        least = bound[:, None] - first
                        for cell in range(first.shape[1]):
                            query = np.flatnonzero(second.max(axis=1) >= least[:, cell])
                            for lane in range(lanes.get((some.shape[1], table, cell), 0)):
                                place = [np.full(len(query), x) for x in (cell, lane)]
                                yield out(some.shape[1], table, *place, True, some_ids[query], place[0], least[query, cell], some[query])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, block, found, held = None, [], None, [], 0
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(int) for c in ("dims", "part", "cell", "lane", "asks")], 1)
            edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1), len(key)]
            for low, high in zip(edges[:-1], edges[1:]):
                if low == high:
                    continue
                run = batch.slice(low, high - low)
                ids, slot, least = (run.column(c).to_numpy() for c in ("vec_id", "slot", "least"))
                ((_, vectors),) = _matrices(run)
                if tuple(key[low, :4]) != current:
                    current, members, block = tuple(key[low, :4]), [], None
                if not key[low, 4]:
                    members.append((ids, slot, vectors))
                    continue
                if block is None:
                    row_ids, slots, rows_ = map(np.concatenate, zip(*members))
                    order = np.argsort(slots, kind="stable")
                    block, members = (row_ids[order], slots[order], rows_[order]), []
                row_ids, slots, rows_ = block
                begins = np.searchsorted(slots, np.arange(slots.max() + 2))
                for start in range(0, len(ids), QUERY_ROWS):
                    part = slice(start, start + QUERY_ROWS)
                    fits = _rotated(vectors[part], current[1], 1) >= least[part, None]
                    squared = np.full((len(fits), len(row_ids)), np.inf)
                    for s in np.unique(slots):
                        query, own = np.flatnonzero(fits[:, s]), slice(begins[s], begins[s + 1])
                        squared[query, own] = _squared(vectors[part][query], rows_[own])
                    found.append(_nearest(row_ids, rows_, ids[part], vectors[part], squared, k))
                    held += len(found[-1])
                    if held > HELD_RESULTS:
                        yield pa.RecordBatch.from_pandas(_first(pd.concat(found), k), preserve_index=False)
                        found, held = [], 0
        if found:
            yield pa.RecordBatch.from_pandas(_first(pd.concat(found), k), preserve_index=False)

    dealt = rows.mapInArrow(deal, schema).union(queries.mapInArrow(ask, schema))
    lane = ["dims", "part", "cell", "lane"]
    found = dealt.repartition(*lane).sortWithinPartitions(*lane, "asks").mapInArrow(answer, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of about the k nearest vectors by Euclidean distance.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored, as are vectors
    that are null, empty or zero or hold null or non-finite components, and rows without id.  A
    query never finds its own id, only vectors of its length count, and ties go to the smaller
    id.  Of equal vectors only the first k + 1 ids can be among the k nearest, so the others
    are left out beforehand; of rows repeated as a whole one counts.  A query that finds fewer
    than k neighbours is compared with all vectors.
    """
    staging = Staging(vectors.sparkSession, "polytope-search")

    def ready(table: DataFrame) -> DataFrame:
        whole = table.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0))
        return whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).distinct()

    same = Window.partitionBy("embedding").orderBy("vec_id")
    first = ready(vectors).withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    rows, asked = staging.save(first), staging.save(ready(queries))
    found = staging.save(_search(rows, asked, _audit(rows, asked, k), k))
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = staging.save(asked.join(complete, "vec_id", "left_anti"))
    if not short.isEmpty():
        whole = _search(rows, short, 1.0, k)
        found = found.join(complete, F.col("query_id") == complete.vec_id, "left_semi").unionByName(whole)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def neighbour_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest rows by Euclidean distance of every hundredth embedding."""
    embeddings = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 100 = 0"))
