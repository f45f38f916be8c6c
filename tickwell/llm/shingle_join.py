"""Join documents by the Jaccard similarity of their word shingles, through a token-group matrix.

Equal shingle sets are one set.  Sets that share the smallest values of a few hash functions are
compared; similar sets form groups, a group keeps the union of its members' shingles, and a set
opens a group only if enough of its shingles are in that union.  Sets that have only common
phrases in common never ask each other: similar sets must share one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm.common import Staging
from tickwell.llm.hashing import Texts, mixed, span_hashes, prefix_sums, text_blocks, window_hashes, words
from tickwell.llm.linking import connect_similar

PARTS = 32
PART_HASHES = 4


def shingles(block: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every row, row by row, and where each row's begin.

    Words are compared without the case of ASCII letters.  A text with fewer words than
    ``size`` has one shingle, all of them; a text without words has none.
    """
    found, rows = words(block, lower_ascii=True), len(block.offsets) - 1
    hashes, start = window_hashes(found.hash, found.row, size)
    first = np.searchsorted(found.row, np.arange(rows + 1))
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    hashes = np.r_[hashes, span_hashes(prefix_sums(found.hash), first[short], first[short + 1])]
    of_row = np.r_[found.row[start], short]
    order = np.lexsort((hashes, of_row))
    hashes, of_row = hashes[order], of_row[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (of_row[1:] != of_row[:-1])][: len(hashes)]
    hashes, of_row = hashes[new], of_row[new]
    return hashes, np.searchsorted(of_row, np.arange(rows + 1))


class JaccardMatcher:
    def __init__(self, size: int, percent: int):
        self.size, self.percent = size, percent

    def prepare(self, texts: pa.Array) -> list[np.ndarray]:
        sets = []
        for block in text_blocks(texts):
            hashes, first = shingles(block, self.size)
            sets += [hashes[low:high] for low, high in zip(first[:-1], first[1:])]
        return sets

    def summary(self, members: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The union of the members' shingles, which member has which, and the members' sizes."""
        union, place = np.unique(np.concatenate(members), return_inverse=True)
        sizes = np.array([len(x) for x in members])
        matrix = np.zeros((len(union), len(members)), bool)
        matrix[place, np.repeat(np.arange(len(members)), sizes)] = True
        return union, matrix, sizes

    def matches(self, query: np.ndarray, summary: tuple[np.ndarray, np.ndarray, np.ndarray], wanted: Callable[[int], bool]) -> np.ndarray:
        union, matrix, sizes = summary
        if not len(query) or not len(union):
            return np.empty(0, np.int64)
        place = np.minimum(np.searchsorted(union, query), len(union) - 1)
        place = place[union[place] == query]
        if 100 * len(place) < self.percent * len(query):  # no member can share enough
            return np.empty(0, np.int64)
        common = np.count_nonzero(matrix[place], axis=0)
        return np.flatnonzero(100 * common >= self.percent * (len(query) + sizes - common))


def _signatures(documents: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, low, high, keys): two hashes of the whole set and its keys for comparison."""
    multipliers = mixed(np.arange(1, PARTS * PART_HASHES + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                hashes, first = shingles(block, size)
                count = np.diff(first)
                full, n = np.flatnonzero(count), len(count)
                low, high, keys = np.zeros(n, np.uint64), np.zeros(n, np.uint64), np.zeros((n, PARTS), np.uint64)
                if len(full):
                    at = first[full]
                    low[full], high[full] = np.add.reduceat(hashes, at), np.add.reduceat(mixed(hashes), at)
                    for i, multiplier in enumerate(multipliers):
                        smallest = np.minimum.reduceat(hashes * multiplier, at)
                        keys[full, i // PART_HASHES] = mixed(keys[full, i // PART_HASHES] * np.uint64(3) + smallest)
                lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * PARTS, keys.view(np.int64).ravel())
                columns = [ids.slice(block.first, n), pa.array(count.astype(np.int64)), pa.array(low.view(np.int64)), pa.array(high.view(np.int64)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "low", "high", "keys"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, low long, high long, keys array<long>")


def _rarest_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, part, key, leads): the rarest shingles of each text, as many as a similar one can't all lack.

    Of two similar sets, the larger lacks at most 100 - ``percent`` % of its own shingles in the
    smaller.  The smaller, as the other is no smaller, lacks fewer; its shingles up to there lead.
    With all shingles in one order, both sets then share one within these bounds.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                hashes, first = shingles(block, size)
                count = np.diff(first)
                ids = batch.column("id").to_numpy()[block.first : block.first + len(count)]
                columns = [np.repeat(ids, count), hashes.view(np.int64), np.repeat(count, count)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "key", "n"])

    every = texts.select("id", "text").mapInArrow(split, "id long, key long, n long")
    # A shingle of one text alone comes first in the order; it takes a place but finds nobody.
    shared = every.join(every.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1"), "key")
    own = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("texts", "key"))
    least = F.expr(f"({percent} * n + 99) div 100")
    least_of_smaller = F.expr(f"({2 * percent} * n + {99 + percent}) div {100 + percent}")
    placed = shared.select("id", F.lit(0).alias("part"), "key", "n", place.alias("place")).where(F.col("place") <= F.col("n") - least + 1)
    return placed.select("id", "part", "key", (F.col("place") <= F.col("n") - least_of_smaller + 1).alias("leads"))


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of (doc_id, text).

    Two documents link when their common shingles are ``percent`` or more of all shingles that
    either has; the component is the smallest doc_id reachable by links.  Null, empty and blank
    texts link with nothing.  The comparison is exact; a pair at 85 % fails to meet for it with a
    chance of about 1e-10, at 80 % of 1e-7.
    """
    staging = Staging(documents.sparkSession, "shingle-join")
    signed = staging.save(_signatures(documents, size))
    alike = ["n_shingles", "low", "high"]
    sets = staging.save(signed.where("n_shingles > 0").groupBy(*alike, "keys").agg(F.min("doc_id").alias("id")))
    keys = sets.select("id", F.posexplode("keys").alias("part", "key"))
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    rarest = partial(_rarest_shingles, size=size, percent=percent)
    groups = connect_similar(staging, [keys], lambda ids: texts.join(ids, "id"), JaccardMatcher(size, percent), rarest)
    of_set = sets.join(groups, sets.id == groups.node, "left").select(*alike, F.coalesce("component", "id").alias("component_id"))
    found = signed.join(of_set, alike, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def distinct_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each connected group, that with the smallest doc_id; columns as given."""
    kept = similar_documents(documents, size, percent).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi")


def shingle_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of documents that share 85 % of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), size=4, percent=85)
