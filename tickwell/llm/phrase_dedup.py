"""Remove passages of words that also stand in an earlier document, with repeated-phrase automata.

Fingerprints confirm which passages recur and where each stands first.  The documents are dealt
to shards; a shard compiles one Aho-Corasick automaton of the recurring passages that may stand in
its documents and streams these through it, so each document is read by one automaton only.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwell.llm.common import Staging
from tickwell.llm.hashing import Texts, Words, prefix_sums, span_hashes, text_blocks, words
from tickwell.llm.repeats import repeated_places

WORDS = 50
PHRASE = 16
SHARD_BYTES = 4 << 20


def _words(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    found = words(block)
    return found.hash, np.searchsorted(found.row, np.arange(len(block.offsets)))


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Two bytes for each word; matches are checked by whole hashes."""
    return (hashes >> np.uint64(48)).astype("<u2")


def _symbols(codes: np.ndarray) -> str:
    """Two letters for each word, of separate ranges, so that no match begins inside a word."""
    return np.stack([codes >> 8, (codes & 255) + 256], axis=1).astype("<u2").tobytes().decode("utf-16-le")


class PassageAutomaton:
    """Finds passages that are known from certain documents."""

    def __init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        self.first: list[int] = []
        self.hash: list[int] = []

    def add(self, first: int, codes: bytes, whole: int) -> None:
        letters = _symbols(np.frombuffer(codes, "<u2"))
        alike = self.automaton.get(letters, None)
        if alike is None:
            alike = (len(codes) // 2, [])
            self.automaton.add_word(letters, alike)
        alike[1].append(len(self.first))
        self.first.append(first)
        self.hash.append(whole)

    def compile(self) -> None:
        self.automaton.make_automaton()
        self.first, self.hash = np.array(self.first, np.int64), np.array(self.hash, np.int64)

    def covered(self, found: Words, first: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which words lie in a passage known from a smaller id than that of their row."""
        matches = []
        if len(self.first):
            codes = _codes(found.hash)
            for row, (low, high) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                for end, (size, alike) in self.automaton.iter(_symbols(codes[low:high])):
                    matches += [(row, low + (end + 1) // 2 - size, size, passage) for passage in alike]
        row, start, size, passage = np.array(matches, np.int64).reshape(-1, 4).T
        if not len(row):
            return np.zeros(len(found.hash), bool)
        same = span_hashes(prefix_sums(found.hash), start, start + size).view(np.int64) == self.hash[passage]
        same &= ids[row] > self.first[passage]
        start, end, n = start[same], (start + size)[same], len(found.hash) + 1
        return np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0


def _passages(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(first, start, size, codes, whole) for the distinct ``origin`` places: the passages' words, from the texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(batch.column("text")):
                hashes, first = _words(block)
                lists = batch.column("places").slice(block.first, len(first) - 1)
                row = np.repeat(np.arange(len(first) - 1), pa.compute.list_value_length(lists).to_numpy())
                start, size = (lists.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
                inside = start + size <= np.diff(first)[row]  # rows may share a doc_id
                row, start, size = row[inside], start[inside], size[inside]
                low, codes = start + first[row], _codes(hashes)
                whole = span_hashes(prefix_sums(hashes), low, low + size).view(np.int64)
                cut = pa.array([codes[a:b].tobytes() for a, b in zip(low, low + size)], pa.binary())
                columns = [pa.array(ids[block.first + row]), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), cut, pa.array(whole)]
                yield pa.RecordBatch.from_arrays(columns, ["first", "start", "size", "codes", "whole"])

    origins = places.select("origin.doc_id", "origin.start", "size").distinct()
    origins = origins.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    wanted = texts.join(origins, "doc_id").select("doc_id", "text", "places")
    return wanted.mapInArrow(read, "first long, start int, size int, codes binary, whole long")


def without_passages(documents: DataFrame, length: int = WORDS) -> DataFrame:
    """(doc_id, kept, n_words, n_removed) for every row of (doc_id, text).

    ``kept`` joins by single spaces the words that no passage of ``length`` words covers which
    also stands in a smaller doc_id.  Null texts have no words.  Rows without doc_id stay whole;
    rows with the same doc_id count as one document.
    """
    staging = Staging(documents.sparkSession, "passages")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = staging.save(repeated_places(texts, _words, length, PHRASE, within=False, origins=True))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    shard = lambda key: F.pmod(F.xxhash64(key), F.lit(shards)).alias("shard")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, automaton, compiled = None, PassageAutomaton(), False
        for batch in batches:
            kind = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "streams")])
            edges = np.flatnonzero(np.r_[True, (kind[:, 1:] != kind[:, :-1]).any(axis=0), True]) if batch.num_rows else []
            for low, high in zip(edges[:-1], edges[1:]):
                rows = batch.slice(low, high - low)
                if kind[0, low] != current:
                    current, automaton, compiled = kind[0, low], PassageAutomaton(), False
                if not kind[1, low]:
                    for passage in zip(*(rows.column(c).to_pylist() for c in ("doc_id", "codes", "whole"))):
                        automaton.add(*passage)
                    continue
                if not compiled:
                    automaton.compile()
                    compiled = True
                ids = rows.column("doc_id").fill_null(np.iinfo(np.int64).min).to_numpy()
                for block in text_blocks(rows.column("text")):
                    yield _cut_block(block, rows.column("doc_id"), ids, automaton)

    passages = _passages(texts, places).withColumnRenamed("start", "at")
    needed = places.select(shard("doc_id"), F.col("origin.doc_id").alias("first"), F.col("origin.start").alias("at"), "size").distinct()
    needed = needed.join(passages, ["first", "at", "size"])
    needed = needed.select("shard", F.lit(False).alias("streams"), F.col("first").alias("doc_id"), F.lit(None).cast("string").alias("text"), "codes", "whole")
    streamed = texts.select(shard(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(True), "doc_id", "text", F.lit(None).cast("binary"), F.lit(None).cast("long"))
    rows = needed.union(streamed).repartition("shard").sortWithinPartitions("shard", "streams")
    return rows.mapInArrow(cut, "doc_id long, kept binary, n_words long, n_removed long")


def _cut_block(block: Texts, doc_id: pa.Array, ids: np.ndarray, automaton: PassageAutomaton) -> pa.RecordBatch:
    n, found = len(block.offsets) - 1, words(block)
    first = np.searchsorted(found.row, np.arange(n + 1))
    stay = ~automaton.covered(found, first, ids[block.first : block.first + n])
    kept, data = [], block.data
    for low, high, a, b in zip(block.offsets[:-1], block.offsets[1:], first[:-1], first[1:]):
        if stay[a:b].all():
            kept.append(b" ".join(data[low:high].tobytes().split()))
        else:
            kept.append(b" ".join(data[s:e].tobytes() for s, e in zip(found.start[a:b][stay[a:b]], found.end[a:b][stay[a:b]])))
    removed = np.diff(np.r_[0, np.cumsum(~stay)][first])
    columns = [doc_id.slice(block.first, n), pa.array(kept, pa.binary()), pa.array(np.diff(first).astype(np.int64)), pa.array(removed.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_words", "n_removed"])


def passage_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document as passages of 50 words or more of earlier ones, and a digest of what stays."""
    cut = without_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256")
