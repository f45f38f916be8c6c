"""Collocation mining over a persisted relation of word occurrences.

Texts are cut into pieces and words once, and the occurrences (piece, position, word) are stored
in that order, a block of some million words to a row.  Each length of phrase comes from the one
before: joining neighbouring positions of a piece gives the longer phrases, Spark groups and
counts them, and only occurrences of frequent ones are joined again.  All counts are exact.

A key is the 64-bit hash of a phrase and its language.  Words rarely fall below the threshold, so
the first filter is that of pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwell.llm import hashing
from tickwell.llm.common import Staging

BLOCK_WORDS = 1_000_000
PIECE_ENDS = b".,;:!?\n\v\f\r"
NO_LANGUAGE = "und"
SCALE = 1_000_000
RELATION = "block long, keys binary, words binary, langs array<string>, lang_words array<long>, lang_of binary, codes binary"


class Occurrences(NamedTuple):
    """The words of a block in order, each with its piece, and the distinct words behind them."""

    code: np.ndarray
    piece: np.ndarray
    key: np.ndarray  # of each occurrence


def _plain() -> np.ndarray:
    """Byte values with A-Z in lower case and the ends of pieces as spaces."""
    plain = np.arange(256, dtype=np.uint8)
    plain[ord("A") : ord("Z") + 1] += 32
    plain[list(PIECE_ENDS)] = ord(" ")
    return plain


def _cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans ``start:end`` of a byte buffer as texts."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at].tobytes()))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    plain, is_end = _plain(), np.zeros(256, bool)
    is_end[list(PIECE_ENDS)] = True
    held: list[tuple] = []
    blocks = 0

    def block() -> pa.RecordBatch:
        nonlocal blocks
        keys, joined, distinct, words, langs = zip(*held)
        held.clear()
        all_keys, first = np.unique(np.concatenate(distinct), return_index=True)
        code = np.searchsorted(all_keys, np.concatenate(keys))
        # Frequent words get small numbers, whose upper bytes are zero and compress well.
        common = np.argsort(-np.bincount(code), kind="stable")
        place = np.empty(len(common), np.int32)
        place[common] = np.arange(len(common))
        code, all_keys, first = place[code], all_keys[common], first[common]
        langs = pa.concat_arrays(langs).take(pa.array(first)).dictionary_encode()
        lang_of = langs.indices.to_numpy().astype(np.int32)
        counted = np.bincount(lang_of[code], minlength=len(langs.dictionary))
        codes = (code * 2 + np.concatenate(joined)).astype(np.int32)
        number = (TaskContext.get().partitionId() << 33) + blocks
        blocks += 1
        # Words hold no space, so one parts them.
        spelled = " ".join(pa.concat_arrays(words).take(pa.array(first)).to_pylist()).encode()
        values = [number, all_keys.tobytes(), zstandard.compress(spelled, 1), langs.dictionary.to_pylist(), counted.tolist(), lang_of.tobytes(), zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)]
        types = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        stored = pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in RELATION.split(", ")])
        del keys, joined, distinct, words, langs, code, codes
        pa.default_memory_pool().release_unused()
        return stored

    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        seeds = [hashlib.blake2b(name.encode(), digest_size=8).digest() for name in lang.dictionary.to_pylist()]
        seeds = np.frombuffer(b"".join(seeds), np.uint64)
        for texts in hashing.text_blocks(batch.column("text")):
            words = hashing.words(hashing.Texts(0, plain[texts.data], texts.offsets))
            if not len(words.start):
                continue
            of = lang.indices.to_numpy()[texts.first + words.row]
            keys = hashing.mixed(words.hash ^ seeds[of])
            ends = np.cumsum(is_end[texts.data])[words.start]
            joined = np.append((words.row[1:] == words.row[:-1]) & (ends[1:] == ends[:-1]), False)
            distinct, first = np.unique(keys, return_index=True)
            spelled = _cut(plain[texts.data], words.start[first], words.end[first])
            held.append((keys, joined, distinct, spelled, lang.dictionary.take(pa.array(of[first]))))
            if sum(len(h[0]) for h in held) >= BLOCK_WORDS:
                yield block()
    if held:
        yield block()


def _read(codes: bytes, keys: bytes) -> Occurrences:
    codes = np.frombuffer(zstandard.decompress(codes), np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
    piece = np.concatenate([[0], np.cumsum(codes[:-1] % 2 == 0)])
    return Occurrences(codes >> 1, piece, np.frombuffer(keys, np.uint64)[codes >> 1])


def _signed(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _counted(length: int):
    """Counts (key, block, n) of all phrases of a length, block by block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, codes, keys in zip(*(batch.column(c) for c in ("block", "codes", "keys"))):
                words = _read(codes.as_py(), keys.as_py())
                found = words.key if length == 1 else hashing.window_hashes(words.key, words.piece, length)[0]
                key, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([_signed(key), pa.array(np.full(len(key), block.as_py())), pa.array(n)], ["key", "block", "n"])

    return count


def _extended(relation: pa.Table, pairs: pa.Table) -> pa.Table:
    """Frequent pairs of a block joined with their neighbours.

    Gives the triples made of two frequent pairs (``left``, ``right``) with their count in the
    block, and the words of the pairs that this block is to spell.
    """
    names = ["lang", "phrase", "key", "left", "right", "n"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    if not relation.num_rows or not pairs.num_rows:
        return pa.table([pa.array([], t) for t in types], names)
    row = {c: relation.column(c)[0] for c in relation.column_names}
    words = _read(row["codes"].as_py(), row["keys"].as_py())
    found, start = hashing.window_hashes(words.key, words.piece, 2)
    frequent = np.sort(pairs.column("key").to_numpy().view(np.uint64))
    keep = frequent[np.minimum(np.searchsorted(frequent, found), len(frequent) - 1)] == found
    found, start = found[keep], start[keep]

    # Pairs at neighbouring positions of one piece overlap in a word.
    next_ = np.flatnonzero((start[1:] == start[:-1] + 1) & (words.piece[start[1:]] == words.piece[start[:-1]]))
    triples = np.stack([found[next_], found[next_ + 1]], 1)
    order = np.lexsort(triples.T)
    triples = triples[order]
    first = np.flatnonzero(np.append(True, (triples[1:] != triples[:-1]).any(axis=1)))[: len(triples)]
    n = np.diff(np.append(first, len(triples)))
    none = lambda kind: pa.nulls(len(first), kind)
    counts = [none(pa.string()), none(pa.string()), none(pa.int64()), _signed(triples[first, 0]), _signed(triples[first, 1]), pa.array(n)]

    mine = pairs.filter(pairs.column("spells"))
    distinct, at = np.unique(found, return_index=True)
    at = start[at[np.searchsorted(distinct, mine.column("key").to_numpy().view(np.uint64))]]
    spelled, langs = pa.array(zstandard.decompress(row["words"].as_py()).decode().split(" ")), pa.array(row["langs"].values)
    one, two = (spelled.take(pa.array(words.code[p])) for p in (at, at + 1))
    lang = langs.take(pa.array(np.frombuffer(row["lang_of"].as_py(), np.int32)[words.code[at]]))
    pairs_ = [lang, pc.binary_join_element_wise(one, two, " "), mine.column("key").combine_chunks(), _signed(words.key[at]), _signed(words.key[at + 1]), mine.column("total").combine_chunks()]
    return pa.concat_tables([pa.table([c.cast(t) if not isinstance(c, pa.ChunkedArray) else c for c, t in zip(x, types)], names) for x in (counts, pairs_)])


def _score(both: str, left: str, right: str) -> Column:
    """``SCALE * both**2 / (left * right)`` rounded down, in whole numbers of 38 digits."""
    whole = {c: f"cast({c} as decimal(15, 0))" for c in (both, left, right)}
    return F.expr(f"({whole[both]} * {whole[both]} * {SCALE}) div ({whole[left]} * {whole[right]})")


def collocations(documents: DataFrame, least: int = 10, contained_pct: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language whose words attract each other most.

    Returns lang, rank, phrase, a (occurrences of the phrase), l and r (those of its two parts),
    n (all words of the language) and score ``SCALE * a * a / (l * r)``, rounded down.  A phrase of
    three words is cut where it scores lowest.  Pairs that stand inside one frequent triple in
    ``contained_pct`` percent of their occurrences or more are left out.

    Letters A-Z are lower-cased, phrases never cross punctuation or lines.  Only ``text`` and
    ``lang`` are read: a null text is empty, a null language is ``und``, repeated rows count
    repeatedly, and texts of any length are read whole.
    """
    staging = Staging(documents.sparkSession, "collocations")
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    relation = staging.save(texts.mapInArrow(_occurrences, RELATION))
    stored = relation.select("block", "codes", "keys")
    of_lang = F.explode(F.arrays_zip("langs", "lang_words")).alias("x")
    sizes = staging.save(relation.select(of_lang).groupBy(F.col("x.langs").alias("lang")).agg(F.sum("x.lang_words").alias("n")))

    words = stored.mapInArrow(_counted(1), "key long, block long, n long").groupBy("key").agg(F.sum("n").alias("total"))
    words = staging.save(words.where(F.col("total") >= least))
    phrase = Window.partitionBy("key")
    pairs = stored.mapInArrow(_counted(2), "key long, block long, n long")
    pairs = pairs.select("key", "block", F.sum("n").over(phrase).alias("total"), F.min("block").over(phrase).alias("first"))
    spells = F.col("block") == F.col("first")
    pairs = pairs.where(F.col("total") >= least).select("key", "block", F.when(spells, F.col("total")).alias("total"), spells.alias("spells"))
    joined = relation.groupBy("block").cogroup(pairs.groupBy("block"))
    found = joined.applyInArrow(_extended, "lang string, phrase string, key long, left long, right long, n long")
    # The parts of a pair are words and those of a triple pairs, so one grouping serves both.
    found = found.groupBy("left", "right").agg(F.sum("n").alias("a"), *[F.max(c).alias(c) for c in ("key", "lang", "phrase")])
    found = staging.save(found.where(F.col("a") >= least))
    staging.drop(relation)

    pairs = found.where("phrase is not null")
    triples = found.where("phrase is null").select("left", "right", "a")
    holding = triples.select("left", "a").union(triples.select("right", "a")).toDF("key", "longer").groupBy("key").agg(F.max("longer").alias("longer"))

    def total(name: str, key: str) -> DataFrame:
        return words.select(F.col("key").alias(key), F.col("total").alias(name))

    scored = pairs.join(total("l", "left"), "left").join(total("r", "right"), "right")
    alone = scored.join(holding, "key", "left").where(F.coalesce(100 * F.col("longer") < contained_pct * F.col("a"), F.lit(True)))
    alone = alone.select("lang", "phrase", "a", "l", "r", _score("a", "l", "r").alias("score"))

    part = ["phrase", "a", "l", "r"]
    first = scored.select(F.col("key").alias("left"), "lang", *[F.col(c).alias(f"first_{c}") for c in part])
    last = scored.select(F.col("key").alias("right"), *[F.col(c).alias(f"last_{c}") for c in part])
    threes = triples.join(first, "left").join(last, "right")
    cuts = [F.struct(_score("a", *sides).alias("score"), F.lit(at).alias("at"), *[F.col(c).alias(x) for c, x in zip(sides, "lr")])
            for at, sides in ((1, ("first_l", "last_a")), (2, ("first_a", "last_r")))]
    threes = threes.withColumn("cut", F.least(*cuts)).select(
        "lang", F.concat_ws(" ", "first_phrase", F.substring_index("last_phrase", " ", -1)).alias("phrase"), "a", "cut.l", "cut.r", "cut.score"
    )

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.union(threes).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
