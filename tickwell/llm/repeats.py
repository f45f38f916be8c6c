"""Find every window of text that stands earlier in the corpus, in work that follows the input.

Each window is represented by the smallest fingerprint of the short phrases in it.  Neighbouring
windows mostly share that phrase, so a text becomes few phrases, each with the stretch of text
around it whose windows it stands for.  Stretches whose phrase is unique hold no repeats, and a
stretch that equals an earlier one repeats as a whole.  Only where equal phrases stand in
different stretches are single windows compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwell.llm.common import Staging
from tickwell.llm.hashing import Texts, leading_minima, mixed, prefix_sums, span_hashes, text_blocks

# Of a block of texts: a value for each unit (byte or word), and where each text's units begin.
Units = Callable[[Texts], tuple[np.ndarray, np.ndarray]]

SPAN_UNITS = 1 << 16  # more than the units of any span, which packs as start * SPAN_UNITS + length


def _stretches(sums: np.ndarray, first: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Row, start, end, phrase hash and whole hash of every stretch."""
    n = len(sums) - 1
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if n < window:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(n - phrase + 1)
    phrases = span_hashes(sums, at, at + phrase)
    smallest = leading_minima(phrases, window - phrase + 1)
    start = np.flatnonzero(row[: n - window + 1] == row[window - 1 :])
    chosen = smallest[start]
    new = np.r_[True, (chosen[1:] != chosen[:-1]) | (start[1:] != start[:-1] + 1)][: len(start)]
    begins = np.flatnonzero(new)
    low = start[begins]
    high = start[np.append(begins[1:], len(start)) - 1] + window if len(begins) else low
    return row[low], low, high, phrases[chosen[begins]] >> np.uint64(16), span_hashes(sums, low, high)


def repeated_places(documents: DataFrame, units: Units, window: int, phrase: int, within: bool, origins: bool) -> DataFrame:
    """(doc_id, start, size): every stretch of ``window`` units or more that also starts earlier.

    Earlier means in a smaller doc_id or, if ``within``, also further up in the same document.
    With ``origins``, a column ``origin`` (doc_id, start) tells where it starts first.
    """
    staging = Staging(documents.sparkSession, "repeats")
    texts = documents.select("doc_id", "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(batch.column("text")):
                values, first = units(block)
                row, low, high, phrases, whole = _stretches(prefix_sums(values), first, window, phrase)
                columns = [ids[block.first + row], (low - first[row]).astype(np.int32), (high - low).astype(np.int16), phrases.view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "size", "phrase", "whole"])

    found = texts.where("doc_id is not null").mapInArrow(read, "doc_id long, start int, size short, phrase long, whole long")
    order = Window.partitionBy("phrase").orderBy("whole", "doc_id", "start")
    around = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("doc_id", "start")
    first = lambda *equal: F.first(place).over(Window.partitionBy(*equal).orderBy("doc_id", "start"))
    later = place > F.col("origin") if within else F.col("doc_id") > F.col("origin.doc_id")
    origin = ["origin"] if origins else []
    found = (
        found.withColumn("mixed", F.first("whole").over(around) != F.last("whole").over(around))
        .withColumn("origin", first("phrase", "whole"))
        .withColumn("later", later)
        .where("mixed or later")
        .select("doc_id", "start", "size", "later", *origin)
    )
    found = staging.save(found)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("stretches").is_valid())
            ids, stretches = batch.column("doc_id").to_numpy(), batch.column("stretches")
            for block in text_blocks(batch.column("text")):
                values, first = units(block)
                lists = stretches.slice(block.first, len(block.offsets) - 1)
                count = pa.compute.list_value_length(lists).to_numpy()
                flat = lists.flatten()
                start, size = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
                row = np.repeat(np.arange(len(count)), count)
                each = size - window + 1
                at = np.repeat(start + first[row], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                sums, half = prefix_sums(values), window // 2
                # The ranks of two halves, paired, rank the whole window.
                rank = mixed(span_hashes(sums, at, at + half) * np.uint64(3) + span_hashes(sums, at + half, at + window))
                row = np.repeat(row, each)
                columns = [ids[block.first + row], (at - first[row]).astype(np.int32), rank.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "rank"])

    # The first of equal stretches speaks for all of them.
    unsure = found.where("not later").groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("stretches"))
    # A left join, so that the caller's own join of all texts can use the same shuffle.
    ranked = texts.join(unsure, "doc_id", "left").select("doc_id", "text", "stretches")
    ranked = ranked.mapInArrow(windows, "doc_id long, start int, rank long")
    single = ranked.withColumn("origin", first("rank")).where(later).select("doc_id", "start", F.lit(window).alias("size"), *origin)
    return found.where("later").select("doc_id", "start", F.col("size").cast("int"), *origin).union(single)


def repeated_spans(documents: DataFrame, units: Units, window: int, phrase: int, within: bool) -> DataFrame:
    """(doc_id, spans): the places of :func:`repeated_places` for :func:`covered`; documents without any are left out."""
    places = repeated_places(documents, units, window, phrase, within, origins=False)
    packed = F.col("start").cast("long") * SPAN_UNITS + F.col("size")
    return places.groupBy("doc_id").agg(F.collect_list(packed).alias("spans"))


def covered(spans: pa.Array, first: np.ndarray) -> np.ndarray:
    """Which units of a block lie in the spans of their row; the rows' units begin at ``first``."""
    count = pa.compute.fill_null(pa.compute.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    start, length = np.divmod(spans.flatten().to_numpy(), SPAN_UNITS)
    start += np.repeat(first[:-1], count)
    end = start + length
    size = first[-1] + 1
    return np.cumsum(np.bincount(start, minlength=size) - np.bincount(end, minlength=size))[:-1] > 0
