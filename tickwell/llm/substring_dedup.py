"""Remove repeated byte strings, as a suffix array of the corpus would show them.

Positions are ranked by growing prefixes.  Those whose short prefix is unique leave at once, and
the rest are ranked by pairs of ranks at a growing offset until the prefix has the length asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwell.llm.hashing import Texts, byte_values, text_blocks
from tickwell.llm.repeats import covered, repeated_spans

LENGTH = 100
PREFIX = 48


def _bytes(block: Texts) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(False)[block.data], block.offsets


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of (doc_id, text).

    ``kept`` holds the UTF-8 bytes that no ``length``-byte string covers which also starts in a
    smaller doc_id or further up in the same text.  Null counts as empty.  Rows without doc_id
    stay whole; rows with the same doc_id count as one document.
    """
    spans = repeated_spans(documents, _bytes, length, PREFIX, within=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                n = len(block.offsets) - 1
                gone = covered(batch.column("spans").slice(block.first, n), block.offsets)
                opens = gone & ~np.r_[False, gone[:-1]]
                inner = block.offsets[:-1][np.diff(block.offsets) > 0]
                opens[inner] = gone[inner]
                total = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][block.offsets])
                kept = [block.data[a:b][~gone[a:b]].tobytes() for a, b in zip(block.offsets[:-1], block.offsets[1:])]
                columns = [batch.column("doc_id").slice(block.first, n), pa.array(kept, pa.binary()), *(pa.array(x.astype(np.int64)) for x in (np.diff(block.offsets), total(gone), total(opens)))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    both = documents.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
    return both.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def substring_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from each document as repeats of 100 bytes or more, and a digest of what stays."""
    cut = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) as kept_sha256")
