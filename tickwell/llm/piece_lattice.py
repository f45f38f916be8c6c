"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

Three machines are compiled from a model file: the normaliser (white space becomes a visible
mark, with one mark in front), the pieces of the vocabulary, and byte pieces for characters
that no piece covers.  Composing them with a text gives a lattice whose arcs are pieces.  In
the tropical semiring an arc that the model's merge order would never leave beside its left
neighbour weighs infinity and every other arc zero, so exactly one path has a finite weight:
the model's own encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED = 500_000
SHORT = 48


class PieceLattice:
    """A compiled byte-pair model.  Needs an identity normaliser and byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        normaliser, trainer = spec.normalizer_spec, spec.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or normaliser.precompiled_charsmap:
            raise ValueError("the model must be byte-pair with byte fallback and an identity normaliser")
        if normaliser.remove_extra_whitespaces or not normaliser.escape_whitespaces:
            raise ValueError("the normaliser must keep white space and escape it")
        kinds = spec.SentencePiece
        # The lattice writes the mark as a plain space, which keeps most of what it remembers at a byte a letter.
        self.prefix = " " if normaliser.add_dummy_prefix else ""
        self.pieces = [p.piece.replace(SPACE, " ") if p.type == kinds.NORMAL else "" for p in spec.pieces]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if piece}
        self.scores = {self.pieces[i]: spec.pieces[i].score for i in self.ids.values()}
        of_byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.byte_ids = [of_byte[b] for b in range(256)]
        self.output = [piece.encode() for piece in self.pieces]
        for value, i in of_byte.items():
            self.output[i] = bytes([value])
        self.longest = max(map(len, self.ids))
        self.beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.adjoining = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        # No piece reaches over a character that stands in no longer piece, nor, in most
        # models, from a letter over the next space: texts fall apart there, and each part
        # is solved once.
        joined = "".join(sorted(set(chain.from_iterable(p for p in self.ids if len(p) > 1)) - {" "}))
        within = any(" " in p.lstrip(" ") for p in self.ids)
        letters = re.escape(joined)
        self.parts = re.compile(f"[ {letters}]+|[^{letters}]" if within else f" *[{letters}]+| +|[^{letters}]")
        self.known: dict[str, tuple[int, ...]] = {}
        self.beside: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The text after merging the best-scored neighbours (the leftmost of ties) until none can merge."""
        symbols = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores]
            if not pairs:
                return symbols
            at = min(pairs)[1]
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def _finite(self, left: str, right: str) -> bool:
        """Whether ``right`` after ``left`` has weight zero: merging both together leaves them as they are."""
        key = (left, right)
        if key not in self.beside:
            if len(self.beside) > 4 * REMEMBERED:
                self.beside.clear()
            self.beside[key] = self._merged(left + right) == ([left, right] if left else [right])
        return self.beside[key]

    def _path(self, part: str) -> tuple[int, ...]:
        """Piece ids along the only path of finite weight, state by state."""
        size = len(part)
        last = [""] * (size + 1)  # the arc by which the finite path enters each state
        for start in range(size):
            before = last[start]
            if start and not before:
                continue
            for end in range(start + 1, size + 1):
                arc = part[start:end]
                if end > start + 1 and arc not in self.beginnings:
                    break
                if not last[end] and (arc in self.ids or end == start + 1) and self._finite(before, arc):
                    last[end] = arc
        path, end = [], size
        while end:
            path.append(last[end])
            end -= len(last[end])
        return tuple(chain.from_iterable(map(self._arc_ids, reversed(path))))

    def _arc_ids(self, arc: str) -> tuple[int, ...]:
        """The piece, or the byte pieces of a single character that is none."""
        if arc in self.ids:
            return (self.ids[arc],)
        return tuple(self.byte_ids[b] for b in arc.replace(" ", SPACE).encode())

    def _entered(self, part: str) -> tuple[int, ...]:
        """Piece ids of a short part; beginnings are shared between parts."""
        found = self.known.get(part)
        if found is None:
            found = ()
            for start in range(max(0, len(part) - self.longest), len(part)):
                arc = part[start:]
                if arc in self.ids or len(arc) == 1:
                    before = self._entered(part[:start]) if start else ()
                    # The last arc of a path is its last piece, or a single character that is none.
                    last = (self.pieces[before[-1]] or part[start - 1]) if before else ""
                    if (last or not start) and self._finite(last, arc):
                        found = before + self._arc_ids(arc)
                        break
            self.known[part] = found
        return found

    def _solve(self, part: str) -> tuple[int, ...]:
        if len(part) > SHORT:
            return self._path(part)
        found = self.known.get(part)
        if found is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            cut = next((i for i in range(len(part) - 1, 0, -1) if part[i - 1 : i + 1] not in self.adjoining), 0)
            found = (self._solve(part[:cut]) if cut else ()) + self._entered(part[cut:])
            self.known[part] = found
        return found

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        return list(chain.from_iterable(map(self._solve, self.parts.findall(self.prefix + text.replace(SPACE, " ")))))

    def forget(self) -> None:
        """Give up what is remembered if it is much: the process may live on long after the last text."""
        if len(self.known) > REMEMBERED // 10:
            self.known, self.beside = {}, {}

    def decode(self, ids: list[int]) -> str:
        """The text again; the visible space mark itself comes back as a space."""
        text = b"".join(map(self.output.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _lattice(name: str) -> PieceLattice:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceLattice(file.read())


def _functions(spark: SparkSession, model: str):
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        lattice = _lattice(name)
        ids = _array((None if t is None else lattice.encode(t) for t in _values(texts)), pa.list_(pa.int32()))
        lattice.forget()
        return ids

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        lattice = _lattice(name)
        return _array((None if i is None else lattice.decode(i) for i in _lists(ids)), pa.string())

    return encode, decode


def _array(values: Iterable, kind: pa.DataType, rows: int = 256) -> pa.Array:
    """The values as an array, filled a few rows at a time: as Python lists, all would take several times the space."""
    values, filled = iter(values), [pa.array([], kind)]
    while some := list(islice(values, rows)):
        filled.append(pa.array(some, kind))
    return pa.concat_arrays(filled)


def _values(column: pa.Array, rows: int = 256):
    """Python values, converted a few rows at a time."""
    for low in range(0, len(column), rows):
        yield from column.slice(low, rows).to_pylist()


def _lists(column: pa.ListArray, rows: int = 256) -> Iterator[list[int] | None]:
    """The same for lists of numbers, whose values are converted all at once."""
    for low in range(0, len(column), rows):
        some = column.slice(low, rows)
        values, end = some.flatten().to_numpy(zero_copy_only=False).tolist(), 0
        for size in some.value_lengths().to_pylist():
            yield None if size is None else values[end : end + size]
            end += size or 0


def encode_documents(documents: DataFrame, model: str) -> DataFrame:
    """Every row with ``ids`` (piece ids) in place of any such column.  Null stays null, an empty text has no ids."""
    return documents.withColumn("ids", _functions(documents.sparkSession, model)[0]("text"))


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """Every row with ``decoded``, the text of its ``ids``; null for null."""
    return encoded.withColumn("decoded", _functions(encoded.sparkSession, model)[1]("ids"))


def encoded_with_check(documents: DataFrame, model: str) -> DataFrame:
    """doc_id, ids, n_pieces, and whether decoding gives back the text (the space mark counts as a space)."""
    both = decode_documents(encode_documents(documents.select("doc_id", "text"), model), model)
    same = F.col("decoded") == F.translate("text", SPACE, " ")
    return both.select("doc_id", "ids", F.coalesce(F.size("ids"), F.lit(0)).alias("n_pieces"), same.alias("round_trip"))


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding_job(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """All documents as piece ids, by default of :func:`default_model`."""
    return encoded_with_check(spark.read.parquet(f"{tables_dir}/documents.parquet"), model or default_model())
