import os
import tracemalloc

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tickwell.llm import piece_lattice

ODD = ["", " ", "  a  b\tc ﬁ\n\nx ", "▁▁ x▁", "a\0b", "<s>x</s>", "<0x41>", "\U0001f600hé€ ñ", "a" * 3000, " " * 99 + "x", "0000000 1111", "end.\nThe next"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_equals_the_library(spark, model, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate([*ODD, None])], "doc_id long, text string")
    both = texts.union(odd)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    text = {r.doc_id: r.text for r in both.collect()}
    for row in piece_lattice.encoded_with_check(both, model).collect():
        if text[row.doc_id] is None:
            assert (row.ids, row.n_pieces, row.round_trip) == (None, 0, None)
        else:
            assert list(row.ids) == library.encode(text[row.doc_id])
            assert row.n_pieces == len(row.ids) and row.round_trip


def test_decoding_equals_the_library(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    ids = [[], [1, 2], [198, 3], [259, 264], [226, 133, 175, 100]]
    table = spark.createDataFrame([(i,) for i in ids], "ids array<int>")
    got = [r.decoded for r in piece_lattice.decode_documents(table, model).collect()]
    assert got[:2] == ["", ""] and got[3] == library.decode(ids[3])


def test_clashing_and_extra_columns(spark, model):
    table = spark.createDataFrame([("x", "own")], "text string, ids string")
    encoded = piece_lattice.encode_documents(table, model)
    assert encoded.columns == ["text", "ids"] and encoded.select(F.size("ids")).first()[0] == 1


def test_lists_are_read_in_slices():
    ids = [[1, 2], None, [], [3], [4, 5, 6]]
    column = pa.array([[9], *ids, [7]], pa.list_(pa.int32())).slice(1, len(ids))
    assert list(piece_lattice._lists(column, rows=2)) == ids


def test_remembered_words_and_batches_take_little_memory(model, monkeypatch):
    with open(model, "rb") as file:
        lattice = piece_lattice.PieceLattice(file.read())
    # Made-up words, each different.
    words = [f"{a}{b}{c}{d}" for a in ("thon", "ersh", "inwh", "blea") for b in ("ti", "or", "es", "an", "ou") for c in ("ndat", "he", "ly", "st", "ing") for d in ("re", "ha", "ed", "wh", "nt", "as")]
    words = [x + y for x in words for y in words[:30]]
    tracemalloc.start()
    try:
        for word in words:
            lattice.encode(word)
        assert tracemalloc.get_traced_memory()[0] < 420 * len(words)
        text, held = " ".join(words[:500]), tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        ids = piece_lattice._array((lattice.encode(text) for _ in range(2000)), pa.list_(pa.int32()))
        assert ids[1999].as_py() == lattice.encode(text)
        assert tracemalloc.get_traced_memory()[1] - held < 8 * len(ids.flatten()) / 2
        monkeypatch.setattr(piece_lattice, "REMEMBERED", 1000)
        lattice.forget()
        assert tracemalloc.get_traced_memory()[0] < held / 3 and lattice.encode(text) == ids[0].as_py()
    finally:
        tracemalloc.stop()
