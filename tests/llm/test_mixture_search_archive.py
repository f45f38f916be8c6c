import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwell.llm import mixture, vector_search, web_archive


@pytest.fixture(scope="module")
def documents(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(["w"] * int(n)), f"s{s}", "own") for i, (n, s) in enumerate(zip(rng.integers(1, 400, 900), rng.integers(0, 5, 900)))]
    rows += [(1000, None, "s0", "x"), (1001, "", "s1", "x"), (1002, "a b\tc", None, "x"), (1003, "lone " * 50, "tiny", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_mix_meets_targets_and_limits(documents):
    rows = mixture.mix(documents).toPandas()
    assert len(rows) == documents.count()
    assert rows.set_index("doc_id")["size"].loc[[1000, 1001, 1002]].tolist() == [0, 0, 2]
    assert (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert by_source.target.sum() == pytest.approx(rows["size"].sum())
    assert by_source.target.loc["tiny"] == 150
    big = by_source[by_source["size"] > 5000]
    assert (abs(big.taken / big.target - 1) < 0.02).all()
    # Weights repeat 1, 2, 3 over the sources in order: s0 and s3 weigh 1.
    assert by_source.target.loc["s0"] == pytest.approx(by_source.target.loc["s3"])
    assert by_source.target.loc["s1"] == pytest.approx(2 * by_source.target.loc["s0"])
    again = mixture.mix(documents.repartition(7)).toPandas()
    key = ["doc_id"]
    assert rows.sort_values(key).taken.tolist() == again.sort_values(key).taken.tolist()


def test_mixed_documents_hold_the_words_taken(documents):
    mixed = mixture.mixed_documents(documents)
    assert mixed.columns == documents.columns
    words = mixed.withColumn("n", mixture.word_count("text")).groupBy("doc_id").agg(F.sum("n").alias("n")).toPandas()
    taken = mixture.mix(documents).where("taken > 0").select("doc_id", "taken").toPandas()
    assert dict(words.values.tolist()) == dict(taken.values.tolist())


def test_small_sources_of_short_documents_reach_their_target(spark):
    rows = [(i, "w " * 10, "small") for i in range(20)] + [(100 + i, "w " * 5, "tiny") for i in range(30)]
    rows += [(1000 + i, "w " * 200, "big") for i in range(400)]
    mixed = mixture.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert (mixed.taken <= 3 * mixed["size"]).all()
    by_source = mixed.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert by_source.target.loc[["small", "tiny"]].tolist() == [600, 450]
    assert (by_source.taken / by_source.target).between(0.9, 1.05).all()


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixture.mix(empty).count() == 0


def test_apportion_follows_highest_quotients():
    votes, most = np.array([53.0, 24, 23, 0]), np.array([90, 90, 1, 5])
    held = np.zeros(4, int)
    for _ in range(17):
        held[np.argmax(np.where(held < most, votes / (2 * held + 1), -1))] += 1
    assert mixture.apportion(votes, 17, most).tolist() == held.tolist()
    assert mixture.apportion(votes, 0, most).sum() == 0


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (700, 6))
    vectors[300:340] = vectors[5]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [1, 2])]
    table = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    got = vector_search.top_k(table, table.where("vec_id % 50 = 0"), 7).collect()
    want = []
    for q in range(0, 700, 50):
        scores = vectors @ vectors[q]
        order = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:7]
        want += [(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_vector_search_with_few_rows_and_large_values(spark):
    table = spark.createDataFrame([(0, [2**28, 1]), (1, [2**28, -1]), (2, [0, 0])], "vec_id long, terms array<long>")
    got = [tuple(r) for r in vector_search.top_k(table, table.where("vec_id = 0")).collect()]
    assert got == [(0, 1, 1, 2**56 - 1), (0, 2, 2, 0)]
    assert vector_search.top_k(table.limit(0), table.limit(0)).count() == 0


def test_usable_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [1.0, None]), (2, None), (3, [float("nan")]), (4, [float("inf")]), (5, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r.vec_id for r in table.where(vector_search.usable(F.col("embedding"))).collect()] == [0]


def test_archive_round_trip(spark):
    long = "é\r\n\r\n" * 400
    pages = [(1, "http://www.b.example/x?q=1", long), (2, None, long), (3, "http://a.example/", "short"), (4, "http://a.example/", "short"),
             (5, "not a [url", None), (6, "http://a.example/z", long + "!")]
    read = web_archive.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = {r.page_id: r for r in read}
    assert len(read) == 6
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if page_id != 1:
            assert bytes(row.payload) == payload
    assert {k: (r.record_type, r.refers_to) for k, r in found.items() if r.record_type == "revisit"} == {1: ("revisit", 2)}
    assert web_archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_url_keys_sort_by_reversed_host():
    assert web_archive.url_key("https://www.shop.example.org/a?b=1", 7) == "org,example,shop)/a?b=1 00000000000000000007"
