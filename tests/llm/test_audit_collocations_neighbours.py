"""The filter audit, collocations and neighbour search against brute force, on made-up rows."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwell.llm import collocations, filter_audit, polytope_search

DOCUMENTS = "doc_id long, text string, lang string, bucket string, mask string, n string"


def _audit(docs, labels):
    least = {}
    for i, text, _ in docs:
        least[text or ""] = min(least.get(text or "", i), i)
    parts, out = defaultdict(list), []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "E": least[text] < i,
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
        parts[lang or ""].append((fails, *labels.get(i, (0, 0))))
    for part, rows in parts.items():
        removed, table = Counter(), []
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                here = [r for r in rows if r[0][name] and not any(r[0][b] for b in order[: step - 1])]
                removed[name] += len(here)
                table.append((part, "".join(order), step, sum(not any(r[0][b] for b in order[:step]) for r in rows), len(here),
                              sum(r[0][name] for r in rows) - len(here), sum(r[0][name] and sum(r[0].values()) == 1 for r in rows),
                              sum(r[1] == 1 for r in here), sum(r[2] == 1 for r in here)))
        out += [(*r, removed[r[1][r[2] - 1]]) for r in table]
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 6])
def test_audit_takes_back_verdicts_when_smaller_ids_arrive_later(spark, scratch, batches):
    rng = np.random.default_rng(2)
    long = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(300)]
    texts = [None, "", "A B # c", " ".join(long), " ".join(long[:150] * 2), " ".join(long).upper(), " ".join(long * 40) + "|"]
    docs = [(900 - i, texts[i % 7], [None, "en", "de", ""][i % 4]) for i in range(60)]
    docs += [(5_000, "once", "en")] * 3                       # repeated rows are no copies
    # Largest ids first, in files of their own.
    for number, start in enumerate(range(0, len(docs), 11)):
        frame = spark.createDataFrame([(*d, "x", "y", "z") for d in docs[start : start + 11]], DOCUMENTS)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/documents.parquet")
    labels = {900: (1, 0), 893: (1, 1), 880: (0, 1), 1: (1, 1)}
    frame = spark.createDataFrame([(i, *l, 0) for i, l in labels.items()], "doc_id long, quality int, toxic int, text int")
    got = filter_audit.audit_filters(spark, f"{scratch}/documents.parquet", frame, batches)
    assert sorted(map(tuple, got.collect())) == _audit(docs, labels)


def test_audit_of_no_documents(spark, scratch):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(spark, f"{scratch}/documents.parquet", labels).isEmpty()


def _collocations(docs, least, top):
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        held = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= least}
        inside = {part for phrase, a in held.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 2 * a >= f[part]}
        rows = []
        for phrase in held.keys() - inside:
            a = f[phrase]
            score, cut = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:cut]], f[phrase[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_words", [150, 1_000_000])
def test_collocations_equal_a_count_of_all_phrases(spark, monkeypatch, block_words):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block_words)
    rng = np.random.default_rng(4)
    words = ["Ab", "c", "dé", "f", "É", "-", "gh"]
    texts = ["".join(w + s for w, s in zip(rng.choice(words, 90), rng.choice([" ", " ", " ", "\t", ", ", "\n", " . "], 90))) for _ in range(30)]
    docs = [(t, ["en", "fr", None][i % 3]) for i, t in enumerate(texts)] + [(None, "en"), ("", "xx"), ("Ab c " * 5000, "fr"), (" . ,", None), (texts[0], "en")]
    frame = spark.createDataFrame([(t, lang, 1, 2) for t, lang in docs], "text string, lang string, block int, a int").repartition(3)
    for least, top in ((10, 2000), (3, 7)):
        assert sorted(map(tuple, collocations.collocations(frame, least, top=top).collect())) == _collocations(docs, least, top)
    assert collocations.collocations(frame.limit(0)).isEmpty()


def test_neighbour_search_finds_nine_in_ten_and_measures_exactly(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(4000, 24)) * rng.uniform(0.5, 2, (4000, 1))
    vectors[1000:1300] = vectors[1000] + rng.normal(size=(300, 24)) * 1e-3     # a large group of near copies
    vectors[2000:2040] = vectors[2000]                                          # more copies than neighbours asked for
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(9000, None, "x"), (9001, [0.0] * 24, "x"), (9002, [float("nan")] * 24, "x"), (9003, [], "x"), (9004, [None] * 24, "x"), (None, [1.0] * 24, "x"), (9100, [1.0, 2.0], "x"), (9101, [1.0, 2.5], "x")]
    table = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, embedding array<double>, cell string").repartition(5)
    asked = table.where("vec_id % 100 = 0 or vec_id = 2039")
    found = defaultdict(list)
    for r in polytope_search.nearest_neighbours(table, asked).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.rank, r.vec_id, r.score))
    assert found.pop(9100) == [(1, 9101, 0.5)]
    assert set(found) == {*range(0, 4000, 100), 2039}
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert [r for r, *_ in got] == list(range(1, 11)) and len({v for _, v, _ in got}) == 10
        assert [s for *_, s in got] == distance[[v for _, v, _ in got]].tolist() == sorted(s for *_, s in got)
        distance[query] = np.inf
        hits += len({v for _, v, _ in got} & set(np.lexsort((np.arange(4000), distance))[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v, _ in found[2039]] == list(range(2000, 2010))


def test_neighbour_search_of_few_vectors_finds_all(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0, 0.0]) for i in range(5)], "vec_id long, embedding array<float>")
    got = polytope_search.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in sorted(got)] == [(i, i, float(i)) for i in range(1, 5)]
    assert polytope_search.nearest_neighbours(table.limit(0), table.limit(0)).isEmpty()
    assert polytope_search.nearest_neighbours(table, table.where(F.lit(False))).isEmpty()
