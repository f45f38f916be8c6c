"""Deduplication against brute force on small invented texts, with null, empty, repeated and very long rows."""

import os
import re
import time

import numpy as np
import pytest

from tickwell.llm import common, embedding_dedup, linking, phrase_dedup, shingle_join, substring_dedup

WORD = re.compile("[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    vocabulary = [f"w{i}é" for i in range(400)]
    say = lambda n: " ".join(rng.choice(vocabulary, n))
    shared, base = say(70), say(120).split()
    out = {0: say(200), 1: f"{say(30)} {shared} {say(20)}", 2: f"{say(10)}\n{shared}\t{say(90)}", 3: None, 4: "", 5: " \n ", 6: "two words", 7: "Two  words",
           8: "ab" * 700, 9: " ".join(base), 10: say(30000), 11: "x" + shared, 12: f"{shared} {shared}"}
    for i in range(40, 70):
        copy = list(base)
        for at in rng.integers(0, 120, i % 5):
            copy[at] = f"edit{i}"
        out[i] = " ".join(copy)
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own") for i, t in texts.items()], "doc_id long, text string, spans string").repartition(5)


def groups(nodes, linked):
    parent = {i: i for i in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                low, high = sorted((parent[a], parent[b]))
                parent = {k: low if v == high else v for k, v in parent.items()}
    return parent


def test_similar_documents_equal_brute_force(documents, texts):
    def shingles(text):
        found = WORD.findall((text or "").lower())
        return {tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    want = groups(sets, lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = shingle_join.similar_documents(documents, 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_passages_equal_brute_force(documents, texts):
    seen, want = {}, {}
    for i, text in sorted(texts.items()):
        found = WORD.findall(text or "")
        gone = set()
        for at in range(len(found) - 49):
            if seen.setdefault(tuple(found[at : at + 50]), i) < i:
                gone |= set(range(at, at + 50))
        want[i] = (" ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone))
    got = {r.doc_id: (r.kept.decode(), r.n_words, r.n_removed) for r in phrase_dedup.without_passages(documents).collect()}
    assert got == want and want[2][2] == 70


def test_byte_strings_equal_brute_force(documents, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        want[i] = (bytes(x for x, g in zip(data, gone) if not g), len(data), sum(gone), len(re.findall(b"\1+", gone)))
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in substring_dedup.without_repeats(documents).collect()}
    assert got == want


def test_written_tables_leave_no_shuffle_files(spark):
    def shuffled():
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {str(files.apply(i)) for i in range(files.size()) if str(files.apply(i)).endswith(".data")}

    before = shuffled()
    saved = common.Staging(spark, "own").save(spark.range(1000).repartition(4, "id"))
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before and saved.count() == 1000


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(base)]
    rows += [(100 + i, (base[i % 4] + rng.normal(size=16) * 0.04).tolist(), int(i % 4 % 3)) for i in range(80)]
    rows += [(300, rows[5][1], 2), (301, rows[5][1], None), (302, None, 1), (303, [0.0] * 16, 1), (304, [float("nan")] * 16, 1)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if label is not None and v and np.isfinite(v).all() and np.any(v)}
    linked = lambda a, b: a in sound and b in sound and sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.98
    ids = [r[0] for r in rows]
    component = groups(ids, linked)
    assert got == {i: (sum(linked(i, j) for j in ids if j != i), component[i], component[i] == i) for i in ids}


def test_tight_groups_of_embeddings_link_to_each_other(spark):
    rng = np.random.default_rng(5)
    centres = np.eye(16)[0] + np.outer([0, 0.14, 1], np.eye(16)[1])  # the first two link, the third is far
    rows = [(i, (centres[i % 3] + rng.normal(size=16) * 0.001).tolist(), 1) for i in range(36)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert got == {i: (11, 2) if i % 3 == 2 else (23, 0) for i in range(36)}


def test_repeated_rows_count_as_one_document(spark, texts):
    table = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (None, texts[0])], "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.without_repeats(table).collect()] == [0, 0, 0]
    assert [r.n_removed for r in phrase_dedup.without_passages(table).collect()] == [0, 0, 0]
    assert shingle_join.similar_documents(table).count() == 3


def test_texts_with_only_common_phrases_do_not_ask_each_other(spark, monkeypatch):
    rng, frame = np.random.default_rng(5), [f"frame{i}" for i in range(90)]
    out = {}
    for i in range(600):
        words = list(frame)
        for at in (10, 30, 50, 70):
            words[at] = f"own{i}at{at}"
        out[i] = " ".join(words)
    for i in range(600, 620):  # like an earlier one but for its last words
        out[i] = out[int(rng.integers(0, 600))] + f" end{i}"
    asked, compare = [], linking._compare
    monkeypatch.setattr(linking, "_compare", lambda texts, members, queries, matcher: asked.append(queries.count()) or compare(texts, members, queries, matcher))
    got = shingle_join.similar_documents(spark.createDataFrame(list(out.items()), "doc_id long, text string"), 4, 85).collect()
    sets = {i: {tuple(w[k : k + 4]) for k in range(len(w) - 3)} for i, w in ((i, t.split()) for i, t in out.items())}
    want = {i: i for i in out}
    for b in range(600, 620):
        want[b] = next(a for a in range(600) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    assert {r.doc_id: r.component_id for r in got} == want
    assert asked[1] < len(out)
