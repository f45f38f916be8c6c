"""Judge documents by their text and by the sites they come from (hierarchical empirical Bayes).

Two logistic classifiers, for low quality and for toxicity, read the words and the byte mix of a
text.  Their mean verdicts per host and per section of a host, shrunk towards the level above
where a site has few documents, then serve as the prior of each document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tickwell.llm.hashing import span_hashes, byte_sums, text_blocks

BUCKETS = 1 << 20
LABELLED_ROWS = 20_000
WORD_FEATURES = 300
LEAST_DOCUMENTS = 8
SITE_STRENGTH = 20.0


def _letters() -> np.ndarray:
    table = np.zeros(256, bool)
    table[128:] = True
    table[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
    return table


def text_features(texts: pa.Array):
    """For each block of texts: word buckets, their rows, and the mix of every row
    (shares of byte kinds, of repeated words, density of words, size).

    Words are runs of letters, in lower case.
    """
    letters, data_kinds = _letters(), np.full(256, 4, np.int64)
    data_kinds[letters], data_kinds[list(b"0123456789")], data_kinds[list(b" \t\r")], data_kinds[ord("\n")] = 0, 1, 2, 3
    data_kinds[list(b".,;:'\"!?-()")] = 5
    data_kinds[ord("A") : ord("Z") + 1] = 6
    for block in text_blocks(texts):
        rows = len(block.offsets) - 1
        sizes = np.diff(block.offsets)
        inside = np.zeros(len(block.data) + 2, bool)
        inside[1:-1] = letters[block.data]
        edge = np.zeros(len(block.data) + 1, bool)
        edge[block.offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
        row_of = np.repeat(np.arange(rows), sizes)
        buckets = (span_hashes(byte_sums(block.data, True), start, end) % np.uint64(BUCKETS)).astype(np.int64)
        kinds = np.bincount(row_of * 7 + data_kinds[block.data], minlength=7 * rows).reshape(rows, 7)
        of_word = row_of[start]
        n_words = np.bincount(of_word, minlength=rows)
        again = np.bincount(of_word[1:][(buckets[1:] == buckets[:-1]) & (of_word[1:] == of_word[:-1])], minlength=rows)
        mix = np.column_stack([np.sqrt(kinds / np.maximum(sizes, 1)[:, None]), np.sqrt(again / np.maximum(n_words, 1)), n_words / np.maximum(sizes, 1), np.log1p(sizes) / 10])
        yield buckets, of_word, mix


def _fit(matrix: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last column is all ones, for the intercept."""
    weights, penalty = np.zeros(matrix.shape[1]), np.full(matrix.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(matrix @ weights, -30, 30)))
        slope = matrix.T @ (chance - labels) + penalty * weights
        bend = (matrix * (chance * (1 - chance) + 1e-9)[:, None]).T @ matrix + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class TextClassifier:
    """A fitted classifier: weights of word buckets (present or not) and of the byte mix."""

    def __init__(self, buckets: np.ndarray, rows: np.ndarray, mix: np.ndarray, labels: np.ndarray):
        """Fit on the different word buckets of each labelled row and its mix.

        Words are chosen by how far their share among positives is from that among negatives.
        """
        labels = np.asarray(labels, float)
        with_word = np.bincount(buckets, minlength=BUCKETS).astype(float)
        positive = np.bincount(buckets, labels[rows], minlength=BUCKETS)
        rate = labels.mean()
        score = np.abs(positive - with_word * rate) / np.sqrt(with_word * rate * (1 - rate) + 1)
        score[with_word < LEAST_DOCUMENTS] = 0
        words = np.sort(np.argsort(-score, kind="stable")[:WORD_FEATURES])
        self.words = words[score[words] > 0]
        self.centre, self.scale = mix.mean(0), mix.std(0) + 1e-9
        place = np.searchsorted(self.words, buckets)
        hit = (place < len(self.words)) & (self.words[np.minimum(place, max(len(self.words) - 1, 0))] == buckets) if len(self.words) else np.zeros(len(buckets), bool)
        matrix = np.zeros((len(labels), len(self.words) + mix.shape[1] + 1))
        matrix[rows[hit], place[hit]] = 1
        matrix[:, len(self.words) : -1] = (mix - self.centre) / self.scale
        matrix[:, -1] = 1
        weights = _fit(matrix, labels)
        self.of_word = np.zeros(len(self.words) + 1)
        self.of_word[:-1], self.of_mix, self.intercept = weights[: len(self.words)], weights[-1 - mix.shape[1] : -1], weights[-1]

    def log_odds(self, buckets: np.ndarray, rows: np.ndarray, mix: np.ndarray) -> np.ndarray:
        out = (mix - self.centre) / self.scale @ self.of_mix + self.intercept
        if len(self.words):
            place = np.minimum(np.searchsorted(self.words, buckets), len(self.words) - 1)
            hit = self.words[place] == buckets
            seen = np.unique(rows[hit] * len(self.words) + place[hit])
            out += np.bincount(seen // len(self.words), self.of_word[seen % len(self.words)], minlength=len(out))
        return out


def _features_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different word buckets and the mix of each text, with its labels."""
    for batch in batches:
        first = 0
        for buckets, rows, mix in text_features(batch.column("text")):
            n, pairs = len(mix), np.unique(rows * BUCKETS + buckets)
            ends = np.searchsorted(pairs, np.arange(n + 1) * BUCKETS).astype(np.int32)
            words = pa.ListArray.from_arrays(ends, (pairs % BUCKETS).astype(np.int32))
            mixes = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * mix.shape[1], mix.ravel())
            labels = [batch.column(c).slice(first, n) for c in ("low", "toxic")]
            yield pa.RecordBatch.from_arrays([words, mixes, *labels], ["words", "mix", "low", "toxic"])
            first += n


def fit_classifiers(documents: DataFrame, labels: DataFrame) -> tuple[TextClassifier, TextClassifier]:
    """Classifiers of low quality and of toxicity.

    They are fitted on at most ``LABELLED_ROWS`` labelled documents, those with the smallest
    hashes of their ids.  The texts are read where they lie; only their features are collected.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", "quality", "toxic")
    chosen = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    # At most LABELLED_ROWS narrow rows, so they can go to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select("text", (F.col("quality") == 0).alias("low"), (F.col("toxic") == 1).alias("toxic"))
    found = texts.mapInArrow(_features_by_row, "words array<int>, mix array<double>, low boolean, toxic boolean").toArrow()
    if not found.num_rows:
        raise ValueError("no document has a label")
    sizes = pa.compute.list_value_length(found["words"]).to_numpy()
    rows, buckets = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), pa.compute.list_flatten(found["words"]).to_numpy()
    mix = pa.compute.list_flatten(found["mix"]).to_numpy().reshape(len(sizes), -1)
    low, toxic = (TextClassifier(buckets, rows, mix, found[c].to_numpy()) for c in ("low", "toxic"))
    return low, toxic


def evidence(classifiers: Sequence[TextClassifier]):
    """A function of a text column: the log odds that each classifier gives, 0 for empty and null texts."""
    classifiers = list(classifiers)

    def judge(texts: pa.Array) -> pa.Array:
        blocks = [np.column_stack([c.log_odds(*found) for c in classifiers]) * (found[2][:, -1:] > 0) for found in text_features(texts)]
        odds = np.vstack([np.zeros((0, len(classifiers))), *blocks])
        return pa.ListArray.from_arrays(np.arange(len(odds) + 1, dtype=np.int32) * len(classifiers), odds.ravel())

    return F.arrow_udf(judge, ArrayType(DoubleType()))


def _chance(odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))


def _odds(chance: Column) -> Column:
    return F.log(chance / (1 - chance))


def site_rates(judged: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Per host and section, the shrunken rate of each kind as log odds above the global rate.

    Sums are combined per section first, so a host with a third of all documents costs one row
    per task.
    """
    sums = [F.sum(_chance(F.col(k))).alias(f"{k}_sum") for k in kinds]
    sections = judged.groupBy("host", "section").agg(F.count("*").alias("n"), *sums)
    again = [F.sum(f"{k}_sum").alias(f"{k}_sum") for k in kinds]
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), *again)
    world = hosts.agg(F.sum("n").alias("n"), *again)
    shrunk = lambda part, k, above: (F.col(f"{part}.{k}_sum") + SITE_STRENGTH * above) / (F.col(f"{part}.n") + SITE_STRENGTH)
    joined = sections.alias("s").join(hosts.alias("h"), F.col("s.host").eqNullSafe(F.col("h.host"))).crossJoin(F.broadcast(world).alias("w"))
    rates = []
    for k in kinds:
        everywhere = (F.col(f"w.{k}_sum") + 0.5) / (F.col("w.n") + 1)
        rates.append((_odds(shrunk("s", k, shrunk("h", k, everywhere))) - _odds(everywhere)).alias(f"{k}_site"))
    return joined.select("s.host", "s.section", *rates)


def judge_documents(documents: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """Every row with ``low_quality`` and ``toxic`` (probabilities) and ``rejected``, in place of any such columns.

    A document is rejected where either probability exceeds one half.  Null and empty texts have
    no evidence of their own and count as their site does.  Null hosts and sections form sites.
    """
    if labels.isEmpty() or documents.isEmpty():
        return documents.withColumns({"low_quality": F.lit(0.0), "toxic": F.lit(0.0), "rejected": F.lit(False)})
    kinds, odds = ["low_quality", "toxic"], evidence(fit_classifiers(documents, labels))("text")
    judged = documents.select(F.col(host).alias("host"), F.col(section).alias("section"), odds.alias("odds"))
    rates = site_rates(judged.select("host", "section", *[F.col("odds")[i].alias(k) for i, k in enumerate(kinds)]), kinds)
    rows = documents.drop(*kinds, "rejected")
    same = F.col(f"d.{host}").eqNullSafe(F.col("r.host")) & F.col(f"d.{section}").eqNullSafe(F.col("r.section"))
    both = rows.withColumn("_odds", odds).alias("d").join(rates.alias("r"), same)
    chances = [_chance(F.col("d._odds")[i] + F.col(f"r.{k}_site")).alias(k) for i, k in enumerate(kinds)]
    both = both.select(*[F.col(f"d.{c}") for c in rows.columns], *chances)
    return both.withColumn("rejected", (F.col("low_quality") > 0.5) | (F.col("toxic") > 0.5))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probabilities of low quality and toxicity of all documents, and which are rejected."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    judged = judge_documents(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return judged.select("doc_id", "low_quality", "toxic", "rejected")
