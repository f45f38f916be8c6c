"""What each document filter removes, alone and after others, kept up to date by a stream.

The documents arrive in micro-batches.  Four filters judge a text by itself; the fifth drops a
text that a smaller document id holds too.  State keyed by text remembers the smallest id so
far: when a smaller one arrives, the counters take back the earlier document's verdict and count
it again as a copy.  So the counters are right after every batch, in whatever order files come,
and every order of the five filters follows from them without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickwell.llm import hashing
from tickwell.session import fresh_path, scratch_root

# A: fewer than 200 words; B: under half of the words distinct; C: over 3 % capitals; D: holds
# one of these marks; E: a copy.  A document's mask has a bit for each filter that it fails.
FILTERS = "ABCDE"
LEAST_WORDS = 200
MARKS = b"#$%&*|"
COPY = 1 << FILTERS.index("E")
MICRO_BATCHES = 4
BUCKET_TEXTS = 512
LAST_ID = (1 << 63) - 1
CLASS = ["part", "mask", "good", "toxic"]
COUNTER = "part string, mask int, good boolean, toxic boolean, n long"
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces texts by the masks of the four filters that look at one text."""
    capital, mark = np.zeros(256, bool), np.zeros(256, bool)
    capital[ord("A") : ord("Z") + 1] = True
    mark[list(MARKS)] = True
    for batch in batches:
        masks = []
        for texts in hashing.text_blocks(batch.column("text")):
            rows = len(texts.offsets) - 1

            def counted(which: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(which))[texts.offsets])

            words = hashing.words(texts)
            n_words = np.bincount(words.row, minlength=rows)
            of_row = words.hash ^ hashing.mixed(words.row.astype(np.uint64))
            n_distinct = np.bincount(words.row[np.unique(of_row, return_index=True)[1]], minlength=rows)
            characters = counted(texts.data & 0xC0 != 0x80)
            fails = [n_words < LEAST_WORDS, 100 * n_distinct < 50 * n_words, 100 * counted(capital[texts.data]) > 3 * characters, counted(mark[texts.data]) > 0]
            masks.append(sum(f.astype(np.int32) << i for i, f in enumerate(fails)))
        mask = pa.array(np.concatenate(masks) if masks else np.empty(0), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "key", "part")] + [mask], ["doc_id", "key", "part", "mask"])


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Equal texts of one class as one row, so that a text with very many copies stays small."""
    for frame in frames:
        groups = frame.groupby(["key", *CLASS], sort=False)
        frame["at_least"] = frame.doc_id == groups.doc_id.transform("min")
        yield groups.agg(least=("doc_id", "min"), at_least=("at_least", "sum"), n=("doc_id", "size")).reset_index()


def _revised(bucket: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that newly arrived documents bring about.

    The state of a bucket of texts has a row for each text: its smallest id so far and the class
    of the document that has it (more rows, if documents of several classes share that id).
    """
    new = pd.concat(frames).drop(columns="bucket")
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new.iloc[:0]
    rows = pd.concat([held.assign(old=True), new.assign(old=False)], ignore_index=True)
    first = rows.least == rows.groupby("key").least.transform("min")
    # A new document counts as first or as a copy; an old one that was first may now be a copy.
    lost = rows[rows.old & ~first]
    changes = [
        rows[~rows.old & first].assign(n=lambda r: r.at_least),
        rows[~rows.old].assign(n=lambda r: r.n - r.at_least * first[r.index], mask=lambda r: r["mask"] | COPY),
        lost.assign(n=-lost.at_least), lost.assign(n=lost.at_least, mask=lost["mask"] | COPY),
    ]
    kept = rows[first].groupby(["key", *CLASS, "least"], as_index=False, sort=False).at_least.sum().assign(n=0)
    out = pa.BufferOutputStream()
    table = pa.Table.from_pandas(kept[new.columns], preserve_index=False)
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    state.update((out.getvalue().to_pybytes(),))
    yield pd.concat(changes).groupby(CLASS, as_index=False, sort=False).n.sum()


def count_verdicts(spark: SparkSession, path: str, labels: DataFrame, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """(part, mask, good, toxic, n): documents below ``path`` by language, failed filters and labels.

    Streams all files as they are now, in about ``micro_batches`` batches.  The state takes some
    80 bytes a text in the session's state store, and a copy in the shared checkpoint folder; a
    session whose executors can't hold it in memory sets the RocksDB store.
    """
    root = fresh_path(scratch_root(spark), "filter-audit")
    stored = spark.read.parquet(path)
    spark.createDataFrame([], COUNTER).write.parquet(f"{root}/changes/batch=-1")
    per_batch = max(1, -(-len(stored.inputFiles()) // micro_batches))
    # Given as a pattern, the table may be a single file as well as a folder.
    folder, name = path.rstrip("/").rsplit("/", 1)
    documents = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", per_batch).parquet(f"{folder}/{{{name}}}")

    text = F.coalesce("text", F.lit(""))
    documents = documents.select(
        F.coalesce("doc_id", F.lit(LAST_ID - 1)).alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("key"),
        F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
    )
    judged = documents.mapInArrow(_judged, "doc_id long, key binary, part string, mask int")
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # Many texts share a state row, which bounds the calls; their number keeps the rows small.
    buckets = max(1, stored.count() // BUCKET_TEXTS)
    labelled = judged.join(labels, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    combined = labelled.mapInPandas(_combined, "key binary, part string, mask int, good boolean, toxic boolean, least long, at_least long, n long")
    dealt = combined.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
    changes = dealt.groupBy("bucket").applyInPandasWithState(_revised, COUNTER, "texts binary", "update", GroupStateTimeout.NoTimeout)

    def add(batch: DataFrame, number: int) -> None:
        # A batch that is repeated after a failure replaces its own changes.
        batch.groupBy(*CLASS).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{root}/changes/batch={number}")

    query = changes.writeStream.foreachBatch(add).outputMode("update").option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    total = spark.read.schema(COUNTER).parquet(f"{root}/changes").groupBy(*CLASS).agg(F.sum("n").alias("n"))
    return total.where("n <> 0")


def _all_orders(counts: pd.DataFrame) -> pd.DataFrame:
    """The audit of one part from its counters, at most one row for each mask and pair of labels."""
    masks, n = counts["mask"].to_numpy(), counts["n"].to_numpy()
    good, toxic = n * counts["good"].to_numpy(), n * counts["toxic"].to_numpy()
    rows, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            fails, gone = masks & bit != 0, masks & earlier != 0
            here = fails & ~gone
            shapley[name] += n[here].sum()
            earlier |= bit
            rows.append((counts["part"].iloc[0], "".join(order), step, n[masks & earlier == 0].sum(), n[here].sum(), n[fails & gone].sum(), n[masks == bit].sum(), good[here].sum(), toxic[here].sum()))
    audit = pd.DataFrame(rows, columns=[c.split()[0] for c in AUDIT.split(", ")[:-1]])
    audit["shapley"] = [shapley[order[step - 1]] for order, step in zip(audit.filter_order, audit.step)]
    return audit


def audit_filters(spark: SparkSession, path: str, labels: DataFrame, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """One row per language, order of the five filters and step: what the step's filter does there.

    Counts documents kept after the step, removed by it, failing it but removed before
    (redundant), failing no other filter, and removed though labelled good or toxic; ``shapley``
    is what the filter removes summed over all orders.

    A null text is empty and a null language an empty one.  A document without id comes after all
    others; rows repeated with their id are no copies of each other.  Texts are read whole.  An
    empty table gives no rows.
    """
    return count_verdicts(spark, path, labels, micro_batches).groupBy("part").applyInPandas(_all_orders, AUDIT)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the five filters in every order over all documents."""
    return audit_filters(spark, f"{tables_dir}/documents.parquet", spark.read.parquet(f"{tables_dir}/labels.parquet"))
