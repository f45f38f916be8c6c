"""Connect similar texts without comparing all pairs of a group.

Texts that may be alike share a key.  First every text is compared with one text of its key,
which joins most of what belongs together.  Where a key still brings several connected groups
together, its texts are partitioned into small groups of similar ones.  A text of a minor group
asks those, one at a time; a common summary of the members answers for all of them at once.
Where a stricter condition than the key is known for a match, only groups that meet it are asked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwell.llm.common import Staging, connected_groups

GROUP_MEMBERS = 64
LANE_QUERIES = 64
FIRST_KEYS = 8
MOST_PARTS = 64


class Matcher(Protocol):
    def prepare(self, texts: pa.Array) -> list[Any]: ...

    def summary(self, members: list[Any]) -> Any: ...

    def matches(self, query: Any, summary: Any, wanted: Callable[[int], bool]) -> Iterable[int]:
        """Positions of the members that match the query; those not ``wanted`` by then may be left out."""


def _compare(texts: DataFrame, members: DataFrame, queries: DataFrame, matcher: Matcher) -> DataFrame:
    """Links (a, b) from each query to matching members of its group, one for each component.

    ``members`` and ``queries`` are (group, id, component).  A group asked by many is answered
    in several lanes, each with all members and a bounded number of queries.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, summary = None, [], None
        names = ("group", "lane", "asks", "id", "component")
        for batch in batches:
            links = []
            prepared = matcher.prepare(batch.column("text"))
            for group, lane, asks, node, component, item in zip(*(batch.column(c).to_pylist() for c in names), prepared):
                if (group, lane) != current:
                    current, held, summary = (group, lane), [], None
                if not asks:
                    held.append((node, component, item))
                    continue
                summary = matcher.summary([x for *_, x in held]) if summary is None else summary
                linked = {component}
                for i in matcher.matches(item, summary, lambda i: held[i][1] not in linked):
                    other, of, _ = held[i]
                    if of not in linked:
                        linked.add(of)
                        links.append((node, other))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    lanes = queries.groupBy("group").agg(F.ceil(F.count("*") / LANE_QUERIES).cast("int").alias("lanes"))
    lane = F.pmod(F.xxhash64("id"), "lanes").cast("int").alias("lane")
    asked = queries.join(lanes, "group").select("group", lane, F.lit(True).alias("asks"), "id", "component")
    every = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    answering = members.join(lanes, "group").select("group", every, F.lit(False).alias("asks"), "id", "component")
    rows = asked.union(answering).join(texts, "id")
    return rows.repartition("group", "lane").sortWithinPartitions("group", "lane", "asks").mapInArrow(scan, "a long, b long")


def _similar_groups(keys: DataFrame) -> DataFrame:
    """(id, component, group): texts with the same most frequent key, a few to a group, connected ones together."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, group, held = None, 0, 0
        for batch in batches:
            groups = []
            for key, node in zip(batch.column("common").to_pylist(), batch.column("id").to_pylist()):
                if key != last or held == GROUP_MEMBERS:
                    last, group, held = key, node, 0
                held += 1
                groups.append(group)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"), pa.array(groups, pa.int64())], ["id", "component", "group"])

    common = keys.groupBy("id", "component").agg(F.max(F.struct("n", "part", "key")).alias("common"))
    order = ["common", "component", "id"]
    ordered = common.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("common", F.xxhash64("common")).mapInArrow(number, "id long, component long, group long")


def _shared_keys(keys: DataFrame) -> DataFrame:
    """(part, key, id) of the keys that several texts have.

    Most keys belong to one text.  Each row is shuffled once, as two numbers (the part takes the
    place of the key's lowest bits), and leaves unless a neighbour in the order of keys has the same.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared = (np.empty(0, np.int64), np.empty(0, np.int64)), False  # the last row, and whether one before had its key
        for batch in batches:
            key, node = (np.r_[last, batch.column(c).to_numpy()] for last, c in zip(held, ("key", "id")))
            if not len(key):
                continue
            new = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
            key, node = key[new], node[new]
            same = key[1:] == key[:-1]
            before = np.r_[shared, same]
            out = (before | np.r_[same, False])[:-1]
            held, shared = (key[-1:], node[-1:]), bool(before[-1])
            yield pa.RecordBatch.from_arrays([pa.array(key[:-1][out]), pa.array(node[:-1][out])], ["key", "id"])
        if shared:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["key", "id"])

    low = F.lit(MOST_PARTS - 1).cast("long")
    narrow = keys.select(F.col("key").bitwiseAND(F.bitwise_not(low)).bitwiseOR(F.col("part").cast("long")).alias("key"), "id")
    found = narrow.repartition("key").sortWithinPartitions("key", "id").mapInArrow(repeated, "key long, id long")
    return found.select(F.col("key").bitwiseAND(low).cast("int").alias("part"), "key", "id")


def _between_components(placed: DataFrame) -> DataFrame:
    """The rows under keys that bring several components together, with the ``largest`` of these."""
    counts = placed.groupBy("part", "key", "component").agg(F.count("*").alias("members"))
    largest = F.max(F.struct("members", "component"))["component"].alias("largest")
    met = counts.groupBy("part", "key").agg(largest, F.count("*").alias("met")).where("met > 1").drop("met")
    return placed.join(met, ["part", "key"])


def connect_similar(
    staging: Staging,
    keys: Sequence[DataFrame],
    texts: Callable[[DataFrame], DataFrame],
    matcher: Matcher,
    strict_keys: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """(node, component) of all texts that match another one.

    ``keys`` are tables (id, part, key), each part in one of them: two texts are compared if they
    have a key of the same part (of ``MOST_PARTS`` at most) in common.  The tables are shuffled one
    after the other, so only one of them is on disk at a time.  ``texts`` gives the (id, text) rows of a table of ids.

    Many texts may share a key and still match nothing.  ``strict_keys`` gives (id, part, key, leads)
    of such (id, text) rows: any two that match have one of these keys in common, and it leads in one
    of them at least.  They then take the place of ``keys``.
    """
    shared = [staging.save(_shared_keys(table)) for table in keys]
    found = reduce(DataFrame.union, shared)
    keys = staging.save(found.join(found.groupBy("part", "key").agg(F.min("id").alias("hub"), F.count("*").alias("n")), ["part", "key"]))
    for table in shared:
        staging.drop(table)
    texts = staging.save(texts(keys.select("id").distinct()).select("id", "text"))
    near_hub = keys.where((F.col("part") < FIRST_KEYS) & (F.col("id") != F.col("hub")))
    near_hub = near_hub.select(F.col("hub").alias("group"), "id", F.col("id").alias("component")).distinct()
    hubs = near_hub.select("group", F.col("group").alias("id"), F.col("group").alias("component")).distinct()
    links = staging.save(_compare(texts, hubs, near_hub, matcher))
    groups = connected_groups(staging, links)

    placed = keys.join(groups, keys.id == groups.node, "left").select("part", "key", "n", "id", F.coalesce("component", "id").alias("component"))
    placed = staging.save(placed)
    staging.drop(keys)
    every, placed = placed, staging.save(_between_components(placed))
    staging.drop(every)
    members = staging.save(_similar_groups(placed))
    if strict_keys:
        strict = strict_keys(texts.join(members.select("id"), "id")).join(members.select("id", "component"), "id")
        every, placed = placed, staging.save(_between_components(strict))
        staging.drop(every)
    grouped = placed.join(members.select("id", "group"), "id")
    if not strict_keys:
        grouped = grouped.withColumn("leads", F.lit(True))
    # The largest connected group under a key only answers; members of the others ask.  Of two
    # small groups without it, one asks the other.
    of_largest = F.max(F.col("component") == F.col("largest")).alias("of_largest")
    answering = grouped.groupBy("part", "key", "group").agg(of_largest, F.max("leads").alias("led"))
    asking = grouped.where("component <> largest").select("part", "key", "id", "component", "leads", F.col("group").alias("own"))
    queries = asking.where("leads").join(answering, ["part", "key"])
    if strict_keys:
        queries = queries.union(asking.where("not leads").join(answering.where("led"), ["part", "key"]))
    queries = staging.save(queries.where("of_largest or own <= group").select("group", "id", "component").distinct())
    staging.drop(placed)
    more = staging.save(_compare(texts, members, queries, matcher))
    for used in (texts, members, queries):
        staging.drop(used)
    return connected_groups(staging, links.union(more))
