"""Near duplicates by word-shingle sets, found through bottom-k sketches.

One hash function orders all shingles, and a document's sketch is the k smallest hashes of its set. Every retained
hash has an inverted list of the sets that hold it. Two sets of the wanted similarity share at least half of their
sketches (the chance of less is about one in a hundred million a pair at k = 64), so they meet in one of the lists of
their rarest retained hashes, and lists of frequent hashes are never read. The sets of a list gather around its most
central set, the hub. Within a hub's group the union sketch of two sets estimates their similarity, and the full
sets decide. Only links that join two parts of a group leave the task, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import tokens
from riskmart.llm.components import connected_components
from riskmart.sources.tables import materialise, table_path

RETAINED = 64
# A larger group is compared part by part, each pair of parts in a task of its own.
PART_SETS, PART_SHINGLES = 512, 2_000_000
MOST_BROADCAST_HUBS = 500_000


def shingle_sets(column: pa.Array | pa.ChunkedArray, shingle: int) -> Iterator[np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    for piece in tokens.pieces(column):
        data = tokens.LOWER[piece.data]
        words = tokens.find_words(data, piece.bounds, tokens.NOT_SPACE)
        hashes = tokens.word_hashes(data, words)
        first = words.per_doc(len(piece.bounds) - 1)
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(tokens.window_hashes(hashes[a:b], min(shingle, b - a))) if b > a else hashes[:0]


def sketches(docs: DataFrame, key: str, text: str, shingle: int, retained: int) -> DataFrame:
    """Per row its set's size, digest (NULL for an empty set) and retained hashes; ``mark`` tells rows of one key apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, kept = [], [], []
            for values in shingle_sets(batch.column(2), shingle):
                sizes.append(len(values))
                digests.append(xxhash.xxh3_128_digest(values) if len(values) else None)
                kept.append(values[:retained].view(np.int64))
            found = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(kept, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *found], ["key", "mark", "n_shingles", "digest", "sketch"]
            )

    kind = docs.select(key).schema[0].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("mark"), text)
    return rows.mapInArrow(run, f"key {kind}, mark bigint, n_shingles bigint, digest binary, sketch array<bigint>")


def hub_groups(sets: DataFrame) -> DataFrame:
    """Groups (hub, digest) such that any two similar sets share one, from ``digest`` and ``sketch`` of distinct sets."""
    needed = F.ceil(F.size("sketch") / 2).alias("needed")
    values = sets.select("digest", needed, F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    common = values.join(shared, "value").groupBy("digest", "needed").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "value"))).alias("shared"),
        (F.sum("frequency") / F.col("needed")).alias("centrality"),
    )
    rarest = F.slice("shared", F.lit(1), F.size("shared") - F.col("needed").cast("int") + 1)
    lists, _ = materialise(
        common.where(F.size("shared") >= F.col("needed"))
        .select("digest", "centrality", F.explode(rarest).alias("entry")).select("digest", "centrality", "entry.value")
    )
    hubs = lists.groupBy("value").agg(F.count("*").alias("sets"), F.max(F.struct("centrality", "digest")).alias("hub"))
    return lists.join(hubs.where("sets > 1"), "value").select(F.col("hub.digest").alias("hub"), "digest").distinct()


def joining_links(sets: list[np.ndarray], side: np.ndarray, retained: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links that join all similar sets of different ``side`` (or of any, if all have one side) without a cycle."""
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    # Numbers keep the order of the hashes, so a sketch is the first numbers of its set. Past its end nothing matches.
    n_values, column = len(values), np.arange(retained)
    sketch = np.where(column < size[:, None], ids[np.minimum(start[:, None] + column, len(ids) - 1)], n_values)
    reach = np.where(size > retained, sketch[:, -1], n_values - 1)
    two_sides = side.min() != side.max()
    part = np.arange(len(sets))
    for x in range(len(sets)):
        near = (part != part[x]) & (100 * np.minimum(size, size[x]) >= percent * np.maximum(size, size[x]))
        near[:x] = False
        if two_sides:
            near &= side != side[x]
        others = np.flatnonzero(near)
        if not len(others):
            continue
        held = np.zeros(n_values + 1, bool)
        held[sketch[x]] = True
        held[n_values] = False
        both = held[sketch[others]].sum(axis=1)
        known = np.minimum(reach[others], reach[x])
        either = (sketch[others] <= known[:, None]).sum(axis=1) + np.searchsorted(sketch[x], known, "right") - both
        others = others[2 * both >= either]
        if not len(others):
            continue
        held[ids[start[x] : start[x] + size[x]]] = True
        both = np.add.reduceat(held[ids], start, dtype=np.int64)[others]
        for y in others[100 * both >= percent * (size[others] + size[x] - both)].tolist():
            if part[y] != part[x]:
                part[part == part[y]] = part[x]
                yield x, y


def similar_sets(groups: DataFrame, shingle: int, retained: int, percent: int) -> DataFrame:
    """Links (a, b) between the digests of similar sets, from groups of (hub, digest, n_shingles, text)."""
    sizes = groups.groupBy("hub").agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("shingles"))
    parts = F.ceil(F.greatest(F.col("sets") / PART_SETS, F.col("shingles") / PART_SHINGLES)).cast("int")
    # Few hubs have more than one part; up to a bound they are broadcast, so the join doesn't bring a large group together.
    large, hubs = materialise(sizes.select("hub", parts.alias("parts")).where("parts > 1"))
    large = F.broadcast(large) if hubs <= MOST_BROADCAST_HUBS else large
    placed = (
        groups.join(large, "hub", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("part", F.expr("pmod(hash(digest), parts)"))
    )
    paired = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).select(
        "hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "digest", "text"
    )

    def compare(table: pa.Table) -> pa.Table:
        found = list(joining_links(
            list(shingle_sets(table["text"], shingle)), table["part"].to_numpy(), retained, percent
        )) if len(table) > 1 else []
        digests = table["digest"]
        ends = [digests.take(pa.array([link[i] for link in found], pa.int64())) for i in (0, 1)]
        return pa.table(ends, ["a", "b"])

    # Left to itself, Spark may deal the rows out by hub alone, all parts of a group to one task.
    spread = paired.repartition("hub", "low", "high")
    return spread.groupBy("hub", "low", "high").applyInArrow(compare, "a binary, b binary")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, similarity: float = 0.8,
    retained: int = RETAINED,
) -> DataFrame:
    """Group documents linked by chains of texts whose shingle sets have at least ``similarity`` in common.

    Words are split at white space and A-Z is lower-cased; similarity is intersection over union, in whole percent.
    Returns ``key``, ``n_shingles`` (size of the set) and ``component_id``, the smallest key of the document's group.
    NULL, empty and blank texts have no shingles and stay alone; repeated rows keep one result row each; a NULL key
    never becomes a group's id unless all its keys are NULL.
    """
    codes, _ = materialise(sketches(docs, key, text, shingle, retained))
    sets, _ = materialise(
        codes.where("n_shingles > 0").groupBy("digest", "n_shingles")
        .agg(F.min("key").alias("first"), F.min(F.struct("key", "mark")).alias("row"), F.first("sketch").alias("sketch"))
    )
    texts = docs.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("mark")).alias("row"), F.col(text).alias("text"))
    members = hub_groups(sets.select("digest", "sketch")).join(sets.select("digest", "n_shingles", "row"), "digest")
    # Struct equality treats a NULL key as equal to itself, as this look-up needs.
    groups, _ = materialise(members.join(texts, "row").select("hub", "digest", "n_shingles", "text"))
    components = connected_components(similar_sets(groups, shingle, retained, round(100 * similarity)))
    placed = sets.select("digest", "first").join(components.withColumnRenamed("node", "digest"), "digest", "left")
    placed = placed.withColumn("root", F.coalesce("root", "digest"))
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(names, "root").select("digest", "component_id")
    grouped = codes.where("n_shingles > 0").join(named, "digest").select("key", "n_shingles", "component_id")
    alone = codes.where("n_shingles = 0").select("key", "n_shingles", F.col("key").alias("component_id"))
    return grouped.union(alone).withColumnRenamed("key", key)


def shingle_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of near copies by four-word shingles, and whether it is the one to keep."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return near_duplicates(docs, shingle=4).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
