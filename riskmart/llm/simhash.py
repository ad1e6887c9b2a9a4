"""SimHash fingerprints and groups of near duplicates.

Fingerprints are compared by the pigeonring principle. Split 64 bits into a ring of segments: if two
fingerprints differ in few bits, some chain of consecutive segments keeps its cumulative differences
within a proportional budget at every step. With budgets below one bit a chain must match exactly, so
it serves as a join key; fingerprints without a partner on any chain are pruned. The full Hamming
check of the rest compares half-way codes: two fingerprints lie within two bits of each other exactly
when some code lies within one bit of both. A code has at most 65 such fingerprints, so neither hot
chains nor large groups of copies ever produce all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskmart.llm import tokens
from riskmart.llm.components import connected_components
from riskmart.sources.tables import materialise, table_path

BITS = 64
SEGMENTS = 5
LOWER = bytes(tokens.LOWER)


def fingerprint(text: str | None, shingle: int, seed: int) -> int:
    """SimHash over XXH64 hashes of word shingles; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        rows = hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int, seed: int = 42) -> DataFrame:
    """``key`` and the 64-bit ``fingerprint`` (as a signed long) of every row's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), shingle, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], ["key", "fingerprint"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, fingerprint bigint")


def _chain(start: int, length: int) -> Column:
    """The bits of ``length`` consecutive ring segments from ``start``."""
    edges = [round(i * BITS / SEGMENTS) for i in range(SEGMENTS + 1)]
    mask = 0
    for step in range(length):
        segment = (start + step) % SEGMENTS
        mask |= (1 << edges[segment + 1]) - (1 << edges[segment])
    return F.struct(F.lit(start).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("bits"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked_fingerprints(codes: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fingerprint`` values within ``max_distance`` bits, 2 at most."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    # Steps of the ring whose proportional budget, step * max_distance / SEGMENTS, is below one bit.
    exact = -(-SEGMENTS // max_distance) - 1
    chains = codes.select("fingerprint", F.explode(F.array(*[_chain(i, exact) for i in range(SEGMENTS)])).alias("chain"))
    shared = (
        chains.groupBy("chain").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
        .where("lo != hi").select("chain")
    )
    candidates = chains.join(shared, "chain", "left_semi").select("fingerprint").distinct()
    flips = [F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(BITS)]
    halfway = candidates.select("fingerprint", F.explode(F.array("fingerprint", *flips)).alias("code"))
    # Within two bits any two codes around a half-way code qualify; within one bit it must itself occur.
    member = F.col("fingerprint") if max_distance == 2 else F.when(F.col("fingerprint") == F.col("code"), F.col("code"))
    hub = F.min(member).over(Window.partitionBy("code"))
    return halfway.select(F.col("fingerprint").alias("a"), hub.alias("b")).where("a != b").distinct()


def _grouped(docs: DataFrame, key: str, text: str, shingle: int, max_distance: int) -> DataFrame:
    """Per row its ``key``, ``fingerprint``, the ``root`` fingerprint of its group and the group's smallest key."""
    codes, _ = materialise(fingerprints(docs, key, text, shingle))
    distinct = codes.groupBy("fingerprint").agg(F.min("key").alias("first"))
    groups = connected_components(linked_fingerprints(distinct.select("fingerprint"), max_distance))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    members = members.withColumn("root", F.coalesce("root", "fingerprint"))
    names = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return codes.join(members.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by chains of near neighbours.

    Returns ``key``, ``fingerprint`` and ``component_id``, the smallest key of the document's group. NULL,
    empty and blank texts share fingerprint 0 and are linked like any other; repeated rows keep one result
    row each; a NULL key never becomes a group's id unless all its keys are NULL.
    """
    found = _grouped(docs, key, text, shingle, max_distance)
    return found.select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one document of each group, the one with the smallest key; the columns stay as they are.

    Of rows that share that key, the one with the smallest text stays; a NULL key comes after all others. Keys
    need not be unique: a row is known by its key and a digest of its text, so groups never compete for a key.
    """
    digest = F.unhex(F.md5(F.coalesce(text, F.lit(""))))
    name = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), digest.alias("digest"))
    groups = _grouped(docs.select(name.alias("name"), F.col(text).alias("text")), "name", "text", shingle, max_distance)
    first = groups.where(F.col("key.key").eqNullSafe(F.col("component_id.key"))).select("key.key", "key.digest", "root").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("row_key"), digest.alias("row_digest"))
    same = F.col("row_key").eqNullSafe(F.col("key")) & (F.col("row_digest") == F.col("digest"))
    # An aggregate, since it shrinks a large group of copies before the rows are moved.
    return (
        rows.join(first, same).groupBy("root")
        .agg(F.min_by("row", F.struct(F.col("row").getField(text))).alias("row")).select("row.*")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies it belongs to."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return near_duplicates(docs).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
