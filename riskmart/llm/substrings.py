"""Remove byte strings that an earlier document already holds.

Shuffling every string of 50 bytes costs many times the corpus, so strings travel in stretches: neighbouring
strings that share an anchor, the 16 bytes of smallest hash within each. Equal strings have equal anchors, wherever
they stand, so they meet when stretches are dealt out by anchor. At first only hashes of whole stretches are
compared, which settles copies. Where one anchor has different stretches in several documents, the bytes of each
different stretch are sent once and compared string by string. Strings may begin and end inside a character, so what
remains of a text is bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmart.llm import tokens
from riskmart.llm.passages import sliding_min
from riskmart.sources.tables import table_path

ANCHOR = 16
LONGEST = 128  # strings in a stretch; repetitive text has longer ones, which are cut
BUCKETS = 1 << 12  # a task holds one bucket of anchors at a time
PIECE_BYTES = 1 << 17
HELD = 1 << 20  # stretches gathered before they are dealt out

# ``start`` counts bytes over all texts of a key, one after another.
STRETCH = np.dtype([("anchor", "<u4"), ("content", "<u4"), ("key", "<i8"), ("start", "<i8"), ("more", "u1")])


@dataclass
class Stretches:
    """Stretches of a piece: anchor and content as hashes, document, first byte and number of strings."""

    anchor: np.ndarray
    content: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``size[0]`` numbers, then those from start[1], and so on."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def stretches_of(data: np.ndarray, bounds: np.ndarray, window: int) -> Stretches:
    """Cut all strings of ``window`` bytes that lie within one document into stretches."""
    sums = tokens.prefix_sums(tokens.byte_symbols(data))
    inverse = tokens.inverse_powers(sums)
    size = min(ANCHOR, window)
    grams = tokens.mix((sums[size:] - sums[:-size]) * inverse[:-size]) if len(data) >= window else np.zeros(0, np.uint64)
    anchors = sliding_min(grams, window - size + 1)
    last = np.maximum(bounds[1:] - window + 1, bounds[:-1])  # behind the last string of each document
    opens = np.ones(len(anchors) + 1, bool)
    opens[1:-1] = anchors[1:] != anchors[:-1]
    opens[bounds[:-1][last > bounds[:-1]]] = True
    start = np.flatnonzero(opens[:-1])
    doc = np.searchsorted(bounds, start, "right") - 1
    count = np.minimum(np.append(start[1:], len(anchors)), last[doc]) - start
    start, doc, count = (x[count > 0] for x in (start, doc, count))
    parts = -(-count // LONGEST)
    if len(parts) and parts.max() > 1:
        nth = ranges(np.zeros_like(parts), parts) * LONGEST
        start, doc, count = np.repeat(start, parts) + nth, np.repeat(doc, parts), np.minimum(np.repeat(count, parts) - nth, LONGEST)
    content = tokens.range_hashes(sums, start, start + count + window - 1, inverse)
    return Stretches(tokens.mix(anchors[start]), content, doc, start, count)


def pack(records: np.ndarray, edges: np.ndarray) -> list[bytes]:
    """Records between two edges: first bytes of all, then second bytes, and so on. Bytes that hardly vary compress well."""
    planes = np.ascontiguousarray(records.view(np.uint8).reshape(len(records), -1).T)
    return [planes[:, a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]


def unpack(parts: list[bytes]) -> np.ndarray:
    """All records of some packed parts."""
    width = STRETCH.itemsize
    rows = [np.frombuffer(part, np.uint8).reshape(width, -1).T for part in parts]
    return np.ascontiguousarray(np.concatenate(rows)).view(STRETCH).ravel()


def dealt(found: Stretches, key: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and record of each stretch."""
    records = np.empty(len(key), STRETCH)
    records["anchor"], records["content"] = found.anchor >> np.uint64(12), found.content >> np.uint64(20)
    records["key"], records["start"], records["more"] = key, start, found.count - 1
    return (found.anchor % np.uint64(BUCKETS)).astype(np.uint16), records


def by_bucket(held: list[tuple[np.ndarray, ...]], window: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket: its packed records and, where ``held`` has them, the bytes of their stretches."""
    if not held:
        return
    buckets, records, *bodies = (np.concatenate(parts) for parts in zip(*held, strict=True))
    order = np.argsort(buckets, kind="stable")
    edges = np.flatnonzero(np.diff(buckets[order], prepend=-1, append=BUCKETS))
    columns = [pa.array(buckets[order][edges[:-1]], pa.int32())]
    if bodies:
        size = records["more"].astype(np.int64) + window
        body = bodies[0][ranges((np.cumsum(size) - size)[order], size[order])]
        ends = np.append(0, np.cumsum(size[order]))[edges]
        bodies = [pa.array([body[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]
    columns.append(pa.array(pack(np.take(records, order), edges), pa.binary()))
    yield pa.RecordBatch.from_arrays(columns + bodies, ["bucket", "records", "bodies"][: 2 + len(bodies)])


def buckets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The columns of each bucket's rows, which arrive sorted by bucket."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, group in groupby(rows, itemgetter(0)):
        yield list(zip(*group, strict=True))


def heads(*sorted_columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in sorted_columns])
    return new


def marks(key: np.ndarray, start: np.ndarray, count: np.ndarray, open_: np.ndarray | int) -> pa.RecordBatch:
    """(key, mark): ``count`` strings from ``start`` on that are repeats or, if ``open_``, still to be compared."""
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(start << 8 | open_ << 7 | count - 1)], ["key", "mark"])


def compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark stretches that a smaller key holds too, and those that share no more than their anchor with others."""
    for _, packed in buckets_of(batches):
        found = unpack(packed)
        found = found[np.lexsort((found["key"], found["content"], found["anchor"]))]
        new = heads(found["anchor"], found["content"])
        first = found["key"][new]  # smallest key of each different stretch
        group = np.flatnonzero(heads(found["anchor"][new]))
        several = np.minimum.reduceat(first, group) < np.maximum.reduceat(first, group)
        several = np.repeat(several, np.diff(np.append(group, len(first))))
        kind = np.cumsum(new) - 1
        copy = found["key"] > first[kind]
        chosen = copy | several[kind]
        found, copy = found[chosen], copy[chosen]
        yield marks(found["key"], found["start"], found["more"].astype(np.int64) + 1, (~copy).astype(np.int64))


def compare_strings(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the strings within stretches that a smaller key holds too."""
    for _, packed, bodies in buckets_of(batches):
        found, data = unpack(packed), np.frombuffer(b"".join(bodies), np.uint8)
        count = found["more"].astype(np.int64) + 1
        ends = np.append(0, np.cumsum(count + window - 1))
        hashes, at = [], 0
        while at < len(found):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE_BYTES, "right")) - 1)
            strings = tokens.window_hashes(tokens.byte_symbols(data[ends[at] : ends[to]]), window)
            hashes.append(strings[ranges(ends[at:to] - ends[at], count[at:to])])
            at = to
        hashes, owner = np.concatenate(hashes), np.repeat(np.arange(len(found)), count)
        start, key = ranges(found["start"], count), found["key"][owner]
        order = np.argsort(hashes)
        new = heads(hashes[order])
        first = np.minimum.reduceat(key[order], np.flatnonzero(new))
        repeat = np.empty(len(key), bool)
        repeat[order] = key[order] > first[np.cumsum(new) - 1]
        opens = np.flatnonzero(repeat & (heads(owner) | ~np.append(False, repeat[:-1])))
        closes = np.flatnonzero(repeat & np.append(heads(owner)[1:] | ~repeat[1:], True))
        yield marks(key[opens], start[opens], closes - opens + 1, 0)


@dataclass
class Marked:
    """Marks of a batch, by row: first byte within the row's text, number of strings, and whether still open."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    open: np.ndarray

    def where(self, chosen: np.ndarray) -> Marked:
        return Marked(self.row[chosen], self.start[chosen], self.count[chosen], self.open[chosen])


def marked(batch: pa.RecordBatch, column: int, text: str) -> Marked:
    """Rows sharing a key get the marks of all of them; each keeps those that lie in its own text."""
    rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    mark = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    sizes = pc.binary_length(batch.column(0).field(text)).fill_null(0).to_numpy(zero_copy_only=False)
    start = (mark >> 8) - batch.column(2).to_numpy(zero_copy_only=False)[rows]
    own = (start >= 0) & (start < sizes[rows]) & batch.column(1).is_valid().to_numpy(zero_copy_only=False)[rows]
    return Marked(rows, start, (mark & 127) + 1, (mark >> 7 & 1).astype(bool)).where(own)


def repeated_marks(placed: DataFrame, text: str, window: int) -> tuple[DataFrame, DataFrame]:
    """Per key, marks of whole stretches (some of them open), and of the repeats found in open ones."""

    def all_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            known = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            keys, before = batch.column(1).fill_null(0).to_numpy(), batch.column(2).to_numpy()
            for piece in tokens.pieces(batch.column(0).field(text), PIECE_BYTES):
                found = stretches_of(piece.data, piece.bounds, window)
                row = piece.first + found.doc
                buckets, records = dealt(found, keys[row], before[row] + found.start - piece.bounds[found.doc])
                held.append((buckets[known[row]], records[known[row]]))
                size += len(row)
                if size >= HELD:
                    yield from by_bucket(held, window)
                    held, size = [], 0
        yield from by_bucket(held, window)

    def open_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, before = batch.column(1).fill_null(0).to_numpy(), batch.column(2).to_numpy()
            asked = marked(batch, 3, text)
            asked = asked.where(asked.open)
            for piece in tokens.pieces(batch.column(0).field(text), PIECE_BYTES):
                here = slice(*np.searchsorted(asked.row, [piece.first, piece.first + len(piece.bounds) - 1]))
                row, start, length = asked.row[here], asked.start[here], asked.count[here] + window - 1
                if len(row):
                    body = piece.data[ranges(piece.bounds[row - piece.first] + start, length)]
                    found = stretches_of(body, np.append(0, np.cumsum(length)), window)
                    held.append((*dealt(found, keys[row], before[row] + start), body))
                    size += len(row)
                if size >= HELD // 4:
                    yield from by_bucket(held, window)
                    held, size = [], 0
        yield from by_bucket(held, window)

    def gathered(dealt_out: DataFrame, compare) -> DataFrame:
        found = dealt_out.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "key bigint, mark bigint")
        return found.groupBy("key").agg(F.collect_list("mark").alias("marks"))

    rows = placed.select("row", "key", "before")
    whole = gathered(rows.mapInArrow(all_stretches, "bucket int, records binary"), compare_stretches)
    asked = placed.join(whole.withColumnRenamed("key", "place"), "place").select("row", "key", "before", "marks")
    strings = asked.mapInArrow(open_stretches, "bucket int, records binary, bodies binary")
    return whole, gathered(strings, lambda batches: compare_strings(window, batches))


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Cut every byte out of each text that a ``window``-byte string also found under a smaller key covers.

    Returns ``row`` (the input's columns) and ``strings``: number of bytes, of removed bytes and of maximal removed
    runs, and the ``kept`` bytes. Strings are judged on the input, not on what is left. Keys are integers; a row
    without a key is kept whole and removes nothing, as are texts shorter than a string; a NULL text is empty. Rows
    sharing a key don't remove each other's bytes.
    """
    # Every step reads the same columns of the texts dealt out by key, so that Spark shuffles them only once.
    number, body = F.col("row").getField(key).cast("bigint"), F.col("row").getField(text)
    size = F.octet_length(body).cast("bigint")
    earlier = Window.partitionBy("place").orderBy(size, F.xxhash64(body)).rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        docs.select(F.struct("*").alias("row"))
        .withColumn("place", F.coalesce(number, F.xxhash64(body)))
        .withColumn("before", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
        .withColumn("key", number)
    )
    whole, parts = repeated_marks(placed, text, window)
    joined = (
        placed.join(whole.withColumnRenamed("key", "place"), "place", "left")
        .join(parts.select(F.col("key").alias("place"), F.col("marks").alias("parts")), "place", "left")
        .select("row", "key", "before", "marks", "parts")
    )
    shape = joined.select("row").schema.simpleString()[len("struct<") : -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            found = [marked(batch, column, text) for column in (3, 4)]
            row, start, count, still_open = (np.concatenate([getattr(m, n) for m in found]) for n in ("row", "start", "count", "open"))
            order = np.flatnonzero(~still_open)
            order = order[np.argsort(row[order], kind="stable")]
            start, end = start[order], (start + count)[order] + window - 1
            edges = np.searchsorted(row[order], np.arange(len(batch) + 1))
            for piece in tokens.pieces(batch.column(0).field(text)) if batch.num_rows else ():
                for i in range(len(piece.bounds) - 1):
                    body = piece.data[piece.bounds[i] : piece.bounds[i + 1]]
                    here = slice(edges[piece.first + i], edges[piece.first + i + 1])
                    sizes.append(len(body))
                    if here.start == here.stop:
                        removed.append(0)
                        runs.append(0)
                        kept.append(body.tobytes())
                        continue
                    depth = np.bincount(start[here], minlength=len(body) + 1) - np.bincount(end[here], minlength=len(body) + 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    removed.append(int(gone.sum()))
                    runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
                    kept.append(body[~gone].tobytes())
            result = pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                ["n_bytes", "n_removed", "n_spans", "kept"],
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), result], ["row", "strings"])

    return joined.mapInArrow(run, f"{shape}, strings: struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")


def repeated_string_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many bytes earlier documents hold in strings of 50 bytes, and a digest of the rest."""
    found = remove_repeated_strings(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
    return found.select(
        "row.doc_id", "strings.n_bytes", "strings.n_removed", "strings.n_spans", F.sha2("strings.kept", 256).alias("kept_sha256")
    )
