"""Remove passages that an earlier document already holds, word for word.

A passage is a window of 50 consecutive words. Shuffling every window of a corpus costs more than the corpus
itself, so anchors decide first where repeats can be: blocks of half a window, picked inside every window by
the smallest hash, so that equal windows pick equal blocks wherever they stand. Anchors held by one document
alone end the search for their windows. Around the others every rolling window is looked up, the smallest
document holding it is found, and adjoining hits join up to maximal exact repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import tokens
from riskmart.sources.tables import materialise, table_path


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    span, least = 1, values
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    n = max(len(values) - width + 1, 0)
    return np.minimum(least[:n], least[width - span : width - span + n])


@dataclass
class Windows:
    """Every window of a piece: its hash, its anchor's hash and its document; ``valid`` unless it spans two documents."""

    hashes: np.ndarray
    anchors: np.ndarray
    doc: np.ndarray
    valid: np.ndarray


Cut = Callable[[tokens.Piece, int], Windows]


def windows_of(symbols: np.ndarray, doc: np.ndarray, window: int) -> Windows:
    if len(symbols) < window:
        return Windows(*(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, bool)))
    anchors = sliding_min(tokens.window_hashes(symbols, window // 2), window - window // 2 + 1)
    starts = doc[: len(doc) - window + 1]
    return Windows(tokens.window_hashes(symbols, window), anchors, starts, starts == doc[window - 1 :])


def word_windows(piece: tokens.Piece, window: int) -> Windows:
    words = tokens.find_words(piece.data, piece.bounds, tokens.NOT_SPACE)
    return windows_of(tokens.word_hashes(piece.data, words), words.doc, window)


def covered(hashes: np.ndarray, repeats: pa.ListScalar, size: int, window: int) -> np.ndarray:
    """Which of a document's ``size`` symbols lie inside a window whose hash is among ``repeats``."""
    marks = np.zeros(size + 1, np.int64)
    if repeats.is_valid and size >= window:
        found = np.flatnonzero(np.isin(hashes, repeats.values.to_numpy().view(np.uint64)))
        marks[found] += 1
        marks[found + window] -= 1
    return np.cumsum(marks)[:-1] > 0


def distinct_pairs(values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, values))
    values, keys = values[order], keys[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (keys[1:] != keys[:-1])
    return values[new], keys[new]


def _pairs(docs: DataFrame, cut: Cut, window: int, near: bool) -> DataFrame:
    """(hash, key) of every anchor, or with ``near`` of every window at one of the row's ``live`` anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in tokens.pieces(batch.column(1)):
                found = cut(piece, window)
                if near and len(found.hashes):
                    live = batch.column(2).slice(piece.first, len(piece.bounds) - 1)
                    found.valid &= np.isin(found.anchors, live.flatten().to_numpy(zero_copy_only=False).view(np.uint64))
                chosen = np.flatnonzero(found.valid)
                values = (found.hashes if near else found.anchors)[chosen]
                values, owners = distinct_pairs(values, keys[piece.first + found.doc[chosen]])
                yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(owners)], ["hash", "key"])

    return docs.mapInArrow(run, "hash bigint, key bigint")


def _repeated(pairs: DataFrame) -> DataFrame:
    """Hashes held under several keys, with the smallest of these."""
    held = pairs.groupBy("hash").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    return held.where("first < last").select("hash", "first")


def _gathered(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("key").agg(F.collect_list("hash").alias(name))


def find_repeats(docs: DataFrame, key: str, text: str, window: int, cut: Cut) -> DataFrame:
    """``key`` and the hashes of its windows (``repeats``) that a document with a smaller key holds too."""
    texts = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    anchors = _pairs(texts, cut, window, near=False)
    live = _gathered(anchors.join(_repeated(anchors), "hash", "left_semi"), "live")
    around, _ = materialise(_pairs(texts.join(live, "key"), cut, window, near=True))
    later = around.join(_repeated(around), "hash").where("key > first")
    return _gathered(later.select("key", "hash").distinct(), "repeats")


def with_repeats(docs: DataFrame, key: str, text: str, window: int, cut: Cut) -> DataFrame:
    """``row`` (the input's columns) beside the hashes of its repeated windows, NULL without any."""
    repeats = find_repeats(docs, key, text, window, cut).withColumnRenamed("key", "repeats_key")
    rows = docs.select(F.struct("*").alias("row"))
    found = rows.join(repeats, F.col("row").getField(key).cast("bigint") == F.col("repeats_key"), "left")
    return found.select("row", "repeats")


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Cut out of each text every word inside a window that also stands in a document with a smaller key.

    Words are separated by ASCII white space. Returns ``row`` (the input's columns) and ``passages``: number of
    words, of removed words, and ``clean_text``, the kept words joined by single spaces. Windows are judged on
    the input, not on what is left. Keys are integers; a row without a key is kept whole and removes nothing, as
    are texts shorter than a window; NULL texts have no words. Rows sharing a key don't remove each other's words.
    """
    joined = with_repeats(docs, key, text, window, word_windows)
    rows = joined.select("row")
    shape = rows.schema.simpleString()[len("struct<") : -1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for piece in tokens.pieces(batch.column(0).field(text)) if batch.num_rows else ():
                words = tokens.find_words(piece.data, piece.bounds, tokens.NOT_SPACE)
                hashes = word_windows(piece, window).hashes
                first = words.per_doc(len(piece.bounds) - 1)
                for i in range(len(piece.bounds) - 1):
                    lo, hi = first[i], first[i + 1]
                    gone = covered(hashes[lo : max(lo, hi - window + 1)], batch.column(1)[piece.first + i], hi - lo, window)
                    body = piece.data[piece.bounds[i] : piece.bounds[i + 1]].tobytes().split()
                    counts.append(hi - lo)
                    removed.append(int(gone.sum()))
                    kept.append(b" ".join(np.array(body, object)[~gone]) if gone.any() else b" ".join(body))
            result = pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["n_words", "n_removed", "clean_text"],
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), result], ["row", "passages"])

    found = "passages: struct<n_words: bigint, n_removed: bigint, clean_text: string>"
    return joined.mapInArrow(run, f"{shape}, {found}")


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how many words stand in passages of earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "row.doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.clean_text", 256).alias("kept_sha256")
    )
