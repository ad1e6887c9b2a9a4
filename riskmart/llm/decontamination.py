"""Find and remove benchmark passages in training documents.

The benchmark's word n-grams are broadcast as a hash set and every document's word windows
are looked up in it; each hit is verified against the n-gram's words. The benchmark is taken
in blocks of a bounded number of words, so a broadcast never exceeds a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import tokens
from riskmart.sources.tables import table_path

BLOCK_WORDS = 500_000
OVERLAP = "struct<n_words: bigint, n_hit: bigint, n_items: bigint, items: array<string>, clean_text: string>"


# One benchmark block: by window length, the windows' sorted hashes and, by hash, their words and items.
NgramSet = dict[int, tuple[np.ndarray, dict[int, list[tuple[bytes, str]]]]]


def ngram_set(items: list[tuple[str, str]], ngram: int) -> NgramSet:
    found: dict[int, dict[int, list[tuple[bytes, str]]]] = {}
    for item, text in items:
        for piece in tokens.pieces(pa.array([text])):
            data = tokens.LOWER[piece.data]
            words = tokens.find_words(data, piece.bounds, tokens.ALPHANUMERIC)
            size = min(ngram, len(words.start))
            for i, key in enumerate(tokens.window_hashes(tokens.word_hashes(data, words), size).tolist() if size else []):
                entries = found.setdefault(size, {}).setdefault(key, [])
                if (entry := (spell(data, words, i, size), item)) not in entries:
                    entries.append(entry)
    return {size: (np.array(sorted(table), np.uint64), table) for size, table in found.items()}


def spell(data: np.ndarray, words: tokens.Words, first: int, size: int) -> bytes:
    return b" ".join(data[words.start[i] : words.end[i]].tobytes() for i in range(first, first + size))


def benchmark_blocks(benchmark: DataFrame, ngram: int, block_words: int) -> Iterator[NgramSet]:
    """Read the benchmark item by item and hand it out in blocks of about ``block_words`` words."""
    block, size = [], 0
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    for item, text in items.toLocalIterator():
        block.append((item, text))
        size += text.count(" ") + 1
        if size >= block_words:
            yield ngram_set(block, ngram)
            block, size = [], 0
    yield ngram_set(block, ngram)


def scan(data: np.ndarray, words: tokens.Words, hashes: np.ndarray, ngrams: NgramSet) -> Iterator[tuple[int, int, str]]:
    """Verified hits as (first word, number of words, item)."""
    for size, (keys, spelled_by_hash) in ngrams.items():
        windows = tokens.window_hashes(hashes, size)
        near = np.searchsorted(keys, windows)
        near[near == len(keys)] = 0
        hits = np.flatnonzero((keys[near] == windows) & (words.doc[: len(windows)] == words.doc[size - 1 :]))
        for i in hits.tolist():
            spelled = spell(data, words, i, size)
            for text, item in spelled_by_hash[int(windows[i])]:
                if text == spelled:
                    yield i, size, item


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, ngram: int = 13, text: str = "text", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Measure how much of each document stands in the benchmark.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and of non-ASCII characters. An item's
    windows are its runs of ``ngram`` words, or its whole text where it is shorter. Returns ``row`` (the
    input's columns) and ``overlap``: number of words, of words inside a window's occurrence, and of items
    found, the sorted items, and the text without the hit words. A NULL or empty text has no words and no
    hits; NULL items and items without words match nothing; repeated rows each get their own result.
    """
    sc = docs.sparkSession.sparkContext
    blocks = [sc.broadcast(block) for block in benchmark_blocks(benchmark, ngram, block_words)]
    shape = docs.select(F.struct("*").alias("row")).schema.simpleString()[len("struct<") : -1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0).field(text) if batch.num_rows else pa.array([], pa.string())
            found = []
            for piece in tokens.pieces(column):
                data = tokens.LOWER[piece.data]
                words = tokens.find_words(data, piece.bounds, tokens.ALPHANUMERIC)
                hashes = tokens.word_hashes(data, words)
                hit, items = np.zeros(len(hashes), bool), {}
                for block in blocks:
                    for first, size, item in scan(data, words, hashes, block.value):
                        hit[first : first + size] = True
                        items.setdefault(int(words.doc[first]), set()).add(item)
                first_word = words.per_doc(len(piece.bounds) - 1)
                for i in range(len(piece.bounds) - 1):
                    own = slice(first_word[i], first_word[i + 1])
                    names = sorted(items.get(i, ()))
                    found.append({
                        "n_words": own.stop - own.start, "n_hit": int(hit[own].sum()), "n_items": len(names), "items": names,
                        "clean_text": without(piece, i, words, own, hit) if names else None,
                    })
            rows = batch.column(0)
            result = pa.array(found, pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()), ("n_items", pa.int64()),
                ("items", pa.list_(pa.string())), ("clean_text", pa.string()),
            ]))
            yield pa.RecordBatch.from_arrays([rows, result], ["row", "overlap"])

    found = docs.select(F.struct("*").alias("row")).mapInArrow(measure, f"{shape}, overlap: {OVERLAP}")
    cleaned = F.coalesce("overlap.clean_text", F.col("row").getField(text))
    return found.withColumn("overlap", F.col("overlap").withField("clean_text", cleaned))


def without(piece: tokens.Piece, doc: int, words: tokens.Words, own: slice, hit: np.ndarray) -> str:
    """The document's text with every run of hit words, and what stands between them, cut out."""
    lo, hi = piece.bounds[doc], piece.bounds[doc + 1]
    keep = np.ones(hi - lo, bool)
    flags = np.concatenate(([0], hit[own].view(np.int8), [0]))
    for a, b in zip(np.flatnonzero(np.diff(flags) == 1), np.flatnonzero(np.diff(flags) == -1), strict=True):
        keep[words.start[own.start + a] - lo : words.end[own.start + b - 1] - lo] = False
    return piece.data[lo:hi][keep].tobytes().decode()


def is_contaminated(share: float = 0.05) -> Column:
    """A document is contaminated when hit words make up at least ``share`` of its words."""
    hit, words = F.col("overlap.n_hit"), F.col("overlap.n_words")
    return (hit > 0) & (hit * round(1 / share) >= words)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it stands in the benchmark and whether it should be left out of training."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    found = find_overlaps(docs, spark.read.parquet(table_path(source_dir, "benchmark")))
    return found.select(
        "row.doc_id", "overlap.n_words", "overlap.n_hit", "overlap.n_items",
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
