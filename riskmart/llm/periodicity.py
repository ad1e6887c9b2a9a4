"""Find periodic runs of words, such as looping output, and cut them down to one period.

Words are taken one after another, as if appended. Whenever a block of a power-of-two number of words is complete, a
catcher starts to watch it: for the next words it compares the suffix of the text, as long as its block, with the
block. The catchers of block length B cover distances from 2B - 1 to 4B - 2, so each possible period belongs to one
length, and a square (a stretch said twice in a row) always repeats a whole block of its first half. A caught distance
is followed to both sides as far as words that far apart agree; overlapping squares of one period are thus one run.

All catchers of one block length advance together in numpy. Words are numbered exactly within a batch; stretches are
compared by hashes of these numbers, where two different ones agree once in 2**64 comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import tokens

# From starts and ends of stretches of words to their hashes.
Hashes = Callable[[np.ndarray, np.ndarray], np.ndarray]

PIECE_WORDS = 1 << 17
RUN = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, clean_text: string>"


def caught(hashes: Hashes, n_words: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances at which catchers of one block length see their block again."""
    suffixes = hashes(np.arange(n_words - block + 1), np.arange(block, n_words + 1))
    watched = suffixes[::block]
    # Row i holds the suffixes that catcher i sees while it is active; the text ends in suffixes that match nothing.
    steps = np.arange(2 * block)
    ahead = np.concatenate((suffixes, np.zeros(5 * block, np.uint64)))[2 * block - 1 :]
    seen = np.lib.stride_tricks.as_strided(ahead, (len(watched), len(steps)), (block * ahead.itemsize, ahead.itemsize))
    hit = seen == watched[:, None]
    # The next catcher sees the same distance again while one stretch goes on.
    hit[1:] &= ~hit[:-1]
    catcher, step = np.nonzero(hit)
    start, distance = catcher * block, step + 2 * block - 1
    inside = start + distance + block <= n_words
    return start[inside], distance[inside]


def agreement(hashes: Hashes, at: np.ndarray, distance: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """For how many words, ``room`` at most, the text from ``at`` agrees with the one ``distance`` later, by bisection."""
    low, high = np.zeros_like(at), room.copy()
    while (low < high).any():
        middle = (low + high + 1) // 2
        a, b = (at, at + middle) if way > 0 else (at - middle, at)
        same = hashes(a, b) == hashes(a + distance, b + distance)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def find_runs(words: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """Runs (start, length, period) of a sequence of word numbers in order; no text in it is over ``longest`` words."""
    sums = tokens.prefix_sums(tokens.mix((words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)))
    hashes = partial(tokens.range_hashes, sums, inverse=tokens.inverse_powers(sums))
    found, block = [np.zeros((0, 3), np.int64)], 1
    while 2 * (2 * block - 1) <= longest:
        at, period = caught(hashes, len(words), block)
        left = agreement(hashes, at, period, at, -1)
        right = agreement(hashes, at, period, len(words) - at - period, 1)
        length = left + right + period
        square = length >= np.maximum(2 * period, min_length)
        found.append(np.stack((at - left, length, period), axis=1)[square])
        block *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    # A run is also caught at multiples of its period, over the same words; the smallest comes first.
    return runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))] if len(runs) else runs


def text_runs(texts: list[str | None], min_length: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Every text's words and runs, in order."""
    split = [(text or "").encode().split() for text in texts]
    at = 0
    while at < len(split):
        # As many texts as fit; a longer text is taken alone.
        to, size = at + 1, len(split[at])
        while to < len(split) and size + len(split[to]) < PIECE_WORDS:
            size += len(split[to])
            to += 1
        lengths = np.array([len(words) for words in split[at:to]])
        flat = pa.array([word for words in split[at:to] for word in words], pa.large_binary())
        numbers = flat.dictionary_encode().indices.to_numpy()
        # A number of its own after each text keeps runs within it.
        ends = np.cumsum(lengths)
        sequence = np.insert(numbers.astype(np.int64), ends, len(flat) + np.arange(len(ends)))
        runs = find_runs(sequence, int(lengths.max()), min_length)
        first = ends - lengths + np.arange(len(ends))
        cut = np.searchsorted(runs[:, 0], np.append(first, len(sequence)))
        for i in range(to - at):
            yield split[at + i], runs[cut[i] : cut[i + 1]] - [first[i], 0, 0]
        at = to


def without_repeats(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by spaces, but of each run only what no run repeats."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words).decode()


def find_periodic_runs(docs: DataFrame, text: str = "text", min_length: int = 12) -> DataFrame:
    """Find stretches of words that repeat with a period.

    Words are split at white space and compared as they are. A run has a smallest period, is at least twice that and
    ``min_length`` words long, and can't be extended. Returns ``row`` (the input's columns) and ``periodic``: the
    number of words, the runs (start, length, period, in words) by start and period, and the text with single
    spaces, without the words that repeat earlier ones of their run. A NULL or blank text has no words and no runs;
    repeated rows each get their own result.
    """
    shape = docs.select(F.struct("*").alias("row")).schema.simpleString()[len("struct<") : -1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text).to_pylist() if batch.num_rows else []
            sizes, offsets, columns, cleaned = [], [0], [], []
            for words, runs in text_runs(texts, min_length):
                runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
                sizes.append(len(words))
                offsets.append(offsets[-1] + len(runs))
                columns.append(runs)
                cleaned.append(without_repeats(words, runs))
            flat = np.concatenate(columns) if columns else np.zeros((0, 3), np.int64)
            runs = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=[pa.field(*f) for f in RUN])
            found = pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), pa.array(cleaned, pa.string())],
                ["n_words", "runs", "clean_text"],
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["row", "periodic"])

    return docs.select(F.struct("*").alias("row")).mapInArrow(search, f"{shape}, periodic: {FOUND}")


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the text without repeats."""
    runs = F.col("periodic.runs")
    # The longest comes first; of equally long ones the first to start, then the one of smaller period.
    longest = F.get(
        F.array_sort(F.transform(runs, lambda r: F.struct((-r["length"]).alias("by"), r["start"].alias("start"), r["period"].alias("period")))),
        F.lit(0),
    )
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_periodic_runs(docs.select(key, text), text).select(
        F.col("row").getField(key).alias(key), F.size(runs).cast("long").alias("n_runs"), longest.alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(F.col("periodic.clean_text"), 256).alias("collapsed_sha256"),
    )
    return found.select(
        key, "n_runs", "top.start", (-F.col("top.by")).alias("length"), "top.period",
        F.floor(-1000 * F.col("top.by") / F.col("top.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
