"""Ranked lexical search: the best documents of a corpus for each of a set of texts.

A first pass turns each document into a vector of the query terms it holds. The second pass works shard by shard, a
shard being one Arrow batch of vectors. Each posting list of a shard is cut into blocks of documents that resemble each
other, and a block's summary holds, for every term, the most that any of its documents could score with it. Terms are
taken from the rarest on; a query skips a block, or all its remaining lists, only when the exact bound on what they
could score stays below its current last place. So results equal those of scoring every document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskmart.llm import tokens
from riskmart.llm.columns import split_words
from riskmart.sources.tables import materialise, table_path

# Queries are taken in blocks of about so many words, which bounds what is broadcast.
BLOCK_WORDS = 50_000
BLOCK_DOCUMENTS, MOST_BLOCKS = 64, 32  # the latter a power of two
# Rankings are first narrowed down within so many parts of the documents.
RANKING_PARTS = 64
SATURATION, LENGTH_SHARE = 8, 75


@dataclass
class Queries:
    """Terms (places in ``vocabulary``, the sorted hashes of all terms) of each query and how often it holds them."""

    vocabulary: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def term_hashes(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Each text's terms in order, as hashes. Two different ones of a query and a corpus agree once in 2**64 pairs."""
    for piece in tokens.pieces(column):
        data = tokens.LOWER[piece.data]
        words = tokens.find_words(data, piece.bounds, tokens.ALPHANUMERIC)
        yield from np.split(tokens.word_hashes(data, words), words.per_doc(len(piece.bounds) - 1)[1:-1])


def read_queries(texts: list[str | None]) -> Queries:
    hashes = list(term_hashes(pa.array(texts, pa.string())))
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
    numbered = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
    return Queries(vocabulary, [terms for terms, _ in numbered], [counts for _, counts in numbered])


def query_term_vectors(docs: DataFrame, key: str, text: str, vocabulary: np.ndarray) -> DataFrame:
    """Per document with words: ``n_terms`` (all its words), and the query ``terms`` it holds with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for hashes in term_hashes(batch.column(1)):
                place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                held, times = np.unique(place[known[place] == hashes], return_counts=True)
                sizes.append(len(hashes))
                terms.append(held.astype(np.int32))
                counts.append(times.astype(np.int32))
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["key", "n_terms", "terms", "counts"])

    kind = docs.select(key).schema[0].dataType.simpleString()
    found = docs.select(key, text).mapInArrow(run, f"key {kind}, n_terms bigint, terms array<int>, counts array<int>")
    stored, _ = materialise(found.where("n_terms > 0"))
    shared.destroy()
    return stored


def places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``start``."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class Shard:
    """Posting lists of one batch of document vectors, with what each posting scores per unit of term weight."""

    def __init__(self, batch: pa.RecordBatch, n_vocabulary: int, documents: int, words: int) -> None:
        terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
        self.size = terms.value_lengths().to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.terms = terms.flatten().to_numpy()
        length = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n_terms").to_numpy() * documents // words
        self.gain = 1_000_000_000 * counts // (1000 * counts + SATURATION * np.repeat(length, self.size))
        self.n_vocabulary = n_vocabulary
        order = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(self.size)), self.size)[order]
        self.lists = np.searchsorted(self.terms[order], np.arange(n_vocabulary + 1))
        self.most = np.zeros(n_vocabulary, np.int64)
        np.maximum.at(self.most, self.terms, self.gain)
        self.nearest = self.nearest_pivots()

    def nearest_pivots(self) -> list[np.ndarray]:
        """For each document, which of the first 1, 2, 4, ... pivots it resembles most. Pivots are documents of the shard."""
        everyone = np.arange(len(self.size))
        nearest, closest, levels = np.zeros(len(everyone), np.int64), np.full(len(everyone), -1), []
        for i, pivot in enumerate(np.linspace(0, len(everyone) - 1, MOST_BLOCKS).astype(int)):
            own = slice(self.start[pivot], self.start[pivot] + self.size[pivot])
            direction = np.zeros(self.n_vocabulary, np.int64)
            # In thousandths, so that sums of products of two gains can't overflow.
            direction[self.terms[own]] = self.gain[own] // 1000
            likeness = self.scores(everyone, direction)
            nearest[likeness > closest] = i
            closest = np.maximum(closest, likeness)
            if i & (i + 1) == 0:
                levels.append(nearest.copy())
        return levels

    def scores(self, docs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum of gain times weight of each document; ``weights`` has one entry per vocabulary term."""
        at = places(self.start[docs], self.size[docs])
        return np.add.reduceat(self.gain[at] * weights[self.terms[at]], np.cumsum(self.size[docs]) - self.size[docs])

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents of a term's list, the block of each, and the blocks' summaries. A longer list has more blocks."""
        docs = self.holders[self.lists[term] : self.lists[term + 1]]
        level = min(len(self.nearest) - 1, (-(-len(docs) // BLOCK_DOCUMENTS) - 1).bit_length())
        block = self.nearest[level][docs]
        at = places(self.start[docs], self.size[docs])
        summaries = np.zeros((1 << level, self.n_vocabulary), np.int64)
        np.maximum.at(summaries.reshape(-1), np.repeat(block, self.size[docs]) * self.n_vocabulary + self.terms[at], self.gain[at])
        return docs, block, summaries


class Rankings:
    """The best documents so far of each query, best first, equal scores by key."""

    def __init__(self, n_queries: int, top: int) -> None:
        self.top, self.best = top, [[] for _ in range(n_queries)]
        self.bar = np.ones(n_queries, np.int64)  # lowest score that still matters

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray, keys: pa.Array) -> None:
        bar = self.bar[query]
        if len(scores) > self.top:
            bar = max(bar, np.partition(scores, -self.top)[-self.top])
        better = scores >= bar
        if better.any():
            named = zip((-scores[better]).tolist(), keys.take(pa.array(docs[better])).to_pylist(), strict=True)
            ranked = self.best[query] + [(score, name is None, name) for score, name in named]
            self.best[query] = sorted(ranked, key=lambda r: r[: 2 + (not r[1])])[: self.top]
            if len(self.best[query]) == self.top:
                self.bar[query] = -self.best[query][-1][0]


def search_shard(shard: Shard, queries: Queries, weights: np.ndarray, rankings: Rankings, keys: pa.Array) -> None:
    """Bring the shard's documents into the rankings. ``weights`` are the terms' weights."""
    worth = [weights[terms] * counts for terms, counts in zip(queries.terms, queries.counts, strict=True)]
    visits: dict[int, list[tuple[int, int]]] = {}
    for query, terms in enumerate(queries.terms):
        # The most that a document without any of the query's rarer terms can score.
        order = np.lexsort((terms, -weights[terms]))
        rest = np.cumsum((worth[query] * shard.most[terms])[order][::-1])[::-1]
        for term, bound in zip(terms[order].tolist(), rest.tolist(), strict=True):
            if bound < rankings.bar[query]:
                break
            visits.setdefault(term, []).append((query, bound))
    scored = np.zeros((len(queries.terms), len(shard.size)), bool)
    for term in sorted(visits, key=lambda t: (-weights[t], t)):
        asking = [query for query, bound in visits[term] if bound >= rankings.bar[query]]
        if not asking or shard.lists[term] == shard.lists[term + 1]:
            continue
        docs, block, summaries = shard.blocks(term)
        for query in asking:
            terms = queries.terms[query]
            open_blocks = summaries[:, terms] @ worth[query] >= rankings.bar[query]
            found = docs[open_blocks[block] & ~scored[query, docs]]
            if len(found):
                scored[query, found] = True
                wanted = np.zeros(shard.n_vocabulary, np.int64)
                wanted[terms] = worth[query]
                rankings.add(query, shard.scores(found, wanted), found, keys)


def best_rows(found: DataFrame, within: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_block(docs: DataFrame, texts: list[str | None], key: str, text: str, top: int) -> DataFrame:
    """(query, key, score, rank) for one block of queries, numbered in order."""
    spark = docs.sparkSession
    kind = docs.select(key).schema[0].dataType.simpleString()
    queries = read_queries(texts)
    nothing = spark.createDataFrame([], f"query int, key {kind}, score bigint, rank int")
    if not len(queries.vocabulary):
        return nothing
    vectors = query_term_vectors(docs, key, text, queries.vocabulary)
    documents, words = vectors.agg(F.count("*"), F.sum("n_terms")).first()
    if not documents:
        return nothing
    holders = np.zeros(len(queries.vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    # Plain lists and arrays: executors read broadcasts without this package.
    shared = spark.sparkContext.broadcast((queries.vocabulary, queries.terms, queries.counts, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts, weights = shared.value
        queries = Queries(*parts)
        rankings = Rankings(len(queries.terms), top)
        kind: Any = pa.null()
        for batch in batches:
            if batch.num_rows:
                kind = batch.column("key").type
                search_shard(Shard(batch, len(weights), documents, words), queries, weights, rankings, batch.column("key"))
        rows = [(query, name, -score) for query, best in enumerate(rankings.best) for score, _, name in best]
        if rows:
            numbers, names, scores = zip(*rows, strict=True)
            columns = [pa.array(numbers, pa.int32()), pa.array(names, kind), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["query", "key", "score"])

    # Documents without any query term can't be found.
    found = vectors.where(F.size("terms") > 0).mapInArrow(search, f"query int, key {kind}, score bigint")
    narrowed = best_rows(found.withColumn("part", F.pmod(F.hash("key"), F.lit(RANKING_PARTS))), ["query", "part"], top)
    ranked, _ = materialise(best_rows(narrowed.select("query", "key", "score"), ["query"], top))
    shared.destroy()
    return ranked


def rank_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text", top: int = 10, block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The ``top`` documents for each row of ``items``: ``item``, ``rank`` (from 1), ``key`` and ``score``.

    Terms are runs of ASCII letters and digits (A-Z lower-cased) and of non-ASCII characters. A term weighs
    1000 ln((2N + 2) / (2d + 1)), where d of the N documents with terms hold it; its repeats in a document add less and
    less, more so in a long document. Scores are sums over the item's terms, repeats included, in whole numbers. Only
    scores above 0 are returned; equal ones are ranked by key, NULL last. NULL and empty texts find nothing and are
    never found; repeated rows of either side count as rows of their own.
    """
    spark = docs.sparkSession
    size = F.size(split_words(F.col(item_text)))
    blocks = 1 + (items.agg(F.sum(size)).first()[0] or 0) // block_words
    numbered = items.select(F.col(item).alias("item"), F.col(item_text).alias("text")).withColumn(
        "block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    )
    kind = items.select(item).schema[0].dataType.simpleString()
    result = None
    for number in range(blocks):
        rows = numbered.where(F.col("block") == number).select("item", "text").collect()
        ranked = rank_block(docs, [row["text"] for row in rows], key, text, top)
        names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(rows)], f"query int, item {kind}")
        named = ranked.join(names, "query").select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
        result = named if result is None else result.union(named)
    return result


def documents_like_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    return rank_documents(docs, spark.read.parquet(table_path(source_dir, "benchmark")))
