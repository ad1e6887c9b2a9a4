"""Periodic runs, near duplicates by shingle sets and ranked search against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskmart.llm import lexical_search, periodicity, sketches

# A column named like a result column must pass through or stay out of the way.
SCHEMA = "doc_id long, text string, runs string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("aeionrstlé", k=pick.randint(2, 7))) for _ in range(n)]


def edited(words: list[str], seed: int, changes: int) -> str:
    pick, words = random.Random(seed), list(words)
    for at in pick.sample(range(len(words)), changes):
        words[at] = f"new{seed}x{at}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    base, loop = prose(1, 300), prose(2, 7)
    copies = [(100 + i, edited(base, i, i % 18)) for i in range(60)]
    return copies + [
        (1, " ".join(prose(3, 20) + loop * 9 + prose(4, 20))), (2, " ".join(["na"] * 40 + ["ba"] + ["na"] * 11)), (3, "A b a B " * 6),
        (4, " ".join(prose(5, 9_000))), (5, " ".join(prose(6, 1_500) * 2 + prose(7, 40))), (6, None), (7, ""), (8, " \n\t "),
        (9, "one two"), (10, "One\ttwo"), (11, "one two three four"), (None, " ".join(base)), (None, None),
        (12, " ".join(base)), (12, " ".join(base)), (12, "é ß one-two Three3 three3"), (13, "Ü" * 30), (14, " ".join(["x", "y"] * 6)),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", "kept") for i, t in texts], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    return sorted(map(repr, rows))


def brute_runs(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(docs, texts):
    found = periodicity.find_periodic_runs(docs).select("row.doc_id", "row.runs", "periodic.*").collect()
    expected = []
    for i, text in texts:
        words = WORD.findall(text or "")
        # Long made-up prose without repeats has none; searching it by brute force takes too long.
        runs = brute_runs(words, 12) if len(words) < 4_000 else []
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        expected.append((i, "kept", len(words), runs, " ".join(w for at, w in enumerate(words) if at not in gone)))
    got = [(*row[:3], sorted(map(tuple, row[3])), row[4]) for row in found]
    assert ordered(got) == ordered(expected)
    assert {run[2] for row in expected for run in row[3]} >= {1, 2, 4, 7, 1_500}


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_runs_of_few_different_words(letters):
    pick = random.Random(letters)
    texts = [" ".join(pick.choices("abc"[:letters], k=pick.randint(0, 70))) for _ in range(150)]
    for text, (words, runs) in zip(texts, periodicity.text_runs(texts, 2), strict=True):
        assert sorted(map(tuple, runs.tolist())) == brute_runs(text.split(), 2), text
        assert b" ".join(words).decode() == text


def test_run_report_of_longest_run(docs):
    rows = {row["doc_id"]: row for row in periodicity.run_report(docs.where("doc_id IN (1, 2, 7)")).collect()}
    assert (rows[1]["start"], rows[1]["length"], rows[1]["period"], rows[1]["exponent_milli"]) == (20, 63, 7, 9_000)
    assert (rows[2]["start"], rows[2]["length"], rows[2]["period"]) == (0, 40, 1)
    assert rows[7]["n_runs"] == 0 and rows[7]["length"] is None and rows[7]["collapsed_sha256"].startswith("e3b0c442")


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    size = min(size, len(words))
    return {tuple(words[a : a + size]) for a in range(len(words) - size + 1)} if words else set()


def test_near_duplicates(docs, texts):
    sets = [shingles(text, 4) for _, text in texts]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    expected = []
    for (i, _), own, mine in zip(texts, sets, root, strict=True):
        keys = [j for (j, _), r in zip(texts, root, strict=True) if r == mine and j is not None]
        expected.append((i, len(own), min(keys, default=None)))
    found = sketches.near_duplicates(docs, shingle=4).collect()
    assert ordered(map(tuple, found)) == ordered(expected)
    assert Counter(row[2] for row in expected)[12] > 30


def test_large_groups_are_compared_in_parts(spark, monkeypatch, texts):
    monkeypatch.setattr(sketches, "PART_SETS", 10)
    rows = [(i, t) for i, t in texts if i and i >= 100]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {(row["doc_id"], row["component_id"]) for row in sketches.near_duplicates(docs, shingle=4).collect()}
    monkeypatch.undo()
    assert whole == {(row["doc_id"], row["component_id"]) for row in sketches.near_duplicates(docs, shingle=4).collect()}


def test_links_join_each_part_once():
    pick = np.random.default_rng(5)
    base = pick.integers(0, 2**63, 400).astype(np.uint64)
    sets = [np.unique(np.concatenate((base[n:], pick.integers(0, 2**63, n).astype(np.uint64)))) for n in range(0, 40, 2)]
    links = list(sketches.joining_links(sets, np.zeros(20, int), 64, 80))
    assert len(links) == 19 and {x for link in links for x in link} == set(range(20))


def brute_ranking(texts, items, top):
    split = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in texts]
    split = [(i, words) for i, words in split if words]
    total = sum(len(words) for _, words in split)
    counts = [(i, len(words), Counter(words)) for i, words in split]
    holders = Counter(term for _, _, held in counts for term in held)
    for item, text in items:
        scores = []
        for i, length, held in counts:
            norm = 25 + 75 * length * len(split) // total
            scores.append((-sum(
                math.floor(1000 * math.log((2 * len(split) + 2) / (2 * holders[term] + 1)))
                * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * norm))
                for term in TERM.findall((text or "").translate(LOWER)) if term in held
            ), i is None, i or 0))
        for rank, (score, nameless, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top], 1):
            yield item, rank, None if nameless else i, -score


@pytest.mark.parametrize("block_words", [50_000, 100])
def test_ranked_search(spark, docs, texts, block_words):
    items = [(1, " ".join(prose(1, 300)[40:60])), (2, "one TWO two é"), (3, None), (4, "nothing-matches-this"), (None, "three3"),
             (5, " ".join(prose(5, 30) + prose(6, 30)))]
    found = lexical_search.rank_documents(
        docs, spark.createDataFrame(items, "item_id long, text string"), top=4, block_words=block_words
    )
    assert ordered(map(tuple, found.collect())) == ordered(brute_ranking(texts, items, 4))


def test_search_skips_only_by_exact_bounds(spark):
    words = prose(9, 60)
    pick = random.Random(10)
    texts = [(i, " ".join(pick.choices(words, weights=range(1, 61), k=pick.randint(1, 60)))) for i in range(3_000)]
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert ordered(map(tuple, found.collect())) == ordered(brute_ranking(texts, items, 10))


def test_empty_tables(spark, docs, no_docs):
    assert periodicity.run_report(no_docs).count() == 0
    assert sketches.near_duplicates(no_docs).count() == 0
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.rank_documents(no_docs, items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("item_id = 2")).count() == 0
