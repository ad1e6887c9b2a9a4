"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, addresses and tokens here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from riskmart.llm import decontamination, licenses, mixing, pages, passages, privacy, quality, secrets, simhash, substrings

# A column named like a result column must pass through untouched.
SCHEMA = "doc_id long, text string, source string, n_words string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("aeionrstlé", k=pick.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 70)
    return [
        (1, f"{prose(2, 40)} {shared} {prose(3, 40)}"), (2, f"{prose(4, 9)}\n{shared}\t{prose(5, 60)}"),
        (3, prose(2, 300)), (4, prose(2, 300)), (4, prose(2, 300)), (5, prose(2, 299) + " new"),
        (6, None), (7, ""), (8, " \n\t "), (None, shared), (None, None), (9, prose(6, 20_000)), (10, shared + " " + shared), (11, "é" * 60),
        (12, "é" * 40),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "web", "kept") for i, t in texts], SCHEMA).repartition(4)


def counted(rows):
    return sorted(map(repr, rows))


def repeats(texts, split, window):
    """(key, size, removed flags) per row: a window is removed where a smaller key holds it too."""
    cut = [(i, split(t or "")) for i, t in texts]
    first = {}
    for i, parts in cut:
        for p in range(len(parts) - window + 1) if i is not None else ():
            key = tuple(parts[p : p + window])
            first[key] = min(first.get(key, i), i)
    for i, parts in cut:
        gone = [False] * len(parts)
        for p in range(len(parts) - window + 1) if i is not None else ():
            if first[tuple(parts[p : p + window])] < i:
                gone[p : p + window] = [True] * window
        yield i, parts, gone


def test_repeated_passages(docs, texts):
    found = passages.remove_repeated_passages(docs).select("row.doc_id", "row.n_words", "passages.*").collect()
    expected = [(i, "kept", len(w), sum(g), " ".join(x for x, gone in zip(w, g, strict=True) if not gone))
                for i, w, g in repeats(texts, WORD.findall, 50)]
    assert counted(map(tuple, found)) == counted(expected)
    assert sum(row[3] for row in expected) > 400


def test_repeated_strings(docs, texts):
    found = substrings.remove_repeated_strings(docs).select("row.doc_id", "strings.*").collect()
    expected = []
    for i, data, gone in repeats(texts, lambda t: list(t.encode()), 50):
        runs = sum(g and (at == 0 or not gone[at - 1]) for at, g in enumerate(gone))
        expected.append((i, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    assert counted((*row[:4], bytes(row[4])) for row in found) == counted(expected)


def test_repeated_strings_in_loops_and_under_shared_keys(spark):
    texts = [
        (1, "ab" * 300), (2, "x" + "ab" * 90 + prose(7, 50)), (3, prose(8, 60)), (3, prose(7, 50)), (3, prose(9, 60) + "ab" * 40),
        (3, None), (4, prose(9, 60)[5:99]), (5, " " * 700), (-6, " " * 400 + prose(8, 60)), (None, " " * 99), (None, prose(8, 60)),
    ]
    test_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), texts)


def test_repeated_strings_store_less_than_the_texts(spark):
    texts = [(i, f"{prose(i % 50, 300)} {prose(i + 500, 20)}") for i in range(100)]

    def stored():
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)

    before = stored()
    found = substrings.remove_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string"))
    assert found.where("strings.n_removed > 1000").count() == 50
    assert stored() - before < sum(len(text.encode()) for _, text in texts)


def test_near_duplicates(docs, texts):
    def code(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    nodes = [(i, code(t)) for i, t in texts]
    group = list(range(len(nodes)))
    for a, (_, x) in enumerate(nodes):
        for b, (_, y) in enumerate(nodes[:a]):
            if (x ^ y).bit_count() <= 2:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(nodes, group, strict=True) if h == g and i is not None), default=None) for g in group}
    found = simhash.near_duplicates(docs).collect()
    expected = [(i, x, least[g]) for (i, x), g in zip(nodes, group, strict=True)]
    assert counted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found) == counted(expected)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_one_document_of_each_group_stays_whatever_its_key(spark):
    a, b, c, d, e = (prose(seed, 200) for seed in range(30, 35))
    rows = [(None, a), (None, b), (None, b), (None, None), (None, ""), (7, c), (7, d), (8, d), (None, e), (9, e)]
    table = spark.createDataFrame([(i, t, "web", "kept") for i, t in rows], SCHEMA).repartition(3)
    kept = simhash.drop_near_duplicates(table).select("doc_id", "text").collect()
    assert counted(map(tuple, kept)) == counted([(None, a), (None, b), (None, None), (7, c), (7, d), (9, e)])


@pytest.mark.parametrize("distance", [1, 2])
def test_fingerprint_links_connect_what_lies_within_the_distance(spark, distance):
    pick = random.Random(distance)
    codes = {0, 1, 3, 7, 1 << 63} | {pick.getrandbits(64) for _ in range(40)}
    codes |= {c ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for c in list(codes)}
    signed = {c - (1 << 64) if c >> 63 else c for c in codes}
    links = simhash.linked_fingerprints(spark.createDataFrame([(c,) for c in signed], "fingerprint long"), distance).collect()

    def components(pairs):
        of = {c: c for c in signed}
        for a, b in pairs:
            of = {c: of[b] if g == of[a] else g for c, g in of.items()}
        return {frozenset(c for c in signed if of[c] == g) for g in of.values()}

    near = [(a, b) for a in signed for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= distance]
    assert components((r.a, r.b) for r in links) == components(near)


def test_benchmark_overlap(spark, docs, texts):
    items = [("a", prose(2, 30)), ("b", prose(3, 5)), ("b", prose(3, 5)), ("c", None), ("d", " -- "), (None, "x"), ("e", prose(99, 20))]
    found = decontamination.find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"), block_words=10)
    windows = {}
    for item, text in items:
        words = PLAIN_WORD.findall((text or "").lower())
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if size and item else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    expected = []
    for key, text in texts:
        words, hit, held = PLAIN_WORD.findall((text or "").lower()), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    held |= windows[tuple(words[i : i + size])]
        expected.append((key, "kept", len(words), len(hit), sorted(held)))
    got = found.select("row.doc_id", "row.n_words", "overlap.n_words", "overlap.n_hit", "overlap.items").collect()
    assert counted(map(tuple, got)) == counted(expected)
    cleaned = found.where("row.doc_id = 3").select("overlap.clean_text").first()[0]
    assert WORD.findall(cleaned) == prose(2, 300).split()[30:]


def test_quality_measures(spark, texts):
    more = [*texts, (20, "a b c a b c a b\na b\n\n \na b"), (21, "x x x x"), (22, "# $ %\n" * 60)]
    labels = spark.createDataFrame([(1, 1, 0), (3, 1, 0), (22, 0, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    table = spark.createDataFrame([(i, t, "web", "kept") for i, t in more], SCHEMA)
    found = quality.assess_quality(table, labels)
    expected = []
    for key, text in more:
        words, at = WORD.findall(text or ""), {}
        for i in range(len(words) - 2):
            at.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {p + k for places in at.values() if len(places) > 1 for p in places for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((key, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert counted(map(tuple, found.select("row.doc_id", *[f"quality.{n}" for n in names]).collect())) == counted(expected)
    assert not found.where("quality.base_failed AND quality.kept").count()
    assert quality.assess_quality(table, labels.limit(0)).where("quality.kept").count()


def test_only_word_buckets_of_trusted_documents_are_shuffled(spark):
    docs = spark.createDataFrame([(1, "a b a"), (1, None), (2, "c"), (3, "d e"), (None, "f")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, 1, 1), (3, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    found = quality.trusted_documents(docs, labels)
    assert sorted(len(row.buckets) for row in found.collect()) == [0, 2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "SortMergeJoin" in line or "Exchange" in line]
    assert any("SortMergeJoin" in line for line in moved)
    joined = plan[plan.index("SortMergeJoin"):]
    assert joined.index("Exchange") < joined.index("transform(")


def test_personal_data():
    cases = {
        "mail a.b@c.org, or 10.0.0.255 and 10.0.0.256": ["email:a.b@c.org", "ip:10.0.0.255"],
        "4111 1111 1111 1111 4111 1111 1111 1112": [],
        "card 4111-1111-1111-1111!": ["card:4111-1111-1111-1111"],
        "ring +1 (555) 010-9999": ["phone:+1 (555) 010-9999"],
        "joe dot doe at mail dot example dot com": ["email:joe dot doe at mail dot example dot com"],
        "joe [at] example.com": ["email:joe [at] example.com"],
        "call five five five zero one zero nine nine nine now": ["phone:five five five zero one zero nine nine nine"],
        "ｊoe＠example.com": ["email:ｊoe＠example.com"],
        "joe@example[dot]com": ["email:joe@example[dot]com"],
        "to joe@mail.example dot com now": ["email:joe@mail.example", "email:joe@mail.example dot com"],
        "host 192[.]168[.]0[.]1!": ["ip:192[.]168[.]0[.]1"],
        "host 192 dot 168 dot 0 dot 1": ["ip:192 dot 168 dot 0 dot 1"],
        "host 192 dot one six eight dot 0 dot one": ["ip:192 dot one six eight dot 0 dot one"],
        "card 4111 1111 one one 11 1111 one": [],
        "card 4111 1111 one one 11 111 one": ["card:4111 1111 one one 11 111 one"],
        "card 4111 one one one one one one one one one one one one": ["card:4111 one one one one one one one one one one one one"],
        "ring +1 five five five 010 9999": ["phone:+1 five five five 010 9999"],
        "ring +1 555 010 999 nine": ["phone:+1 555 010 999", "phone:+1 555 010 999 nine"],
        "it has 5 plus 100 200 300, one of 3 dot 5": [],
        "look at him. Dot your i at home": [],
        "@ a@ @b.c a@b": [],
        "": [],
    }
    for text, expected in cases.items():
        plain, hidden = privacy.examine(text)
        assert [f"{kind}:{text[a:b]}" for a, b, kind in sorted(plain + hidden)] == expected, text
    assert privacy.redact("to a@b.org now", privacy.examine("to a@b.org now")[0]) == "to [EMAIL] now"


def test_personal_data_over_rows(docs, texts):
    found = privacy.find_personal_data(docs)
    assert found.count() == len(texts) and found.where("size(personal.spans) > 0").count() == 0
    assert found.where("NOT (row.text <=> personal.clean_text)").count() == 0


def test_licenses(spark):
    rows = ["Released under the MIT License.", "cc by cc by", "GNU General-Public LICENSE", None, "", "apache license" + " x" * 9,
            "Licensed under CC BY-NC 4.0.", "the license of mit"]
    found = licenses.detect_licenses(spark.createDataFrame(list(enumerate(rows)), "id int, text string")).orderBy("row.id")
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, ",".join(r.base_labels)) for r in found.select("license.*").collect()]
    assert got == [(5, 1, 3, 3, "mit"), (4, 2, 0, 2, "cc-by"), (4, 1, 0, 0, "gpl"), (0, 0, None, None, ""), (0, 0, None, None, ""),
                   (11, 1, 0, 0, "apache"), (7, 1, 2, 2, "cc-by"), (4, 0, None, None, "")]
    assert found.where("row.id = 6").select("license.labels").first()[0] == ["cc-by", "cc-by-nc-4.0"]


def test_license_notices_found_by_the_rarest_words_that_a_file_holds(spark):
    filler = "the software is free to use and the source of this file was published under general terms " * 20
    rows = {
        "distributed under the GNU Lesser General Public License": ["lgpl"],
        "Apache License, Version 2.0": ["apache", "apache-2.0"],
        filler: [],
        filler + "(the Software), to deal in the Software without restriction, including " + filler: ["mit"],
        "/* License as published by the Free Software Foundation, either version 3 of the License */": [],
        "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation; either version 3 of the License":
            ["gpl", "gpl-3.0"],
        "license mit": [],
    }
    found = licenses.detect_licenses(spark.createDataFrame([(text,) for text in rows], "text string"))
    assert {r.text: r.labels for r in found.select("row.text", "license.labels").collect()} == rows


def test_main_text(spark):
    article = "<nav>menu</nav><article><h1>T &amp; U</h1><p>one<br>two <b>three</b><p>four<script>x()</script><aside>ad</aside></article><footer>f</footer>"
    site = "<body><div>Shop of things</div><ul><li>Home<li>About</ul><div><h2>{0}</h2><p>text {0}</div><div>All rights reserved</div>"
    rows = [(1, "http://a.org/x", article), (2, "http://b.org/1", site.format("one")), (3, "http://b.org/2", site.format("two")),
            (4, "http://b.org/3", site.format("three")), (5, None, None), (6, "no address", ""), (7, "http://c.org", "plain  text")]
    found = pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).select("row.page_id", "text")
    assert dict(map(tuple, found.collect())) == {
        1: "T & U\none two three\nfour", 2: "one\ntext one", 3: "two\ntext two", 4: "three\ntext three", 5: "", 6: "", 7: "plain text"}


def test_secret_triage_on_held_out_findings(spark):
    pick = random.Random(5)
    rows = []
    for i in range(200):
        token = "".join(pick.choices("0123456789abcdef", k=40)) if i % 2 else "".join(pick.choices(["tion", "and", "the"], k=7))
        rows.append((i, f"{prose(i, 5)} the and tion {'token =' if i % 2 else 'a'} {token} {prose(i, 5)}", "web"))
    table = spark.createDataFrame([*rows, (900, None, None), (901, "", "web")], "doc_id long, text string, source string")
    findings = [(i, re.search(secrets.CANDIDATE, text)[0], bool(i % 2)) for i, text, _ in rows if i < 100]
    found = secrets.scan_secrets(table, spark.createDataFrame(findings, "doc_id long, candidate string, is_secret boolean"))
    held_out = found.where("doc_id >= 100").select((F.col("is_secret") == (F.col("doc_id") % 2 == 1)).cast("int").alias("right"))
    assert held_out.count() == 100 and held_out.agg(F.avg("right")).first()[0] > 0.95


def test_rates_meet_the_targets(spark):
    pick = random.Random(3)
    rows = [(100, [1 - a - b, a, b]) for a, b in ((pick.random() * 0.3, pick.random() * 0.6) for _ in range(300))]
    weights = spark.createDataFrame(rows, "n_tokens long, membership array<double>")
    targets = {"clean": 0.7, "low_quality": 0.1, "toxic": 0.2}
    rated = weights.withColumn("rate", mixing.rate(mixing.fit_rates(weights, targets)))
    shares = rated.agg(F.min("rate"), *[F.sum(F.col("rate") * F.get("membership", F.lit(i))) / 300 for i in range(3)]).first()
    assert shares[0] >= 0 and list(shares[1:]) == pytest.approx(list(targets.values()), abs=0.02)


def test_mixing_rows(spark, docs, texts):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 1, 1), (9, 1, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    mixed = mixing.mix_to_targets(docs, labels)
    assert mixed.count() == len(texts) and mixed.where("mix.rate >= 0 AND mix.copies >= 0").count() == len(texts)


def test_empty_tables(docs, spark):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (
        passages.remove_repeated_passages(none), substrings.remove_repeated_strings(none), simhash.near_duplicates(none),
        decontamination.find_overlaps(none, benchmark), quality.assess_quality(none, labels), privacy.find_personal_data(none),
        licenses.detect_licenses(none), mixing.mix_to_targets(none, labels),
        pages.extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")),
        secrets.scan_secrets(none, spark.createDataFrame([], "doc_id long, candidate string, is_secret boolean")),
    ):
        assert result.count() == 0
