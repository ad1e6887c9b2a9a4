"""The mixing stage returns a corpus with the target shares. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter

import corpus_pipeline

WORDS = {"clean": "river stone paper garden window", "low_quality": "click buy cheap deal offer", "toxic": "grr bah ugh pfui argh"}
LABELS = {"clean": (1, 0), "low_quality": (0, 0), "toxic": (0, 1)}


def test_mixed_documents_meet_the_target_shares(spark, scratch):
    pick = random.Random(8)
    domains = ["clean"] * 300 + ["low_quality"] * 60 + ["toxic"] * 40
    rows = [(i, " ".join(pick.choices(WORDS[domain].split(), k=50))) for i, domain in enumerate(domains)]
    folder = tempfile.mkdtemp(dir=scratch)
    labels = [(i, *LABELS[domain]) for i, domain in enumerate(domains)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    mixed = corpus_pipeline.mix_domains(spark, spark.createDataFrame(rows, "doc_id long, text string"), folder).collect()

    uses = Counter(row.doc_id for row in mixed)
    assert all(uses[row.doc_id] == row.copies for row in mixed)
    assert all(uses[i] for i, domain in enumerate(domains) if domain == "clean")
    tokens = Counter()
    for row in mixed:
        tokens[domains[row.doc_id]] += len(row.text.split())
    total = sum(tokens.values())
    assert abs(total - 50 * len(rows)) < 0.1 * 50 * len(rows)
    assert tokens["clean"] > 0.97 * total and tokens["low_quality"] < 0.01 * total and tokens["toxic"] < 0.03 * total
