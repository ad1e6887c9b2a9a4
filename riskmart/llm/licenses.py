"""Detect licences of documents with a positional index of rare licence words.

The index lists, for every word of the licence notices, in which notices and at which places it stands. Of each file
the rarest licence words that it holds itself are looked up there. Where two of them stand as far apart as in a notice,
the notice is aligned with the file, and it counts once its mandatory key phrase stands at its own place too.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.columns import let, split_words
from riskmart.sources.tables import table_path

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# How many of a file's rarest licence words are looked up.
RARE_WORDS = 12

# Phrases that name a licence family wherever they stand, and its label.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, notice and mandatory key phrase of single licences: short notices first, then those that licences prescribe.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "affero general public license"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "use copy modify and or distribute"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "licensed under cc by nd 4 0", "cc by nd 4 0"),
    ("cc-by-nc-sa-4.0", "licensed under cc by nc sa 4 0", "cc by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "licensed under cc by nc nd 4 0", "cc by nc nd 4 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation the "
            "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
     "deal in the software without restriction"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies",
     "for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
            "following conditions are met redistributions of source code must retain the above copyright notice this list of "
            "conditions and the following disclaimer",
     "redistributions of source code must retain the above copyright notice"),
    ("apache-2.0", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                   "with the license you may obtain a copy of the license at http www apache org licenses license 2 0",
     "www apache org licenses license 2 0"),
    ("gpl-2.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                "public license as published by the free software foundation either version 2 of the license",
     "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
                "public license as published by the free software foundation either version 3 of the license",
     "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
                "distributed with this file you can obtain one at http mozilla org mpl 2 0",
     "source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify publish "
                  "use compile sell or distribute this software",
     "anyone is free to copy modify publish use compile sell or distribute this software"),
]


def document_frequencies(docs: DataFrame, text: str, vocabulary: list[str]) -> dict[str, int]:
    """In how many of all documents each word of the templates occurs."""
    words = F.array_intersect(split_words(F.lower(text), SEPARATORS), F.lit(vocabulary))
    return dict(docs.select(F.explode(words).alias("word")).groupBy("word").count().collect())


def words_at(words: Column, start: Column, expected: list[tuple[int, str]]) -> Column:
    """Whether the words stand at their offsets from ``start``; outside the text nothing stands."""
    same = [F.coalesce(F.get(words, start + at) == word, F.lit(False)) for at, word in expected]
    return reduce(Column.__and__, same)


def places(words: Column, anchor: tuple[int, str], others: list[tuple[int, str]]) -> Column:
    """Starts of a phrase, found from one of its words and confirmed by the others."""
    found = F.transform(words, lambda word, i: F.when(word == anchor[1], i - anchor[0]))
    return F.filter(found, lambda start: start.isNotNull() & (start >= 0) & words_at(words, start, others))


def phrase_places(words: Column, text: Column, phrase: str) -> Column:
    parts = list(enumerate(phrase.split()))
    present = reduce(Column.__and__, [text.contains(word) for _, word in parts])
    return F.when(present, places(words, parts[-1], parts[:-1])).otherwise(F.array().cast("array<int>"))


def phrase_start(notice: list[str], phrase: list[str]) -> int:
    return next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)


def aligned_notices(words: Column, by_rarity: list[str]) -> Column:
    """(number of the notice, its start) wherever two of the file's rarest licence words stand as in the notice.

    Starts may be negative where a text begins in the middle of a notice.
    """
    postings: dict[str, list[Column]] = {word: [] for word in by_rarity}
    for number, (_, notice, _) in enumerate(TEMPLATES):
        for place, word in enumerate(notice.split()):
            postings[word].append(F.struct(F.lit(number).alias("notice"), F.lit(place).alias("place")))
    index = F.create_map(*[part for word, places in postings.items() for part in (F.lit(word), F.array(*places))])

    def starts(rare: Column) -> Column:
        held = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda p: F.array_contains(rare, p.word))
        found = F.flatten(F.transform(held, lambda p: F.transform(
            F.element_at(index, p.word), lambda q: F.struct(q.notice.alias("notice"), (p.at - q.place).alias("start")))))
        return let(F.array_sort(found), lambda s: F.array_distinct(F.filter(s, lambda a, i: F.get(s, i + 1) == a)))

    def looked_up(held: Column) -> Column:
        # No notice can count unless the file holds all words of its key phrase.
        possible = F.exists(F.array(*[F.lit(key.split()) for _, _, key in TEMPLATES]), lambda key: F.size(F.array_except(key, held)) == 0)
        return F.when(possible, let(F.slice(held, 1, RARE_WORDS), starts)).otherwise(F.array().cast("array<struct<notice: int, start: int>>"))

    # The intersection keeps the order of its first array: the rarest words come first.
    return let(F.array_intersect(F.lit(by_rarity), words), looked_up)


def notice_shares(words: Column, aligned: Column) -> Column:
    """``label`` of each aligned notice whose key phrase is in place, and the share of the notice's words in place."""
    notices = F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(notice.split()).alias("words"), F.lit(key.split()).alias("key"),
                 F.lit(phrase_start(notice.split(), key.split())).alias("key_at"))
        for label, notice, key in TEMPLATES
    ])

    def in_place(expected: Column, start: Column) -> Column:
        return F.size(F.filter(expected, lambda word, i: F.coalesce(F.get(words, start + i) == word, F.lit(False))))

    known = F.transform(aligned, lambda a: F.struct(a.start.alias("start"), F.get(notices, a.notice).alias("notice")))
    verified = F.filter(known, lambda k: in_place(k.notice.key, k.start + k.notice.key_at) == F.size(k.notice.key))
    return F.transform(verified, lambda k: F.struct(
        k.notice.label.alias("label"), (in_place(k.notice.words, k.start) / F.size(k.notice.words)).alias("share")))


def detect_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return ``row`` (the input's columns) and ``license``.

    Words are runs of ASCII letters and digits and of non-ASCII characters, in lower case. ``license`` holds the
    number of words; all places of family phrases (``n_base``) with the smallest and largest start, NULL without
    any; the family labels; these with the labels of aligned notices; and a score from 0 to 1, the best share
    of a notice's words found in place, or a half for a family phrase alone. NULL and empty texts have no words.
    """
    vocabulary = sorted({word for _, notice, _ in TEMPLATES for word in notice.split()})
    held, n_docs = document_frequencies(docs, text, vocabulary), docs.count()
    idf = {word: math.log((n_docs + 1) / (held.get(word, 0) + 1)) for word in vocabulary}
    by_rarity = sorted(vocabulary, key=lambda word: (-idf[word], word))

    lowered, words = F.col("lowered"), F.col("words")
    found = (
        docs.select(F.struct("*").alias("row"))
        .withColumn("lowered", F.lower(F.coalesce(F.col("row").getField(text), F.lit(""))))
        .withColumn("words", split_words(lowered, SEPARATORS))
        .withColumn("families", F.array(*[phrase_places(words, lowered, phrase) for phrase in FAMILY_PHRASES]))
        .withColumn("notices", notice_shares(words, aligned_notices(words, by_rarity)))
    )
    family_labels = F.array_compact(F.zip_with(
        F.col("families"), F.lit(list(FAMILY_PHRASES.values())), lambda starts, label: F.when(F.size(starts) > 0, label)))
    starts = F.flatten("families")
    return found.select("row", F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.sort_array(family_labels).alias("base_labels"),
        F.sort_array(F.array_union(family_labels, F.col("notices.label"))).alias("labels"),
        F.coalesce(F.array_max("notices.share"), F.when(F.size(starts) > 0, 0.5), F.lit(0.0)).alias("score"),
    ).alias("license"))


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document and where its licence phrases stand."""
    found = detect_licenses(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
    return found.select(
        "row.doc_id", "license.n_words", "license.n_base", "license.first_word", "license.last_word",
        F.array_join("license.base_labels", ",").alias("base_labels"), F.array_join("license.labels", ",").alias("labels"),
        "license.score",
    )
