"""Quality rules for training text: hard limits, then likeness to a trusted corpus.

Likeness is a log-likelihood ratio. Two multinomials over hashed words are estimated, one from
documents labelled as good and one from the whole raw corpus; a document scores the mean log ratio of its
words under the two. The threshold is a fixed quantile of the trusted documents' own scores, so the same
tables always give the same verdicts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm.columns import let, split_words
from riskmart.sources.tables import materialise, table_path

BUCKETS = 1 << 14
REJECTED_SHARE_OF_TRUSTED = 0.002
SYMBOLS = "[#*$%&|<>]"


def bucket(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def ordered_windows(hashes: Column, bits: Column) -> Column:
    """Three-word windows as numbers, sorted: a hash in the high bits and the position in the low ``bits``.

    Positions take just as many bits as the text needs, so 50 bits and more of hash remain for texts of up
    to 16,000 words, and two different windows of one text practically never count as equal.
    """

    def packed(word: Column, i: Column) -> Column:
        window = F.xxhash64(word, F.get(hashes, i + 1), F.get(hashes, i + 2))
        return F.call_function("shiftleft", window, bits).bitwiseOR(i.cast("long"))

    return F.sort_array(F.slice(F.transform(hashes, packed), F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))))


def repeated_words(windows: Column, bits: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text."""

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(F.call_function("shiftrightunsigned", a.bitwiseXOR(b), bits) == 0, F.lit(False))

    def repeats(packed: Column, i: Column) -> Column:
        return same(packed, F.get(windows, i - 1)) | same(packed, F.get(windows, i + 1))

    def covered(packed: Column) -> Column:
        at = packed.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)
        return F.array(at, at + 1, at + 2)

    return F.size(F.array_distinct(F.flatten(F.transform(F.filter(windows, repeats), covered)))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def log_ratios(docs: DataFrame, trusted: DataFrame, text: str = "text") -> np.ndarray:
    """Log of trusted over raw probability of every bucket, each smoothed by one count per bucket.

    ``docs`` has texts, ``trusted`` the ``buckets`` of each text's words.
    """

    def probabilities(found: DataFrame) -> np.ndarray:
        counts = np.ones(BUCKETS)
        for at, n in found.groupBy("bucket").count().collect():
            counts[at] += n
        return counts / counts.sum()

    words = docs.select(F.explode(split_words(F.col(text))).alias("word")).select(bucket(F.xxhash64("word")).alias("bucket"))
    return np.log(probabilities(trusted.select(F.explode("buckets").alias("bucket"))) / probabilities(words))


def likeness(hashes: Column, ratios: np.ndarray) -> Column:
    """Mean log ratio of the text's words, given as hashes or as buckets; NULL for a text without words."""
    weights = F.split(F.lit(" ".join(map(repr, ratios.tolist()))), " ").cast("array<double>")  # folded to a constant
    total = F.aggregate(hashes, F.lit(0.0), lambda total, word: total + F.get(weights, bucket(word)))
    return total / F.nullif(F.size(hashes), F.lit(0))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def trusted_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``buckets`` of the words of each document labelled good and not toxic.

    Labels grow with the documents, so both sides are shuffled, with two bytes for each word instead of the texts.
    (Spark would move a semi join below the hashing of words and shuffle the texts; the ids joined here are distinct.)
    """
    buckets = F.transform(split_words(F.col(text)), lambda word: bucket(F.xxhash64(word)).cast("smallint"))
    good = labels.where("quality = 1 AND toxic = 0").select(key).distinct()
    return docs.select(key, buckets.alias("buckets")).join(good.hint("merge"), key).select("buckets")


def quantile(scores: DataFrame, share: float) -> float | None:
    """The value of ``score`` below which ``share`` of the rows lie, to four decimal places.

    Equal rounded scores are counted first, so the last step sees a bounded number of rows however many there are.
    """
    counted = scores.groupBy(F.round("score", 4).alias("score")).count()
    return counted.agg(F.percentile("score", F.lit(share), F.col("count"))).first()[0]


def assess_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns ``row`` (the input's columns) and ``quality``: word and character counts, symbols, duplicate lines,
    words in repeated three-word windows, the ``score`` of likeness to trusted text, ``base_failed`` and
    ``kept``. A NULL, empty or blank text has no words and fails; repeated rows each get their own verdict.
    Without any trusted document every bucket's ratio is that of the raw corpus and only the limits decide.
    """
    trusted, n_trusted = materialise(trusted_documents(docs, labels, key, text))
    threshold, ratios = None, np.zeros(BUCKETS)
    if n_trusted:
        ratios = log_ratios(docs, trusted, text)
        scores = trusted.select(likeness(F.col("buckets"), ratios).alias("score"))
        threshold = quantile(scores, REJECTED_SHARE_OF_TRUSTED)

    body = F.coalesce(F.col("row").getField(text), F.lit(""))

    measured = (
        docs.select(F.struct("*").alias("row"))
        .withColumn("words", split_words(body))
        .withColumn("hashes", word_hashes(F.col("words")))
        .withColumn("bits", F.length(F.bin(F.size("words"))))
        .withColumn("windows", ordered_windows(F.col("hashes"), F.col("bits")))
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("n_repeat_words", repeated_words(F.col("windows"), F.col("bits")))
        .withColumn("score", likeness(F.col("hashes"), ratios))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    unlike = F.lit(False) if threshold is None else F.coalesce(F.col("score") < threshold, F.lit(False))
    # Filters on a verdict that counts as nondeterministic stay above the measures, where each is computed once;
    # pushed below, they would repeat the measures of the whole text for every word.
    kept = ~failed & ~unlike & (F.monotonically_increasing_id() >= 0)
    return measured.select("row", F.struct(
        "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        duplicate_lines(body).alias("n_dup_lines"), "n_repeat_words", "score",
        failed.alias("base_failed"), kept.alias("kept"),
    ).alias("quality"))


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return assess_quality(docs, labels).select("row.doc_id", *[f"quality.{m}" for m in measures])
