"""Find secrets such as access tokens in texts, and learn from triaged findings which alarms are false.

Every run of 16 or more characters that tokens are made of is a candidate. A random forest, trained on findings
that people have labelled, judges each by its length, its changes between kinds of characters, the share of it
that common words cover, the path of its document and the words next to it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.columns import split_words
from riskmart.sources.tables import materialise

CANDIDATE = "[A-Za-z0-9+/_=-]{16,}"
DICTIONARY_WORDS = 200
TRAINING_ROWS = 20_000
MEASURES = ["length", "changes", "digits", "covered"]
CONTEXT = ["path", "before", "before_that", "after"]


def common_words(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent lower-case words of three to twelve letters over all documents, longest first."""
    words = docs.select(F.explode(split_words(F.col(text))).alias("word")).groupBy("word").count()
    plain = words.where(F.col("word").rlike("^[a-z]{3,12}$")).orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return sorted((row.word for row in plain.collect()), key=lambda word: (-len(word), word))


def find_candidates(docs: DataFrame, dictionary: list[str], key: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """One row per candidate: ``key``, position of its word, the candidate, its measures and its context."""
    words = F.col("words")
    long_words = F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: F.length(F.get(words, i)) >= 16)
    placed = (
        docs.select(F.col(key).alias("key"), F.coalesce(path, F.lit("")).alias("path"), split_words(F.col(text)).alias("words"))
        .select("key", "path", "words", F.explode(long_words).alias("word_at"))
        .select("key", "path", "word_at", *[
            F.lower(F.coalesce(F.get(words, F.col("word_at") + step), F.lit(""))).alias(name)
            for name, step in (("before", -1), ("before_that", -2), ("after", 1))
        ], F.explode(F.regexp_extract_all(F.get(words, F.col("word_at")), F.lit(CANDIDATE), F.lit(0))).alias("candidate"))
    )
    size = F.length("candidate")
    kinds = F.regexp_replace("candidate", "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", "x")
    uncovered = F.regexp_replace(F.lower("candidate"), "|".join(dictionary), "") if dictionary else F.col("candidate")
    return placed.select(
        "*", size.cast("double").alias("length"), (F.length(kinds) / size).alias("changes"),
        (F.length(F.regexp_replace("candidate", "[^0-9]", "")) / size).alias("digits"),
        (1 - F.length(uncovered) / size).alias("covered"),
    )


def train_triage(candidates: DataFrame, labelled: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Fit the forest on up to ``rows`` labelled findings (``key``, ``candidate``, ``is_secret``); None without any."""
    known = labelled.dropna().dropDuplicates(["key", "candidate"]).orderBy(F.xxhash64("key", "candidate"), "key", "candidate").limit(rows)
    training = candidates.join(F.broadcast(known), ["key", "candidate"]).withColumn("label", F.col("is_secret").cast("double"))
    if training.isEmpty():
        return None
    return Pipeline(stages=[
        FeatureHasher(inputCols=CONTEXT, outputCol="context", numFeatures=128),
        VectorAssembler(inputCols=[*MEASURES, "context"], outputCol="features"),
        RandomForestClassifier(numTrees=30, maxDepth=6, seed=7),
    ]).fit(training)


def scan_secrets(
    docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", path: str = "source"
) -> DataFrame:
    """Judge every candidate of every document.

    Returns the document's key, the position of the candidate's word, the candidate's SHA-256 digest (reports
    don't repeat secrets), its length, the forest's ``probability`` and ``is_secret``. NULL and empty texts have no
    candidates; a NULL path counts as an empty one; repeated rows repeat their findings.
    Without labelled findings ``probability`` and ``is_secret`` are NULL.
    """
    candidates, _ = materialise(find_candidates(docs, common_words(docs, text), key, text, path))
    model = train_triage(candidates, labelled.withColumnRenamed(key, "key"))
    unjudged = candidates.withColumns({"score": F.lit(None).cast("double"), "is_secret": F.lit(None).cast("boolean")})
    judged = unjudged if model is None else model.transform(candidates).withColumns(
        {"score": F.get(vector_to_array("probability"), F.lit(1)), "is_secret": F.col("prediction") == 1})
    return judged.select(
        F.col("key").alias(key), "word_at", F.sha2("candidate", 256).alias("candidate_sha256"),
        F.col("length").cast("int").alias("length"), F.col("score").alias("probability"), "is_secret",
    )
