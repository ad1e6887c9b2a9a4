"""Choose how often each document is used so that a corpus meets target shares of its domains.

Membership is soft. A classifier trained on a labelled table gives every document a probability for each
domain, and its tokens count towards the domains in these proportions. Projected gradient descent then fits
nonnegative rates, starting from one use per document, until the expected tokens per domain match the targets.
"""

from __future__ import annotations

import warnings

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.sources.tables import materialise, table_path

DOMAINS = ("clean", "low_quality", "toxic")
TARGET_SHARES = {"clean": 0.99, "low_quality": 0.0, "toxic": 0.01}
TRAINING_ROWS = 10_000
FEATURES = 1 << 14
TOLERANCE = 2e-4  # of all tokens
MAX_STEPS = 50


def labelled_domain() -> Column:
    """Position in DOMAINS of a row of the labels table; NULL where its labels are incomplete."""
    return F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 0)


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", rows: int = TRAINING_ROWS
) -> PipelineModel | None:
    """Logistic regression on the words present, fitted on up to ``rows`` labelled documents chosen by a hash of their key.

    Without any labelled document there is no classifier.
    """
    known = labels.select(key, labelled_domain().cast("double").alias("domain")).where("domain IS NOT NULL")
    sample = F.broadcast(known.dropDuplicates([key]).orderBy(F.xxhash64(key), key).limit(rows))
    training, found = materialise(docs.join(sample, key).select(F.coalesce(text, F.lit("")).alias("text"), "domain"))
    if not found:
        return None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}#$%&*|!?]+"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="features", labelCol="domain", family="multinomial", regParam=0.01, maxIter=25),
    ]).fit(training)


def memberships(docs: DataFrame, model: PipelineModel | None, text: str = "text") -> DataFrame:
    """``row`` (the input's columns), number of tokens, and the probability of each domain; all clean without a classifier."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text"))
    if model is None:
        tokens = F.size(F.array_remove(F.split("text", r"\s+"), "")).cast("long")
        return rows.select("row", tokens.alias("n_tokens"), F.lit([1.0] + [0.0] * (len(DOMAINS) - 1)).alias("membership"))
    known = [int(label) for label in range(model.stages[-1].numClasses)]
    scored = vector_to_array("probability")
    shares = F.array(*[F.get(scored, F.lit(i)) if i in known else F.lit(0.0) for i in range(len(DOMAINS))])
    return model.transform(rows).select("row", F.size("words").cast("long").alias("n_tokens"), shares.alias("membership"))


def rate(steps: list[list[float]]) -> Column:
    """A document's rate after the given steps: each moves it by its memberships and projects it to zero or more."""
    moves = F.lit([value for step in steps for value in step] or [0.0] * len(DOMAINS))
    first = F.sequence(F.lit(0), F.lit(max(len(steps), 1) - 1) * len(DOMAINS), F.lit(len(DOMAINS)))

    def move(value: Column, at: Column) -> Column:
        change = sum((F.get("membership", F.lit(i)) * F.get(moves, at + i) for i in range(len(DOMAINS))), F.lit(0.0))
        return F.greatest(F.lit(0.0), value - change)

    return F.aggregate(first, F.lit(1.0), move)


def fit_rates(weights: DataFrame, targets: dict[str, float]) -> list[list[float]]:
    """Steps of projected gradient descent on the squared gaps between expected and target tokens.

    Gaps are taken relative to each domain's present size, which makes a unit step stable. A step is one number
    per domain, so a document's rate is recomputed from its memberships and no state is kept between passes.
    Descent ends when a step moves no domain by more than TOLERANCE of all tokens; if MAX_STEPS don't suffice, a
    warning says so.
    """
    steps: list[list[float]] = []
    size: list[float] = []
    before: list[float] = []
    while len(steps) < MAX_STEPS:
        tokens = [F.sum(F.col("rate") * F.col("n_tokens") * F.get("membership", F.lit(i))) for i in range(len(DOMAINS))]
        now = [value or 0.0 for value in weights.withColumn("rate", rate(steps)).agg(*tokens).first()]
        size = size or now
        wanted = [targets.get(domain, 0.0) * sum(size) for domain in DOMAINS]
        gaps = [(have - want) / own if own else 0.0 for have, want, own in zip(now, wanted, size, strict=True)]
        if before and all(abs(a - b) <= TOLERANCE * sum(size) for a, b in zip(now, before, strict=True)):
            break
        before = now
        steps.append(gaps)
    else:
        warnings.warn(f"document rates still move after {MAX_STEPS} steps; domains may miss their targets", stacklevel=2)
    return steps


def mix_to_targets(
    docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``row`` (the input's columns) and ``mix``: tokens, domain, memberships, ``rate`` and ``copies``.

    ``targets`` are each domain's share of all tokens, which keep their present total. ``rate`` is the expected
    number of uses of the document and ``copies`` a whole number with that mean, drawn by a hash of its key and text.
    NULL and empty texts have no tokens and a rate like others of their memberships; repeated rows get equal rates.
    A target for a domain that no document belongs to can't be met; rates then minimise the remaining gaps.
    """
    model = train_domain_classifier(docs, labels, key, text)
    # Stored, so that each text is scored once; the descent reads only the two columns it needs.
    scored, _ = materialise(memberships(docs, model, text))
    steps = fit_rates(scored.select("n_tokens", "membership"), targets or TARGET_SHARES)
    result = scored.withColumn("rate", rate(steps))
    draw = F.pmod(F.xxhash64(F.col("row").getField(key), F.col("row").getField(text)), F.lit(1 << 20)) / (1 << 20)
    likely = F.get(F.lit(list(DOMAINS)), (F.array_position("membership", F.array_max("membership")) - 1).cast("int"))
    return result.select("row", F.struct(
        "n_tokens", likely.alias("domain"), "membership", "rate", F.floor(F.col("rate") + draw).alias("copies"),
    ).alias("mix"))


def repeat_as_planned(mixed: DataFrame) -> DataFrame:
    """Every row of ``mix_to_targets`` as often as its ``copies`` say, so none of those with 0."""
    uses = F.array_repeat(F.lit(1), F.col("mix.copies").cast("int"))
    return mixed.select("row", "mix", F.explode(uses).alias("use")).drop("use")


def mixing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's domain, rate and number of copies for a corpus of 99 % clean text."""
    docs = spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "source", "text")
    mixed = mix_to_targets(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return mixed.select("row.doc_id", "row.source", "mix.*")
