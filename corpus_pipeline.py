"""Turn the raw documents table into a training corpus, stage by stage.

Every stage takes (spark, docs, source_dir) and works on all that the one before it kept. Its result is
written as Parquet and read again, so a lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.llm import decontamination, mixing, privacy, quality, simhash
from riskmart.sources.tables import materialise, table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that break a hard limit or are unlike trusted text."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    return quality.assess_quality(docs, labels).where("quality.kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    benchmark = spark.read.parquet(table_path(source_dir, "benchmark"))
    found = decontamination.find_overlaps(docs, benchmark)
    return found.where(~decontamination.is_contaminated()).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Put placeholders where personal data stands; ``n_chars`` follows the new text."""
    found = privacy.find_personal_data(docs)
    changed = F.size("personal.spans") > 0
    text = F.when(changed, F.col("personal.clean_text")).otherwise(F.col("row.text"))
    length = F.when(changed, F.length("personal.clean_text").cast("long")).otherwise(F.col("row.n_chars"))
    return found.select(F.col("row").withField("text", text).withField("n_chars", length).alias("row")).select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that the domains get their target shares of the tokens.

    Each row says its document's domain, rate and number of copies; a document stands in as many rows as it has copies.
    """
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    mixed = mixing.repeat_as_planned(mixing.mix_to_targets(docs, labels))
    return mixed.select("row.*", "mix.domain", "mix.rate", "mix.copies")


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("mixing to target weights", mix_domains),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``source_dir``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for _, stage in STAGES:
        docs, _ = materialise(stage(spark, docs, source_dir))
    return docs
