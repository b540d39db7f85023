"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, PII redaction, mixing.

Each stage takes a SparkSession, the previous stage's output, and the table directory, from which it may read
``labels`` or ``benchmark``. All stages but the last preserve the input columns, regardless of their names, and
empty input produces empty output. No stage truncates the texts it reads, regardless of their length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.llm.decontamination import drop_contaminated
from wardloom.llm.mixing import mix_sources
from wardloom.llm.pii.detector import fit_detector, redact_pii
from wardloom.llm.pii.examples import generate_synthetic_examples
from wardloom.llm.quality_rules import drop_low_quality
from wardloom.llm.queries import (
    NEAR_DUPLICATE_OPTIONS,
    TRAINING_MIX_OPTIONS,
    read_table,
)
from wardloom.llm.simhash import drop_near_duplicates
from wardloom.sources.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short (including null or empty), repetitive or anomalous texts. Duplicate rows get the same result."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the lowest id. Null and empty texts form a single group."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_OPTIONS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, verbatim or lightly edited. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders, keeping all rows. Recompute ``n_chars`` where the text changed.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    redacted_df = redact_pii(
        nested_df, fit_detector(materialize(generate_synthetic_examples(docs)))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.expr("text <> row.text"), length).otherwise(F.col("row.n_chars")),
        )
    return redacted_df.select(row.alias("row")).select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row once per ``epoch`` it is sampled in, with the sampled word count in ``n_words``.

    Existing columns with those names are overwritten. Null and empty texts produce no rows. A null source is
    treated as its own source, and duplicate rows are counted separately.
    """
    mixed_df = mix_sources(docs, **TRAINING_MIX_OPTIONS)
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
