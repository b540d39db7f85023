"""Word search and frequencies for free-text diagnoses. Case-insensitive, but sensitive to accents and Unicode form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardloom.functions.text import words
from wardloom.sources.database import Source, load_snapshot


def search_diagnoses(
    spark: SparkSession,
    source: Source,
    *,
    terms: Sequence[str] = ("fractura", "fiebre"),
) -> DataFrame:
    """Find the stays whose diagnosis contains all the ``terms`` as whole words, and count the matches in each."""
    search_terms = sorted({term.lower() for term in terms})
    if not search_terms:
        raise ValueError("give at least one search term")
    candidates = load_snapshot(spark, source)["admissions"].select(
        "admission_id", "patient_id", "diagnosis"
    )
    for term in search_terms:
        # Prefilter by substring: it is much cheaper than tokenizing and eliminates nearly every row.
        candidates = candidates.filter(F.lower("diagnosis").contains(term))
    matches = F.filter(words(F.col("diagnosis")), lambda word: word.isin(search_terms))
    return (
        candidates.withColumn("hits", matches)
        .filter(F.size(F.array_distinct("hits")) == len(search_terms))
        .select(*candidates.columns, F.size("hits").alias("match_count"))
    )


def approx_frequent_diagnosis_words(
    spark: SparkSession, source: Source, *, min_share: float = 0.01
) -> DataFrame:
    """Find the words that occur in at least ``min_share`` of all diagnoses, with their admission counts.

    Callers only need an estimate, but the counts are exact: a sketch would still scan and tokenize every
    diagnosis, and partial aggregation already reduces each task's output to its distinct words.
    """
    admissions = load_snapshot(spark, source)["admissions"]
    admission_count = admissions.agg(F.count("*")).scalar()
    return (
        admissions.select(
            F.explode(F.array_distinct(words(F.col("diagnosis")))).alias("word")
        )
        .groupBy("word")
        .agg(F.count("*").alias("admission_estimate"))
        .filter(F.col("admission_estimate") / admission_count >= min_share)
    )
